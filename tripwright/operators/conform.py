"""Conform trip rows of drifting monthly files to the raw tables' schema.

Monthly files differ in column spelling (``Airport_fee``, ``AIRPORT_FEE``),
in optional columns (airport fee, cbd fee) and in types (counts and codes as
doubles or longs). Conforming is one projection: pick each column by its
case-insensitive name, cast it, and add a typed NULL for an optional column the
file lacks. A file lacking a required column fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripwright import schemas as S

# Period of a monthly file, read from its name: ..._tripdata_YYYY-MM.parquet
PERIOD_PATTERN = r"_tripdata_(\d{4})-(\d{2})\.parquet$"


def period_year(path: Column) -> Column:
    return F.nullif(F.regexp_extract(path, PERIOD_PATTERN, 1), F.lit("")).cast("int")


def period_month(path: Column) -> Column:
    return F.nullif(F.regexp_extract(path, PERIOD_PATTERN, 2), F.lit("")).cast("int")


def column_index(df: DataFrame) -> dict[str, str]:
    """Lower-case name to the frame's own spelling."""
    return {c.lower(): c for c in df.columns}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; any spelling of the airport fee becomes airport_fee."""
    airport = {a.lower() for a in S.AIRPORT_FEE_SPELLINGS}
    return df.select(*[F.col(f"`{c}`").alias("airport_fee" if c.lower() in airport else c.lower())
                       for c in df.columns])


def _pick(types: dict, index: dict[str, str], name: str, dtype, optional: bool) -> str:
    """SQL text selecting one conformed column, found by its case-insensitive name."""
    actual = index.get(name)
    if actual is None and name == "airport_fee":
        actual = next((index[s.lower()] for s in S.AIRPORT_FEE_SPELLINGS if s.lower() in index), None)
    t = dtype.simpleString()
    if actual is None:
        if optional:
            return f"CAST(NULL AS {t}) AS `{name}`"
        raise ValueError(f"required column {name!r} is missing")
    if types[actual] == dtype:
        return f"`{actual}` AS `{name}`"
    # try_cast keeps a stray NaN or out-of-range count from failing the load;
    # whole values are unchanged.
    return f"TRY_CAST(`{actual}` AS {t}) AS `{name}`"


def _period_sql(source: str, group: int) -> str:
    pattern = PERIOD_PATTERN.replace("\\", "\\\\")
    # An empty match gives NULL; the pattern runs once a row.
    return f"TRY_CAST(regexp_extract(`{source}`, '{pattern}', {group}) AS INT)"


def conform_trips(df: DataFrame, service: str, run_id: str, ingested_at_utc: str,
                  source_col: str = "source_file") -> DataFrame:
    """Rows of one service's monthly files in the raw table's columns.

    ``source_col`` names the column carrying each row's file path; the period
    is the YYYY-MM in that name, never the pickup's. The projection is built
    as SQL text, one expression per column.
    """
    index = column_index(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    source = index.get(source_col.lower(), source_col)
    lineage = [
        F.lit(run_id).alias("run_id"),
        F.lit(service).alias("service_type"),
        F.expr(f"{_period_sql(source, 1)} AS source_year"),
        F.expr(f"{_period_sql(source, 2)} AS source_month"),
        F.lit(ingested_at_utc).alias("ingested_at_utc"),
        F.expr(f"`{source}` AS source_path"),
    ]
    optional = S.OPTIONAL_COLUMNS[service]
    trips = [F.expr(_pick(types, index, n, t, n in optional)) for n, t in S.TRIP_COLUMNS[service]]
    return df.select(*lineage, *trips)


def conform_zones(df: DataFrame) -> DataFrame:
    """The zone lookup with lower-case names and fixed types; text untouched."""
    index = column_index(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[F.expr(_pick(types, index, n, t, False)) for n, t in S.ZONE_COLUMNS])


def align_service(raw: DataFrame, service: str) -> DataFrame:
    """Map one service's raw columns to the common names of the wide table.

    Yellow gets a NULL trip type; green, which has no airport fee, gets 0.
    """
    pickup, dropoff = S.TIME_COLUMNS[service]
    trip_type = "TRY_CAST(trip_type AS INT)" if service == "green" else "CAST(NULL AS INT)"
    airport_fee = "CAST(airport_fee AS DOUBLE)" if service == "yellow" else "CAST(0.0 AS DOUBLE)"
    return raw.selectExpr(
        "service_type", "source_year", "source_month",
        f"{pickup} AS pickup_datetime", f"{dropoff} AS dropoff_datetime",
        "pulocationid AS pu_location_id", "dolocationid AS do_location_id",
        "vendorid AS vendor_id", "ratecodeid AS rate_code_id", "payment_type",
        f"{trip_type} AS trip_type", "passenger_count", "trip_distance", "store_and_fwd_flag",
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
        "congestion_surcharge", f"{airport_fee} AS airport_fee", "total_amount",
        "run_id", "ingested_at_utc",
    )


def aligned_trips(yellow_raw: DataFrame | None, green_raw: DataFrame | None) -> DataFrame:
    """Both services' raw rows under common names, in one frame."""
    parts = []
    if yellow_raw is not None:
        parts.append(align_service(yellow_raw, "yellow"))
    if green_raw is not None:
        parts.append(align_service(green_raw, "green"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
