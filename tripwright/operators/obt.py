"""The wide analytical trip table (OBT): one plan from raw rows to 49 columns.

Both services are aligned and unioned, filtered by the validity rules, enriched
with zone names by two broadcast joins, and projected with derived time, code
and money columns. Nothing in the plan shuffles; at scale the build is a scan,
a pipelined projection and a partitioned write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from tripwright import schemas as S
from tripwright.functions import codes, money, timecols
from tripwright.functions.fingerprint import trip_id
from tripwright.operators.conform import aligned_trips
from tripwright.operators.enrich import enrich_zones
from tripwright.operators.quality import filter_valid_trips

# Charges whose NULL becomes 0 in the wide table.
ZERO_FILLED = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "improvement_surcharge", "congestion_surcharge", "total_amount")


def parse_ingested_at(text: str = "ingested_at_utc") -> str:
    """SQL text: ingest time text as a wall-clock timestamp; NULL or empty gives NULL.

    An ISO offset such as '+00:00' is dropped, keeping the written clock time.
    """
    return f"CAST(NULLIF(`{text}`, '') AS TIMESTAMP_NTZ)"


# Minutes between pickup and drop-off on wall-clock values, as SQL text.
DURATION_MIN_SQL = timecols.duration_minutes_sql("pickup_datetime", "dropoff_datetime")


def time_features(df: DataFrame) -> DataFrame:
    """Add date, hour, weekday, flags and duration of each trip.

    Same rules as ``functions.timecols``, written as SQL text so the whole
    projection is built in one call.
    """
    rush = ", ".join(str(h) for h in timecols.RUSH_HOURS)
    return df.selectExpr(
        "*",
        "to_date(pickup_datetime) AS pickup_date", "hour(pickup_datetime) AS pickup_hour",
        "to_date(dropoff_datetime) AS dropoff_date", "hour(dropoff_datetime) AS dropoff_hour",
        "dayofweek(pickup_datetime) - 1 AS day_of_week",
        f"hour(pickup_datetime) IN ({rush}) AS is_rush_hour",
        "dayofweek(pickup_datetime) IN (1, 7) AS is_weekend",
        f"{DURATION_MIN_SQL} AS trip_duration_min",
        "source_year AS year", "source_month AS month",
    )


def code_labels(df: DataFrame) -> DataFrame:
    """Add vendor, rate-code and payment-type descriptions."""
    return df.select(
        "*",
        codes.vendor_name("vendor_id").alias("vendor_name"),
        codes.rate_code_desc("rate_code_id").alias("rate_code_desc"),
        codes.payment_type_desc("payment_type").alias("payment_type_desc"),
    )


def money_metrics(df: DataFrame) -> DataFrame:
    """Fill charge defaults and add speed and tip percentage.

    Keeps the fare and tip before filling as fare_amount_raw and
    tip_amount_raw; tip_pct uses them (a NULL tip on a positive fare stays
    NULL), speed uses the filled distance and is 0 for a non-positive
    duration.
    """
    filled = {c: f"COALESCE({c}, 0.0)" for c in ZERO_FILLED}
    filled["passenger_count"] = "COALESCE(passenger_count, 1)"
    filled["airport_fee"] = "COALESCE(airport_fee, 0.0)"
    others = [f"`{c}`" for c in df.columns if c not in filled]
    return df.selectExpr(
        *others, *[f"{e} AS {c}" for c, e in filled.items()],
        "fare_amount AS fare_amount_raw", "tip_amount AS tip_amount_raw",
        f"{money.avg_speed_mph_sql('COALESCE(trip_distance, 0.0)', DURATION_MIN_SQL)} AS avg_speed_mph",
        f"{money.tip_pct_sql('tip_amount', 'fare_amount')} AS tip_pct")


def with_trip_id(df: DataFrame, fare_col: str = "fare_amount") -> DataFrame:
    return df.withColumn("trip_id", trip_id(
        F.col("service_type"), F.col("pickup_datetime"), F.col("dropoff_datetime"),
        F.col("pu_location_id"), F.col("do_location_id"), F.col(fare_col)))


def valid_trips(yellow_raw: DataFrame | None, green_raw: DataFrame | None) -> DataFrame:
    """Aligned rows of both services that pass every validity rule."""
    return filter_valid_trips(aligned_trips(yellow_raw, green_raw))


def build_obt(yellow_raw: DataFrame | None, green_raw: DataFrame | None, zones: DataFrame,
              obt_created_at: dt.datetime | None = None, gather: bool = False) -> DataFrame:
    """The 49-column wide table from conformed raw rows and the zone lookup.

    ``yellow_raw`` and ``green_raw`` carry the raw tables' columns (lineage
    included); ``zones`` is the conformed lookup. Zone lines that repeat an id
    multiply that id's trips, as a left join does. ``gather`` brings the rows of
    a period and service together for writing, while they are still narrow.
    """
    created = obt_created_at or dt.datetime.now().replace(microsecond=0)
    trips = valid_trips(yellow_raw, green_raw)
    if gather:
        trips = trips.hint("rebalance", "source_year", "source_month", "service_type")
    trips = with_trip_id(trips)  # from the fare before filling
    trips = money_metrics(code_labels(time_features(trips)))
    trips = enrich_zones(trips, zones)
    out = trips.select(
        "trip_id", F.expr("source_year AS partition_year"), F.expr("source_month AS partition_month"),
        "pickup_datetime", "dropoff_datetime", "pickup_date", "pickup_hour", "dropoff_date",
        "dropoff_hour", "day_of_week", "month", "year", "is_rush_hour", "is_weekend",
        "pu_location_id", "pu_zone", "pu_borough", "do_location_id", "do_zone", "do_borough",
        "service_type", "vendor_id", "vendor_name", "rate_code_id", "rate_code_desc",
        "payment_type", "payment_type_desc", "trip_type",
        "passenger_count", "trip_distance", "store_and_fwd_flag",
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
        "congestion_surcharge", "airport_fee", "total_amount",
        "trip_duration_min", "avg_speed_mph", "tip_pct",
        "run_id", F.expr(f"{parse_ingested_at()} AS ingested_at_utc"),
        F.expr("service_type AS source_service"), "source_year", "source_month",
        F.lit(created).cast("timestamp_ntz").alias("obt_created_at"),
    )
    return out.selectExpr(*[f"CAST(`{n}` AS {t.simpleString()}) AS `{n}`" for n, t in S.OBT_COLUMNS])
