"""Checks over the raw trip rows: periods, gaps, late records, repeats, drift.

The period of a row is always the YYYY-MM of the file that carried it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripwright import schemas as S
from tripwright.operators.conform import period_month, period_year
from tripwright.operators.quality import first_failed_rule, is_valid_trip

PERIOD = ("service_type", "source_year", "source_month")


def period_counts(raw: DataFrame) -> DataFrame:
    """Rows per service and source period, with the service's total."""
    counts = raw.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("service_total",
                             F.sum("rows").over(Window.partitionBy("service_type")))


def distinct_periods(*raws: DataFrame) -> DataFrame:
    """Distinct non-NULL (year, month) across raw tables, ascending."""
    parts = [r.select(F.col("source_year").alias("year"), F.col("source_month").alias("month"))
             for r in raws]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropna().distinct().orderBy("year", "month")


def expected_periods(spark: SparkSession, services: Sequence[str], year_start: int, year_end: int,
                     months: Sequence[int] = tuple(range(1, 13))) -> DataFrame:
    """The grid of expected (service, year, month) inputs."""
    grid = spark.createDataFrame([(s,) for s in services], "service_type string")
    grid = grid.select("service_type", F.explode(F.sequence(F.lit(year_start), F.lit(year_end))).alias("year"))
    return grid.select("*", F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))


def missing_periods(spark: SparkSession, raw: DataFrame, services: Sequence[str] = S.SERVICES,
                    year_start: int = 2023, year_end: int = 2025,
                    months: Sequence[int] = tuple(range(1, 13))) -> DataFrame:
    """Expected monthly files that are absent from the input, with their names."""
    present = raw.select("service_type", F.col("source_year").alias("year"),
                         F.col("source_month").alias("month")).distinct()
    absent = expected_periods(spark, services, year_start, year_end, months).join(
        present, ["service_type", "year", "month"], "left_anti")
    name = F.format_string("%s_tripdata_%04d-%02d.parquet", "service_type", "year", "month")
    return absent.select("service_type", "year", "month", name.alias("expected_file")).orderBy(
        "service_type", "year", "month")


def late_trips(aligned: DataFrame) -> DataFrame:
    """Per file, pickups before or after the file's month."""
    start = F.make_timestamp_ntz(F.col("source_year"), F.col("source_month"), F.lit(1),
                                 F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(
        F.when(F.col("source_month") == 12, F.col("source_year") + 1).otherwise(F.col("source_year")),
        F.when(F.col("source_month") == 12, F.lit(1)).otherwise(F.col("source_month") + 1),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    p = F.col("pickup_datetime")
    return aligned.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p < start).alias("early_rows"),
        F.count_if(p >= end).alias("late_rows"),
        F.count_if(p.isNull()).alias("null_pickup_rows"),
        F.min(p).alias("earliest_pickup"), F.max(p).alias("latest_pickup"))


def duplicate_rows(delivered: DataFrame, service: str, source_col: str = "source_file") -> DataFrame:
    """Per file, rows repeating an identical row of the same file.

    Identical rows are grouped on all columns (NULL equal to NULL); partial
    aggregation folds the copies before the shuffle, so a file made mostly of
    copies is no harder than one without.
    """
    groups = delivered.groupBy(*delivered.columns).agg(F.count(F.lit(1)).alias("_k"))
    per_file = groups.groupBy(source_col).agg(
        F.sum("_k").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_k") >= 2).alias("groups"))
    src = F.col(source_col)
    return per_file.select(
        F.lit(service).alias("service_type"), period_year(src).alias("source_year"),
        period_month(src).alias("source_month"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "groups")


def rejected_by_rule(aligned: DataFrame) -> DataFrame:
    """Per period, rows rejected under the first rule each fails."""
    tagged = aligned.select(*PERIOD, first_failed_rule().alias("rule"))
    per_rule = tagged.groupBy(*PERIOD, "rule").agg(F.count(F.lit(1)).alias("rejected"))
    w = Window.partitionBy(*PERIOD)
    return (per_rule.select("*", F.sum("rejected").over(w).alias("rows_read"),
                            F.sum(F.when(F.col("rule").isNull(), F.col("rejected")).otherwise(0))
                            .over(w).alias("rows_kept"))
                    .where(F.col("rule").isNotNull())
                    .select(*PERIOD, "rule", "rejected", "rows_read", "rows_kept"))


def schema_drift(delivered: DataFrame, service: str, source_col: str = "source_file") -> DataFrame:
    """Per file: absent optional columns, renamed and recast columns.

    An optional column is absent from a file when it is NULL on every row.
    Renames and recasts compare the delivered names and types with the raw
    table's.
    """
    target = dict(S.TRIP_COLUMNS[service])
    present = {c.lower(): c for c in delivered.columns if c != source_col}
    airport = next((present[s.lower()] for s in S.AIRPORT_FEE_SPELLINGS if s.lower() in present), None)
    renamed, recast = [], []
    for low, actual in present.items():
        name = "airport_fee" if actual == airport else low
        if name not in target:
            continue
        if actual != name:
            renamed.append(actual)
        if delivered.schema[actual].dataType != target[name]:
            recast.append(name)
    optional_cols = {"airport_fee": airport, "cbd_congestion_fee": present.get("cbd_congestion_fee")}
    checks = []
    for name in sorted(S.OPTIONAL_COLUMNS[service]):
        actual = optional_cols.get(name)
        present_rows = F.count(F.col(f"`{actual}`")) if actual else F.lit(0)
        checks.append(F.when(present_rows == 0, F.lit(name)))
    per_file = delivered.groupBy(source_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_compact(F.array(*checks)).alias("absent_columns") if checks
        else F.array().cast("array<string>").alias("absent_columns"))
    src = F.col(source_col)
    return per_file.select(
        F.lit(service).alias("service_type"), src.alias("source_file"),
        period_year(src).alias("source_year"), period_month(src).alias("source_month"), "rows",
        F.col("absent_columns").cast("array<string>").alias("absent_columns"),
        F.array(*[F.lit(c) for c in sorted(renamed)]).cast("array<string>").alias("renamed_columns"),
        F.array(*[F.lit(c) for c in sorted(recast)]).cast("array<string>").alias("recast_columns"))


def zone_gaps(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids of valid trips with no zone line or more than one."""
    lines = zones.groupBy(F.col("locationid").alias("location_id")).agg(
        F.count(F.lit(1)).alias("zone_lines"))
    uses = (valid.select(F.col("pu_location_id").alias("location_id"), F.lit(1).alias("pu"), F.lit(0).alias("do"))
                 .unionByName(valid.select(F.col("do_location_id").alias("location_id"),
                                           F.lit(0).alias("pu"), F.lit(1).alias("do")))
                 .groupBy("location_id").agg(F.sum("pu").cast("long").alias("pickup_trips"),
                                             F.sum("do").cast("long").alias("dropoff_trips")))
    out = uses.join(lines, "location_id", "left").withColumn(
        "zone_lines", F.coalesce(F.col("zone_lines"), F.lit(0)).cast("long"))
    out = out.withColumn("zone_lines", F.when(F.col("location_id").isNull(), F.lit(0).cast("long"))
                         .otherwise(F.col("zone_lines")))
    return out.where(F.col("location_id").isNull() | (F.col("zone_lines") != 1)).select(
        "location_id", "zone_lines", "pickup_trips", "dropoff_trips")


def valid_flag(aligned: DataFrame) -> DataFrame:
    return aligned.withColumn("is_valid", is_valid_trip())
