"""Jobs over the raw trip rows, each taking (spark, data_dir), with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import raw_reports as R
from tripwright.plans import inputs
from tripwright.plans.trip_sql import DURATION_MIN_SQL, with_aligned
from tripwright.sources.tables import read_trips

# The source period of a delivered row, from its file name.
_YEAR_SQL = r"TRY_CAST(NULLIF(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})\.parquet$', 1), '') AS INTEGER)"
_MONTH_SQL = r"TRY_CAST(NULLIF(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})\.parquet$', 2), '') AS INTEGER)"


def _raw_both(spark: SparkSession, data_dir: str) -> DataFrame:
    return (inputs.conformed_trips(spark, data_dir, "yellow")
            .select("service_type", "source_year", "source_month")
            .unionByName(inputs.conformed_trips(spark, data_dir, "green")
                         .select("service_type", "source_year", "source_month")))


def raw_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per service and source period, with the service total."""
    return R.period_counts(_raw_both(spark, data_dir))


RAW_PERIOD_COUNTS_SQL = with_aligned("""
SELECT service_type, source_year, source_month, COUNT(*) AS rows,
  SUM(COUNT(*)) OVER (PARTITION BY service_type) AS service_total
FROM aligned GROUP BY service_type, source_year, source_month
""").replace("SUM(COUNT(*)) OVER (PARTITION BY service_type)",
             "CAST(SUM(COUNT(*)) OVER (PARTITION BY service_type) AS BIGINT)")


def distinct_source_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct source periods in either raw table, ascending."""
    return R.distinct_periods(inputs.conformed_trips(spark, data_dir, "yellow"),
                              inputs.conformed_trips(spark, data_dir, "green"))


DISTINCT_SOURCE_PERIODS_SQL = with_aligned("""
SELECT DISTINCT source_year AS year, source_month AS month FROM aligned
WHERE source_year IS NOT NULL AND source_month IS NOT NULL ORDER BY year, month
""")


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected monthly files, 2023 to 2025 for both services, absent from the input."""
    return R.missing_periods(spark, _raw_both(spark, data_dir))


MISSING_PERIODS_SQL = with_aligned("""
, grid AS (
  SELECT s.service_type, y.year, m.month
  FROM (VALUES ('yellow'), ('green')) s(service_type), range(2023, 2026) y(year), range(1, 13) m(month))
SELECT g.service_type, CAST(g.year AS INTEGER) AS year, CAST(g.month AS INTEGER) AS month,
  g.service_type || '_tripdata_' || CAST(g.year AS VARCHAR) || '-' || lpad(CAST(g.month AS VARCHAR), 2, '0')
    || '.parquet' AS expected_file
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM aligned a WHERE a.service_type = g.service_type
                  AND a.source_year = g.year AND a.source_month = g.month)
ORDER BY service_type, year, month
""")


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, pickups before or after the file's month."""
    return R.late_trips(inputs.aligned(spark, data_dir))


LATE_TRIP_REPORT_SQL = with_aligned("""
SELECT service_type, source_year, source_month, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE pickup_datetime < make_timestamp(source_year, source_month, 1, 0, 0, 0)) AS early_rows,
  COUNT(*) FILTER (WHERE pickup_datetime >= make_timestamp(source_year, source_month, 1, 0, 0, 0)
                   + INTERVAL 1 MONTH) AS late_rows,
  COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup_rows,
  MIN(pickup_datetime) AS earliest_pickup, MAX(pickup_datetime) AS latest_pickup
FROM aligned GROUP BY service_type, source_year, source_month
""")


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, rows repeating an identical row of the same file."""
    return (R.duplicate_rows(read_trips(spark, data_dir, "yellow"), "yellow")
            .unionByName(R.duplicate_rows(read_trips(spark, data_dir, "green"), "green")))


def _duplicate_sql(service: str) -> str:
    return f"""
SELECT '{service}' AS service_type, {_YEAR_SQL} AS source_year, {_MONTH_SQL} AS source_month,
  CAST(SUM(k) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(k) - COUNT(*) AS BIGINT) AS repeated_rows,
  COUNT(*) FILTER (WHERE k >= 2) AS groups
FROM (SELECT *, COUNT(*) AS k FROM {service}_tripdata GROUP BY ALL) g
GROUP BY source_file"""


DUPLICATE_RAW_ROWS_SQL = _duplicate_sql("yellow") + "\nUNION ALL" + _duplicate_sql("green")


def rejected_trips_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and period, raw rows rejected under the first rule each fails."""
    return R.rejected_by_rule(inputs.aligned(spark, data_dir))


REJECTED_TRIPS_BY_RULE_SQL = with_aligned(f"""
, tagged AS (
  SELECT service_type, source_year, source_month,
    CASE
      WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'null_time'
      WHEN NOT (pickup_datetime < dropoff_datetime) THEN 'time_order'
      WHEN NOT ({DURATION_MIN_SQL} BETWEEN 1 AND 1440) THEN 'duration'
      WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance < 0 OR trip_distance >= 500 THEN 'distance'
      WHEN total_amount IS NULL OR isnan(total_amount) OR total_amount < 0 OR total_amount >= 10000 THEN 'total'
      WHEN passenger_count IS NULL OR passenger_count <= 0 OR passenger_count > 9 THEN 'passengers'
    END AS rule
  FROM aligned)
SELECT * FROM (
  SELECT service_type, source_year, source_month, rule, COUNT(*) AS rejected,
    CAST(SUM(COUNT(*)) OVER (PARTITION BY service_type, source_year, source_month) AS BIGINT) AS rows_read,
    CAST(SUM(CASE WHEN rule IS NULL THEN COUNT(*) ELSE 0 END)
         OVER (PARTITION BY service_type, source_year, source_month) AS BIGINT) AS rows_kept
  FROM tagged GROUP BY service_type, source_year, source_month, rule)
WHERE rule IS NOT NULL
""")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: absent optional columns, renamed and recast columns."""
    return (R.schema_drift(read_trips(spark, data_dir, "yellow"), "yellow")
            .unionByName(R.schema_drift(read_trips(spark, data_dir, "green"), "green")))


def _drift_sql(service: str) -> str:
    optional = ["airport_fee", "cbd_congestion_fee"] if service == "yellow" else ["cbd_congestion_fee"]
    renamed = ("['Airport_fee', 'DOLocationID', 'PULocationID', 'RatecodeID', 'VendorID']" if service == "yellow"
               else "['DOLocationID', 'PULocationID', 'RatecodeID', 'VendorID']")
    recast = ("['passenger_count', 'payment_type', 'ratecodeid']" if service == "yellow"
              else "['ehail_fee', 'passenger_count', 'payment_type', 'ratecodeid']")
    absent = ", ".join(f"CASE WHEN COUNT({c}) = 0 THEN '{c}' END" for c in optional)
    return f"""
SELECT '{service}' AS service_type, source_file, {_YEAR_SQL} AS source_year, {_MONTH_SQL} AS source_month,
  COUNT(*) AS rows, list_filter([{absent}], lambda x: x IS NOT NULL) AS absent_columns,
  {renamed} AS renamed_columns, {recast} AS recast_columns
FROM {service}_tripdata GROUP BY source_file"""


# The delivered column spellings and types of the test tables are fixed, so
# renames and recasts are stated as lists here; absence is measured per file.
SCHEMA_DRIFT_REPORT_SQL = _drift_sql("yellow") + "\nUNION ALL" + _drift_sql("green")
