"""Jobs over the wide table and the valid trips, each taking (spark, data_dir).

Every job reads the input tables in ``data_dir``, builds the wide table in
one plan (scan, filter, broadcast zone joins, projection) and aggregates it.
Beside each job is its reference SQL for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import trip_reports as R
from tripwright.operators.obt import code_labels, money_metrics, time_features, with_trip_id
from tripwright.operators.enrich import enrich_zones
from tripwright.operators.raw_reports import zone_gaps
from tripwright.plans import inputs
from tripwright.plans.trip_sql import ALIGNED_SQL, OBT_SQL, VALID_TRIPS_SQL, with_obt, with_valid

IDENTITY = ["service_type", "pickup_datetime", "dropoff_datetime", "pu_location_id",
            "do_location_id", "fare_amount"]


def build_obt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 49-column wide table of both services."""
    return inputs.obt(spark, data_dir)


BUILD_OBT_SQL = OBT_SQL


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips passing the time, distance, amount and passenger rules."""
    return inputs.valid(spark, data_dir).select(
        "service_type", "source_year", "source_month", "pickup_datetime", "dropoff_datetime",
        "pu_location_id", "do_location_id", "passenger_count", "trip_distance", "fare_amount",
        "total_amount")


FILTER_VALID_TRIPS_SQL = f"""
SELECT service_type, source_year, source_month, pickup_datetime, dropoff_datetime, pu_location_id,
  do_location_id, passenger_count, trip_distance, fare_amount, total_amount
FROM ({VALID_TRIPS_SQL}) v
"""


def trip_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint id of every raw trip, nothing filtered."""
    return with_trip_id(inputs.aligned(spark, data_dir)).select(*IDENTITY, "trip_id")


TRIP_FINGERPRINT_SQL = f"""
SELECT service_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount,
  md5(service_type || COALESCE(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
      || COALESCE(strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')
      || COALESCE(CAST(pu_location_id AS VARCHAR), '') || COALESCE(CAST(do_location_id AS VARCHAR), '')
      || COALESCE(regexp_replace(CAST(fare_amount AS VARCHAR), '\\.0$', ''), '')) AS trip_id
FROM ({ALIGNED_SQL}) a
"""


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates, hours, weekday, flags and duration of every valid trip."""
    return time_features(inputs.valid(spark, data_dir)).select(
        *IDENTITY, "pickup_date", "pickup_hour", "dropoff_date", "dropoff_hour", "day_of_week",
        "is_rush_hour", "is_weekend", "trip_duration_min", "year", "month")


TRIP_TIME_FEATURES_SQL = with_valid("""
SELECT service_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount,
  CAST(pickup_datetime AS DATE) AS pickup_date, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(dropoff_datetime AS DATE) AS dropoff_date, CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour,
  CAST(dayofweek(pickup_datetime) AS INTEGER) AS day_of_week,
  hour(pickup_datetime) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour,
  dayofweek(pickup_datetime) IN (0, 6) AS is_weekend,
  (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS trip_duration_min,
  source_year AS year, source_month AS month
FROM valid
""")


def trip_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor, rate-code and payment-type descriptions of every valid trip."""
    return code_labels(inputs.valid(spark, data_dir)).select(
        *IDENTITY, "vendor_id", "vendor_name", "rate_code_id", "rate_code_desc", "payment_type",
        "payment_type_desc", "trip_type")


TRIP_CODE_LABELS_SQL = with_valid("""
SELECT service_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount,
  vendor_id,
  CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc'
    WHEN 6 THEN 'Vendor 6' WHEN 7 THEN 'Vendor 7' ELSE 'Unknown' END AS vendor_name,
  rate_code_id,
  CASE rate_code_id WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
    WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
    WHEN 99 THEN 'Unknown' ELSE 'Other' END AS rate_code_desc,
  payment_type,
  CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Unknown' END
    AS payment_type_desc,
  trip_type
FROM valid
""")


def enrich_zones_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and drop-off zone and borough names of every valid trip."""
    return enrich_zones(inputs.valid(spark, data_dir), inputs.zones(spark, data_dir)).select(
        *IDENTITY, "pu_zone", "pu_borough", "do_zone", "do_borough")


ENRICH_ZONES_SQL = f"""
SELECT v.service_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount,
  COALESCE(zp.Zone, 'Unknown') AS pu_zone, COALESCE(zp.Borough, 'Unknown') AS pu_borough,
  COALESCE(zd.Zone, 'Unknown') AS do_zone, COALESCE(zd.Borough, 'Unknown') AS do_borough
FROM ({VALID_TRIPS_SQL}) v
LEFT JOIN taxi_zones zp ON zp.LocationID = v.pu_location_id
LEFT JOIN taxi_zones zd ON zd.LocationID = v.do_location_id
"""


def trip_money_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges with defaults filled, speed and tip percentage of every valid trip."""
    return money_metrics(inputs.valid(spark, data_dir)).select(
        "service_type", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id",
        "fare_amount_raw", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
        "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee",
        "total_amount", "avg_speed_mph", "tip_pct")


TRIP_MONEY_METRICS_SQL = f"""
SELECT service_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
  fare_amount AS fare_amount_raw, COALESCE(passenger_count, 1) AS passenger_count,
  COALESCE(trip_distance, 0.0) AS trip_distance, COALESCE(fare_amount, 0.0) AS fare_amount,
  COALESCE(extra, 0.0) AS extra, COALESCE(mta_tax, 0.0) AS mta_tax,
  COALESCE(tip_amount, 0.0) AS tip_amount, COALESCE(tolls_amount, 0.0) AS tolls_amount,
  COALESCE(improvement_surcharge, 0.0) AS improvement_surcharge,
  COALESCE(congestion_surcharge, 0.0) AS congestion_surcharge, COALESCE(airport_fee, 0.0) AS airport_fee,
  COALESCE(total_amount, 0.0) AS total_amount,
  CASE WHEN dur > 0 THEN COALESCE(trip_distance, 0.0) / (dur / 60.0) ELSE 0.0 END AS avg_speed_mph,
  CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount * 100.0 ELSE 0.0 END AS tip_pct
FROM (SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS dur
      FROM ({VALID_TRIPS_SQL}) v0) v
"""


def trips_kpi_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips, mean fare and mean speed per service, pickup borough and month."""
    return R.kpi_by_borough_month(inputs.obt(spark, data_dir))


TRIPS_KPI_BY_BOROUGH_MONTH_SQL = with_obt("""
SELECT service_type, pu_borough, partition_year, partition_month, COUNT(*) AS trips,
  AVG(fare_amount) AS avg_fare, AVG(avg_speed_mph) AS avg_speed_mph
FROM obt GROUP BY ALL
""")


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed origin-destination volumes between zones, with mean duration and distance and total revenue."""
    return R.zone_pair_flows(inputs.obt(spark, data_dir))


ZONE_PAIR_FLOWS_SQL = with_obt("""
SELECT pu_location_id, do_location_id, MIN(pu_zone) AS pu_zone, MIN(do_zone) AS do_zone,
  COUNT(*) AS trips, AVG(trip_duration_min) AS avg_duration_min, AVG(trip_distance) AS avg_distance,
  SUM(total_amount) AS revenue
FROM obt GROUP BY pu_location_id, do_location_id
""")


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service, weekday and pickup hour, each cell's share of its service and mean duration."""
    return R.hourly_demand_profile(inputs.obt(spark, data_dir))


HOURLY_DEMAND_PROFILE_SQL = with_obt("""
SELECT service_type, day_of_week, pickup_hour, COUNT(*) AS trips,
  COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY service_type) AS share_pct,
  AVG(trip_duration_min) AS avg_duration_min, BOOL_AND(is_rush_hour) AS is_rush_hour
FROM obt GROUP BY service_type, day_of_week, pickup_hour
""")


def tip_pct_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipping per service and payment type: mean tip percentage, share of tipped trips, total tips."""
    return R.tip_pct_by_payment(inputs.obt(spark, data_dir))


TIP_PCT_BY_PAYMENT_SQL = with_obt("""
SELECT service_type, payment_type_desc, COUNT(*) AS trips, AVG(tip_pct) AS avg_tip_pct,
  COUNT(*) FILTER (WHERE tip_amount > 0) * 100.0 / COUNT(*) AS tipped_share_pct,
  SUM(tip_amount) AS total_tips
FROM obt GROUP BY service_type, payment_type_desc
""")


def vendor_share_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's share of a service's valid trips per source month."""
    return R.vendor_share_by_period(inputs.obt(spark, data_dir))


VENDOR_SHARE_BY_PERIOD_SQL = with_obt("""
SELECT service_type, partition_year, partition_month, vendor_name, COUNT(*) AS trips,
  COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY service_type, partition_year, partition_month)
    AS share_pct
FROM obt GROUP BY service_type, partition_year, partition_month, vendor_name
""")


def rate_code_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean distance, mean and largest total per service and rate code description."""
    return R.rate_code_mix(inputs.obt(spark, data_dir))


RATE_CODE_MIX_SQL = with_obt("""
SELECT service_type, rate_code_desc, COUNT(*) AS trips, AVG(trip_distance) AS avg_distance,
  AVG(total_amount) AS avg_total, MAX(total_amount) AS max_total
FROM obt GROUP BY service_type, rate_code_desc
""")


def rush_weekend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rush-hour and weekend trips against the rest: volume, speed, duration and total per service."""
    return R.rush_weekend_summary(inputs.obt(spark, data_dir))


RUSH_WEEKEND_SUMMARY_SQL = with_obt("""
SELECT service_type, is_weekend, is_rush_hour, COUNT(*) AS trips, AVG(avg_speed_mph) AS avg_speed_mph,
  AVG(trip_duration_min) AS avg_duration_min, AVG(total_amount) AS avg_total
FROM obt GROUP BY service_type, is_weekend, is_rush_hour
""")


def fare_components_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly charge sums per service and the gap between totals and their parts."""
    return R.fare_components_by_month(inputs.obt(spark, data_dir))


FARE_COMPONENTS_BY_MONTH_SQL = with_obt("""
SELECT service_type, partition_year, partition_month,
  CAST(fare AS DOUBLE) AS fare, CAST(extra AS DOUBLE) AS extra, CAST(mta_tax AS DOUBLE) AS mta_tax,
  CAST(tip AS DOUBLE) AS tip, CAST(tolls AS DOUBLE) AS tolls, CAST(improvement AS DOUBLE) AS improvement,
  CAST(congestion AS DOUBLE) AS congestion, CAST(airport_fee AS DOUBLE) AS airport_fee,
  CAST(total AS DOUBLE) AS total,
  CAST(total - (fare + extra + mta_tax + tip + tolls + improvement + congestion + airport_fee) AS DOUBLE)
    AS parts_gap
FROM (
  SELECT service_type, partition_year, partition_month,
    SUM(CAST(fare_amount AS DECIMAL(20,6))) AS fare, SUM(CAST(extra AS DECIMAL(20,6))) AS extra,
    SUM(CAST(mta_tax AS DECIMAL(20,6))) AS mta_tax, SUM(CAST(tip_amount AS DECIMAL(20,6))) AS tip,
    SUM(CAST(tolls_amount AS DECIMAL(20,6))) AS tolls,
    SUM(CAST(improvement_surcharge AS DECIMAL(20,6))) AS improvement,
    SUM(CAST(congestion_surcharge AS DECIMAL(20,6))) AS congestion,
    SUM(CAST(airport_fee AS DECIMAL(20,6))) AS airport_fee, SUM(CAST(total_amount AS DECIMAL(20,6))) AS total
  FROM obt GROUP BY service_type, partition_year, partition_month)
""")


def speed_box_stats_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier counts of trip speed per pickup borough."""
    return R.speed_box_stats_by_borough(inputs.obt(spark, data_dir))


SPEED_BOX_STATS_BY_BOROUGH_SQL = with_obt("""
, q AS (
  SELECT pu_borough, COUNT(*) AS trips,
    quantile_cont(avg_speed_mph, 0.25) AS q1, quantile_cont(avg_speed_mph, 0.5) AS median,
    quantile_cont(avg_speed_mph, 0.75) AS q3, MAX(avg_speed_mph) AS max_speed
  FROM obt WHERE avg_speed_mph IS NOT NULL AND NOT isnan(avg_speed_mph) GROUP BY pu_borough)
SELECT q.pu_borough, trips, q1, median, q3,
  MIN(avg_speed_mph) FILTER (WHERE avg_speed_mph >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  MAX(avg_speed_mph) FILTER (WHERE avg_speed_mph <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  COUNT(*) FILTER (WHERE avg_speed_mph < q1 - 1.5 * (q3 - q1) OR avg_speed_mph > q3 + 1.5 * (q3 - q1))
    AS outliers,
  max_speed
FROM q JOIN obt o ON o.pu_borough = q.pu_borough
GROUP BY q.pu_borough, trips, q1, median, q3, max_speed
""")


def top_pickup_zones_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each month, both services together."""
    return R.top_pickup_zones_by_month(inputs.obt(spark, data_dir))


TOP_PICKUP_ZONES_BY_MONTH_SQL = with_obt("""
SELECT partition_year, partition_month, CAST(rank AS INTEGER) AS rank, pu_location_id, pu_zone, trips, share_pct
FROM (
  SELECT partition_year, partition_month, pu_location_id, MIN(pu_zone) AS pu_zone, COUNT(*) AS trips,
    COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY partition_year, partition_month) AS share_pct,
    ROW_NUMBER() OVER (PARTITION BY partition_year, partition_month
                       ORDER BY COUNT(*) DESC, pu_location_id ASC NULLS LAST) AS rank
  FROM obt GROUP BY partition_year, partition_month, pu_location_id)
WHERE rank <= 10
""")


def obt_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide-table rows per service and period with their share of all rows, the post-build check."""
    return R.period_counts(inputs.obt(spark, data_dir))


OBT_PERIOD_COUNTS_SQL = with_obt("""
SELECT service_type, partition_year, partition_month, COUNT(*) AS rows,
  COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS share_pct
FROM obt GROUP BY service_type, partition_year, partition_month
ORDER BY partition_year, partition_month, service_type
""")


def approx_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones holding at least 1% of a service's trips, with their counts."""
    return R.heavy_pickup_zones(inputs.obt(spark, data_dir))


def approx_fare_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of totals per service and month."""
    return R.fare_quantiles_by_month(inputs.obt(spark, data_dir))


def trip_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint ids carried by several rows, telling repeats from different trips sharing an id."""
    return R.trip_id_collisions(inputs.obt(spark, data_dir))


TRIP_ID_COLLISIONS_SQL = with_obt("""
SELECT trip_id, COUNT(*) AS rows,
  COUNT(DISTINCT (service_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
                  fare_amount)) AS distinct_inputs
FROM obt GROUP BY trip_id HAVING COUNT(*) >= 2
ORDER BY rows DESC, trip_id
""")


def zone_enrichment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location ids used by valid trips with no zone line or several, which enrichment labels or multiplies."""
    return zone_gaps(inputs.valid(spark, data_dir), inputs.zones(spark, data_dir))


ZONE_ENRICHMENT_GAPS_SQL = with_valid("""
, uses AS (
  SELECT location_id, SUM(pu) AS pickup_trips, SUM(d) AS dropoff_trips FROM (
    SELECT pu_location_id AS location_id, 1 AS pu, 0 AS d FROM valid
    UNION ALL SELECT do_location_id, 0, 1 FROM valid) GROUP BY location_id),
lines AS (SELECT LocationID AS location_id, COUNT(*) AS zone_lines FROM taxi_zones GROUP BY LocationID)
SELECT u.location_id,
  CAST(CASE WHEN u.location_id IS NULL THEN 0 ELSE COALESCE(l.zone_lines, 0) END AS BIGINT) AS zone_lines,
  CAST(pickup_trips AS BIGINT) AS pickup_trips, CAST(dropoff_trips AS BIGINT) AS dropoff_trips
FROM uses u LEFT JOIN lines l ON l.location_id = u.location_id
WHERE u.location_id IS NULL OR COALESCE(l.zone_lines, 0) <> 1
""")


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips starting or ending at an airport zone, per service and month."""
    return R.airport_trip_summary(inputs.obt(spark, data_dir), inputs.zones(spark, data_dir))


AIRPORT_TRIP_SUMMARY_SQL = with_obt("""
, ap AS (SELECT DISTINCT LocationID AS id FROM taxi_zones WHERE service_zone = 'Airports')
SELECT service_type, partition_year, partition_month, COUNT(*) AS trips,
  COUNT(*) FILTER (WHERE pu_location_id IN (SELECT id FROM ap)) AS airport_pickups,
  COUNT(*) FILTER (WHERE do_location_id IN (SELECT id FROM ap)) AS airport_dropoffs,
  AVG(total_amount) AS avg_total, AVG(trip_distance) AS avg_distance,
  CAST(SUM(CAST(airport_fee AS DECIMAL(20,6))) AS DOUBLE) AS airport_fees
FROM obt
WHERE pu_location_id IN (SELECT id FROM ap) OR do_location_id IN (SELECT id FROM ap)
GROUP BY service_type, partition_year, partition_month
""")


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and revenue per service with the change on the previous month."""
    return R.monthly_revenue_trend(inputs.obt(spark, data_dir))


MONTHLY_REVENUE_TREND_SQL = with_obt("""
, m AS (SELECT service_type, partition_year, partition_month, COUNT(*) AS trips,
          CAST(SUM(CAST(total_amount AS DECIMAL(20,6))) AS DOUBLE) AS revenue
        FROM obt GROUP BY service_type, partition_year, partition_month)
SELECT *, LAG(revenue) OVER w AS prev_revenue,
  CASE WHEN LAG(revenue) OVER w > 0 THEN (revenue - LAG(revenue) OVER w) / LAG(revenue) OVER w * 100.0 END
    AS revenue_change_pct,
  CASE WHEN LAG(trips) OVER w > 0 THEN (trips - LAG(trips) OVER w) * 100.0 / LAG(trips) OVER w END
    AS trips_change_pct
FROM m WINDOW w AS (PARTITION BY service_type ORDER BY partition_year, partition_month)
""")
