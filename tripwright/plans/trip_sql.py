"""Reference SQL of the wide table, written for DuckDB over the input tables.

Tests register ``yellow_tripdata``, ``green_tripdata`` and ``taxi_zones`` as
views and compare the Spark jobs with these statements. ``VALID_TRIPS_SQL``
and ``OBT_SQL`` are CTE bodies that report statements build on.
"""

# Rows of both services under common names, every row, with the source period.
ALIGNED_SQL = r"""
SELECT 'yellow' AS service_type,
  TRY_CAST(NULLIF(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})\.parquet$', 1), '') AS INTEGER) AS source_year,
  TRY_CAST(NULLIF(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})\.parquet$', 2), '') AS INTEGER) AS source_month,
  tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
  PULocationID AS pu_location_id, DOLocationID AS do_location_id,
  VendorID AS vendor_id, TRY_CAST(trunc(RatecodeID) AS INTEGER) AS rate_code_id,
  TRY_CAST(payment_type AS INTEGER) AS payment_type, CAST(NULL AS INTEGER) AS trip_type,
  TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, trip_distance, store_and_fwd_flag,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
  congestion_surcharge, Airport_fee AS airport_fee, total_amount
FROM yellow_tripdata
UNION ALL
SELECT 'green' AS service_type,
  TRY_CAST(NULLIF(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})\.parquet$', 1), '') AS INTEGER),
  TRY_CAST(NULLIF(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})\.parquet$', 2), '') AS INTEGER),
  lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
  VendorID, TRY_CAST(trunc(RatecodeID) AS INTEGER), TRY_CAST(payment_type AS INTEGER),
  TRY_CAST(trunc(trip_type) AS INTEGER),
  TRY_CAST(trunc(passenger_count) AS INTEGER), trip_distance, store_and_fwd_flag,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
  congestion_surcharge, 0.0, total_amount
FROM green_tripdata
"""

# Minutes between pickup and drop-off, on wall-clock values.
DURATION_MIN_SQL = "((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0)"

# The validity rules of the wide table; NULL or NaN fails a rule.
VALID_WHERE_SQL = f"""
pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
AND pickup_datetime < dropoff_datetime
AND {DURATION_MIN_SQL} BETWEEN 1 AND 1440
AND trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND trip_distance >= 0 AND trip_distance < 500
AND total_amount IS NOT NULL AND NOT isnan(total_amount) AND total_amount >= 0 AND total_amount < 10000
AND passenger_count IS NOT NULL AND passenger_count > 0 AND passenger_count <= 9
"""

VALID_TRIPS_SQL = f"SELECT * FROM ({ALIGNED_SQL}) a WHERE {VALID_WHERE_SQL}"

# The 49-column wide table, built with fixed lineage values.
OBT_SQL = f"""
SELECT
  md5(v.service_type || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')
      || strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S')
      || COALESCE(CAST(pu_location_id AS VARCHAR), '') || COALESCE(CAST(do_location_id AS VARCHAR), '')
      || COALESCE(regexp_replace(CAST(fare_amount AS VARCHAR), '\\.0$', ''), '')) AS trip_id,
  source_year AS partition_year, source_month AS partition_month,
  pickup_datetime, dropoff_datetime,
  CAST(pickup_datetime AS DATE) AS pickup_date, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(dropoff_datetime AS DATE) AS dropoff_date, CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour,
  CAST(dayofweek(pickup_datetime) AS INTEGER) AS day_of_week,
  source_month AS month, source_year AS year,
  hour(pickup_datetime) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour,
  dayofweek(pickup_datetime) IN (0, 6) AS is_weekend,
  pu_location_id, COALESCE(zp.Zone, 'Unknown') AS pu_zone, COALESCE(zp.Borough, 'Unknown') AS pu_borough,
  do_location_id, COALESCE(zd.Zone, 'Unknown') AS do_zone, COALESCE(zd.Borough, 'Unknown') AS do_borough,
  v.service_type,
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
  trip_type,
  COALESCE(passenger_count, 1) AS passenger_count, COALESCE(trip_distance, 0.0) AS trip_distance,
  store_and_fwd_flag,
  COALESCE(fare_amount, 0.0) AS fare_amount, COALESCE(extra, 0.0) AS extra,
  COALESCE(mta_tax, 0.0) AS mta_tax, COALESCE(tip_amount, 0.0) AS tip_amount,
  COALESCE(tolls_amount, 0.0) AS tolls_amount, COALESCE(improvement_surcharge, 0.0) AS improvement_surcharge,
  COALESCE(congestion_surcharge, 0.0) AS congestion_surcharge, COALESCE(airport_fee, 0.0) AS airport_fee,
  COALESCE(total_amount, 0.0) AS total_amount,
  {DURATION_MIN_SQL} AS trip_duration_min,
  CASE WHEN {DURATION_MIN_SQL} > 0 THEN COALESCE(trip_distance, 0.0) / ({DURATION_MIN_SQL} / 60.0)
       ELSE 0.0 END AS avg_speed_mph,
  CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount * 100.0 ELSE 0.0 END AS tip_pct,
  'raw_' || v.service_type || '_20251101_100000' AS run_id, TIMESTAMP '2025-11-01 10:00:00' AS ingested_at_utc,
  v.service_type AS source_service, source_year, source_month,
  TIMESTAMP '2025-11-01 12:00:00' AS obt_created_at
FROM ({VALID_TRIPS_SQL}) v
LEFT JOIN taxi_zones zp ON zp.LocationID = v.pu_location_id
LEFT JOIN taxi_zones zd ON zd.LocationID = v.do_location_id
"""


def with_obt(select: str) -> str:
    """A statement over the wide table, named ``obt``."""
    return f"WITH obt AS ({OBT_SQL})\n{select}"


def with_valid(select: str) -> str:
    """A statement over the valid trips, named ``valid``."""
    return f"WITH valid AS ({VALID_TRIPS_SQL})\n{select}"


def with_aligned(select: str) -> str:
    """A statement over every aligned raw row, named ``aligned``."""
    return f"WITH aligned AS ({ALIGNED_SQL})\n{select}"
