"""Jobs for planning fleets and reviewing charges, each taking (spark, data_dir), with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import demand
from tripwright.plans import inputs
from tripwright.plans.trip_sql import ALIGNED_SQL, with_valid


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cabs each service needs at the busiest moment of each day."""
    return demand.peak_concurrent_trips(inputs.valid(spark, data_dir))


PEAK_CONCURRENT_TRIPS_SQL = with_valid("""
, parts AS (
  SELECT service_type, CAST(day AS DATE) AS day, greatest(pickup_datetime, day) AS s,
    least(dropoff_datetime, day + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', pickup_datetime)::TIMESTAMP,
                                         dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM valid)),
starts AS (SELECT DISTINCT service_type, day, s FROM parts),
busy AS (
  SELECT a.service_type, a.day, a.s, COUNT(*) AS n
  FROM starts a JOIN parts b ON a.service_type = b.service_type AND a.day = b.day AND b.s <= a.s AND a.s < b.e
  GROUP BY a.service_type, a.day, a.s),
hours AS (SELECT service_type, day, SUM(epoch_us(e) - epoch_us(s)) / 3.6e9 AS trip_hours FROM parts GROUP BY service_type, day)
SELECT service_type, day, n AS peak_trips, s AS peak_at, CAST(trip_hours AS DOUBLE) AS trip_hours
FROM busy JOIN hours USING (service_type, day)
QUALIFY ROW_NUMBER() OVER (PARTITION BY service_type, day ORDER BY n DESC, s) = 1
""")


def daily_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups per service and zone, the table a demand forecast starts from."""
    periods = inputs.aligned(spark, data_dir).select("service_type", "source_year", "source_month")
    return demand.daily_zone_demand(inputs.valid(spark, data_dir), periods, inputs.zones(spark, data_dir))


DAILY_ZONE_DEMAND_SQL = with_valid(f"""
, months AS (SELECT DISTINCT service_type, make_date(source_year, source_month, 1) AS m
             FROM ({ALIGNED_SQL}) a WHERE source_year IS NOT NULL),
days AS (SELECT service_type, CAST(unnest(generate_series(m, m + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
         FROM months),
places AS (SELECT DISTINCT LocationID AS location_id FROM taxi_zones),
counts AS (SELECT service_type, pu_location_id AS location_id, CAST(pickup_datetime AS DATE) AS day, COUNT(*) AS n
           FROM valid GROUP BY ALL),
grid AS (SELECT service_type, location_id, day, COALESCE(n, 0) AS pickups
         FROM days CROSS JOIN places LEFT JOIN counts USING (service_type, location_id, day))
SELECT g.service_type, g.location_id, g.day, g.pickups, w.pickups AS same_day_last_week,
  CASE WHEN COUNT(*) OVER week = 7 THEN AVG(g.pickups) OVER week END AS avg_last_7_days
FROM grid g LEFT JOIN grid w ON w.service_type = g.service_type AND w.location_id = g.location_id AND w.day = g.day - 7
WINDOW week AS (PARTITION BY g.service_type, g.location_id ORDER BY g.day
                RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
""")


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where cabs will be needed a week ahead, with the last four weeks' forecasts beside what happened."""
    return demand.zone_demand_forecast(daily_zone_demand(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips charged far above what their route normally costs, for a review of overcharges."""
    return demand.route_fare_outliers(inputs.valid(spark, data_dir))


ROUTE_FARE_OUTLIERS_SQL = with_valid("""
, routes AS (
  SELECT pu_location_id, do_location_id, COUNT(*) AS route_trips, quantile_cont(total_amount, 0.5) AS route_median,
    quantile_cont(total_amount, 0.75) * 2.5 - quantile_cont(total_amount, 0.25) * 1.5 AS upper_limit
  FROM valid WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL)
SELECT service_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, total_amount,
  route_trips, route_median, upper_limit
FROM valid JOIN routes USING (pu_location_id, do_location_id)
WHERE total_amount - upper_limit > 0.0005
""")
