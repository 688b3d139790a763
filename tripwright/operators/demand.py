"""Reports for planning fleets and reviewing charges, over the valid trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.operators.quantiles import exact_quantiles

DAY_MICROS = 86_400_000_000
#: Totals this close to a limit count as equal to it.
ROUNDING = 0.0005


def micros_of_day(column: str) -> str:
    """SQL text for the microseconds since midnight of a wall-clock time."""
    return (f"((hour({column}) * 3600 + minute({column}) * 60) * 1000000L"
            f" + CAST(extract(SECOND FROM {column}) * 1000000 AS BIGINT))")


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Largest number of trips under way at once, per service and day.

    A trip counts from its pickup up to, but not including, its drop-off, on
    every day it touches. Starts and ends are added up per moment before days
    are put in order, so a busy day holds one row per moment and not per trip.
    """
    first, last = F.to_date("pickup_datetime"), F.to_date(F.expr("dropoff_datetime - INTERVAL '0.000001' SECOND"))
    per_day = trips.select("service_type", "pickup_datetime", "dropoff_datetime",
                           F.explode(F.sequence(first, last)).alias("day"))
    begin = F.expr(f"IF(to_date(pickup_datetime) < day, 0L, {micros_of_day('pickup_datetime')})")
    end = F.expr(f"IF(to_date(dropoff_datetime) > day, {DAY_MICROS}L, {micros_of_day('dropoff_datetime')})")
    changes = F.array(F.struct(begin.alias("at"), F.lit(1).alias("change")),
                      F.struct(end.alias("at"), F.lit(-1).alias("change")))
    moments = (per_day.select("service_type", "day", F.inline(changes))
               .groupBy("service_type", "day", "at").agg(F.sum("change").alias("change"),
                                                         F.sum(-F.col("change") * F.col("at")).alias("micros")))
    so_far = Window.partitionBy("service_type", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("trips", F.sum("change").over(so_far))
    days = running.groupBy("service_type", "day").agg(
        F.max(F.struct("trips", (-F.col("at")).alias("before"))).alias("peak"), F.sum("micros").alias("micros"))
    peak_at = F.expr("CAST(day AS TIMESTAMP_NTZ) + make_dt_interval(0, 0, 0, CAST(-peak.before / 1000000 AS DECIMAL(18, 6)))")
    return days.select("service_type", "day", F.col("peak.trips").alias("peak_trips"), peak_at.alias("peak_at"),
                       (F.col("micros") / 3.6e9).alias("trip_hours"))


def daily_zone_demand(trips: DataFrame, periods: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups of every zone on every day of a service's months, with recent demand beside them.

    ``periods`` holds ``service_type``, ``source_year`` and ``source_month`` of the
    monthly files. Days without trips have 0; a figure that needs a day outside the
    service's months is NULL.
    """
    months = periods.where("source_year IS NOT NULL AND source_month IS NOT NULL").distinct()
    services = F.explode(F.array(F.lit("yellow"), F.lit("green"))).alias("service_type")
    places = zones.select(F.col("locationid").cast("int").alias("location_id")).where("location_id IS NOT NULL").distinct()
    first = F.make_date("source_year", "source_month", F.lit(1))
    grid = places.select("location_id", services).join(months, "service_type").select(
        "service_type", "location_id", F.explode(F.sequence(first, F.last_day(first))).alias("day"))
    counts = trips.groupBy("service_type", F.col("pu_location_id").alias("location_id"),
                           F.to_date("pickup_datetime").alias("day")).agg(F.count("*").alias("n"))
    demand = grid.join(counts, ["service_type", "location_id", "day"], "left").select(
        "service_type", "location_id", "day", F.coalesce("n", F.lit(0).cast("long")).alias("pickups"))
    days = Window.partitionBy("service_type", "location_id").orderBy(F.unix_date("day"))
    week = days.rangeBetween(-7, -1)
    return demand.select(
        "*", F.max("pickups").over(days.rangeBetween(-7, -7)).alias("same_day_last_week"),
        F.when(F.count("*").over(week) == 7, F.avg("pickups").over(week)).alias("avg_last_7_days"))


def route_fare_outliers(trips: DataFrame) -> DataFrame:
    """Trips charged more than 1.5 interquartile ranges above the upper quartile of their route.

    A route is a directed pair of zones, over both services. There are at most as many
    routes as pairs of zones, so their limits are small beside the trips.
    """
    route = ["pu_location_id", "do_location_id"]
    trips = trips.where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL").select(
        "service_type", "pickup_datetime", "dropoff_datetime", *route, "total_amount")
    limits = exact_quantiles(trips, route, "total_amount", [0.25, 0.5, 0.75], ["q1", "route_median", "q3"]).select(
        *route, F.col("n").alias("route_trips"), "route_median", F.expr("q3 + 1.5 * (q3 - q1)").alias("upper_limit"))
    return (trips.join(limits, route).where(F.col("total_amount") - F.col("upper_limit") > ROUNDING)
            .select(*trips.columns, "route_trips", "route_median", "upper_limit"))


def zone_demand_forecast(demand: DataFrame, proven_days: int = 28, ahead: int = 7) -> DataFrame:
    """Expected pickups of each zone, for a service's last ``proven_days`` days and the ``ahead`` days after them.

    ``demand`` holds ``service_type``, ``location_id``, ``day`` and ``pickups``. A forecast is
    the service's recent level, times the zone's share of a year's pickups, times how busy that
    day of the week is. It knows only days at least ``ahead`` days earlier, so the days
    already past show how good it is.
    """
    demand = demand.select("service_type", "location_id", "day", "pickups")
    coming = demand.groupBy("service_type", "location_id").agg(F.max("day").alias("last")).select(
        "service_type", "location_id", F.explode(F.expr(f"sequence(last + 1, last + {ahead})")).alias("day"),
        F.lit(None).cast("long").alias("pickups"))
    demand = demand.union(coming)
    by_day = F.unix_date("day")
    year, recent = (-ahead - 363, -ahead), (-ahead - 27, -ahead)
    service = Window.partitionBy("service_type").orderBy(by_day)
    weekday = Window.partitionBy("service_type", F.dayofweek("day")).orderBy(by_day)
    zone = Window.partitionBy("service_type", "location_id").orderBy(by_day)
    # A row for each service and day.
    days = demand.groupBy("service_type", "day").agg(F.sum("pickups").alias("total")).select(
        "service_type", "day", F.sum("total").over(service.rangeBetween(*year)).alias("year_total"),
        F.avg("total").over(service.rangeBetween(*year)).alias("usual"),
        F.avg("total").over(service.rangeBetween(*recent)).alias("level"),
        F.avg("total").over(weekday.rangeBetween(*year)).alias("weekday"),
        F.row_number().over(Window.partitionBy("service_type").orderBy(F.desc("day"))).alias("from_end"))
    expected = F.expr("year_pickups / nullif(year_total, 0) * coalesce(level, usual) * coalesce(weekday / nullif(usual, 0), 1)")
    return (demand.withColumn("year_pickups", F.sum("pickups").over(zone.rangeBetween(*year)))
            .join(F.broadcast(days.where(F.col("from_end") <= proven_days + ahead)), ["service_type", "day"])
            .select("service_type", "location_id", "day", "pickups", F.coalesce(expected, F.lit(0.0)).alias("forecast")))
