"""Reports over the wide table: volumes, mixes, shares and distributions.

Each report is one grouped aggregation; Spark combines partial aggregates on
the map side, so a hot key (one pickup zone holds a tenth of all trips) costs
no more than a cold one. Shares are taken over the aggregated rows, whose
number is bounded by the group keys, never by the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripwright.operators.quantiles import box_stats


def share_pct(count_col: str, *partition_cols: str) -> Column:
    """count / sum of count over the partition (whole frame if none) × 100."""
    w = Window.partitionBy(*partition_cols) if partition_cols else Window.partitionBy(F.lit(0))
    return F.col(count_col) / F.sum(count_col).over(w) * F.lit(100.0)


def kpi_by_borough_month(obt: DataFrame) -> DataFrame:
    """Trips, mean fare and mean speed per service, pickup borough and period."""
    return (obt.groupBy("service_type", "pu_borough", "partition_year", "partition_month")
               .agg(F.count(F.lit(1)).alias("trips"),
                    F.avg("fare_amount").alias("avg_fare"),
                    F.avg("avg_speed_mph").alias("avg_speed_mph")))


def zone_pair_flows(obt: DataFrame) -> DataFrame:
    """Directed origin-destination volumes with duration, distance and revenue."""
    return (obt.groupBy("pu_location_id", "do_location_id")
               .agg(F.min("pu_zone").alias("pu_zone"), F.min("do_zone").alias("do_zone"),
                    F.count(F.lit(1)).alias("trips"),
                    F.avg("trip_duration_min").alias("avg_duration_min"),
                    F.avg("trip_distance").alias("avg_distance"),
                    F.sum("total_amount").alias("revenue")))


def hourly_demand_profile(obt: DataFrame) -> DataFrame:
    """Trips per service, weekday and pickup hour, with the cell's share."""
    cells = (obt.groupBy("service_type", "day_of_week", "pickup_hour")
                .agg(F.count(F.lit(1)).alias("trips"),
                     F.avg("trip_duration_min").alias("avg_duration_min"),
                     F.bool_and("is_rush_hour").alias("is_rush_hour")))
    return cells.select("service_type", "day_of_week", "pickup_hour", "trips",
                        share_pct("trips", "service_type").alias("share_pct"),
                        "avg_duration_min", "is_rush_hour")


def tip_pct_by_payment(obt: DataFrame) -> DataFrame:
    """Tipping per service and payment type."""
    return (obt.groupBy("service_type", "payment_type_desc")
               .agg(F.count(F.lit(1)).alias("trips"),
                    F.avg("tip_pct").alias("avg_tip_pct"),
                    (F.count_if(F.col("tip_amount") > 0) / F.count(F.lit(1)) * 100.0)
                    .alias("tipped_share_pct"),
                    F.sum("tip_amount").alias("total_tips")))


def vendor_share_by_period(obt: DataFrame) -> DataFrame:
    """Each vendor's share of a service's trips per period."""
    keys = ("service_type", "partition_year", "partition_month")
    counts = obt.groupBy(*keys, "vendor_name").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select(*keys, "vendor_name", "trips", share_pct("trips", *keys).alias("share_pct"))


def rate_code_mix(obt: DataFrame) -> DataFrame:
    return (obt.groupBy("service_type", "rate_code_desc")
               .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("avg_distance"),
                    F.avg("total_amount").alias("avg_total"), F.max("total_amount").alias("max_total")))


def rush_weekend_summary(obt: DataFrame) -> DataFrame:
    return (obt.groupBy("service_type", "is_weekend", "is_rush_hour")
               .agg(F.count(F.lit(1)).alias("trips"), F.avg("avg_speed_mph").alias("avg_speed_mph"),
                    F.avg("trip_duration_min").alias("avg_duration_min"),
                    F.avg("total_amount").alias("avg_total")))


# Exact type for summing charges: dollars with six decimal places.
MONEY_SUM_TYPE = "decimal(20,6)"

# Charge columns of the wide table and their names in the monthly revenue report.
FARE_COMPONENTS = [("fare", "fare_amount"), ("extra", "extra"), ("mta_tax", "mta_tax"),
                   ("tip", "tip_amount"), ("tolls", "tolls_amount"),
                   ("improvement", "improvement_surcharge"), ("congestion", "congestion_surcharge"),
                   ("airport_fee", "airport_fee")]


def fare_components_by_month(obt: DataFrame) -> DataFrame:
    """Monthly sums of each charge and the gap between totals and their parts.

    Charges are summed as decimals with six places, so the sums, and the gap
    between them, are exact and do not depend on the order rows arrive in.
    """
    def money(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0)).cast(MONEY_SUM_TYPE)

    sums = [F.sum(money(c)).alias(name) for name, c in FARE_COMPONENTS]
    out = obt.groupBy("service_type", "partition_year", "partition_month").agg(
        *sums, F.sum(money("total_amount")).alias("total"))
    parts = None
    for name, _ in FARE_COMPONENTS:
        parts = F.col(name) if parts is None else parts + F.col(name)
    out = out.withColumn("parts_gap", F.col("total") - parts)
    return out.select("service_type", "partition_year", "partition_month",
                      *[F.col(n).cast("double").alias(n) for n, _ in FARE_COMPONENTS],
                      F.col("total").cast("double").alias("total"),
                      F.col("parts_gap").cast("double").alias("parts_gap"))


def speed_box_stats_by_borough(obt: DataFrame) -> DataFrame:
    """Box-plot numbers of trip speed per pickup borough, with exact quartiles."""
    stats = box_stats(obt.select("pu_borough", F.col("avg_speed_mph").alias("value")),
                      ["pu_borough"], "value")
    return stats.select("pu_borough", F.col("n").alias("trips"), "q1", "median", "q3",
                        "lower_whisker", "upper_whisker",
                        (F.col("outliers_low") + F.col("outliers_high")).alias("outliers"),
                        F.col("max").alias("max_speed"))


def top_pickup_zones_by_month(obt: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup zones of each period, both services together."""
    keys = ("partition_year", "partition_month")
    counts = obt.groupBy(*keys, "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.min("pu_zone").alias("pu_zone"))
    order = Window.partitionBy(*keys).orderBy(F.desc("trips"), F.asc_nulls_last("pu_location_id"))
    ranked = counts.select("*", F.row_number().over(order).alias("rank"),
                           share_pct("trips", *keys).alias("share_pct"))
    return ranked.where(F.col("rank") <= k).select(
        *keys, F.col("rank").cast("int"), "pu_location_id", "pu_zone", "trips", "share_pct")


def period_counts(obt: DataFrame) -> DataFrame:
    """Rows per service and partition period, with the share of all rows."""
    counts = obt.groupBy("service_type", "partition_year", "partition_month").agg(
        F.count(F.lit(1)).alias("rows"))
    return (counts.select("*", share_pct("rows").alias("share_pct"))
                  .orderBy("partition_year", "partition_month", "service_type"))


def heavy_pickup_zones(obt: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Pickup zones holding at least ``min_share_pct`` of their service's trips.

    Location ids form a small, bounded key set, so the counts are exact partial
    aggregates and meet any approximation bound at no extra cost.
    """
    counts = (obt.where(F.col("pu_location_id").isNotNull())
                 .groupBy("service_type", "pu_location_id").agg(F.count(F.lit(1)).alias("approx_trips")))
    totals = obt.groupBy("service_type").agg(F.count(F.lit(1)).alias("_n"))
    out = counts.join(totals, "service_type").withColumn(
        "share_pct", F.col("approx_trips") / F.col("_n") * 100.0)
    return out.where(F.col("share_pct") >= min_share_pct).select(
        "service_type", "pu_location_id", "approx_trips", "share_pct")


def fare_quantiles_by_month(obt: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of totals per service and period.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot month costs
    the same memory as a cold one; the rank error is at most n / accuracy.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.95], accuracy)
    return (obt.groupBy("service_type", "partition_year", "partition_month")
               .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"), F.avg("total_amount").alias("mean_total"))
               .select("service_type", "partition_year", "partition_month", "trips",
                       F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "mean_total"))


def trip_id_collisions(obt: DataFrame) -> DataFrame:
    """Fingerprint ids carried by two or more rows, and how many trips share each."""
    inputs = F.struct("service_type", "pickup_datetime", "dropoff_datetime", "pu_location_id",
                      "do_location_id", "fare_amount")
    return (obt.groupBy("trip_id")
               .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(inputs).alias("distinct_inputs"))
               .where(F.col("rows") >= 2)
               .orderBy(F.desc("rows"), F.asc("trip_id")))


def airport_trip_summary(obt: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips starting or ending in an airport zone, per service and period.

    Airport zones are the lookup lines whose service_zone is 'Airports'; the
    id list is a bounded slice of the lookup, joined by broadcast.
    """
    airports = zones.where(F.col("service_zone") == "Airports").select(
        F.col("locationid").alias("_aid")).distinct()
    ap = F.broadcast(airports)
    flagged = (obt.join(ap.withColumnRenamed("_aid", "_pu_air"), F.col("pu_location_id") == F.col("_pu_air"), "left")
                  .join(ap.withColumnRenamed("_aid", "_do_air"), F.col("do_location_id") == F.col("_do_air"), "left"))
    pu, do = F.col("_pu_air").isNotNull(), F.col("_do_air").isNotNull()
    return (flagged.where(pu | do)
                   .groupBy("service_type", "partition_year", "partition_month")
                   .agg(F.count(F.lit(1)).alias("trips"), F.count_if(pu).alias("airport_pickups"),
                        F.count_if(do).alias("airport_dropoffs"), F.avg("total_amount").alias("avg_total"),
                        F.avg("trip_distance").alias("avg_distance"),
                        F.sum(F.col("airport_fee").cast(MONEY_SUM_TYPE)).cast("double").alias("airport_fees")))


def monthly_revenue_trend(obt: DataFrame) -> DataFrame:
    """Trips and revenue per service and period, with the change on the previous period."""
    monthly = obt.groupBy("service_type", "partition_year", "partition_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").cast(MONEY_SUM_TYPE)).cast("double").alias("revenue"))
    w = Window.partitionBy("service_type").orderBy("partition_year", "partition_month")
    prev = F.lag("revenue").over(w)
    prev_trips = F.lag("trips").over(w)
    return monthly.select(
        "*", prev.alias("prev_revenue"),
        F.when(prev > 0, (F.col("revenue") - prev) / prev * 100.0).alias("revenue_change_pct"),
        F.when(prev_trips > 0, (F.col("trips") - prev_trips) / prev_trips * 100.0).alias("trips_change_pct"))
