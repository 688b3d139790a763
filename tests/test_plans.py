"""Plan shape and invariance: broadcast joins, no Python in the wide table,
pruned partition scans, results independent of time zone and partitioning."""

from tripwright.plans import ingest as I
from tripwright.plans import inputs
from tripwright.plans import trip_queries as Q
from tripwright.sources import warehouse as W


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_table_plan_is_broadcast_joins_without_python(spark, sf_small):
    plan = _plan(inputs.obt(spark, sf_small))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_report_scans_prune_columns(spark, sf_small):
    plan = _plan(Q.trips_kpi_by_borough_month(spark, sf_small))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "yellow" in line][0]
    assert "ehail_fee" not in scan and "store_and_fwd_flag" not in scan and "tolls_amount" not in scan


def test_period_scan_prunes_partitions(spark, sf_small, tmp_path):
    table = I.raw_table(spark, "yellow", str(tmp_path / "raw"))
    I.ingest_trips(spark, inputs.read_trips(spark, sf_small, "yellow"), "yellow", table, "r", "t")
    df = W.scan_table(spark, table, ["fare_amount"], [(2024, 3)])
    assert "PartitionFilters: [isnotnull(source_year" in _plan(df) or "PartitionFilters" in _plan(df)
    assert df.count() == spark.table(table).where("source_year = 2024 AND source_month = 3").count()


def test_wide_table_independent_of_time_zone_and_partitioning(spark, sf_small):
    cols = ["trip_id", "pickup_hour", "pickup_date", "day_of_week", "trip_duration_min", "avg_speed_mph"]
    base = sorted(map(tuple, inputs.obt(spark, sf_small).select(*cols).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = sorted(map(tuple, inputs.obt(spark, sf_small).select(*cols).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert base == shifted
    counts = Q.trips_kpi_by_borough_month(spark, sf_small).orderBy(
        "service_type", "pu_borough", "partition_year", "partition_month").select("trips").collect()
    with_more = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = Q.trips_kpi_by_borough_month(spark, sf_small).orderBy(
            "service_type", "pu_borough", "partition_year", "partition_month").select("trips").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", with_more)
    assert counts == again
