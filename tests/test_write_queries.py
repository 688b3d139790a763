import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tripwright.plans import ingest as I
from tripwright.plans import inputs
from tripwright.session import new_run_dir


def test_loading_again_replaces_the_same_rows(spark, sf_small):
    table = I.raw_table(spark, "green", new_run_dir(spark, "raw_green"))
    trips = inputs.read_trips(spark, sf_small, "green")
    first = I.ingest_trips(spark, trips, "green", table, "first", "2025-01-01T00:00:00+00:00").collect()
    again = I.ingest_trips(spark, trips, "green", table, "again", "2025-01-02T00:00:00+00:00").collect()
    assert all(r.rows_deleted == 0 for r in first)
    assert all(r.rows_deleted == r.rows_written == r.rows_read for r in again)
    assert spark.table(table).count() == trips.count()
    assert [r.run_id for r in spark.table(table).select("run_id").distinct().collect()] == ["again"]


def test_two_files_of_one_month_report_their_own_rows(spark, sf_small):
    table = I.raw_table(spark, "green", new_run_dir(spark, "raw_green"))
    trips = inputs.read_trips(spark, sf_small, "green").where("source_file LIKE '%2024-0%'")
    night = F.hour("lpep_pickup_datetime") < 6
    halves = trips.withColumn("source_file", F.concat(F.when(night, "night/").otherwise("day/"), F.element_at(F.split("source_file", "/"), -1)))
    expected = {r.source_file: r["count"] for r in halves.groupBy("source_file").count().collect()}
    audit = I.ingest_trips(spark, halves, "green", table, "first", "2025-01-01T00:00:00+00:00").collect()
    assert {r.source_path: r.rows_written for r in audit} == expected and len(audit) > len({r.source_month for r in audit})
    assert all((r.rows_lost, r.loss_pct, r.rows_read) == (0, 0.0, r.rows_written) for r in audit)
