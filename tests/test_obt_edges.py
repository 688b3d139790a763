"""Edge rows of the wide table: each filter bound, NULL rule and code table."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from tripwright.operators.conform import conform_trips, conform_zones
from tripwright.operators.obt import build_obt

YELLOW = T.StructType([
    T.StructField("VendorID", T.IntegerType()), T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()), T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()), T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()), T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()), T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()), T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()), T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()), T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()), T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()), T.StructField("source_file", T.StringType()),
])

# The base trip, made up for the test; each case changes one value.
BASE = dict(VendorID=1, tpep_pickup_datetime=dt.datetime(2024, 1, 6, 8, 0, 0),
            tpep_dropoff_datetime=dt.datetime(2024, 1, 6, 8, 30, 0), passenger_count=1.0, trip_distance=5.0,
            RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=1, DOLocationID=2, payment_type=1,
            fare_amount=20.0, extra=0.0, mta_tax=0.5, tip_amount=4.0, tolls_amount=0.0,
            improvement_surcharge=1.0, total_amount=28.0, congestion_surcharge=0.0, Airport_fee=0.0,
            source_file="yellow_tripdata_2024-01.parquet")


def _build(spark, changes, ingested="2025-11-01T10:00:00+00:00"):
    rows = []
    for i, ch in enumerate(changes):
        r = dict(BASE)
        r.update(ch)
        r["extra"] = float(i)  # tags the row
        rows.append(tuple(r[f.name] for f in YELLOW.fields))
    raw = conform_trips(spark.createDataFrame(rows, YELLOW), "yellow", "run", ingested)
    # Zone lines made up for the test; id 3 has two identical lines.
    zones = conform_zones(spark.createDataFrame(
        [(1, "B1", "Z1", "Core Zone"), (2, "B2", "Z2 ", None), (3, "B3", "Z3", None), (3, "B3", "Z3", None),
         (12, None, None, None)], "LocationID int, Borough string, Zone string, service_zone string"))
    out = build_obt(raw, None, zones, dt.datetime(2025, 11, 1, 12))
    return {int(r.extra): r for r in out.collect()}, out


def test_base_row(spark):
    rows, out = _build(spark, [{}])
    assert len(out.columns) == 49
    r = rows[0]
    assert r.day_of_week == 6 and r.is_weekend and r.is_rush_hour
    assert r.trip_duration_min == 30.0 and r.avg_speed_mph == 10.0 and r.tip_pct == 20.0
    assert r.trip_id == "8d1ffd7de68db555266e7f34e7b856b3"
    assert (r.pu_zone, r.pu_borough, r.do_zone, r.do_borough) == ("Z1", "B1", "Z2 ", "B2")
    assert r.ingested_at_utc == dt.datetime(2025, 11, 1, 10, 0)


def _t(h, m=0, s=0, day=6):
    return dt.datetime(2024, 1, day, h, m, s)


@pytest.mark.parametrize("change,kept", [
    ({"tpep_dropoff_datetime": _t(8, 1)}, True),
    ({"tpep_dropoff_datetime": _t(8, 0, 59)}, False),
    ({"tpep_dropoff_datetime": dt.datetime(2024, 1, 7, 8, 0)}, True),
    ({"tpep_dropoff_datetime": dt.datetime(2024, 1, 7, 8, 0, 1)}, False),
    ({"tpep_dropoff_datetime": _t(8)}, False),
    ({"tpep_dropoff_datetime": _t(7)}, False),
    ({"tpep_dropoff_datetime": None}, False),
    ({"tpep_pickup_datetime": None}, False),
    ({"trip_distance": 0.0}, True), ({"trip_distance": 499.99}, True),
    ({"trip_distance": -0.01}, False), ({"trip_distance": 500.0}, False),
    ({"trip_distance": None}, False), ({"trip_distance": float("nan")}, False),
    ({"total_amount": 0.0}, True), ({"total_amount": 9999.99}, True),
    ({"total_amount": -0.01}, False), ({"total_amount": 10000.0}, False), ({"total_amount": None}, False),
    ({"passenger_count": 9.0}, True), ({"passenger_count": 0.0}, False),
    ({"passenger_count": 10.0}, False), ({"passenger_count": None}, False),
])
def test_filters(spark, change, kept):
    rows, _ = _build(spark, [change])
    assert (0 in rows) == kept


def test_flags_codes_and_fills(spark):
    changes = [
        {"tpep_pickup_datetime": _t(7), "tpep_dropoff_datetime": _t(7, 30)},
        {"tpep_pickup_datetime": _t(9, 59), "tpep_dropoff_datetime": _t(10, 30)},
        {"tpep_pickup_datetime": _t(10), "tpep_dropoff_datetime": _t(10, 30)},
        {"tpep_pickup_datetime": _t(16, 59), "tpep_dropoff_datetime": _t(17, 30)},
        {"tpep_pickup_datetime": _t(19, 59), "tpep_dropoff_datetime": _t(20, 30)},
        {"tpep_pickup_datetime": _t(20), "tpep_dropoff_datetime": _t(20, 30)},
        {"tpep_pickup_datetime": _t(8, day=7), "tpep_dropoff_datetime": _t(8, 30, day=7)},
        {"tpep_pickup_datetime": dt.datetime(2023, 12, 31, 8), "tpep_dropoff_datetime": dt.datetime(2023, 12, 31, 9)},
        {"tip_amount": None},
        {"fare_amount": 0.0}, {"fare_amount": -3.0}, {"fare_amount": None},
        {"PULocationID": 99, "DOLocationID": None},
        {"PULocationID": 12},
        {"VendorID": 3, "payment_type": 0, "RatecodeID": 99.0},
        {"VendorID": None, "payment_type": None, "RatecodeID": 7.0},
        {"RatecodeID": None, "Airport_fee": None},
    ]
    rows, _ = _build(spark, changes)
    assert [rows[i].is_rush_hour for i in range(6)] == [True, True, False, False, True, False]
    assert rows[6].day_of_week == 0 and rows[6].is_weekend
    assert (rows[7].year, rows[7].month, rows[7].partition_year) == (2024, 1, 2024)
    assert rows[8].tip_amount == 0.0 and rows[8].tip_pct is None
    assert rows[9].tip_pct == 0.0 and rows[10].tip_pct == 0.0 and rows[11].tip_pct == 0.0
    assert rows[11].fare_amount == 0.0
    assert (rows[12].pu_zone, rows[12].pu_borough, rows[12].do_zone) == ("Unknown", "Unknown", "Unknown")
    assert (rows[13].pu_zone, rows[13].pu_borough) == ("Unknown", "Unknown")
    assert (rows[14].vendor_name, rows[14].payment_type_desc, rows[14].rate_code_desc) == ("Unknown", "Unknown", "Unknown")
    assert (rows[15].vendor_name, rows[15].payment_type_desc, rows[15].rate_code_desc) == ("Unknown", "Unknown", "Other")
    assert rows[16].rate_code_desc == "Other" and rows[16].airport_fee == 0.0


def test_duplicate_zone_lines_multiply_and_ids_collide(spark):
    rows, out = _build(spark, [{"PULocationID": 3, "DOLocationID": 3}, {"PULocationID": 1, "DOLocationID": 23},
                               {"PULocationID": 12, "DOLocationID": 3}])
    assert out.where("extra = 0").count() == 4
    ids = {r.extra: r.trip_id for r in out.collect()}
    assert ids[1.0] == ids[2.0]


def test_duration_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows, _ = _build(spark, [
            {"tpep_pickup_datetime": dt.datetime(2024, 3, 10, 1, 30), "tpep_dropoff_datetime": dt.datetime(2024, 3, 10, 3, 30)},
            {"tpep_pickup_datetime": dt.datetime(2024, 3, 10, 2, 30), "tpep_dropoff_datetime": dt.datetime(2024, 3, 10, 3, 30)}])
        assert rows[0].trip_duration_min == 120.0 and rows[1].trip_duration_min == 60.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_empty_ingest_time_is_null(spark):
    rows, _ = _build(spark, [{}], ingested="")
    assert rows[0].ingested_at_utc is None


# Columns the wide table declares NOT NULL.
NOT_NULL = ["trip_id", "partition_year", "partition_month", "pickup_datetime", "pickup_date", "pickup_hour",
            "day_of_week", "month", "year", "is_rush_hour", "is_weekend", "service_type", "passenger_count",
            "trip_distance", "tip_amount", "total_amount", "trip_duration_min"]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_not_null_columns_hold_on_the_tables(spark, request, which):
    from pyspark.sql import functions as F
    from tripwright.plans import inputs
    obt = inputs.obt(spark, request.getfixturevalue(which))
    nulls = obt.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL]).first().asDict()
    assert all(v == 0 for v in nulls.values()), nulls


def test_rows_are_gathered_while_narrow(spark):
    raw = conform_trips(spark.createDataFrame([tuple(BASE[f.name] for f in YELLOW.fields)], YELLOW), "yellow", "run", "")
    zones = conform_zones(spark.createDataFrame([(1, "B1", "Z1", None)], "LocationID int, Borough string, Zone string, service_zone string"))
    wide = build_obt(raw, None, zones, gather=True)
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert "trip_id" in plan.split("RebalancePartitions")[0] and "trip_id" not in plan.split("RebalancePartitions")[1]
