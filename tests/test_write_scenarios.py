"""Loading and rebuild scenarios over small monthly files built here."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from tripwright.plans import ingest as I
from tripwright.sources.files import read_zone_file
from tripwright.operators.conform import conform_zones


def _yellow_file(path, month, n=3, fee_name="airport_fee", pc_type=pa.float64(), total=20.0):
    # Trip rows made up for the test.
    pickup = [dt.datetime(2024, month, 5, 8, i) for i in range(n)]
    cols = {
        "VendorID": pa.array([1] * n, pa.int32()),
        "tpep_pickup_datetime": pa.array(pickup, pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([p + dt.timedelta(minutes=15) for p in pickup], pa.timestamp("us")),
        "passenger_count": pa.array([1] * n, pc_type),
        "trip_distance": pa.array([2.0] * n), "RatecodeID": pa.array([1.0] * n),
        "store_and_fwd_flag": pa.array(["N"] * n), "PULocationID": pa.array([1] * n, pa.int32()),
        "DOLocationID": pa.array([2] * n, pa.int32()), "payment_type": pa.array([1] * n, pa.int64()),
        "fare_amount": pa.array([15.0] * n), "extra": pa.array([0.0] * n), "mta_tax": pa.array([0.5] * n),
        "tip_amount": pa.array([2.0] * n), "tolls_amount": pa.array([0.0] * n),
        "improvement_surcharge": pa.array([1.0] * n), "total_amount": pa.array([total] * n),
        "congestion_surcharge": pa.array([2.5] * n),
    }
    if fee_name:
        cols[fee_name] = pa.array([1.25] * n)
    pq.write_table(pa.table(cols), path)


def _zones(spark):
    # Zone lines made up for the test.
    return conform_zones(spark.createDataFrame([(1, "B1", "Z1", "Core Zone"), (2, "B2", "Z2", "Core Zone")],
                                               "LocationID int, Borough string, Zone string, service_zone string"))


def test_header_only_zone_file_keeps_table(spark, tmp_path):
    good = tmp_path / "zones.csv"
    good.write_text("LocationID,Borough,Zone,service_zone\n1,B1,Maple Row ,Core Zone\n1,B1,Maple Row ,Core Zone\n")
    empty = tmp_path / "empty.csv"
    empty.write_text("LocationID,Borough,Zone,service_zone\n")
    table = I.zone_table(spark, str(tmp_path / "zt"))
    first = I.ingest_zones(spark, read_zone_file(spark, str(good)), table).first()
    assert (first.rows_read, first.rows_written, first.status) == (2, 2, "loaded")
    second = I.ingest_zones(spark, read_zone_file(spark, str(empty)), table).first()
    assert second.status == "skipped_empty" and second.rows_written == 2
    assert {r.zone for r in spark.table(table).collect()} == {"Maple Row "}


def test_file_missing_a_required_column_fails(spark, tmp_path):
    import pytest
    d = tmp_path / "landing"
    d.mkdir()
    path = d / "yellow_tripdata_2024-01.parquet"
    _yellow_file(path, 1)
    t = pq.read_table(path).drop(["fare_amount"])
    pq.write_table(t, path)
    table = I.raw_table(spark, "yellow", str(tmp_path / "raw"))
    with pytest.raises(ValueError, match="fare_amount"):
        I.ingest_trip_files(spark, [str(path)], "yellow", table, "r", "t")
