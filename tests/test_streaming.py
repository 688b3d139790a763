"""Streaming loads over monthly files built here: restart without loss or repeats."""

import os
import shutil

from tests.test_write_scenarios import _yellow_file
from tripwright import schemas as S
from tripwright.plans import ingest as I
from tripwright.streaming import trip_files as ST


def _land(tmp_path, months):
    src = tmp_path / "made"
    src.mkdir(exist_ok=True)
    for m in months:
        _yellow_file(src / f"yellow_tripdata_2024-{m:02d}.parquet", m, n=m + 1)
    return src


def _rows(df):
    return sorted(tuple(r) for r in df.drop("ingested_at_utc", "source_path").collect())


def test_ingest_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    src = _land(tmp_path, [1, 2, 3, 4])
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = spark.read.parquet(str(src / "yellow_tripdata_2024-01.parquet")).schema
    table = I.raw_table(spark, "yellow", str(tmp_path / "raw"))
    ck = str(tmp_path / "ck")
    for m in (1, 2):
        shutil.copy(src / f"yellow_tripdata_2024-{m:02d}.parquet", landing)
    ST.ingest_stream(spark, str(landing), schema, "yellow", table, ck, "r", "2025-11-01T10:00:00", max_files=1)
    assert spark.table(table).count() == 2 + 3
    # Restart from the saved progress after more files landed, one of them again.
    for m in (3, 4):
        shutil.copy(src / f"yellow_tripdata_2024-{m:02d}.parquet", landing)
    (landing / "again").mkdir()
    shutil.copy(src / "yellow_tripdata_2024-02.parquet", landing / "again")
    ST.ingest_stream(spark, str(landing), schema, "yellow", table, ck, "r", "2025-11-01T10:00:00", max_files=1)
    batch_t = I.raw_table(spark, "yellow", str(tmp_path / "raw_batch"))
    I.ingest_trip_files(spark, [str(p) for p in sorted(src.iterdir())], "yellow", batch_t, "r", "2025-11-01T10:00:00")
    assert _rows(spark.table(table)) == _rows(spark.table(batch_t))
