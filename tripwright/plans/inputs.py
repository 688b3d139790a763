"""Standard inputs of the jobs: conformed trips, the zone lookup, the wide table.

Lineage values (run ids, ingest time, build time) are fixed parameters here so
that reports over the same input are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators.conform import aligned_trips, conform_trips, conform_zones
from tripwright.operators.obt import build_obt
from tripwright.operators.quality import filter_valid_trips
from tripwright.sources.tables import read_trips, read_zones

__all__ = ["aligned", "conformed_trips", "obt", "read_trips", "valid", "zones"]

INGESTED_AT_UTC = "2025-11-01T10:00:00+00:00"
OBT_CREATED_AT = dt.datetime(2025, 11, 1, 12, 0, 0)


def ingest_run_id(service: str) -> str:
    return f"raw_{service}_20251101_100000"


def conformed_trips(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """A service's rows in the raw table's columns, as an ingest would load them."""
    return conform_trips(read_trips(spark, data_dir, service), service,
                         ingest_run_id(service), INGESTED_AT_UTC)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_zones(read_zones(spark, data_dir))


def aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both services under the wide table's common names, every row."""
    return aligned_trips(conformed_trips(spark, data_dir, "yellow"),
                         conformed_trips(spark, data_dir, "green"))


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both services passing every rule of the wide table."""
    return filter_valid_trips(aligned(spark, data_dir))


def obt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table built from the input tables, in memory (not written)."""
    return build_obt(conformed_trips(spark, data_dir, "yellow"),
                     conformed_trips(spark, data_dir, "green"),
                     zones(spark, data_dir), OBT_CREATED_AT)
