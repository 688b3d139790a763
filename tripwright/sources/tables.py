"""Reading the input tables: the two trip tables and the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = {"yellow": "yellow_tripdata", "green": "green_tripdata"}
ZONE_TABLE = "taxi_zones"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir``; scans prune columns and push filters."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """A service's trip rows as delivered, with ``source_file`` naming each row's file."""
    return read_table(spark, data_dir, TRIP_TABLES[service])


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZONE_TABLE)
