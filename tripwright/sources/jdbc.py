"""JDBC sinks: batched parallel appends and whole-table replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, batchsize: int = 10000, num_partitions: int = 4,
                properties: dict | None = None) -> None:
    """Append rows in batches over at most ``num_partitions`` parallel connections."""
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
       .option("batchsize", str(batchsize)).option("numPartitions", str(num_partitions))
       .option("isolationLevel", "READ_UNCOMMITTED").options(**(properties or {})).save())


def replace_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a whole table's rows, keeping its definition."""
    (df.write.format("jdbc").mode("overwrite").option("truncate", "true").option("url", url)
       .option("dbtable", table).options(**(properties or {})).save())


def read_jdbc_periods(spark, url: str, table: str, periods, properties: dict | None = None) -> DataFrame:
    """Read one query per (year, month) in parallel, each a partition of the result."""
    predicates = [f'"source_year" = {int(y)} AND "source_month" = {int(m)}' for y, m in periods]
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
