"""Partitioned Parquet tables: create, replace partitions, empty, list.

Tables are catalog tables over a Parquet folder, partitioned by period (and
service for the wide table). Reloading a period replaces exactly the
partitions that receive rows (dynamic partition overwrite); a partition that
should end up empty is overwritten statically with no rows. Spark performs the
file moves of both, so a rerun after a failure leaves the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tripwright.session import session_conf

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def new_table_name(label: str) -> str:
    return f"tw_{label}_{uuid.uuid4().hex[:10]}"


def create_partitioned_table(spark: SparkSession, name: str, columns, partition_cols: Sequence[str],
                             location: str) -> str:
    """CREATE TABLE IF NOT EXISTS over ``location``; returns the name."""
    ddl = ", ".join(f"`{n}` {t.simpleString()}" for n, t in columns)
    parts = ", ".join(f"`{c}`" for c in partition_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet OPTIONS (compression 'zstd') "
              f"PARTITIONED BY ({parts}) LOCATION '{location}'")
    return name


def create_table(spark: SparkSession, name: str, columns, location: str) -> str:
    """CREATE TABLE IF NOT EXISTS, unpartitioned, over ``location``."""
    ddl = ", ".join(f"`{n}` {t.simpleString()}" for n, t in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")
    return name


def replace_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace every row of an unpartitioned table."""
    with session_conf(df.sparkSession, {OVERWRITE_MODE: "static"}):
        df.select(*table_columns(spark, name)).write.insertInto(name, overwrite=True)
    _refresh(spark, df, name)


def _refresh(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Drop cached file listings of ``name`` in both sessions involved."""
    spark.catalog.refreshTable(name)
    if df.sparkSession is not spark:
        df.sparkSession.catalog.refreshTable(name)


def table_columns(spark: SparkSession, name: str) -> list[str]:
    """Columns in the table's own order (partition columns last)."""
    return spark.table(name).columns


def gather(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` with its rows brought together by the partitions of ``name``.

    A month then becomes a few files of even size instead of one from each task;
    large months are split.
    """
    return df.hint("rebalance", *partition_columns(spark, name))


def replace_partitions(spark: SparkSession, df: DataFrame, name: str) -> set[tuple]:
    """Write ``df`` into ``name``, replacing only the partitions it has rows for; returns those.

    Rows are written from where they lie: ``gather`` them first unless they already
    lie together by partition. The overwrite
    mode is set on the frame's own session: a streaming micro-batch runs in a
    session cloned from the caller's.
    """
    cols = table_columns(spark, name)
    parts = partition_columns(spark, name)
    # The write itself reports which partitions received rows, so they aren't computed twice.
    seen = Observation(f"written {name}")
    rows = df.select(*cols).observe(seen, F.collect_set(F.struct(*parts)).alias("parts"))
    with session_conf(df.sparkSession, {OVERWRITE_MODE: "dynamic"}):
        rows.write.insertInto(name, overwrite=True)
    _refresh(spark, df, name)
    return {tuple(part) for part in seen.get["parts"]}


def _literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(int(v))


def empty_partitions(spark: SparkSession, name: str, specs: Iterable[dict]) -> None:
    """Remove every row of the partitions matching each spec.

    A spec may fix only a prefix of the partition columns, e.g. a period for
    all services. Specs matching no partition are ignored.
    """
    table = spark.table(name)
    part_cols = partition_columns(spark, name)
    data_cols = [c for c in table.columns if c not in part_cols]
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    with session_conf(spark, {OVERWRITE_MODE: "static"}):
        for spec in specs:
            free = [c for c in part_cols if c not in spec]
            select = ", ".join([f"CAST(NULL AS {types[c]}) AS `{c}`" for c in data_cols]
                               + [f"CAST(NULL AS {types[c]}) AS `{c}`" for c in free])
            parts = ", ".join([f"`{k}` = {_literal(v)}" for k, v in spec.items()] + [f"`{c}`" for c in free])
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({parts}) SELECT {select} WHERE false")
    spark.catalog.refreshTable(name)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    rows = spark.sql(f"DESCRIBE TABLE {name}").collect()
    out, seen = [], False
    for r in rows:
        if r.col_name.startswith("# Partition Information"):
            seen = True
            continue
        if seen and r.col_name and not r.col_name.startswith("#"):
            out.append(r.col_name)
    return out


def partition_counts(spark: SparkSession, name: str, keys: Sequence[str] | None = None,
                     where=None) -> DataFrame:
    """Rows per partition holding rows; reads only partition values."""
    keys = list(keys or partition_columns(spark, name))
    t = spark.table(name)
    if where is not None:
        t = t.where(where)
    return t.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))



def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None,
               periods: Iterable[tuple[int, int]] | None = None, year_col: str = "source_year",
               month_col: str = "source_month") -> DataFrame:
    """Chosen columns of a period-partitioned table, pruned to ``periods``.

    The period filter is on partition columns, so only those partitions'
    files are listed and read.
    """
    t = spark.table(name)
    if periods is not None:
        cond = None
        for y, m in periods:
            c = (F.col(year_col) == int(y)) & (F.col(month_col) == int(m))
            cond = c if cond is None else cond | c
        t = t.where(cond if cond is not None else F.lit(False))
    return t.select(*columns) if columns else t
