"""Loading jobs: the zone lookup and the monthly trip files into raw tables.

A trip load conforms every file, writes all periods in one partitioned write
that replaces exactly the periods loaded, and reports per file the rows the
target held before, the rows read and the rows the target holds after, the
last measured from the written table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripwright import schemas as S
from tripwright.operators.conform import conform_trips, conform_zones
from tripwright.sources import warehouse as W
from tripwright.sources.files import scan_monthly_files

AUDIT_SCHEMA = ("service_type string, source_year int, source_month int, source_path string, "
                "rows_deleted bigint, rows_read bigint, rows_written bigint, rows_lost bigint, "
                "loss_pct double, status string")


def raw_table(spark: SparkSession, service: str, location: str, name: str | None = None) -> str:
    """Create (if needed) the raw table of a service, partitioned by source period."""
    name = name or W.new_table_name(f"raw_{service}")
    cols = [c for c in S.raw_columns(service) if c[0] not in S.RAW_PARTITION_COLUMNS]
    cols += [c for c in S.LINEAGE_COLUMNS if c[0] in S.RAW_PARTITION_COLUMNS]
    return W.create_partitioned_table(spark, name, cols, S.RAW_PARTITION_COLUMNS, location)


def zone_table(spark: SparkSession, location: str, name: str | None = None) -> str:
    return W.create_table(spark, name or W.new_table_name("zones"), S.ZONE_COLUMNS, location)


def ingest_zones(spark: SparkSession, zones: DataFrame, table: str) -> DataFrame:
    """Replace the zone table with the lookup's lines, byte for byte.

    An input without data lines leaves the table as it was and is reported
    as skipped. Returns one row: rows_read, rows_written, status.
    """
    conformed = conform_zones(zones)
    rows_read = conformed.count()
    if rows_read == 0:
        status, written = "skipped_empty", spark.table(table).count()
    else:
        W.replace_table(spark, conformed, table)
        status, written = "loaded", spark.table(table).count()
    return spark.createDataFrame([(rows_read, written, status)],
                                 "rows_read bigint, rows_written bigint, status string")


def _stored_rows(spark: SparkSession, table: str, periods: list[tuple[int, int]], keys: Sequence[str]) -> dict:
    """Rows that the raw table holds of ``periods``, counted by ``keys``; only those partitions are read."""
    if not periods:
        return {}
    cond = None
    for y, m in periods:
        c = (F.col("source_year") == y) & (F.col("source_month") == m)
        cond = c if cond is None else cond | c
    counts = W.partition_counts(spark, table, keys, cond).collect()
    return {tuple(r[k] for k in keys): r.rows for r in counts}


def ingest_trips(spark: SparkSession, delivered: DataFrame, service: str, table: str,
                 run_id: str, ingested_at_utc: str, source_col: str = "source_file",
                 skipped: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Load one service's delivered rows into its raw table; return the audit.

    Each distinct file in ``source_col`` is a monthly file whose YYYY-MM is
    its period. Loaded periods are replaced; others are untouched. The audit counts
    the rows written of each file in the table itself; the rows deleted are those its
    period held before, so two files of one period report the same ones.
    """
    conformed = conform_trips(delivered, service, run_id, ingested_at_utc, source_col)
    per_file = (conformed.groupBy("source_path", "source_year", "source_month")
                         .agg(F.count(F.lit(1)).alias("rows_read")).collect())
    periods = sorted({(r.source_year, r.source_month) for r in per_file})
    before = _stored_rows(spark, table, periods, ["source_year", "source_month"])
    W.replace_partitions(spark, W.gather(spark, conformed, table), table)
    after = _stored_rows(spark, table, periods, ["source_path", "source_year", "source_month"])
    rows = []
    for r in per_file:
        key = (r.source_year, r.source_month)
        written = after.get((r.source_path, *key), 0)
        lost = r.rows_read - written
        pct = (lost / r.rows_read * 100.0) if r.rows_read else 0.0
        rows.append((service, r.source_year, r.source_month, r.source_path, before.get(key, 0),
                     r.rows_read, written, lost, pct, "loaded"))
    for path, reason in skipped:
        rows.append((service, None, None, path, 0, 0, 0, 0, 0.0, f"skipped_{reason}"))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def ingest_trip_files(spark: SparkSession, paths: Sequence[str], service: str, table: str,
                      run_id: str, ingested_at_utc: str) -> DataFrame:
    """Load monthly files (any mix of schemas) into the raw table; return the audit.

    Missing, unreadable and empty files are skipped and reported; their
    periods keep their earlier rows. A file lacking a required column fails.
    """
    groups, skipped = scan_monthly_files(spark, paths)
    if not groups:
        return spark.createDataFrame(
            [(service, None, None, p, 0, 0, 0, 0, 0.0, f"skipped_{r}") for p, r in skipped], AUDIT_SCHEMA)
    conformed = None
    for g in groups:
        c = conform_trips(g, service, run_id, ingested_at_utc)
        conformed = c if conformed is None else conformed.unionByName(c)
    empty = {p for p, r in skipped if r == "empty"}
    conformed = conformed.where(~F.col("source_path").isin(*empty)) if empty else conformed
    return ingest_trips(spark, conformed.withColumnRenamed("source_path", "source_file")
                        .drop("run_id", "service_type", "source_year", "source_month", "ingested_at_utc"),
                        service, table, run_id, ingested_at_utc, "source_file", skipped)
