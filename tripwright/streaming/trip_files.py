"""Continuous loading of monthly trip files as they land.

Each source reads a landing folder as a file stream with a declared schema;
Spark's checkpoint records which files each micro-batch took, so a restart
resumes where the last committed batch ended. Writes replace whole periods,
so a batch replayed after a failure, or a file delivered again, leaves the
same table. Every landed file is one monthly file (one period of one
service).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwright.operators.conform import PERIOD_PATTERN, aligned_trips, conform_trips
from tripwright.operators.enrich import enrich_zones
from tripwright.operators.quality import filter_valid_trips
from tripwright.plans import rebuild as B
from tripwright.sources import warehouse as W


def landing_stream(spark: SparkSession, landing_dir: str, schema, max_files: int | None = None) -> DataFrame:
    """Files under ``landing_dir`` (any depth) as a stream with ``schema``.

    Without a ``source_file`` column in the files, each row's file path
    becomes its ``source_file``.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    df = reader.parquet(landing_dir)
    if "source_file" not in [f.name for f in schema.fields]:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df.withColumn("_delivery", F.struct("_metadata.file_modification_time", "_metadata.file_path"))


def newest_deliveries(batch: DataFrame) -> DataFrame:
    """The rows of the newest file of each period, where a period arrives more than once in a batch."""
    period = F.regexp_extract("source_file", PERIOD_PATTERN, 0)
    newest = batch.groupBy(period.alias("_period")).agg(F.max("_delivery").alias("_newest"))
    # A row for each monthly file.
    return (batch.join(F.broadcast(newest), (period == F.col("_period")) & (F.col("_delivery") == F.col("_newest")))
            .select(*batch.columns))


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def start_batches(files: DataFrame, load: Callable[[DataFrame, int], None], checkpoint_dir: str,
                  available_now: bool, wait: bool) -> StreamingQuery:
    """Hand each micro-batch to ``load``: all files there are now, or a batch a minute for good."""
    writer = files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)


def ingest_stream(spark: SparkSession, landing_dir: str, schema, service: str, table: str,
                  checkpoint_dir: str, run_id: str, ingested_at_utc: str, available_now: bool = True,
                  max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Conform each micro-batch of landed files into the raw table.

    The periods of a batch replace their earlier rows; other periods are
    untouched.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        rows = conform_trips(newest_deliveries(batch), service, run_id, ingested_at_utc)
        W.replace_partitions(spark, W.gather(spark, rows, table), table)

    return start_batches(landing_stream(spark, landing_dir, schema, max_files), load, checkpoint_dir, available_now, wait)


def obt_stream(spark: SparkSession, landing_dir: str, schema, service: str, table: str, zones: DataFrame,
               checkpoint_dir: str, run_id: str, ingested_at_utc: str, available_now: bool = True,
               max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Keep the wide table current as one service's monthly files land.

    Each batch's (service, period) partitions are rebuilt from the batch's
    rows; a period whose rows now all fail the rules is emptied.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        raw = conform_trips(newest_deliveries(batch), service, run_id, ingested_at_utc).persist()
        try:
            periods = raw.select("source_year", "source_month").dropna().distinct().collect()
            scope = {(service, r.source_year, r.source_month) for r in periods}
            if not scope:
                return
            before = B.partition_rows(spark, table, scope)
            built = B.build_obt(raw if service == "yellow" else None, raw if service == "green" else None,
                                zones, dt.datetime.now().replace(microsecond=0), gather=True)
            B.write_partitions(spark, table, built, scope, before)
        finally:
            raw.unpersist()

    return start_batches(landing_stream(spark, landing_dir, schema, max_files), load, checkpoint_dir, available_now, wait)


def period_count_stream(spark: SparkSession, landings: dict, zones: DataFrame, table: str,
                        checkpoint_dir: str, available_now: bool = True, max_files: int | None = None,
                        wait: bool = True) -> StreamingQuery:
    """Running counts of valid wide-table rows per service and period.

    ``landings`` maps a service to (landing folder, schema). Both services'
    streams are conformed, unioned, filtered and enriched (a stream-static
    join, so zone-line duplicates count as in the table), and counted by a
    stateful aggregation whose state lives in the checkpoint. Each batch
    rewrites the small result table with the full current counts.
    """
    parts = {}
    for service, (landing_dir, schema) in landings.items():
        parts[service] = conform_trips(landing_stream(spark, landing_dir, schema, max_files), service, "", "")
    trips = filter_valid_trips(aligned_trips(parts.get("yellow"), parts.get("green")))
    enriched = enrich_zones(trips, zones, checked_zones=F.broadcast(zones.select("locationid", "zone", "borough")))
    counts = (enriched.groupBy("service_type", F.col("source_year").alias("partition_year"),
                               F.col("source_month").alias("partition_month"))
                      .agg(F.count(F.lit(1)).alias("rows")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        W.replace_table(spark, batch, table)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)
