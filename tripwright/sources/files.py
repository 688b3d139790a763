"""Monthly trip files and the zone lookup file as delivered.

Monthly files drift in schema, so they are read in groups of identical
schema, each group conformed on its own, and the groups unioned by name: one
plan over all files. A file that is missing, unreadable or empty is skipped
and reported instead of failing the load.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_zone_file(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The zone lookup: CSV with a header and inferred types, or Parquet."""
    if fmt == "csv":
        return spark.read.csv(path, header=True, inferSchema=True)
    return spark.read.format(fmt).load(path)


#: Parts of Spark's messages that tell of a file that can be skipped.
SKIPPED_ERRORS = {"PATH_NOT_FOUND": "missing", "CANNOT_READ_FILE_FOOTER": "unreadable",
                  "is not a Parquet file": "unreadable", "UNABLE_TO_INFER_SCHEMA": "unreadable"}


def scan_monthly_files(spark: SparkSession, paths: Sequence[str]):
    """Read monthly Parquet files grouped by schema.

    Returns (groups, skipped): ``groups`` is a list of DataFrames, each with a
    ``source_file`` column naming every row's file; ``skipped`` is a list of
    (path, reason) for files that are missing, unreadable or empty.
    """
    skipped: list[tuple[str, str]] = []
    by_schema: dict[str, list[str]] = defaultdict(list)
    schemas = {}
    for path in paths:
        try:
            schema = spark.read.parquet(path).schema
        except Exception as exc:
            reason = next((reason for sign, reason in SKIPPED_ERRORS.items() if sign in str(exc)), None)
            if reason is None:  # such as a storage outage, which must not pass for a bad file
                raise
            skipped.append((path, reason))
            continue
        key = schema.json()
        schemas[key] = schema
        by_schema[key].append(path)
    groups = []
    for key, group_paths in by_schema.items():
        df = (spark.read.schema(schemas[key]).parquet(*group_paths)
              .withColumn("source_file", F.col("_metadata.file_path")))
        groups.append(df)
    if groups:
        # Row counts per file come from the Parquet footers; a file with no
        # rows is reported and left out.
        counted = None
        for g in groups:
            c = g.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
            counted = c if counted is None else counted.unionByName(c)
        present = {r.source_file for r in counted.collect() if r.rows > 0}
        for key, group_paths in by_schema.items():
            for p in group_paths:
                if not any(x.endswith(p.split("/")[-1]) for x in present):
                    skipped.append((p, "empty"))
    return groups, skipped
