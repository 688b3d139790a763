"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tripwright.session import new_run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus(spark: SparkSession, sf_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    The result has no lineage left: values that depend on how rows were dealt
    to tasks (generated ids, names) are fixed, and a lost executor costs nothing.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Texts of one byte a character take the fast built-in."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def with_document_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text`` and ``text_key``, which tells apart rows that share an id.

    Rows that repeat both id and text are one document listed twice. A null
    text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.xxhash64(text).alias("text_key"))


def with_fields(schema: StructType, **fields: str) -> StructType:
    """A copy of ``schema`` with fields added; ``StructType.add`` would alter the frame's own."""
    added = [StructField(name, DataType.fromDDL(kind)) for name, kind in fields.items()]
    return StructType([*schema.fields, *added])


def sampled(text: Column, share: Column) -> Column:
    """Whether a text belongs to a random ``share`` of all texts, however small that is."""
    return F.xxhash64(text, F.lit(1)).cast("double") / 2.0**64 + 0.5 < share


#: Rows of a few numbers each that may be sent to every executor.
BROADCAST_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether a stored table has few rows; no more of them are read than it takes to tell."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for a broadcast join when it has few rows.

    Beyond the bound the join shuffles, and adaptive execution splits its hot keys.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
