"""Repeated passages of lines: overlapping windows of three lines, compared globally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import read_corpus, with_document_key

WINDOW = 3


def with_lines(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the lines of ``text``, split once: other ways, Spark splits the text again for each line it reads."""
    return rows.select("*", F.explode_outer(F.array(F.split(text, "\n"))).alias(name))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``id``, ``text_key``, ``starts``: windows of each document that occurred earlier.

    A window is named by two 64-bit hashes. The count and the first place of each
    are combined before the shuffle, so a line found in most documents is one row
    a task. Windows of blank lines only are no passage.
    """
    lines = F.col("lines")
    windows = F.transform(F.sequence(F.lit(0), F.size(lines) - WINDOW), lambda i: F.struct(
        i.alias("start"),
        F.xxhash64(lines[i], lines[i + 1], lines[i + 2]).alias("h1"),
        F.xxhash64(F.lit(1), lines[i + 2], lines[i + 1], lines[i]).alias("h2"),
        (F.trim(F.concat(lines[i], lines[i + 1], lines[i + 2])) == "").alias("blank")))
    found = (with_lines(docs, "text", "lines").select("id", "text_key", "lines")
             .filter(F.size("lines") >= WINDOW)
             .select("id", "text_key", F.inline(windows)).filter("not blank").drop("blank"))
    place = F.struct("id", "text_key", "start")
    first = found.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    later = found.join(first.filter("n > 1"), ["h1", "h2"]).filter(place != F.col("first"))
    return later.groupBy("id", "text_key").agg(F.collect_set("start").alias("starts"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every run of three or more lines that occurred earlier in the corpus.

    Earlier means a smaller id (null first), then an earlier line; the first occurrence stays.
    All lines under a repeated window go, and overlapping windows merge. Returns the
    rows of ``docs`` with ``text_col`` replaced and the columns ``n_lines`` and
    ``n_removed`` added (in place of any so named). Texts of fewer than three lines
    have no window and stay as they are; a null text stays null, with no lines. Rows
    that repeat id and text are one document listed twice and get the same result.
    """
    kept_columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    starts = repeated_windows(with_document_key(docs, id_col, text_col)).select(
        F.col("id").alias("_id"), F.col("text_key").alias("_key"), F.col("starts").alias("_starts"))
    text = F.col(text_col)
    joined = docs.select(*kept_columns).join(
        starts, docs[id_col].eqNullSafe(F.col("_id"))
        & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == F.col("_key")), "left")
    covered = F.array_distinct(F.flatten(F.transform("_starts", lambda s: F.sequence(s, s + WINDOW - 1))))
    joined = with_lines(joined, text_col, "_lines")
    lines = F.col("_lines")
    rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    cleaned = F.array_join(F.transform(rest, lambda i: lines[i]), "\n")
    result = joined.withColumns({
        "n_lines": F.when(text.isNull(), 0).otherwise(F.size(lines)),
        "n_removed": F.when(F.col("_starts").isNull(), 0).otherwise(F.size(covered)),
    }).withColumn(text_col, F.when(F.col("_starts").isNull(), text).otherwise(cleaned))
    return result.select(*kept_columns, "n_lines", "n_removed")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's id, its text without repeated passages, and its line counts."""
    docs = read_corpus(spark, sf_dir).select("doc_id", "text")
    return remove_repeated_lines(docs)
