"""Draw documents that resemble a target corpus, by importance weights of hashed word runs.

Texts are read as UTF-8 bytes. One table of 256 bytes lower-cases A-Z and blanks what parts
words; the CRC-32 of a word goes on over the next ones, so each run of words costs one more
short checksum. Tasks reduce their texts to a count for each bucket. A run's gain is the log
of how much more often its bucket occurs in the target, a document's weight is the sum of its
gains, and random noise of the Gumbel kind turns the best scores into a weighted draw.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.llm.common import read_corpus, stored, with_fields

BUCKETS = 10_000
#: Longest run of words.
RUN = 3
#: Documents with fewer words aren't drawn.
MIN_WORDS = 20
#: Percent of the documents with enough words that are drawn.
PERCENT = 5
SEED = 42

#: Letters, digits and all bytes of characters beyond ASCII stay.
TABLE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of text that are split at once.
SLICE_BYTES = 4_000_000


def word_slices(text: str) -> Iterator[list[bytes]]:
    """The words of a whole text, a list at a time; long texts are cut between words."""
    data = text.encode().translate(TABLE)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + SLICE_BYTES) if len(data) - start > SLICE_BYTES else -1
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def run_checksums(text: str) -> Iterator[tuple[int, list[int]]]:
    """Length and checksums of the runs of 1 to RUN words of a whole text, a slice at a time."""
    before: list[bytes] = []  # the last words of the slice before, with which runs begin
    for new in word_slices(text):
        words = before + new
        spaced = [b" " + word for word in words]
        sums = list(map(crc32, words))
        yield 1, sums[len(before):]
        for length in range(2, RUN + 1):
            sums = list(map(crc32, spaced[length - 1:], sums))
            yield length, sums[max(0, len(before) - length + 1):]
        before = words[1 - RUN:]


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs over all ``texts``; tasks send one count for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, sums in run_checksums(text.as_py() or ""):
                    total.update(map(int.__mod__, sums, repeat(buckets)))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())],
                                         names=["bucket", "n"])

    rows = (texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    result = np.zeros(buckets, np.int64)
    for row in rows:
        result[row["bucket"]] = row["n"]
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, rounded down."""
    S, T = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (S + len(corpus)) / ((s + 1) * (T + len(corpus)))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id in every run."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / F.lit(4294967296.0))))


def importance_scores(docs: DataFrame, target: DataFrame, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text",
                      target_text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with ``sampled_words``, ``n_features``, ``weight`` and ``score`` added, in place of any so named.

    Counts cover all documents and all of ``target``. A null text has no words: its weight
    is 0. Rows that repeat an id and a text get equal scores; a null id counts as empty.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_text_col, buckets))
    docs = docs.drop("sampled_words", "n_features", "weight", "score")
    place = docs.columns.index(text_col)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(place):
                n_words = n_features = weight = 0
                for length, sums in run_checksums(text.as_py() or ""):
                    n_words += len(sums) if length == 1 else 0
                    n_features += len(sums)
                    weight += int(gains[np.array(sums, np.int64) % buckets].sum())
                rows.append((n_words, n_features, weight))
            added = np.array(rows, np.int64).reshape(-1, 3).T.copy()
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, added)],
                                             names=[*batch.schema.names, "sampled_words", "n_features", "weight"])

    weighed = docs.mapInArrow(weigh, with_fields(docs.schema, sampled_words="long", n_features="long", weight="long"))
    return weighed.withColumn("score", F.col("weight") + noise(id_col, seed))


def rank_highest(scored: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, id_col: str = "doc_id") -> DataFrame:
    """``scored`` with ``rank`` added: 1, 2, 3... for the highest scores, null for rows that aren't drawn.

    Of the rows with ``min_words`` words or more, ``percent`` hundredths are drawn, rounded down;
    ties go to the smaller id (null last). Rows are dealt to tasks by ranges of scores, so none ranks them all.
    """
    order = [F.col("score").desc(), F.col(id_col).asc_nulls_last()]
    able = F.col("sampled_words") >= min_words
    ranged = stored(scored.drop("rank").repartitionByRange(able.desc(), *order)
                    .withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = sorted(map(tuple, ranged.filter(able).groupBy("_range").count().collect()))
    total, starts = 0, {}
    for part, size in sizes:
        starts[part] = total
        total += size
    drawn = percent * total // 100
    begins = F.create_map(*[F.lit(x) for pair in (starts or {-1: 0}).items() for x in pair])
    rank = begins[F.col("_range")].cast("long") + F.row_number().over(Window.partitionBy("_range", able).orderBy(*order))
    # Only ranges that hold drawn rows are sorted.
    reached = [part for part, start in starts.items() if start < drawn]
    in_reach = F.col("_range").isin(reached) if reached else F.lit(False)
    best = ranged.filter(in_reach).withColumn("rank", F.when(able & (rank <= drawn), rank))
    return best.union(ranged.filter(~in_reach).withColumn("rank", F.lit(None).cast("long"))).drop("_range")


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                       seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that are drawn to resemble ``target``, unchanged.

    Texts aren't shuffled: the ranks of scores alone tell the last one drawn. Rows that repeat
    its score and id are drawn with it.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    held = docs.select(id_col, text_col, *([F.struct(*others).alias("_others")] if others else []))
    scored = importance_scores(held, target, seed, id_col, text_col, **options)
    ranked = rank_highest(scored.select(id_col, "sampled_words", "score"), percent, min_words, id_col)
    last = ranked.filter("rank IS NOT NULL").orderBy(F.desc("rank")).select("score", F.col(id_col).alias("id")).first()
    if last is None:
        return docs.limit(0)
    tied = F.col("score") == last["score"]
    if last["id"] is not None:
        tied &= F.col(id_col) <= F.lit(last["id"])
    drawn = scored.filter((F.col("sampled_words") >= min_words) & ((F.col("score") > last["score"]) | tied))
    return drawn.select(*[F.col("_others").getField(c).alias(c) if c in others else F.col(c) for c in docs.columns])


def sampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's weight and score for resembling the benchmark, and its rank if it is drawn."""
    scored = importance_scores(read_corpus(spark, sf_dir).select("doc_id", "text"), read_corpus(spark, sf_dir, "benchmark"))
    return rank_highest(scored.drop("text")).select("doc_id", "n_features", "weight", "score", "rank")
