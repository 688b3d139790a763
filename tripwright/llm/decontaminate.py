"""Benchmark passages inside training documents, found by spaced seeds.

A seed hashes four of up to eight neighbouring words and ignores the others, so a
changed word hides a passage from some seeds only. Each hit names a document, a benchmark
item and how they line up; there the words are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.llm.common import broadcast_if_small, read_corpus, stored, with_document_key

#: Word positions that each mask reads. Together they hit nearly every item of seven or more
#: words of which ``MIN_OVERLAP`` are in place, whichever words are changed.
MASKS = ((0, 1, 2, 4), (0, 3, 4, 5), (0, 2, 5, 6), (0, 1, 3, 6), (0, 1, 5, 7),
         (0, 1, 6, 7), (0, 2, 3, 7), (0, 4, 6, 7), (0, 1, 4, 7),
         (0, 4, 5, 7), (0, 3, 5, 7), (0, 1, 3, 7), (0, 1, 4, 5), (0, 1, 2, 3))
#: Items of fewer words match nothing.
MIN_WORDS = 7
#: Share of an item's words that a document must hold, in place.
MIN_OVERLAP = 0.6
#: Words that may be put in or left out at once within a passage.
MAX_GAP = 10
#: A quote of so many words counts whatever share of the item it is.
MIN_RUN = 13


def words_of(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), "")


def seeds(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``pos``, ``seed`` for every mask at every position of ``words`` where it fits."""
    hashes, pos = F.col("hashes"), F.col("pos")
    found = [F.when(pos + mask[-1] < F.size(hashes), F.xxhash64(F.lit(n), *[F.get(hashes, pos + p) for p in mask]))
             for n, mask in enumerate(MASKS)]
    # The outer form keeps Spark from splitting each text once more to see whether it has words.
    return (rows.select(*keys, F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
            .select(*keys, "hashes", F.explode_outer(F.sequence(F.lit(0), F.size("hashes"))).alias("pos"))
            .select(*keys, "pos", F.explode(F.array(*found)).alias("seed")).filter("seed IS NOT NULL"))


def holds_run(places: Column, min_run: int, min_overlap: float) -> Column:
    """Whether ``min_run`` or more neighbouring places, the first and last included, are in sorted ``places`` to that share."""
    numbered = F.transform(places, lambda place, i: F.struct(place.alias("place"), i.alias("i")))
    return F.exists(numbered, lambda a: F.exists(numbered, lambda b: (
        (b["place"] - a["place"] + 1 >= min_run)
        & (b["i"] - a["i"] + 1 >= min_overlap * (b["place"] - a["place"] + 1)))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP, min_run: int = MIN_RUN,
               id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item or a long quote from one.

    In one passage, at least ``min_overlap`` of the item's words are in place, or of those in
    some run of ``min_run`` words or more. The fullest passage is reported.

    Returns ``id_col``, ``text_key`` (the text's 64-bit hash, for rows that share an id),
    ``item_col``, ``item_words``, ``matched_words`` and ``first_word``, a row for each pair.
    Case, punctuation and white space don't count. Items of fewer than seven words, and null
    or empty texts, match nothing. Repeated rows count once.
    """
    items = stored(benchmark.select(F.col(item_col).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
                   .select("item", words_of("text").alias("words")).filter(F.size("words") >= MIN_WORDS).distinct(), "items")
    keyed = with_document_key(docs, id_col, text_col)
    item_seeds = seeds(items, ["item"]).select("item", F.col("pos").alias("item_pos"), "seed").distinct()
    hits = (seeds(keyed.select("id", "text_key", words_of("text").alias("words")), ["id", "text_key"])
            .join(broadcast_if_small(stored(item_seeds, "seeds")), "seed")
            .select("id", "text_key", "item", (F.col("pos") - F.col("item_pos")).alias("shift")).distinct())
    # Words put in or left out change the shift a little; far apart, they are other passages.
    in_order = Window.partitionBy("id", "text_key", "item").orderBy("shift")
    hits = (hits.withColumn("jump", F.coalesce(F.col("shift") - F.lag("shift").over(in_order) > MAX_GAP, F.lit(False)).cast("int"))
            .withColumn("passage", F.sum("jump").over(in_order)).drop("jump"))
    hits = broadcast_if_small(stored(hits, "hits"))
    found = hits.withColumnsRenamed({"id": "hit_id", "text_key": "hit_key"})
    pairs = keyed.join(found, keyed["id"].eqNullSafe(found["hit_id"]) & (F.col("text_key") == F.col("hit_key")))
    item_words = items.select(F.col("item").alias("its_item"), F.col("words").alias("item_words"))
    lined_up = (pairs.select("id", "text_key", "item", "passage", "shift", words_of("text").alias("words"))
                .join(broadcast_if_small(item_words, 100_000), F.col("item").eqNullSafe(F.col("its_item"))))
    # Matched places of neighbouring shifts are united.
    equal = F.filter(F.sequence(F.lit(0), F.size("item_words") - 1), lambda j: (
        F.col("item_words")[j] == F.get("words", F.col("shift") + j)))
    matches = lined_up.select("id", "text_key", "item", "passage", F.size("item_words").alias("n_words"),
                              equal.alias("equal"), F.greatest("shift", F.lit(0)).alias("first_word"))
    pairs = matches.groupBy("id", "text_key", "item", "passage", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("equal")))).alias("places"),
        F.min("first_word").alias("first_word")).withColumn("matched_words", F.size("places"))
    found = pairs.filter((F.col("matched_words") >= min_overlap * F.col("n_words"))
                         | holds_run(F.col("places"), min_run, min_overlap))
    best = F.max(F.struct("matched_words", -F.col("first_word"))).alias("best")
    return (found.groupBy("id", "text_key", "item", "n_words").agg(best)
            .select("id", "text_key", "item", "n_words", "best.matched_words", (-F.col("best.col2")).alias("first_word"))
            .select(F.col("id").alias(id_col), "text_key", F.col("item").alias(item_col),
                    F.col("n_words").alias("item_words"), "matched_words", "first_word"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item or long quote from one, unchanged."""
    leaks = find_leaks(docs, benchmark, id_col=id_col, text_col=text_col, **options)
    leaks = stored(leaks.select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).distinct(), "leaks")
    same = (docs[id_col].eqNullSafe(F.col("_id"))
            & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == F.col("_key")))
    return docs.join(broadcast_if_small(leaks), same, "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and its overlap."""
    return find_leaks(read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "benchmark")).drop("text_key")
