"""Repeated passages of words, found by seeds that are extended both ways.

Every window of WINDOW words has an anchor: of its runs of GRAM words, the one with the
least hash. Equal windows have equal anchors, so a passage can only be repeated where an
anchor is. A seed is an anchor that occurs more than once. It is extended both ways over
all windows that share it, first as one stretch of words. Where equal seeds stand in
stretches that differ, as at the ends of a common passage, their windows are compared one
by one. What is repeated then merges into maximal passages.

Only names of word runs are exchanged, and equal stretches are combined before they are, so
a passage that most documents share costs its places and not their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import is_small, read_corpus, stored, with_document_key
from tripwright.llm.near_dedup import SPACE
from tripwright.llm.word_memo import slices

#: Words of a passage that must not be repeated, and words of an anchor.
WINDOW, GRAM = 35, 12
#: Words that are looked at together; longer texts are cut, with an overlap of a window.
CHUNK_WORDS = 1_000_000
PLACE_BITS = np.uint64(2**24 - 1)

BASE = 0x9E3779B97F4A7C15


def powers_of(base: int, count: int) -> np.ndarray:
    """Powers from 0 on, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class RunNames:
    """64-bit names of runs of words, equal wherever the same words stand."""

    powers, inverses = powers_of(BASE, 1024), powers_of(pow(BASE, -1, 2**64), 1024)

    def __init__(self, words: np.ndarray):
        if len(words) >= len(self.powers):
            RunNames.powers = powers_of(BASE, 2 * len(words))
            RunNames.inverses = powers_of(pow(BASE, -1, 2**64), 2 * len(words))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.powers[:len(words)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        names = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        names ^= names >> np.uint64(32)
        names *= np.uint64(0xD6E8FEB86659FD93)
        return names ^ names >> np.uint64(32)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word of a whole text."""
    from xxhash import xxh3_64_intdigest

    parts = [np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
             for part in slices(text, SPACE) if (words := part.encode().split())]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def least_of_neighbours(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def stretches(words: np.ndarray, owner: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor and name of every stretch whose windows share an anchor.

    ``owner`` numbers the text of each word; no window reaches into another text.
    """
    if len(words) < window:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    names = RunNames(words)
    places = np.arange(len(words) - gram + 1)
    grams = names(places, places + gram)
    least = least_of_neighbours((grams & ~PLACE_BITS) | places.astype(np.uint64), window - gram + 1)
    anchors = (least & PLACE_BITS).astype(np.int64)
    first_owner, last_owner = owner[:len(anchors)], owner[window - 1:]
    new = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(first_owner) != 0) | (np.diff(last_owner) != 0)) + 1
    starts, ends = np.append(0, new), np.append(new, len(anchors))
    inside = first_owner[starts] == last_owner[starts]
    starts, ends = starts[inside], ends[inside]
    return starts, ends - starts, grams[anchors[starts]], names(starts, ends + window - 1)


def find_stretches(docs: DataFrame, window: int, gram: int, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """``id``, ``text_key``, ``start``, ``size``, ``anchor`` and ``name`` of the stretches of each of ``docs``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[tuple[int, int, np.ndarray]] = []  # row, place of the first word, words

            def found() -> pa.RecordBatch:
                lengths = [len(words) for _, _, words in held]
                owner = np.repeat(np.arange(len(held)), lengths)
                starts, sizes, anchors, names = stretches(np.concatenate([w for _, _, w in held]), owner, window, gram)
                owner = owner[starts]
                offsets = np.array([place for _, place, _ in held]) - np.cumsum(lengths) + lengths
                rows = pa.array(np.array([row for row, _, _ in held])[owner])
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(starts + offsets[owner]),
                     pa.array(sizes), pa.array(anchors.view(np.int64)), pa.array(names.view(np.int64))],
                    names=["id", "text_key", "start", "size", "anchor", "name"])

            total = 0
            for row, text in enumerate(batch.column(2)):
                words = word_hashes(text.as_py())
                for place in range(0, len(words) - window + 1, chunk_words):
                    held.append((row, place, words[place:place + chunk_words + window - 1]))
                    total += len(held[-1][2])
                    if total >= chunk_words:
                        yield found()
                        held.clear()
                        total = 0
            if held:
                yield found()

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text_key", "text").mapInArrow(
        find, f"id {kind}, text_key long, start long, size long, anchor long, name long")


def find_windows(docs: DataFrame, edges: DataFrame, window: int) -> DataFrame:
    """Every window of the stretches ``edges`` by itself: its ``anchor``, ``name``, place and ``known`` flag."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(2)):
                words = word_hashes(text.as_py())
                columns: list[list[np.ndarray]] = [[], [], [], []]
                for start, size, anchor, known in batch.column(3)[row].as_py():
                    places = np.arange(size)
                    names = RunNames(words[start:start + size + window - 1])(places, places + window)
                    for column, values in zip(columns, (places + start, names.view(np.int64), np.full(size, anchor, np.int64),
                                                        np.full(size, known, bool))):
                        column.append(values)
                starts = np.concatenate(columns[0])
                own = pa.array(np.full(len(starts), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), pa.array(starts),
                     *[pa.array(np.concatenate(column)) for column in columns[1:]]],
                    names=["id", "text_key", "start", "name", "anchor", "known"])

    kind = docs.schema["id"].dataType.simpleString()
    listed = edges.groupBy("id", "text_key").agg(
        F.collect_set(F.array(F.col("start"), "size", "anchor", F.col("known").cast("long"))).alias("edges"))
    joined = with_places(docs, edges, listed, "inner").select("id", "text_key", "text", "edges")
    return joined.mapInArrow(name, f"id {kind}, text_key long, start long, name long, anchor long, known boolean")


def with_places(docs: DataFrame, places: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    """Join texts with what was found in them; it is broadcast if there are few ``places``."""
    listed = listed.withColumnsRenamed({"id": "its_id", "text_key": "its_key"})
    same = F.col("id").eqNullSafe(F.col("its_id")) & (F.col("text_key") == F.col("its_key"))
    return docs.join(F.broadcast(listed) if is_small(places) else listed, same, how).drop("its_id", "its_key")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                      chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The maximal passages of which every word lies in a window of ``window`` words that also starts elsewhere.

    Returns ``id``, ``text_key`` (the text's 64-bit hash, for rows that share an id), ``start`` and
    ``end`` in words. Words are what white space in ASCII parts. Places in the same text count, and so
    do rows listed twice: each repeats the other. Null and shorter texts have no passage.
    """
    gram = min(GRAM, window)
    docs = with_document_key(docs, id_col, text_col)
    found = find_stretches(docs, window, gram, chunk_words)
    # Stored, so that the join with a very common seed can be split.
    seeds = stored(found.groupBy("anchor").count().filter("count > 1").select("anchor"), "seeds")
    seeded = stored(found.join(seeds, "anchor", "left_semi"), "seeded")

    place = F.struct("id", "text_key", "start", "size")
    kinds = stored(seeded.groupBy("anchor", "name").agg(F.count("*").alias("n"), F.min(place).alias("first")), "stretches")
    whole = seeded.join(kinds.filter("n > 1").select("anchor", "name"), ["anchor", "name"], "left_semi")

    # One of each kind of stretch stands for it where seeds are equal and stretches differ.
    mixed = kinds.groupBy("anchor").count().filter("count > 1").select("anchor")
    edges = stored(kinds.join(mixed, "anchor", "left_semi").select("first.*", "anchor", (F.col("n") > 1).alias("known")), "edges")
    windows = stored(find_windows(docs, edges, window), "windows")
    spot = F.struct("id", "text_key", "start")
    repeated = (windows.groupBy("anchor", "name").agg(F.min(spot).alias("low"), F.max(spot).alias("high"))
                .filter("low != high").select("anchor", "name"))
    single = windows.filter("not known").join(repeated, ["anchor", "name"], "left_semi")

    covered = (whole.select("id", "text_key", "start", (F.col("start") + F.col("size") + window - 1).alias("end"))
               .union(single.select("id", "text_key", "start", (F.col("start") + window).alias("end"))))
    return merged(covered)


def merged(spans: DataFrame) -> DataFrame:
    """Overlapping and touching spans of each text, united."""
    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, ends = [], [], []
            for row, (first, last) in enumerate(zip(batch.column(2), batch.column(3))):
                first, last = np.sort(first.values.to_numpy()), np.sort(last.values.to_numpy())
                # Between two united spans, all that have begun have ended.
                gaps = np.flatnonzero(first[1:] > last[:-1])
                starts.append(first[np.append(0, gaps + 1)])
                ends.append(last[np.append(gaps, len(last) - 1)])
                ids.append(np.full(len(gaps) + 1, row))
            rows = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows),
                 *[pa.array(np.concatenate(c) if c else np.empty(0, np.int64)) for c in (starts, ends)]],
                names=["id", "text_key", "start", "end"])

    kind = spans.schema["id"].dataType.simpleString()
    return (spans.groupBy("id", "text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
            .mapInArrow(unite, f"id {kind}, text_key long, start long, end long"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                             chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """``docs`` without the words of repeated passages, at every place where they occur.

    ``text_col`` becomes the words that stay, joined by one space; ``n_words`` (before) and
    ``n_removed`` are added, in place of any so named. A null text stays null, with no words.
    Rows that share an id are told apart by their texts.
    """
    spans = stored(repeated_passages(docs, id_col, text_col, window, chunk_words), "passages")
    others = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(F.col(id_col), *[F.col(c) for c in others if c != id_col]).alias("others"),
                       F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text_col).alias("text"))
    listed = spans.groupBy("id", "text_key").agg(F.collect_set(F.array("start", "end")).alias("spans"))
    joined = with_places(rows, spans, listed, "left").select("others", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                kept, seen, spans = [], 0, sorted(spans.as_py() or [])
                for part in slices(text.as_py() or "", SPACE):
                    words = part.encode().split()
                    last = 0
                    for start, end in spans:
                        if start < seen + len(words) and end > seen:
                            kept.append(b" ".join(words[last:max(0, start - seen)]))
                            last = end - seen
                    kept.append(b" ".join(words[last:]))
                    seen += len(words)
                texts.append(b" ".join(filter(None, kept)).decode() if text.is_valid else None)
                counts.append(seen)
                removed.append(sum(end - start for start, end in spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=["others", "text", "n_words", "n_removed"])

    kind = joined.schema["others"].dataType.simpleString()
    result = joined.mapInArrow(cut, f"others {kind}, text string, n_words long, n_removed long")
    named = {c: F.col("others").getField(c) for c in others} | {text_col: F.col("text")}
    return result.select(*[named[c].alias(c) for c in docs.columns if c in named], "n_words", "n_removed")


def documents_without_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document has and loses, and what is left of its text."""
    cleaned = remove_repeated_passages(read_corpus(spark, sf_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
