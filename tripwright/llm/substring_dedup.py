"""Repeated passages of bytes, found by a distributed merge sort of suffixes.

Every passage of PASSAGE bytes holds an anchor: the place in it whose next GRAM bytes have
the least hash. Equal passages have equal anchors, so only suffixes at anchors need sorting,
and of those only the ones whose first GRAM bytes occur in another document.

Tasks sort their own suffixes into runs and exchange them front-coded: each suffix carries
the length of the prefix it shares with the one before it, and the rest. Receivers merge the
runs with a loser tree that compares two suffixes only behind the prefix that both are known
to share with the last one put out. In sorted order, suffixes with equal beginnings are
neighbours, and their surroundings tell which passages are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import broadcast_if_small, read_corpus, stored

PASSAGE, GRAM = 50, 26
#: Passages that share an anchor start up to so many bytes before it.
REACH = PASSAGE - GRAM
#: Fills up what lies outside a text; no UTF-8 text has this byte.
OUTSIDE = b"\xff"
#: Suffixes of a sorted run, and bytes of text whose anchors travel together.
RUN_SUFFIXES, PACK_BYTES = 200_000, 8_000_000
#: So many different surroundings of an anchor are compared in pairs.
FEW = 8

BASE = 0x9E3779B97F4A7C15


def power(n: int) -> np.uint64:
    return np.uint64(pow(BASE, n, 2**64))


def slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:len(values) - width + span], values[width - span:]) if span < width else values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text's anchors and the hashes of the GRAM bytes there."""
    if len(text) < PASSAGE:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    one = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    two = one[:-1] * power(1) + one[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    sixteen = eight[:-8] * power(8) + eight[8:]
    count = len(text) - GRAM + 1
    grams = (sixteen[:count] * power(8) + eight[16:16 + count]) * power(2) + two[24:24 + count]
    grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    least = slide(grams, REACH + 1, np.minimum)
    around = np.concatenate([np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)])
    places = np.flatnonzero(slide(around, REACH + 1, np.maximum) == grams)
    return places, grams[places]


def gram_keys(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32 bits of the hash; more data come with more buckets, so chance hits stay rare."""
    return ((grams >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | grams & np.uint64(2**32 - 1)).astype(np.int64)


def lists(values: np.ndarray, firsts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(firsts, len(values)).astype(np.int32)), pa.array(values))


OWNED = "bucket int, docs array<long>, found array<long>"


def owned(docs: np.ndarray, found: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Values and the document of each, in a row for each bucket of documents."""
    numbers = docs % buckets
    order = np.lexsort((docs, numbers))
    names, firsts = np.unique(numbers[order], return_index=True)
    return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), lists(docs[order], firsts), lists(found[order], firsts)],
                                      names=["bucket", "docs", "found"])


def by_document(rows: DataFrame, buckets: int) -> DataFrame:
    """``doc`` and all values ``found`` for it, from rows of ``owned``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket = [], None

        def documents() -> pa.RecordBatch:
            docs, found = (np.concatenate(c) for c in zip(*held))
            order = np.argsort(docs, kind="stable")
            names, firsts = np.unique(docs[order], return_index=True)
            return pa.RecordBatch.from_arrays([pa.array(names), lists(found[order], firsts)], names=["doc", "found"])

        for batch in batches:
            for i, number in enumerate(batch.column(0).to_pylist()):
                if number != bucket and held:
                    yield documents()
                    held.clear()
                bucket = number
                held.append(tuple(batch.column(c)[i].values.to_numpy() for c in (1, 2)))
        if held:
            yield documents()

    return (rows.repartition(buckets, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(gather, "doc long, found array<long>"))


def shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows of ``owned`` with the keys of the anchors that may occur in another document too."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, np.ndarray]] = []
        size = 0

        def packed() -> pa.RecordBatch:
            keys = np.concatenate([keys for _, keys in found])
            owners = np.repeat(np.array([doc for doc, _ in found], np.int64), [len(keys) for _, keys in found])
            order = np.argsort(keys >> 32, kind="stable")
            keys, owners = keys[order], owners[order]
            # Of each document's keys in a bucket, the document is sent once.
            first = np.flatnonzero(np.diff(owners, prepend=~owners[:1]) | np.diff(keys >> 32, prepend=-1))
            numbers, starts = np.unique(keys >> 32, return_index=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(numbers.astype(np.int32)), lists(owners[first], np.searchsorted(first, starts)),
                 lists(np.diff(first, append=len(keys)).astype(np.int32), np.searchsorted(first, starts)),
                 lists(keys.astype(np.uint32).view(np.int32), starts)], names=["bucket", "docs", "counts", "low"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_py()
                keys = np.unique(gram_keys(anchors(data)[1], buckets))
                if len(keys):
                    found.append((doc, keys))
                size += len(data)
                if size >= PACK_BYTES and found:
                    yield packed()
                    found, size = [], 0
        if found:
            yield packed()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket = [], None

        def repeated() -> pa.RecordBatch:
            owners, counts, low = (np.concatenate(c) for c in zip(*held))
            owners = np.repeat(owners, counts)
            order = np.lexsort((owners, low))
            owners, low = owners[order], low[order]
            starts = np.flatnonzero(np.diff(low, prepend=~low[:1]))
            ends = np.append(starts[1:], len(low))
            shared = np.repeat(owners[starts] != owners[ends - 1], ends - starts)
            return owned(owners[shared], low[shared].view(np.uint32).astype(np.int64) | bucket << 32, buckets)

        for batch in batches:
            for i, number in enumerate(batch.column(0).to_pylist()):
                if number != bucket and held:
                    yield repeated()
                    held.clear()
                bucket = number
                held.append(tuple(batch.column(c)[i].values.to_numpy() for c in (1, 2, 3)))
        if held:
            yield repeated()

    packs = docs.select("doc", "bytes").mapInArrow(pack, "bucket int, docs array<long>, counts array<int>, low array<int>")
    return (packs.repartition(buckets, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(match, OWNED))


RUN = "part int, shared binary, lengths binary, rests binary, ids binary, docs binary, places binary"


def squeezed(numbers: list[int]) -> bytes:
    """Compressed numbers, byte by byte: their upper bytes are mostly alike."""
    return zstandard.compress(np.array(numbers, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes())


def unsqueezed(data: bytes) -> list[int]:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.int64).ravel().tolist()


def sorted_runs(docs: DataFrame, parts: int) -> DataFrame:
    """Front-coded sorted runs of the suffixes at the shared anchors, cut into ``parts`` by their first bytes' hash."""
    buckets = parts

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, bytes, int, int, int]] = []

        def front_coded() -> pa.RecordBatch:
            rows.sort()
            columns: dict[int, tuple[bytearray, bytearray, list, list, list, list]] = {}
            last: dict[int, bytes] = {}
            for part, suffix, number, doc, place in rows:
                shared, lengths, rests, ids, owners, places = columns.setdefault(part, (bytearray(), bytearray(), [], [], [], []))
                same = common_prefix(last.get(part, b""), suffix, 0)
                last[part] = suffix
                shared.append(same)
                lengths.append(len(suffix) - same)
                rests.append(suffix[same:])
                ids.append(number)
                owners.append(doc)
                places.append(place)
            return pa.RecordBatch.from_pylist(
                [{"part": part, "shared": bytes(c[0]), "lengths": bytes(c[1]), "rests": zstandard.compress(b"".join(c[2])),
                  "ids": squeezed(c[3]), "docs": squeezed(c[4]), "places": squeezed(c[5])} for part, c in columns.items()],
                schema=pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in ("shared", "lengths", "rests", "ids", "docs", "places"))]))

        for batch in batches:
            for number, doc, text, keys in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
                places, grams = anchors(text)
                own = gram_keys(grams, buckets)
                wanted = np.isin(own, keys.values.to_numpy())
                padded = OUTSIDE * REACH + text + OUTSIDE * REACH
                for place, part in zip(places[wanted].tolist(), (own[wanted] >> 32).tolist()):
                    at = place + REACH
                    rows.append((part, padded[at:at + PASSAGE] + padded[place:at][::-1], number, doc, place))
                if len(rows) >= RUN_SUFFIXES:
                    yield front_coded()
                    rows.clear()
        if rows:
            yield front_coded()

    return docs.select("id", "row", "bytes", "keys").mapInArrow(runs, RUN)


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two suffixes that agree on ``known`` bytes."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    differ = int.from_bytes(a[known:end], "big") ^ int.from_bytes(b[known:end], "big")
    return end - (differ.bit_length() + 7) // 8


class Run:
    """A front-coded run: its current suffix, and what that shares with the last suffix put out."""

    def __init__(self, shared: bytes, lengths: bytes, rests: bytes, number: int):
        self.shared, self.lengths, self.rests, self.number = shared, lengths, rests, number
        self.row, self.at, self.suffix, self.known = -1, 0, b"", 0
        self.step()

    def step(self) -> None:
        self.row += 1
        if self.row == len(self.shared):
            self.suffix = None
            return
        self.known = self.shared[self.row]
        end = self.at + self.lengths[self.row]
        self.suffix = self.suffix[:self.known] + self.rests[self.at:end]
        self.at = end


def beats(a: Run, b: Run) -> bool:
    """Whether a's suffix comes first; the loser learns what it shares with the winner."""
    if a.suffix is None or b.suffix is None:
        return b.suffix is None
    if a.known != b.known:  # the one that shares more with the last suffix put out is smaller
        return a.known > b.known
    shared = common_prefix(a.suffix, b.suffix, a.known)
    first = a.suffix[shared:shared + 1] <= b.suffix[shared:shared + 1]
    (b if first else a).known = shared
    return first


def merged(runs: list[Run]) -> Iterator[tuple[bytes, int, int, int]]:
    """(suffix, prefix shared with the one before, run, row) in sorted order, by a loser tree."""
    width = 1 << max(0, len(runs) - 1).bit_length()
    players = runs + [Run(b"", b"", b"", -1) for _ in range(width - len(runs))]
    losers: list[Run | None] = [None] * width
    level = players
    while len(level) > 1:
        half = len(level) // 2
        winners = []
        for i in range(half):
            a, b = level[2 * i], level[2 * i + 1]
            first = beats(a, b)
            losers[half + i] = b if first else a
            winners.append(a if first else b)
        level = winners
    winner, slot = level[0], {id(player): width + i for i, player in enumerate(players)}
    while winner.suffix is not None:
        yield winner.suffix, winner.known, winner.number, winner.row
        winner.step()
        node = slot[id(winner)] // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def repeated_spans(suffixes: list[bytes], ids: list[int], places: list[int]) -> Iterator[tuple[int, int, int]]:
    """(number, start, end) of what these suffixes with equal first bytes repeat of a smaller id.

    They are sorted, and hold what follows an anchor, then what precedes it, backwards.
    """
    contexts: list[bytes] = []
    least: list[int] = []
    which: list[int] = []
    for suffix, number in zip(suffixes, ids):
        if contexts and suffix == contexts[-1]:
            least[-1] = min(least[-1], number)
        else:
            contexts.append(suffix)
            least.append(number)
        which.append(len(contexts) - 1)
    reach = reaches(contexts, least) if len(contexts) <= FEW else reaches_of_many(contexts, least)
    for i, number in enumerate(ids):
        found = reach[which[i]]
        if least[which[i]] < number:  # the whole surroundings are repeated
            suffix = contexts[which[i]]
            found = (inside(suffix[PASSAGE:]), PASSAGE - inside(suffix[:PASSAGE]))
        if found and found[0] >= found[1]:
            yield i, places[i] - found[0], places[i] - found[1] + PASSAGE


def inside(part: bytes) -> int:
    return len(part.rstrip(OUTSIDE))


def reaches(contexts: list[bytes], least: list[int]) -> list[tuple[int, int] | None]:
    """How far before the anchor the first and the last passage start that a smaller id has, too."""
    result = []
    for a, own in zip(contexts, least):
        first, last = -1, PASSAGE
        for b, other in zip(contexts, least):
            if other < own:
                after = min(common_prefix(a[:PASSAGE], b[:PASSAGE], GRAM), inside(a[:PASSAGE]))
                before = min(common_prefix(a[PASSAGE:], b[PASSAGE:], 0), inside(a[PASSAGE:]))
                if before + after >= PASSAGE:
                    first, last = max(first, before), min(last, PASSAGE - after)
        result.append((first, last) if first >= 0 else None)
    return result


def reaches_of_many(contexts: list[bytes], least: list[int]) -> list[tuple[int, int] | None]:
    """The same for any number of contexts, by naming their passages instead of comparing pairs."""
    ids = np.array(least)
    around = np.frombuffer(b"".join(s[:PASSAGE - 1:-1] + s[:PASSAGE] for s in contexts), np.uint8).reshape(len(contexts), -1)
    first, last = np.full(len(ids), -1), np.full(len(ids), -1)
    for j in range(REACH + 1):
        passages = np.ascontiguousarray(around[:, REACH - j:REACH - j + PASSAGE])
        whole = (passages[:, 0] != 255) & (passages[:, -1] != 255)
        names, which = np.unique(passages.view(f"V{PASSAGE}").ravel(), return_inverse=True)
        smallest = np.full(len(names), np.iinfo(np.int64).max)
        np.minimum.at(smallest, which, ids)
        hit = whole & (smallest[which] < ids)
        first[hit] = j
        last[hit & (last < 0)] = j
    return [(a, b) if a >= 0 else None for a, b in zip(first.tolist(), last.tolist())]


def merge_runs(runs: DataFrame, parts: int) -> DataFrame:
    """Rows of ``owned`` with the spans (start and end as the halves of a long) that smaller ids have too."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = [], None

        def spans() -> pa.RecordBatch:
            ids, docs, places = ([unsqueezed(row[c].as_py()) for row in held] for c in (3, 4, 5))
            owners, values, group = [], [], []

            def close() -> None:
                own = [ids[run][row] for _, run, row in group]
                if min(own) == max(own):
                    return
                at = [places[run][row] for _, run, row in group]
                for i, start, end in repeated_spans([s for s, _, _ in group], own, at):
                    owners.append(docs[group[i][1]][group[i][2]])
                    values.append(start << 32 | end)

            for suffix, known, run, row in merged([Run(row[0].as_py(), row[1].as_py(), zstandard.decompress(row[2].as_py()), i)
                                                    for i, row in enumerate(held)]):
                if known < GRAM and group:
                    close()
                    group.clear()
                group.append((suffix, run, row))
            if group:
                close()
            return owned(np.array(owners, np.int64), np.array(values, np.int64), parts)

        for batch in batches:
            for i, number in enumerate(batch.column(0).to_pylist()):
                if number != part and held:
                    yield spans()
                    held.clear()
                part = number
                held.append([batch.column(c)[i] for c in range(1, 7)])
        if held:
            yield spans()

    return runs.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(merge, OWNED)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each input row: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``kept``.

    A byte is removed if it lies in a string of 50 bytes that also starts in a document with a
    smaller id; ``kept`` holds the other bytes and ``n_spans`` counts the removed runs. Ids are
    integers. Rows that share an id never remove from each other; a null id is larger than all
    others. A null text counts as empty. Other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("own_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"),
                       F.xxhash64(F.col(id_col), text).alias("doc"), text.cast("binary").alias("bytes"))
    keys = stored(by_document(shared_anchors(rows, parts), parts).withColumnRenamed("found", "keys"), "anchors")
    names = keys.select("doc")
    sharing = rows.join(broadcast_if_small(names), "doc").join(keys, "doc")
    # Row numbers are dense, so they take less room beside each suffix than hashes.
    sharing = stored(sharing.select(F.monotonically_increasing_id().alias("row"), "own_id", "id", "bytes", "keys"), "sharing")
    spans = by_document(merge_runs(sorted_runs(sharing, parts), parts), parts).withColumnsRenamed({"doc": "row", "found": "spans"})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, counts = [], [], []
            for data, found in zip(batch.column(1).to_pylist(), batch.column(2)):
                parts, end, count = [], 0, 0
                values = np.sort(found.values.to_numpy()) if found.is_valid else np.empty(0, np.int64)
                for start, stop in zip((values >> 32).tolist(), (values & 2**32 - 1).tolist()):
                    if start > end or not count:
                        parts.append(data[end:start])
                        count += 1
                    end = max(end, stop)
                parts.append(data[end:])
                kept.append(b"".join(parts))
                removed.append(len(data) - len(kept[-1]))
                counts.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(counts, pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
                names=["own_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = rows.schema["own_id"].dataType.simpleString()
    shortened = sharing.join(spans, "row", "left").select("own_id", "bytes", "spans").mapInArrow(
        cut, f"own_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    whole = rows.join(broadcast_if_small(names), "doc", "left_anti").select(
        "own_id", F.octet_length("bytes").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2("bytes", 256).alias("kept_sha256"), F.col("bytes").alias("kept"))
    return shortened.union(whole).withColumnRenamed("own_id", id_col)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and the digest of the rest."""
    return remove_repeated_bytes(read_corpus(spark, sf_dir)).drop("kept")
