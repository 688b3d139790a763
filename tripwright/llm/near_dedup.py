"""Near-duplicate documents by a chosen-path similarity join.

Every document has a set of five-word shingles and, for each of ``TREES`` trees, a path
of selected minwise tokens. Documents that agree on a path's first token share a node;
a node with many documents branches by the next token. Within the last nodes all
documents are compared: first by 256 bits of their tokens, then on the full sets.
Two sets with a similarity of 0.85 miss each other in all trees with a probability
below 0.0002, even where every node branches three times; two of 0.8 below 0.002.

Documents with equal sets are one class, and once documents are known to be connected
they aren't compared again, so a group of many copies costs its size and not its square.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import broadcast_if_small, read_corpus, stored, with_document_key
from tripwright.llm.components import connected_components
from tripwright.llm.word_memo import slices

WORDS = 5
#: Least similarity in hundredths.
PERCENT = 85
TREES, DEPTH = 12, 4
HASHES = 128
#: A node with more classes branches, as long as its path has a further token.
NODE_LIMIT = 300
#: Classes of a node that are compared with each other or with another such block in a task,
#: and about how many shingles they have together.
BLOCK, BLOCK_SHINGLES = 500, 1_000_000

SPACE = re.compile("[ \t-\r]")
RANDOM = np.random.default_rng(11)
FACTORS = RANDOM.integers(0, 2**32, HASHES, np.uint32) | np.uint32(1)
SHIFTS = RANDOM.integers(0, 2**32, HASHES, np.uint32)


def shingle_set(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text."""
    from xxhash import xxh3_64_intdigest

    parts = [np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
             for part in slices(text, SPACE) if (words := part.encode().lower().split())]
    if not parts:
        return np.empty(0, np.uint64)
    words = np.concatenate(parts)
    count = max(1, len(words) - WORDS + 1)
    result = np.full(count, min(len(words), WORDS), np.uint64)
    for i in range(min(len(words), WORDS)):
        result = (result ^ (result >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    result = (result ^ (result >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    result ^= result >> np.uint64(32)
    result.sort()
    return result[np.append(True, result[1:] != result[:-1])]  # several times faster than np.unique


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of HASHES hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(values), 1024):
        least = np.minimum(least, (values[start:start + 1024, None] * FACTORS + SHIFTS).min(axis=0))
    return least


def sketches(docs: DataFrame) -> DataFrame:
    """Set size, two 64-bit names of the set, minwise tokens and their bits for each of ``docs``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, tokens, bits = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py())
                least = minwise(shingles)
                sizes.append(len(shingles))
                names.append((shingles.sum(dtype=np.uint64), (shingles * (shingles | np.uint64(1))).sum(dtype=np.uint64)))
                tokens.append(least[:TREES * DEPTH].view(np.int32))
                bits.append(np.packbits([least >> 9 & 1, least >> 21 & 1]).view(np.int64))
            names = np.array(names, np.uint64).reshape(-1, 2).view(np.int64)
            bits = np.array(bits, np.int64).reshape(-1, 4)
            flat = pa.array(np.concatenate(tokens) if tokens else np.empty(0, np.int32))
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * TREES * DEPTH)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), *map(pa.array, names.T.copy()),
                 pa.ListArray.from_arrays(ends, flat), *map(pa.array, bits.T.copy())],
                names=["id", "text_key", "n", "k1", "k2", "tokens", "b0", "b1", "b2", "b3"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", "text_key").mapInArrow(
        sketch, f"id {kind}, text_key long, n long, k1 long, k2 long, tokens array<int>, "
                "b0 long, b1 long, b2 long, b3 long")


def tree_nodes(classes: DataFrame) -> DataFrame:
    """``node`` and class columns, for the nodes in which a tree's branching ends with company."""
    def node(depth: int) -> Column:
        first = F.col("tree") * DEPTH
        return F.xxhash64("tree", *[F.col("tokens")[first + i] for i in range(depth)])

    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    rows = classes.select("class", "n", "b0", "b1", "b2", "b3", "tokens", trees)
    rows = rows.select("class", "n", "b0", "b1", "b2", "b3", F.array(*[node(d + 1) for d in range(DEPTH)]).alias("path"))
    ends = []
    for depth in range(DEPTH):
        rows = rows.withColumn("node", F.col("path")[depth])
        sizes = rows.groupBy("node").count().filter("count > 1")
        shared = stored(rows.join(sizes, "node"), "nodes")
        branches = (F.col("count") > NODE_LIMIT) if depth < DEPTH - 1 else F.lit(False)
        ends.append(shared.filter(~branches).select("node", "class", "n", "b0", "b1", "b2", "b3"))
        rows = shared.filter(branches).drop("count", "node")
        if depth < DEPTH - 1 and rows.isEmpty():
            break
    return functools.reduce(DataFrame.unionByName, ends)


def most_different_bits(percent: int) -> int:
    """Token bits in which sets just similar enough differ: the average and five deviations."""
    apart = 1 - percent / 100
    return math.ceil(HASHES * apart + 5 * math.sqrt(HASHES * apart * (1.5 - apart)))


def alike(a: str, b: str, percent: int) -> Column:
    """Whether sizes and token bits allow two sets to be similar."""
    different = sum((F.bit_count(F.col(f"{a}.b{i}").bitwiseXOR(F.col(f"{b}.b{i}"))) for i in range(4)), F.lit(0))
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    return (100 * small >= percent * large) & (different <= most_different_bits(percent))


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, keep = (None, None), []
            for a, text_a, text_b in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if last[0] != a:
                    last = a, shingle_set(text_a.as_py())
                other = shingle_set(text_b.as_py())
                common = len(np.intersect1d(last[1], other, assume_unique=True))
                keep.append(100 * common >= percent * (len(last[1]) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = texts.select(F.col("class").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("class").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a long, b long")


def link_classes(nodes: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of every class that is linked with a smaller one."""
    members = stored(nodes.select("class").distinct().join(classes.select("class", "id", "text_key"), "class")
                     .withColumnsRenamed({"id": "its_id", "text_key": "its_key"}), "members")
    same = docs["id"].eqNullSafe(F.col("its_id")) & (docs["text_key"] == F.col("its_key"))
    texts = stored(docs.join(broadcast_if_small(members), same).groupBy("class").agg(F.first("text").alias("text")), "texts")

    # First each class with one leader of its nodes, which connects most of a large group.
    leaders = nodes.groupBy("node").agg(F.min(F.struct("class", "n", "b0", "b1", "b2", "b3")).alias("leader"))
    pairs = (nodes.alias("x").join(leaders, "node")
             .select(F.struct("x.class", "x.n", "x.b0", "x.b1", "x.b2", "x.b3").alias("x"), "leader")
             .filter((F.col("x.class") != F.col("leader.class")) & alike("x", "leader", percent))
             .groupBy(F.col("x.class").alias("b")).agg(F.min("leader.class").alias("a")))
    links = stored(confirmed(stored(pairs, "pairs"), texts, percent), "links")
    found = connected_components(links)

    # Then those that still have a likely partner outside their group.
    group = F.coalesce("component", "class").alias("group")
    placed = nodes.join(found, nodes["class"] == found["node"], "left").select(
        nodes["node"], "class", "n", "b0", "b1", "b2", "b3", group)
    mixed = placed.groupBy("node").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high")
    placed = stored(placed.join(mixed.select("node"), "node"), "placed")
    open_ends = placed.alias("x").join(
        placed.alias("y"), (F.col("x.node") == F.col("y.node")) & (F.col("x.group") != F.col("y.group")) & alike("x", "y", percent),
        "left_semi")
    more = compare_nodes(stored(open_ends.select("node", "class", "group", "n"), "open"), texts, percent)
    return connected_components(links.select("a", "b").union(more))


def compare_nodes(members: DataFrame, texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (``a``, ``b``) that connect the groups within each node of ``members``, found on full sets.

    A node of more than BLOCK members or BLOCK_SHINGLES shingles is cut into blocks, and every
    two blocks meet in a group of their own: all pairs are compared, while a task holds no
    more than two blocks at once, however long the texts are.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES))
    # More blocks than members would only stand empty.
    sizes = members.groupBy("node").agg(F.least(blocks, F.count("*")).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    met = (members.join(sizes, "node")
           .select("node", "class", "group", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
           .select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "class", "group"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, rows = None, []

        def links() -> pa.RecordBatch:
            pairs = np.array(connecting_pairs(rows, percent), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            for key, number, group, text in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
                if key != meeting:
                    yield links()
                    meeting, rows = key, []
                rows.append((number, group, shingle_set(text.as_py())))
        yield links()

    return (met.join(texts, "class").select("meeting", "class", "group", "text")
            .repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long"))


def connecting_pairs(rows: list[tuple[int, int, np.ndarray]], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Similar pairs of (class, group, set) rows that together join all groups that links join."""
    if len(rows) < 2:
        return []
    sizes = np.array([len(shingles) for _, _, shingles in rows])
    distinct, codes = np.unique(np.concatenate([shingles for _, _, shingles in rows]), return_inverse=True)
    ends = np.cumsum(sizes)
    groups = np.array([group for _, group, _ in rows])
    pairs = []
    for i, (number, _, _) in enumerate(rows):
        if (groups == groups[i]).all():
            continue
        own = np.zeros(len(distinct), bool)
        own[codes[ends[i] - sizes[i]:ends[i]]] = True
        common = np.add.reduceat(own[codes], ends - sizes, dtype=np.int64)
        for j in np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common)).tolist():
            if groups[j] != groups[i]:
                pairs.append((number, rows[j][0]))
                groups[groups == groups[j]] = groups[i]
    return pairs


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row for each input row: ``id_col``, ``text_key``, ``n_shingles``, ``component_id``, ``kept``.

    Words are lower-cased in A-Z; a text of one to four words is one shingle. Texts are
    linked if their sets have a Jaccard similarity of ``percent`` hundredths or more, and ``component_id``
    is the smallest id reachable over links. A null text, or one without words, is linked
    with nothing. ``kept`` marks the rows whose id is their component's. Null ids are never
    the smallest while another is there; rows that repeat an id are compared by their own texts.
    """
    docs = with_document_key(docs, id_col, text_col)
    rows = stored(sketches(docs), "sketches")
    first = F.min(F.struct("id", "text_key")).alias("first")
    classes = rows.filter("n > 0").groupBy("k1", "k2", "n").agg(
        F.min("id").alias("smallest"), first,
        *[F.first(c).alias(c) for c in ("tokens", "b0", "b1", "b2", "b3")])
    classes = stored(classes.select(F.monotonically_increasing_id().alias("class"), "k1", "k2", "n", "smallest", "first.id",
                                    "first.text_key", "tokens", "b0", "b1", "b2", "b3"), "classes")
    found = link_classes(tree_nodes(classes), classes, docs, percent)
    grouped = (classes.join(found, classes["class"] == found["node"], "left")
               .select("k1", "k2", "n", "smallest", F.coalesce("component", "class").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = grouped.join(smallest, "component").select("k1", "k2", "n", "component_id")
    result = rows.select("id", "text_key", "n", "k1", "k2").join(named, ["k1", "k2", "n"], "left")
    component = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id"))
    return result.select(F.col("id").alias(id_col), "text_key", F.col("n").alias("n_shingles"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without those linked to a smaller id, unchanged."""
    found = near_duplicates(docs, id_col, text_col, percent).filter("not kept")
    found = stored(found.select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).distinct(), "dropped")
    same = (docs[id_col].eqNullSafe(F.col("_id"))
            & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == F.col("_key")))
    return docs.join(broadcast_if_small(found), same, "left_anti")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near copies and whether it stays."""
    return near_duplicates(read_corpus(spark, sf_dir)).drop("text_key")
