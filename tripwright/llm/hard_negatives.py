"""Hard negatives for embedding training, by candidate lists that clusters of anchors share.

Anchors of similar direction form a cluster. No product with one of them can exceed a bound
that only depends on a candidate's length and its angle to the cluster's centre, so each
cluster sorts the candidates by that bound once and all its anchors walk down the same list.
An anchor stops as soon as the next bound shows that nothing further down can count. Every
result is exact; the clusters only decide how far the walks go.

Candidates are dealt to tasks in blocks of fixed size. Anchors travel to the blocks, not
the other way round, and every block returns its few best rows for each.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.common import stored

#: Vector components are compared in steps of 1/256.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: Percent of a positive's score that its negatives must lie between.
RANGE = (30, 90)

#: Candidates of a block, on average, and the most that a block's numbering can tell apart.
BLOCK_ROWS, BLOCK_LIMIT = 4096, 2**14
#: Candidates that are compared between two looks at the bound, and anchors that walk together.
STEP, COMPANY = 1024, 256
#: Clusters are fitted on so many anchors at most; all anchors join one.
SAMPLE_ANCHORS, CLUSTERS = 10_000, 64
NOTHING = np.iinfo(np.int64).min


def lengths_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return lengths, vectors / np.where(lengths == 0, 1, lengths)[:, None]


def fit_centres(vectors: np.ndarray) -> np.ndarray:
    """Directions of up to CLUSTERS clusters; about 16 vectors or more share one."""
    _, directions = lengths_and_directions(vectors)
    centres = directions[:min(CLUSTERS, -(-len(directions) // 16))]
    for _ in range(8):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        lengths, moved = lengths_and_directions(sums)
        centres = np.where(lengths[:, None] > 0, moved, centres)
    return centres


def angles(directions: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centre, -1, 1))


def matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Rows of ``width`` numbers; shorter vectors are filled up with zeros."""
    result = np.zeros((len(arrays), width))
    sizes = arrays.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(arrays)), sizes)
    result[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = arrays.flatten().to_numpy()
    return result


class Candidates:
    """A block of rows that any number of anchors search."""

    def __init__(self, ids: pa.Array, labels: np.ndarray, vectors: np.ndarray):
        order = pa.compute.sort_indices(ids)
        self.ids, self.labels, self.vectors = ids.take(order), labels[order], vectors[order]
        if len(ids) > BLOCK_LIMIT or len(ids) and np.square(vectors).sum(axis=1).max() >= 2**48:
            raise ValueError("vectors are too long to be compared exactly")
        self.lengths, self.directions = lengths_and_directions(self.vectors)
        self.cluster = None

    def sort_for(self, cluster: int, centre: np.ndarray, spread: float) -> None:
        """The list that all anchors of a cluster share; its bounds hold for anchors of length 1."""
        if cluster != self.cluster:
            apart = np.maximum(0, angles(self.directions, centre) - spread)
            bounds = self.lengths * (np.cos(apart) + 1e-9)
            self.cluster, self.order = cluster, np.argsort(-bounds, kind="stable")
            self.bounds = np.append(bounds[self.order], -np.inf)

    def walk(self, anchors: np.ndarray, own: np.ndarray, labels: np.ndarray, same: np.ndarray,
             low: np.ndarray, high: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, place and score of each anchor's ``count`` best rows with a score from ``low`` to ``high``.

        ``own`` is the anchor's own place in the block, or -1. ``same`` tells whether its rows
        must have its label or another one. Equal scores go by the smaller id.
        """
        lengths = np.linalg.norm(anchors, axis=1)
        rows, keys = np.empty(0, np.int64), np.empty(0, np.int64)
        last = np.full(len(anchors), NOTHING)  # the key of the worst row that still counts
        walking = np.flatnonzero(low <= high)
        for start in range(0, len(self.order), STEP):
            needed = np.maximum(low, np.where(last == NOTHING, NOTHING, last // BLOCK_LIMIT))
            walking = walking[lengths[walking] * self.bounds[start] + 1 >= needed[walking]]
            if not len(walking):
                break
            places = self.order[start:start + STEP]
            scores = (anchors[walking] @ self.vectors[places].T).astype(np.int64)
            fits = ((scores >= needed[walking, None]) & (scores <= high[walking, None])
                    & ((self.labels[places] == labels[walking, None]) == same[walking, None])
                    & (places != own[walking, None]))
            i, j = np.nonzero(fits)
            # One number orders rows by score, then by the smaller id.
            new = scores[i, j] * BLOCK_LIMIT + (BLOCK_LIMIT - 1 - places[j])
            i = walking[i]
            better = new > last[i]
            rows, keys = np.append(rows, i[better]), np.append(keys, new[better])
            order = np.lexsort((-keys, rows))
            rows, keys = rows[order], keys[order]
            rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
            kept = rank < count[rows]
            full = rank == count[rows] - 1
            last[rows[full]] = keys[full]
            rows, keys = rows[kept], keys[kept]
        return rows, BLOCK_LIMIT - 1 - keys % BLOCK_LIMIT, keys // BLOCK_LIMIT


def comparable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole steps of 1/SCALE, one row for each id."""
    x = F.col(vector_col)
    usable = (F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull()
              & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    whole = F.transform(x, lambda c: F.floor(SCALE * c.cast("double")).cast("long"))
    rows = vectors.filter(usable).select(F.col(id_col).alias("id"), F.struct(F.col(label_col).alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")


def search(candidates: DataFrame, requests: DataFrame, centres: np.ndarray, spreads: list[float], blocks: int) -> DataFrame:
    """The best rows of ``candidates`` for each of ``requests``, over all blocks, with their ``rank``.

    A request without ``positive`` asks for the best other rows of its label, one with it for
    the best rows of other labels within RANGE of ``positive_score``.
    """
    width = centres.shape[1]
    kind, label = (candidates.schema[c].dataType.simpleString() for c in ("id", "label"))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    rows = candidates.select(block.alias("block"), F.lit(-1).alias("cluster"), "id", "label", "vector",
                             F.lit(None).cast(kind).alias("positive"), F.lit(None).cast("long").alias("positive_score"))
    asked = requests.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "cluster", "id", "label", "vector",
                            "positive", "positive_score")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current: tuple[int, Candidates | None] = (-1, None)
        codes: dict = {}  # a number for each label

        def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            """Neighbouring rows of one block and cluster, up to COMPANY anchors at once."""
            block, cluster = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(cluster) != 0)) + 1
            for start, end in zip(np.append(0, cuts).tolist(), np.append(cuts, len(block)).tolist()):
                size = COMPANY if cluster[start] >= 0 else end - start
                for first in range(start, end, size):
                    yield batch.slice(first, min(size, end - first))

        def numbers(values: pa.Array) -> np.ndarray:
            return np.array([codes.setdefault(v, len(codes)) for v in values.to_pylist()], np.int64)

        for batch in batches:
            for part in parts(batch) if batch.num_rows else ():
                number, cluster = part.column(0)[0].as_py(), part.column(1)[0].as_py()
                if cluster < 0:
                    held = [h for h in held if h.column(0)[0].as_py() == number] + [part]
                    continue
                if current[0] != number:
                    own = [h for h in held if h.column(0)[0].as_py() == number]
                    table = pa.Table.from_batches(own, part.schema).combine_chunks()
                    ids, labels, vectors = (pa.chunked_array(table.column(i).chunks, table.schema.field(i).type).combine_chunks()
                                            for i in (2, 3, 4))
                    current, held = (number, Candidates(ids, numbers(labels), matrix(vectors, width))), []
                block = current[1]
                block.sort_for(cluster, centres[cluster], spreads[cluster])
                same = part.column(5).is_null().to_numpy(zero_copy_only=False)
                score = part.column(6).fill_null(0).to_numpy()
                own = pa.compute.index_in(part.column(2), block.ids).fill_null(-1).to_numpy()
                found, places, scores = block.walk(
                    matrix(part.column(4), width), own, numbers(part.column(3)), same,
                    np.where(same, NOTHING, -(-RANGE[0] * score // 100)), np.where(same, -(NOTHING + 1), RANGE[1] * score // 100),
                    np.where(same, POSITIVES, NEGATIVES))
                found = pa.array(found)
                yield pa.RecordBatch.from_arrays(
                    [part.column(2).take(found), part.column(5).take(found), part.column(6).take(found),
                     block.ids.take(pa.array(places)), pa.array(scores)],
                    names=["anchor", "positive", "positive_score", "found", "score"])

    answers = (rows.union(asked).repartition(blocks, "block").sortWithinPartitions("block", "cluster")
               .mapInArrow(answer, f"anchor {kind}, positive {kind}, positive_score long, found {kind}, score long"))
    best = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "found"))
    return answers.withColumn("rank", best).filter(F.col("rank") <= F.when(F.col("positive").isNull(), POSITIVES).otherwise(NEGATIVES))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best POSITIVES positives, the best negatives that are clearly worse.

    ``anchors`` names rows of ``vectors`` by ``id_col``. Positives have the anchor's label,
    negatives another one and a score within RANGE percent of the positive's. A score is the
    inner product in steps of 1/SCALE; equal ones go by the smaller id. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.

    Rows without id, label or vector, and those with a null or infinite component or NaN, take no part.
    Rows that share an id count once, with the least label and vector. Shorter vectors
    are filled up with zeros. All vectors are searched, whatever the number of anchors.
    """
    rows = stored(comparable(vectors, id_col, vector_col, label_col), "vectors")
    total, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    chosen = rows.join(anchors.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi")
    sample = chosen.orderBy(F.xxhash64("id")).limit(SAMPLE_ANCHORS).select("vector").toArrow().column(0).combine_chunks()
    centres = fit_centres(matrix(sample, width or 0)) if len(sample) else np.zeros((1, width or 0))

    def join_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, directions = lengths_and_directions(matrix(batch.column(2), centres.shape[1]))
            nearest = (directions @ centres.T).argmax(axis=1)
            apart = np.arccos(np.clip((directions * centres[nearest]).sum(axis=1), -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32()), pa.array(np.where(lengths > 0, apart, 0))],
                                             names=[*batch.schema.names, "cluster", "apart"])

    kind, label = (rows.schema[c].dataType.simpleString() for c in ("id", "label"))
    placed = stored(chosen.mapInArrow(join_cluster, f"id {kind}, label {label}, vector array<bigint>, cluster int, apart double"), "anchors")
    widest = dict(map(tuple, placed.groupBy("cluster").agg(F.max("apart")).collect()))
    find = functools.partial(search, rows, centres=centres, spreads=[widest.get(i, 0.0) for i in range(len(centres))],
                             blocks=max(1, math.ceil(total / BLOCK_ROWS)))

    positives = stored(find(placed.select("*", F.lit(None).cast(kind).alias("positive"), F.lit(None).cast("long").alias("positive_score"))),
                       "positives").select(F.col("anchor").alias("id"), F.col("found").alias("positive"), F.col("score").alias("positive_score"))
    found = find(placed.join(positives, "id"))
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
