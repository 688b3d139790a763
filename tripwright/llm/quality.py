"""Text quality by compression with dictionaries of good and bad text.

A text compresses better with a dictionary built from texts like it. The difference
of the two compressed sizes, as a share of their sum, is calibrated to a probability
on labelled texts that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import read_corpus, with_fields

DICTIONARY_BYTES = 112_640
LEVEL = 3
#: Bytes that are compressed at once.
PIECE_BYTES = 8_000
#: Labelled documents of each class that are read, at most: half for the dictionary, half to calibrate.
TRAINING_DOCUMENTS = 2_000
#: Dictionaries are built from parts of this many characters.
SAMPLE_CHARS = 2_000
SAMPLES = 4_000


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def scores(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * differences + self.offset, -30, 30)))


def size_differences(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """How much smaller each text gets with the good dictionary, from -1 to 1; 0 for no text.

    Each piece is compressed by itself: further into a text its own history would
    serve in place of the dictionary, and the difference would shrink with length.
    """
    import zstandard

    def sizes(dictionary: bytes) -> np.ndarray:
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(dict_data=data, write_checksum=False, write_dict_id=False)

        def size(text: bytes) -> int:
            return sum(len(compressor.compress(text[start:start + PIECE_BYTES]))
                       for start in range(0, len(text), PIECE_BYTES))

        return np.array([size((text or "").encode()) for text in texts], float)

    with_good, with_bad = sizes(good), sizes(bad)
    return (with_bad - with_good) / np.maximum(with_bad + with_good, 1)


def fitted_slope(x: np.ndarray, y: np.ndarray, weights: np.ndarray, offset: float) -> float:
    """Slope of a logistic regression through ``offset``, by Newton steps."""
    slope = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        slope += (x @ (weights * (y - p)) - 1e-6 * slope) / ((x * x) @ (weights * p * (1 - p)) + 1e-6)
    return float(slope)


def learn_quality(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on at most ``max_documents`` labelled documents of each class.

    The documents are taken by a hash of their id, so any partitioning gives the same
    model. Rows without a label or text are left out. A class without documents gives
    a model that scores every text by the share of good labels.
    """
    import zstandard

    known = labels.select(F.col(id_col).alias("label_id"), F.col(label_col).alias("label")).dropna()
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    order = F.xxhash64("label_id", F.lit(3))
    taken = [known.filter(F.col("label") == value).orderBy(order, "label_id").limit(max_documents)
             for value in (0, 1)]
    sample = docs.join(F.broadcast(taken[0].union(taken[1])), docs[id_col] == F.col("label_id")).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), "label", (F.pmod(order, F.lit(2)) == 0).alias("fit"), order.alias("order"))
    parts = F.transform(F.sequence(F.lit(0), F.floor(F.char_length("text") / SAMPLE_CHARS).cast("int")),
                        lambda i: F.substring(F.col("text"), i * SAMPLE_CHARS + 1, F.lit(SAMPLE_CHARS)))
    dictionaries = []
    for value in (1, 0):
        rows = (sample.filter(F.col("fit") & (F.col("label") == value)).select("order", F.explode(parts).alias("part"))
                .filter("part != ''").orderBy(F.xxhash64("order", "part")).limit(SAMPLES).collect())
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, [row["part"].encode() for row in rows])
            dictionaries.append(trained.as_bytes())
        except zstandard.ZstdError:  # too little text: its bytes themselves serve as the dictionary
            dictionaries.append("".join(row["part"] for row in rows).encode()[:DICTIONARY_BYTES])
    model = QualityModel(*dictionaries)

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(size_differences(batch.column(0).to_pylist(), model.good, model.bad))],
                names=["label", "x"])

    measured = (sample.filter("not fit").select("text", F.col("label").cast("int"))
                .mapInArrow(differences, "label int, x double").collect())
    x, y = (np.array([row[k] for row in measured], float) for k in ("x", "label"))
    share = min(max(counts.get(1, 0) / max(1, sum(counts.values())), 0.01), 0.99)
    # A text that neither dictionary suits better, such as a very short one, is as good as most are.
    model.offset = float(np.log(share / (1 - share)))
    if len(set(y)) == 2:
        weights = np.where(y == 1, share / y.sum(), (1 - share) / (1 - y).sum()) * len(y)
        model.slope = fitted_slope(x, y, weights, model.offset)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` added (0 to 1, higher is better), in place of any so named.

    Whole texts are compressed. A null text counts as empty, which scores as a text
    that neither dictionary suits better. Repeated rows get equal scores.
    """
    docs = docs.drop("score")
    place = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores(size_differences(batch.column(place).to_pylist(), model.good, model.bad))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)],
                                             names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, with_fields(docs.schema, score="double"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels that aren't held out."""
    docs = read_corpus(spark, sf_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_corpus(spark, sf_dir, "labels").filter(~held_out)
    scored = score_quality(docs, learn_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
