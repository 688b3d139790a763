"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Rotating two of them and
multiplying all three binds a run of three letters; adding up a text's runs
bundles them into its profile. Languages are the bundles of their labelled
texts, and a text has the language whose profile its own is closest to by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import broadcast_if_small, read_corpus, sampled, stored, with_fields

DIMENSIONS = 1024
#: Letter vectors: 0 for what is no letter, 26 for a-z, the others shared by all other letters.
SYMBOLS = 128
#: Characters that are encoded at once.
SLICE_CHARS = 1_000_000
#: Cells of a table of texts by runs, and runs that are bound at once.
CELLS, BOUND_RUNS = 2_000_000, 4096
#: Labelled documents of each language that its profile is learned from, about.
TRAINING_DOCUMENTS = 5_000
UNDETERMINED = "und"

LETTERS = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
FIRST, SECOND = np.roll(LETTERS, 2, axis=1), np.roll(LETTERS, 1, axis=1)


def symbols(text: str) -> np.ndarray:
    """The number of the letter vector of each character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    present = np.unique(points) if len(points) < 2000 else np.flatnonzero(np.bincount(points))
    table = np.zeros(int(present[-1]) + 1 if len(present) else 1, np.int32)
    for point in present.tolist():
        if chr(point).isalpha():
            table[point] = point - 96 if 97 <= point <= 122 else 27 + point * 2654435761 % 2**32 % (SYMBOLS - 27)
    return table[points]


def bundle_runs(runs: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row for each text: the sum of the vectors of its runs, which end at ``ends`` among all ``runs``.

    Texts of so many different runs that their counts would fill a large table are halved until
    they don't, so memory stays bounded in any script.
    """
    distinct = np.flatnonzero(np.bincount(runs, minlength=1)) if len(runs) else runs
    if len(ends) > 1 and len(ends) * len(distinct) > CELLS:
        half = len(ends) // 2
        cut = ends[half - 1]
        return np.concatenate([bundle_runs(runs[:cut], ends[:half]), bundle_runs(runs[cut:], ends[half:] - cut)])
    result = np.zeros((len(ends), DIMENSIONS), np.float32)
    if not len(runs):
        return result
    places = np.zeros(int(distinct[-1]) + 1, np.int32)
    places[distinct] = np.arange(len(distinct))
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    counts = np.bincount(owner * len(distinct) + places[runs], minlength=len(ends) * len(distinct))
    counts = counts.astype(np.float32).reshape(len(ends), -1)
    for start in range(0, len(distinct), BOUND_RUNS):
        part = distinct[start:start + BOUND_RUNS]
        bound = FIRST[part // SYMBOLS**2] * SECOND[part // SYMBOLS % SYMBOLS] * LETTERS[part % SYMBOLS]
        result += counts[:, start:start + BOUND_RUNS] @ bound.astype(np.float32)
    return result


def profiles(texts: list[str]) -> np.ndarray:
    """A row for each text: the bundle of its runs of three letters, all zero without letters."""
    result = np.zeros((len(texts), DIMENSIONS), np.float32)
    batch: list[tuple[int, str]] = []
    size = 0

    def add() -> None:
        # Two spaces part the texts; a run counts if its middle is a letter.
        seen = symbols("".join(f"  {part}  " for _, part in batch))
        inner = seen[1:-1] > 0
        runs = ((seen[:-2] * SYMBOLS + seen[1:-1]) * SYMBOLS + seen[2:])[inner]
        last = np.cumsum([len(part) + 4 for _, part in batch]) - 3
        np.add.at(result, [i for i, _ in batch], bundle_runs(runs, np.cumsum(inner)[last]))

    for i, text in enumerate(texts):
        text = text.lower()
        for start in range(0, len(text), SLICE_CHARS):
            batch.append((i, text[start:start + SLICE_CHARS]))
            size += len(batch[-1][1])
            if size >= SLICE_CHARS or len(batch) >= 1000:
                add()
                batch.clear()
                size = 0
    if batch:
        add()
    return result


def unit(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(lengths == 0, 1, lengths)


def learn_languages(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS,
                    text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Profiles of all labelled languages, each from a sample of about ``max_documents`` of its rows.

    Tasks bundle their own rows; only a vector for each language reaches the driver.
    Rows without text or language are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    shares = rows.groupBy("lang").agg((F.lit(float(max_documents)) / F.count("*")).alias("share"))
    rows = rows.join(broadcast_if_small(stored(shares, "languages")), "lang").filter(sampled(F.col("text"), F.col("share"))).select("text", "lang")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), object)
            vectors = unit(profiles(batch.column(0).to_pylist()))
            for language in set(languages):
                sums[language] = sums.get(language, 0) + vectors[languages == language].sum(axis=0)
        for language, vector in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()),
                 pa.array(vector.astype(np.float64))], names=["lang", "i", "value"])

    sums = (rows.mapInArrow(bundle, "lang string, i int, value double")
            .groupBy("lang", "i").agg(F.sum("value").alias("value")).collect())
    learned: dict[str, np.ndarray] = {}
    for row in sums:
        learned.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["i"]] = row["value"]
    return dict(sorted(learned.items()))


def identify_languages(docs: DataFrame, languages: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the cosine, 0 to 1) added, in place of any so named.

    A text that is null or has no letter, and any text if no language was learned,
    gets ``und`` and 0. Whole texts are read; repeated rows get equal results.
    """
    names = [*languages, UNDETERMINED]
    known = unit(np.array([*languages.values(), np.zeros(DIMENSIONS)])).astype(np.float32)
    docs = docs.drop("lang_pred", "score")
    place = docs.columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = profiles([text or "" for text in batch.column(place).to_pylist()])
            cosines = unit(vectors) @ known.T
            # Zero stands for "undetermined"; a text with letters takes a learned language.
            cosines[vectors.any(axis=1), -1] = -2 if languages else 0
            cosines[~vectors.any(axis=1), :-1] = -2
            best = cosines.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([names[i] for i in best], pa.string()),
                 pa.array(np.clip(cosines.max(axis=1), 0, 1).astype(np.float64))],
                names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, with_fields(docs.schema, lang_pred="string", score="double"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learned from the rows that aren't held out."""
    docs = read_corpus(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    languages = learn_languages(docs.filter(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), languages)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
