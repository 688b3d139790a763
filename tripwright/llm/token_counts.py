"""Exact token counts of whole texts under a sentencepiece model."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import read_corpus
from tripwright.llm.word_memo import WordMemo, slices

#: A single space between two other characters; the model writes spaces as U+2581.
SAFE_SPACE = re.compile("(?<=[^ ▁]) (?=[^ ▁])")


@functools.cache
def piece_counter(model: str) -> WordMemo:
    """Lengths of the encodings of words, one memo for each Python worker."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    return WordMemo(lambda words: [len(ids) for ids in processor.encode(words, num_threads=1)])


def count_pieces(text: str, counter: WordMemo) -> int:
    """Tokens of one text.

    The model puts a space mark before the text and every word, and no piece
    holds a mark after another character, so a text may be cut at single
    spaces: the mark that each part gets stands for the space taken out.
    """
    if not text:
        return 0
    plain = "  " not in text and "▁" not in text and text[0] != " " and text[-1] != " "
    return sum(sum(counter(part.split(" ") if plain else SAFE_SPACE.split(part)))
               for part in slices(text, SAFE_SPACE))


def count_tokens(docs: DataFrame, model: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row.

    Only lengths leave the Arrow function. Texts are never cut short: long ones
    are encoded in slices that end at safe spaces. A null text counts as empty
    (no tokens); repeated rows each get their own result; other columns are ignored.
    """
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model)
        for batch in batches:
            counts = [count_pieces(text.as_py(), counter) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(lengths, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under the 32k-piece model, and which exceed 4096."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_corpus(spark, sf_dir), model)
