"""Best-fit packing of tokenised documents into fixed-length training sequences.

Tasks pack their own documents first. Sequences that are nearly full are done;
the others become items of a further round with fewer tasks, until one task's
worth is left or a round no longer helps. Each sequence travels as one row with
its members, so no step gathers more than ``BINS_PER_TASK`` rows in a task.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import read_corpus, stored
from tripwright.llm.word_memo import WordMemo, slices

CAPACITY = 2048
#: Sequences with at least this share of their room used are done.
NEARLY_FULL = 0.99
#: Pieces or open sequences packed together.
BINS_PER_TASK = 100_000
SPACE = re.compile(" ")
#: Marks that may follow a word's letters; no apostrophe, which can begin a contraction.
MARKS = ".,;:!?%$&*#)|"


@functools.cache
def word_encoder(tokenizer: str) -> WordMemo:
    """Token ids of words as little-endian unsigned 32-bit bytes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer)
    vocabulary = encoder.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in
                encoder.encode_batch_fast(texts, add_special_tokens=False)]

    def letters(words: list[str]) -> list[bytes]:
        """Words of letters only, many to a call: each ends with its one end-of-word token."""
        joined = [" ".join(words[i:i + 64]) for i in range(0, len(words), 64)]
        ids = np.concatenate(ids_of(joined))
        ends = (4 * (np.flatnonzero(ends_word[ids]) + 1)).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    known_letters = WordMemo(letters)
    known_others = WordMemo(lambda words: [ids.tobytes() for ids in ids_of(words)])
    return WordMemo(lambda words: encode_in_parts(words, known_letters, known_others))


def encode_in_parts(words: list[str], letters: WordMemo, others: WordMemo) -> list[bytes]:
    """Encode words by their letters and the marks after them.

    The tokenizer lower-cases and splits letters from marks, so "The", "the," and
    "the." share one encoding. Words of another form are encoded whole.
    """
    stems = [word.rstrip(MARKS) for word in words]
    # Lower-casing may add marks, and that of sigma depends on its place.
    plain = [stem.isalpha() and stem.lower().isalpha() and "Σ" not in stem for stem in stems]
    heads = letters([stem.lower() for stem, is_plain in zip(stems, plain) if is_plain])
    tails = others([word[len(stem):] if is_plain else word
                    for word, stem, is_plain in zip(words, stems, plain)])
    return [next(heads) + tail if is_plain else tail for tail, is_plain in zip(tails, plain)]


def token_bytes(text: str, encoder: WordMemo, end_id: int = 0) -> bytes:
    """Ids of a text and the closing id. The tokenizer drops white space, so words encode apart."""
    ids = [b"".join(encoder(part.split(" "))) for part in slices(text, SPACE)]
    return b"".join([*ids, end_id.to_bytes(4, "little")])


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: largest items first, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[number].append(item)
        else:
            room, number = capacity, len(bins)
            bins.append([item])
        if left := room - size:
            by_room[left].append(number)
            rooms |= 1 << left
    return bins


MEMBER = ("doc_id", "piece", "start", "length", "ids_crc32", "offset")


def bin_batch(items: list[np.ndarray], ids: pa.Array, firsts: np.ndarray, sizes: np.ndarray,
              capacity: int) -> pa.RecordBatch:
    """Pack items and return a row for each bin.

    Item i has ``sizes[i]`` tokens and the members ``firsts[i]`` to ``firsts[i + 1]``
    of ``items`` (the columns of MEMBER after the id) and ``ids``.
    """
    bins = best_fit(sizes, capacity)
    order = np.array([i for members in bins for i in members], np.int64)
    counts = np.diff(firsts)[order]
    rows = (np.repeat(firsts[:-1][order] - np.cumsum(counts) + counts, counts)
            + np.arange(counts.sum()))
    per_bin = np.array([len(members) for members in bins], np.int64)
    begins = np.cumsum(sizes[order]) - sizes[order]
    bin_first = np.cumsum(per_bin) - per_bin
    begins -= np.repeat(begins[bin_first], per_bin)
    columns = [column[rows] for column in items]
    columns[-1] = columns[-1] + np.repeat(begins, counts)
    members = pa.StructArray.from_arrays([ids.take(pa.array(rows)), *map(pa.array, columns)],
                                         names=list(MEMBER))
    ends = np.concatenate([[0], np.cumsum(np.add.reduceat(counts, bin_first))])
    used = np.add.reduceat(sizes[order], bin_first)
    return pa.RecordBatch.from_arrays(
        [pa.array(used), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), members)],
        names=["used", "members"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns a row for each piece: ``id_col``, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` of its ids, ``sequence_id`` and
    ``offset`` in the sequence. Only documents longer than a sequence are cut. A
    null or empty text still has its closing id, so it takes one token. Repeated
    rows are packed as often as they appear; other columns are ignored.
    """
    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        ids: list = []
        pieces: list[tuple[int, int, int, int]] = []
        id_type = None

        def packed() -> pa.RecordBatch:
            columns = [np.array(c, np.int64) for c in zip(*pieces)]
            return bin_batch([*columns, np.zeros(len(pieces), np.int64)], pa.array(ids, id_type),
                             np.arange(len(pieces) + 1), columns[2], capacity)

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = token_bytes(text.as_py() or "", encoder)
                for piece, start in enumerate(range(0, len(data) // 4, capacity)):
                    part = data[4 * start:4 * (start + capacity)]
                    ids.append(doc_id)
                    pieces.append((piece, start, len(part) // 4, zlib.crc32(part)))
                    if len(pieces) >= BINS_PER_TASK:
                        yield packed()
                        ids.clear()
                        pieces.clear()
        if pieces:
            yield packed()

    def later_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            lists = table.column("members").chunk(0)
            flat = lists.flatten()
            lengths = lists.value_lengths().to_numpy()
            columns = [flat.field(i).to_numpy() for i in range(1, len(MEMBER))]
            return bin_batch(columns, flat.field(0), np.concatenate([[0], np.cumsum(lengths)]),
                             table.column("used").to_numpy(), capacity)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= BINS_PER_TASK:
                yield packed()
                held.clear()
        if held:
            yield packed()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = (f"used long, members array<struct<doc_id: {kind}, piece: long, start: long, "
              "length: long, ids_crc32: long, offset: long>>")
    bins = stored(rows.mapInArrow(first_round, schema), "packed")
    full = F.col("used") >= int(NEARLY_FULL * capacity)
    done, left = bins.filter(full), bins.filter(~full)
    count = left.count()
    while count > 1:
        tasks = -(-count // BINS_PER_TASK)
        bins = stored(left.repartition(tasks).mapInArrow(later_round, schema), "packed")
        done, left = done.unionByName(bins.filter(full)), bins.filter(~full)
        before, count = count, left.count()
        if tasks == 1 or count > 0.99 * before:
            break
    sequences = done.unionByName(left).select(
        F.monotonically_increasing_id().alias("sequence_id"), "members")
    placed = sequences.select("sequence_id", F.inline("members"))
    return placed.select(F.col("doc_id").alias(id_col), F.col("piece").cast("int").alias("piece"),
                         "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document placed in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_corpus(spark, sf_dir), tokenizer)
