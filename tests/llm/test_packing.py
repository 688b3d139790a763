import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import ODD_TEXTS, docs_of
from tripwright.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, ids, capacity):
    """Every document's ids are whole, in order, and gapless in their sequences."""
    library = Tokenizer.from_file(TOKENIZER)
    expected = sorted((i, *piece) for i, t in zip(ids, texts) for piece in pieces_of(library, t, capacity))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def pieces_of(library, text, capacity):
    ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
    for piece, start in enumerate(range(0, len(ids), capacity)):
        part = ids[start:start + capacity]
        yield piece, start, len(part), zlib.crc32(part.tobytes())


@pytest.mark.parametrize("capacity", [64, 2048])
def test_every_document_is_packed_whole(spark, capacity):
    texts = ODD_TEXTS + ["some words here " * n for n in range(40)]
    ids = [*range(len(texts) - 2), 3, 3]
    rows = packing.pack_documents(docs_of(spark, texts, ids), TOKENIZER, capacity).collect()
    used = check(rows, texts, ids, capacity)
    tokens = sum(r.length for r in rows)
    assert used <= 1.05 * tokens / capacity + 1


def test_tasks_merge_their_open_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "BINS_PER_TASK", 10)
    texts = ["a few words " * (1 + n % 5) for n in range(200)]
    rows = packing.pack_documents(docs_of(spark, texts, parts=20), TOKENIZER, 256).collect()
    used = check(rows, texts, range(200), 256)
    assert used <= 1.1 * sum(r.length for r in rows) / 256 + 1


def test_best_fit_takes_the_fullest_bin():
    bins = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert [sorted(b) for b in bins] == [[0, 2], [1, 3, 4]]


def test_empty_table(spark):
    assert packing.pack_documents(docs_of(spark, []), TOKENIZER).count() == 0
