import os

import sentencepiece

from tests.llm.corpus import ODD_TEXTS, by_id, docs_of
from tripwright.llm import word_memo
from tripwright.llm.token_counts import SAFE_SPACE, count_pieces, count_tokens, piece_counter
from tripwright.llm.word_memo import WordMemo

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    found = by_id(count_tokens(docs_of(spark, ODD_TEXTS), MODEL, limit=100))
    for i, text in enumerate(ODD_TEXTS):
        expected = len(library.encode(text or ""))
        assert (found[i].n_tokens, found[i].n_bytes) == (expected, len((text or "").encode())), text
        assert found[i].over_limit == (expected > 100)


def test_long_texts_are_cut_at_safe_spaces(monkeypatch):
    text = "some words  and ▁ marks " * 400
    monkeypatch.setattr(word_memo.slices, "__defaults__", (50,))
    assert len(list(word_memo.slices(text, SAFE_SPACE))) > 100
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert count_pieces(text, piece_counter(MODEL)) == len(library.encode(text))


def test_empty_table(spark):
    assert count_tokens(docs_of(spark, []), MODEL).count() == 0


def test_memo_stays_bounded():
    memo = word_memo.WordMemo(lambda words: [len(w) for w in words], limit=3)
    assert list(memo(["a", "bb", "a"])) == [1, 2, 1]
    assert list(memo(["ccc", "dddd", "a"])) == [3, 4, 1]
    assert len(memo.known) <= 3


def test_memo_stays_within_its_size():
    calls = []
    memo = WordMemo(lambda words: calls.append(len(words)) or [len(word) for word in words], limit=100_000)
    text = [f"w{i}" for i in range(2000)] + ["long" * 1000]
    for start in (0, 500, 0):
        assert list(memo(text[start:])) == [len(word) for word in text[start:]]
        assert memo.size <= 100_000 + 2001 * 300 and "long" * 1000 not in memo.known
    assert list(memo(["w7", "w7"])) == [2, 2]
