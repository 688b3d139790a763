import random
from collections import Counter

from tests.llm.corpus import ODD_TEXTS, by_id, docs_of
from tripwright.llm.passage_dedup import remove_repeated_passages


def brute(texts, window):
    """Words, number of words and number of removed words of each text, from a count of all windows."""
    split = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(words[i:i + window]) for words in split for i in range(len(words) - window + 1))
    for words in split:
        gone = {i + j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for j in range(window)}
        yield b" ".join(word for i, word in enumerate(words) if i not in gone).decode(), len(words), len(gone)


def check(spark, texts, window=35, **options):
    found = by_id(remove_repeated_passages(docs_of(spark, texts), window=window, **options))
    assert len(found) == len(texts)
    for doc_id, (text, n_words, n_removed) in enumerate(brute(texts, window)):
        row = found[doc_id]
        assert (row.text or "", row.n_words, row.n_removed) == (text, n_words, n_removed), doc_id
        assert (row.text is None) == (texts[doc_id] is None) and row.id == f"x{doc_id}"


def test_matches_a_count_of_all_windows(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passages = [draw.choices(words, k=draw.choice([34, 35, 36, 50, 120])) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = [draw.choices(words, k=draw.randrange(60))]
        for passage in draw.choices(passages, k=draw.randrange(4)):
            begin = draw.randrange(20) * draw.randrange(2)
            parts += [passage[begin:], draw.choices(words, k=draw.randrange(40))]
        texts.append(" ".join(word for part in parts for word in part))
    check(spark, texts + texts[:5] + [None, "", " ".join(passages[4] * 3), "same " * 200, "same " * 34])


def test_few_words_and_short_windows(spark):
    draw = random.Random(5)
    check(spark, [" ".join(draw.choices("abc", k=draw.randrange(60))) for _ in range(80)], window=9)


def test_odd_texts(spark):
    check(spark, ODD_TEXTS + ODD_TEXTS[::-1], window=4)


def test_long_texts_are_cut_without_loss(spark):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(5000)]
    long = draw.choices(words, k=300_000)
    check(spark, [" ".join(long), " ".join(long[1000:250_000]), " ".join(long[120_000:120_034]), " ".join(draw.choices(words, k=900))])
    # In chunks of a few words, the stretches of equal passages are cut at different places.
    check(spark, [" ".join(long[:900]), " ".join(long[37:700]), " ".join(long[430:480] + long[:20])], chunk_words=100)


def test_repeated_rows_and_clashing_names(spark):
    text = " ".join(f"v{i}" for i in range(50))
    docs = docs_of(spark, [text, text, "other " + text[:40], None], [1, 1, 1, None])
    docs = docs.withColumnsRenamed({"name": "n_words", "id": "text_key"})
    found = remove_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "text_key", "n_words", "n_removed"]
    assert sorted((r.n_words, r.n_removed) for r in found.collect())[0] == (0, 0)
    assert sorted(r.n_removed for r in found.collect()) == [0, 0, 50, 50]
    assert remove_repeated_passages(docs_of(spark, [])).count() == 0
