"""Held-out accuracy of language and quality models on made-up text."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import ODD_TEXTS, by_id, docs_of
from tripwright.llm import language_id
from tripwright.llm.common import sampled
from tripwright.llm.language_id import identify_languages, learn_languages, profiles
from tripwright.llm.quality import learn_quality, score_quality, size_differences

SYLLABLES = {"aa": "ka to mi ré so ną".split(), "bb": "sch ung eß tz ber auf".split(), "cc": "the ing wh ou nd ea".split()}


def words(rng, language, count):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(count))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    truth = [rng.choice(list(SYLLABLES)) for _ in range(300)]
    texts = [words(rng, language, rng.randrange(5, 80)) for language in truth]
    labelled = spark.createDataFrame([*zip(texts[:150], truth), (None, "aa"), ("x", None)], "text string, lang string")
    languages = learn_languages(labelled)
    assert list(languages) == ["aa", "bb", "cc"]
    found = by_id(identify_languages(docs_of(spark, texts[150:]), languages))
    assert sum(found[i].lang_pred == truth[150 + i] for i in found) >= 0.98 * len(found)
    odd = by_id(identify_languages(docs_of(spark, ODD_TEXTS), languages))
    for i, text in enumerate(ODD_TEXTS):
        assert (odd[i].lang_pred == "und") == (not any(c.isalpha() for c in text or "")), text
        assert 0 <= odd[i].score <= 1
    assert odd[4].name is None and odd[4].id == "x4"
    assert {r.lang_pred for r in identify_languages(docs_of(spark, ["abc", None]), {}).collect()} == {"und"}


def chinese(count, length):
    rng = random.Random(4)
    return ["".join(map(chr, rng.choices(range(0x4E00, 0x9FFF), k=length))) for _ in range(count)]


def test_profiles_add_up_the_runs_of_each_text(monkeypatch):
    texts = ["", "a b", "naïve café", *chinese(5, 30), "x" * 50, "12 !"]
    expected = []
    for text in texts:
        seen = [0, 0, *language_id.symbols(text).tolist(), 0, 0]
        expected.append(sum((language_id.FIRST[a] * language_id.SECOND[b] * language_id.LETTERS[c] for a, b, c in zip(seen, seen[1:], seen[2:]) if b),
                            np.zeros(language_id.DIMENSIONS)))
    for cells in (1, 50, 10**6):
        monkeypatch.setattr(language_id, "CELLS", cells)
        assert (profiles(texts) == np.array(expected)).all()


def test_profiles_of_many_different_letters_take_bounded_memory():
    texts = chinese(1000, 1000)
    tracemalloc.start()
    profiles(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6


def test_samples_of_a_tiny_share_are_not_empty(spark):
    rows = spark.range(20_000_000).filter(sampled(F.col("id").cast("string"), F.lit(1e-6)))
    assert 5 <= rows.count() <= 45


def test_rare_languages_are_learned(spark):
    texts = [words(random.Random(i), "aa", 9) for i in range(600)] + ["schung ausberufen"] * 3
    labelled = spark.createDataFrame([(t, "aa" if i < 600 else "bb") for i, t in enumerate(texts)], "text string, lang string")
    assert list(learn_languages(labelled, max_documents=50)) == ["aa", "bb"]


@pytest.mark.parametrize("size", [400])
def test_quality_of_unseen_texts(spark, size):
    rng = random.Random(2)
    labels = [int(rng.random() < 0.7) for _ in range(size)]
    texts = [t if good else t.upper().replace(" ", "!! ") for good in labels if (t := words(rng, "cc", rng.randrange(30, 200)))]
    docs = docs_of(spark, texts)
    known = spark.createDataFrame([*enumerate(labels[:size // 2]), (None, 1), (1, None)], "doc_id long, quality int")
    model = learn_quality(docs, known)
    found = by_id(score_quality(docs, model))
    held_out = range(size // 2, size)
    assert sum((found[i].score >= 0.5) == labels[i] for i in held_out) >= 0.95 * len(held_out)
    odd = score_quality(docs_of(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)
    none = learn_quality(docs, known.filter("quality = 1"))
    assert 0 <= score_quality(docs, none).first().score <= 1


def test_quality_does_not_depend_on_length(spark):
    rng = random.Random(4)
    good = [words(rng, "cc", 100) for _ in range(400)]
    bad = [words(rng, "cc", 100).upper().replace(" ", "!! ") for _ in range(400)]
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400)], "doc_id long, quality int")
    model = learn_quality(docs_of(spark, good[:200] + bad[:200]), labels)
    texts = [" ".join(texts[200:]) for texts in (good, bad)]
    start = size_differences([text[:8000] for text in texts], model.good, model.bad)
    whole = size_differences(texts, model.good, model.bad)
    assert start[0] > 0 > start[1]
    assert all(abs(whole) > 0.7 * abs(start)), (start, whole)
