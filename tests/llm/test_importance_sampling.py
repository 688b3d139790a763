import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tests.llm.corpus import ODD_TEXTS, by_id, docs_of
from tripwright.llm import importance_sampling
from tripwright.llm.importance_sampling import importance_scores, rank_highest, resample_documents


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def brute(texts, target, percent):
    """Features, weight, score and rank of each text, written out from the definition."""
    found = [features(text) for text in texts]
    s, t = Counter(b for _, buckets in found for b in buckets), Counter(b for text in target for b in features(text)[1])
    S, T = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, (n_words, buckets) in enumerate(found):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    able = sorted((i for i, row in enumerate(rows) if row[4] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100]):
        rows[i][3] = rank + 1
    return rows


def texts_of(count):
    draw = random.Random(9)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("an", "OR", "é", "7")]
    return [" ".join(draw.choices(words, k=draw.randrange(60))) + draw.choice([".", " ", "!?"]) for _ in range(count)] + ODD_TEXTS


def test_matches_the_definition(spark):
    texts, target = texts_of(300), ["aan ban 7 can", None, "dan EOR aan ban"]
    for percent in (5, 100, 0):
        scored = importance_scores(docs_of(spark, texts), docs_of(spark, target))
        found = by_id(rank_highest(scored, percent))
        assert len(found) == len(texts)
        for doc_id, expected in enumerate(brute(texts, target, percent)):
            row = found[doc_id]
            assert [row.n_features, row.weight, row.score, row["rank"], row.sampled_words] == expected, doc_id


def test_slices_give_the_runs_of_the_whole_text(monkeypatch):
    text = texts_of(30)[7] * 9 + " x" * 40
    for size in (1, 2, 5, 30):
        monkeypatch.setattr(importance_sampling, "SLICE_BYTES", size)
        found = [c % 10000 for _, sums in importance_sampling.run_checksums(text) for c in sums]
        assert Counter(found) == Counter(features(text)[1])


def test_drawn_documents_resemble_the_target(spark):
    texts = texts_of(400)
    target = ["han gan fan " * 5]
    docs = docs_of(spark, texts + ["han gan fan ban " * 6] * 3).withColumnsRenamed({"id": "score", "name": "rank"})
    drawn = resample_documents(docs, docs_of(spark, target), percent=10)
    assert drawn.columns == docs.columns
    ranked = rank_highest(importance_scores(docs, docs_of(spark, target)), 10).filter("rank IS NOT NULL")
    assert sorted(r.doc_id for r in drawn.collect()) == sorted(r.doc_id for r in ranked.collect())
    assert {r.doc_id for r in drawn.collect()} >= {len(texts), len(texts) + 1, len(texts) + 2}
    assert all(r.score == f"x{r.doc_id}" for r in drawn.collect())


def test_odd_rows(spark):
    text = "one two three four five " * 5
    docs = docs_of(spark, [text, text, text, None, text], [1, 1, None, None, 2])
    found = rank_highest(importance_scores(docs, docs_of(spark, [])), 100).collect()
    assert sorted(str(r["rank"]) for r in found) == ["1", "2", "3", "4", "None"]
    empty = docs_of(spark, [])
    assert rank_highest(importance_scores(empty, docs)).count() == 0
    assert resample_documents(empty, docs).count() == resample_documents(docs, docs, percent=1).count() == 0
