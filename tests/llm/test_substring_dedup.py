import hashlib
import random

import pytest

from tests.llm.corpus import docs_of
from tripwright.llm import substring_dedup as sd


def brute(rows):
    """(id, bytes, removed, runs, digest) of each row, from all strings of 50 bytes."""
    first = {}
    for doc_id, text in rows:
        for i in range(len(text) - 49):
            key = text[i:i + 50]
            first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc_id:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield doc_id, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def made_up_texts():
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8)))
    passages = [" ".join(word() for _ in range(rng.randrange(5, 60))) for _ in range(12)]
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 300, "ab" * 200, "ab" * 100]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(20)) for _ in range(rng.randrange(1, 6))]
        parts = [p[rng.randrange(5):len(p) - rng.randrange(5)] for p in parts]
        texts.append(rng.choice(["", "\n", " - "]).join(parts))
    return texts + [texts[-1], texts[-2], texts[20] + "!" + texts[20]]


@pytest.mark.parametrize("run_size", [50, 100_000])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, run_size):
    monkeypatch.setattr(sd, "RUN_SUFFIXES", run_size)
    texts = made_up_texts()
    ids = [*range(len(texts) - 3), 30, 31, 999]
    found = sd.remove_repeated_bytes(docs_of(spark, texts, ids)).collect()
    rows = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found)
    assert rows == sorted(brute([(i, (t or "").encode()) for i, t in zip(ids, texts)]))
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in found)


def test_naming_passages_equals_comparing_pairs():
    rng = random.Random(4)
    for _ in range(300):
        gram = b"g" * sd.GRAM
        contexts = sorted({gram + bytes(rng.choice(b"aaaaaaaaaaab") for _ in range(24)) + bytes(rng.choice(b"aaaaaaaaaab") for _ in range(24))
                           for _ in range(12)})
        contexts += [c[:40] + sd.OUTSIDE * 10 + c[50:60] + sd.OUTSIDE * 14 for c in contexts[:3]]
        least = [rng.randrange(9) for _ in contexts]
        assert sd.reaches(contexts, least) == sd.reaches_of_many(contexts, least)


def test_merging_equals_sorting():
    rng = random.Random(2)
    lists = [sorted(bytes(rng.choice(b"ab") for _ in range(12)) for _ in range(rng.randrange(1, 60))) for _ in range(7)]
    runs = []
    for number, suffixes in enumerate(lists):
        shared = [sd.common_prefix(a, b, 0) for a, b in zip([b"", *suffixes], suffixes)]
        rests = [s[n:] for s, n in zip(suffixes, shared)]
        runs.append(sd.Run(bytes(shared), bytes(map(len, rests)), b"".join(rests), number))
    found = list(sd.merged(runs))
    assert [s for s, *_ in found] == sorted(sum(lists, []))
    assert [known for _, known, *_ in found[1:]] == [sd.common_prefix(a[0], b[0], 0) for a, b in zip(found, found[1:])]


def test_empty_table(spark):
    assert sd.remove_repeated_bytes(docs_of(spark, [])).count() == 0
