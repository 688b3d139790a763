import hashlib
from collections import defaultdict

from tests.llm.corpus import ODD_TEXTS, docs_of
from tripwright.llm import exact_dedup
from tripwright.llm.common import UPPER

LOWER = str.maketrans(UPPER, UPPER.lower())


def expected(rows):
    """(id, keep id, group size, digest) of every row, and the number of groups."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return sorted(((doc_id, max((i for i in ids if i is not None), default=None), len(ids),
                    hashlib.sha256(text.encode()).hexdigest())
                   for text, ids in groups.items() for doc_id in ids), key=str), len(groups)


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_BYTES", 8)
    texts = [*ODD_TEXTS[:5], *ODD_TEXTS[6:12], "ABC", "abc", "É", "é", "12345678", "1234567812345678", "123456781234567",
             "Same text in two rows", "same Text in two rows", "same Text in two rowz", *["many copies of one text"] * 30, "x", "x", "x"]
    ids = [*range(len(texts) - 3), 7, 7, None]
    found = exact_dedup.exact_duplicates(docs_of(spark, texts, ids)).collect()
    wanted, groups = expected(zip(ids, texts))
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == wanted
    assert sum(r.kept for r in found) == groups


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(docs_of(spark, [])).count() == 0
