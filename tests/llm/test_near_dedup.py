import random
from collections import defaultdict

from tests.llm.corpus import by_id, docs_of
from tripwright.llm import near_dedup
from tripwright.llm.components import connected_components


def sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(texts):
    """Smallest document reachable over links, by comparing all pairs."""
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    all_sets = [sets(t) for t in texts]
    for i, a in enumerate(all_sets):
        for j in range(i):
            b = all_sets[j]
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [(len(s), root(i)) for i, s in enumerate(all_sets)]


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", "  \n", "two words", "Two\tWORDS", "a b c d", "a b c d e", "É x y z w v", "é x y z w v"]
    for _ in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([30, 120, 400]))]
        texts += [edited(rng, base, rng.randrange(1 + len(base) // 40)) for _ in range(4)]
    base = [f"c{i}" for i in range(200)]
    return texts + [edited(rng, base, rng.randrange(10)) for _ in range(80)]


def test_groups_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_LIMIT", 20)
    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    texts = made_up_texts()
    found = by_id(near_dedup.near_duplicates(docs_of(spark, texts)))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == brute(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_long_texts_meet_in_small_blocks(spark, monkeypatch):
    """Made-up texts of 3,000 words, each like the next one only: blocks hold few of them, no link is lost."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 7000)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join([*words[200 * i:], *[f"x{j}" for j in range(200 * i)]]) for i in range(12)]
    members = spark.createDataFrame([(1, i, i, 2996) for i in range(12)], "node long, class long, group long, n long")
    links = near_dedup.compare_nodes(members, spark.createDataFrame(list(enumerate(texts)), "class long, text string"))
    assert {(min(link), max(link)) for link in links.collect()} == {(i, i + 1) for i in range(11)}
    found = by_id(near_dedup.near_duplicates(docs_of(spark, texts)))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == brute(texts)


def test_odd_rows(spark):
    text = "one two three four five six seven"
    docs = docs_of(spark, [text, text, "other words", text, None], [4, 4, 4, None, 9])
    rows = sorted((str(r.doc_id), str(r.component_id), r.n_shingles) for r in near_dedup.near_duplicates(docs).collect())
    assert rows == [("4", "4", 1), ("4", "4", 3), ("4", "4", 3), ("9", "9", 0), ("None", "4", 3)]
    assert near_dedup.drop_near_duplicates(docs).count() == 4
    assert near_dedup.near_duplicates(docs_of(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (105, 101), (7, 7)]
    found = defaultdict(set)
    for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect():
        found[r.component].add(r.node)
    assert found == {0: set(range(1, 41)), 100: {101, 105}}


def test_threshold_is_a_parameter(spark):
    """Made-up texts of 104 words with two of them changed in one: 90 of 110 shingles are shared."""
    words = [f"w{i}" for i in range(104)]
    changed = [f"x{i}" if i in (30, 60) else word for i, word in enumerate(words)]
    docs = docs_of(spark, [" ".join(words), " ".join(changed)])
    assert near_dedup.near_duplicates(docs).filter("kept").count() == 2
    assert near_dedup.near_duplicates(docs, percent=80).filter("kept").count() == 1
