import random

from tests.llm.corpus import docs_of
from tripwright.llm.decontaminate import drop_leaks, find_leaks


def test_leaks_are_found_with_changed_words(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(5000)}"
    items = [[word() for _ in range(30)] for _ in range(5)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(7, None), (8, "too short")], "item_id long, text string")
    filler = lambda n: [word() for _ in range(n)]
    changed = [w if i % 6 else "new" for i, w in enumerate(items[1])]
    longer = items[2][:15] + ["put", "in"] + items[2][15:]
    texts = [" ".join(filler(40) + items[0] + filler(9)), " ".join(filler(5) + changed), ", ".join(longer).upper(),
             " ".join(filler(50) + items[3][:10] + filler(50)), " ".join(filler(80)), None, "", " ".join(items[4]), " ".join(items[4])]
    docs = docs_of(spark, texts, [0, 1, 2, 3, 4, 5, 6, 7, 7])
    found = {(r.doc_id, r.item_id): (r.matched_words, r.first_word) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(0, 0): (30, 40), (1, 1): (25, 5), (2, 2): (30, 0), (7, 4): (30, 0)}
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert find_leaks(docs_of(spark, []), benchmark).count() == 0
    assert drop_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_no_choice_of_changed_words_hides_an_item(spark):
    rng = random.Random(5)
    items, texts = [], []
    for n in [7, 8, 10, 13, 15, 20] * 25:
        items.append([f"i{len(items)}w{i}" for i in range(n)])
        changed = rng.sample(range(n), n * 2 // 5)
        texts.append(" ".join("new" if i in changed else w for i, w in enumerate(items[-1])))
    items.append([f"third{i}" for i in range(30)])
    texts.append(" ".join(w if i % 3 else "new" for i, w in enumerate(items[-1])))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs_of(spark, texts), benchmark).collect()}
    assert found == {(i, i) for i in range(len(items))}


def test_long_quotes_from_longer_items_are_found(spark):
    item = [f"w{i}" for i in range(59)]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    changed = [w if i % 4 else "new" for i, w in enumerate(item)]
    quotes = [item[20:50], item[:13], changed[21:36], item[30:42], changed[21:32]]
    docs = docs_of(spark, [" ".join(["before", *quote, "after"]) for quote in quotes])
    assert {r.doc_id: r.matched_words for r in find_leaks(docs, benchmark).collect()} == {0: 30, 1: 13, 2: 12}
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == [3, 4]


def test_scattered_words_are_no_passage(spark):
    rng = random.Random(8)
    item = [f"w{i}" for i in range(20)]
    filler = lambda n: [f"f{rng.randrange(9000)}" for _ in range(n)]
    cut = [w for i in range(0, 20, 5) for w in item[i:i + 5] + filler(300)]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    docs = docs_of(spark, [" ".join(cut), " ".join(cut + item), " ".join(filler(30) + item[:8] + filler(4) + item[8:])])
    found = {r.doc_id: (r.matched_words, r.first_word) for r in find_leaks(docs, benchmark).collect()}
    assert found == {1: (20, 1220), 2: (20, 30)}


def test_exact_copies_match_a_search_at_every_place(spark):
    rng = random.Random(9)
    draw = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("xyz") for _ in range(n)]
    items = [draw(rng.randrange(7, 14)) for _ in range(40)]
    texts = []
    for _ in range(120):
        item = rng.choice(items)
        start = rng.randrange(len(item))
        texts.append(draw(rng.randrange(30)) + item[start * rng.randrange(2):] + draw(rng.randrange(30)))
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
                if any(sum(map(str.__eq__, item, text[at:])) >= 0.6 * len(item) for at in range(len(text)))}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs_of(spark, [" ".join(t) for t in texts]), benchmark).collect()}
    assert expected <= found and len(found) <= len(expected) + 3
