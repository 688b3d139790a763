import time

from tests.llm.corpus import by_id, docs_of
from tripwright.llm.line_dedup import remove_repeated_lines


def brute(docs):
    """Texts without the lines under any window of three lines seen before."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i:i + 3])
            if "".join(window).strip(" "):
                gone |= {i, i + 1, i + 2} if window in seen else set()
                seen.add(window)
        result[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)
    return result


def test_later_passages_go(spark):
    passage = "one line\nanother line\na third line\nand a fourth"
    texts = [f"start\n{passage}\nend", passage, f"{passage}\n{passage}", "one line\nanother line", "", "\n\n\n\n\n", "\n\n\n\n\n",
             "a\na\na\na\na", f"x\n{passage}\ny\none line\nanother line\na third line", "a third line\nand a fourth\nend", *["l1\nl2\nl3\nown %d" % n for n in range(20)]]
    found = by_id(remove_repeated_lines(docs_of(spark, texts)))
    for doc_id, (text, gone) in brute(enumerate(texts)).items():
        assert (found[doc_id].text, found[doc_id].n_removed) == (text, gone)


def test_odd_rows(spark):
    same = "p\nq\nr\ns"
    docs = docs_of(spark, [None, same, same, same, same], [1, 2, 2, 3, None])
    found = sorted(((r.doc_id, r.text, r.id) for r in remove_repeated_lines(docs).collect()), key=str)
    assert found == sorted([(1, None, "x0"), (2, "", "x1"), (2, "", "x2"), (3, "", "x3"), (None, same, "x4")], key=str)
    assert remove_repeated_lines(docs_of(spark, [])).count() == 0


def test_texts_of_many_lines(spark):
    lines = [f"line {i % 150_000}" for i in range(200_000)]
    began = time.monotonic()
    found = by_id(remove_repeated_lines(docs_of(spark, ["\n".join(lines), "x\ny"])))
    assert time.monotonic() - began < 30
    assert (found[0].n_lines, found[0].n_removed, found[0].text) == (200_000, 50_000, "\n".join(lines[:150_000]))


def test_clashing_names(spark):
    docs = docs_of(spark, ["a\nb\nc", "a\nb\nc"]).withColumnsRenamed({"id": "n_lines", "name": "lines"})
    found = remove_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "lines", "n_lines", "n_removed"]
    assert sorted((r.text, r.n_lines, r.n_removed) for r in found.collect()) == [("", 3, 3), ("a\nb\nc", 3, 0)]
