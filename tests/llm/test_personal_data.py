"""All addresses and numbers here are made up."""

import hashlib
import itertools
import random
import re
import time

import numpy as np

from tests.llm.corpus import by_id, docs_of
from tripwright.llm.personal_data import KINDS, Field, added_spans, base_spans, find_personal_data, learn_field, pass_messages

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def brute(text):
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def test_patterns_equal_plain_expressions():
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", "x@y.z", "_", ".", "-", " ", "+", "+1", "(", ")", "12", "255", "256", "4111 1111 1111 1111", "0", "7", "1.2.3.4", "é", "٣", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 16)))
        assert base_spans(text) == brute(text), text
    assert base_spans("1" * 200_000 + "@" * 1000 + "a" * 200_000) == []


def test_other_forms_of_a_known_number_are_added(spark):
    texts = ["Call +1 (319) 555-5132 or later 319-555-5132.", "Call 319-555-5132 or 12345678.", None, "",
             "é mail kim.lee7@example.com or ask kim.lee7 there", "card 4111 1111 1111 1111, ip 10.0.0.1 and 10.0.0.1"]
    docs = docs_of(spark, texts)
    found = by_id(find_personal_data(docs, learn_field(docs)))
    assert found[0].spans == "phone:5:22,phone:32:44"
    assert found[1].spans == found[2].spans == found[3].spans == ""
    assert found[4].spans == "email:7:27,email:35:43"
    assert (found[5].n_card, found[5].n_ip, found[5].n_email, found[5].n_phone) == (1, 2, 0, 0)
    for i, text in enumerate(texts):
        base = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in brute(text or ""))
        assert found[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert find_personal_data(docs_of(spark, []), learn_field(docs_of(spark, []))).count() == 0


def test_words_label_a_mention_and_its_repeats(spark):
    rng = random.Random(5)
    rest = "The weather was fine and the report was late. " * 200
    learned = [f"{rest}Please call +1 (319) 555-{rng.randrange(1000, 9999)} today." for _ in range(40)]
    texts = ["Please call 415-555-0101 soon. Nothing else was said that day; then he wrote 4155550101 on the wall.",
             "The report was 415-555-0101 and late. Then he wrote 4155550101 on the wall.",
             "Please call on 2024-01-15 or with 4111111111111112.",
             "token 9b0b3c4155550101e and call a4155550101b"]
    field = learn_field(docs_of(spark, learned + learned[:20]))
    assert "call" in field.cues and "weather" not in field.cues
    assert [added_spans(text, base_spans(text), field) for text in texts] == [[(12, 3, 24), (77, 3, 87)], [], [], []]
    # Without the words, nothing tells the number from others.
    assert added_spans(texts[0], [], Field({})) == []


def test_messages_equal_all_labellings_where_the_field_has_no_loop():
    rng = np.random.default_rng(2)
    unary, follow, skip = rng.random((4, 5)), rng.random((5, 5)), rng.random((5, 5))
    edges = [([(0, 1), (1, 2)], follow), ([(1, 3)], skip)]
    exact = np.zeros((4, 5))
    for labels in itertools.product(range(5), repeat=4):
        weight = np.prod([unary[i, label] for i, label in enumerate(labels)])
        weight *= np.prod([table[labels[a], labels[b]] for pairs, table in edges for a, b in pairs])
        exact[range(4), labels] += weight
    found = np.exp(pass_messages(unary, edges))
    assert np.allclose(found / found.sum(1, keepdims=True), exact / exact.sum(1, keepdims=True))


def test_long_words_take_no_longer_than_others():
    text = "mail kim.lee7@example.com " + "ab1" * 400_000 + " kim.lee7 " + "x_" * 200_000
    spans = base_spans(text)
    began = time.monotonic()
    assert len(added_spans(text, spans, Field({}))) == 1
    assert time.monotonic() - began < 1
