"""Personal data in texts: exact patterns, and a skip-chain random field that adds mentions.

Patterns find e-mail addresses, IP addresses, card and phone numbers as they are usually
written. Others are written as no pattern accepts: a phone number without its country code,
or the name part of an address alone. The field has a node for each such mention. The words
around it speak for a kind when they often stand beside pattern matches of that kind ("call",
"card no."); edges along the text join neighbours, and skip edges join mentions that look
alike, wherever they stand. Messages passed over the edges carry a label from a mention that
a pattern or its words give away to the others of the same number or address.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import read_corpus, sampled

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

ADDRESS_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Anything that may be a number or the name part of an address in another form. Words are tried at their beginning only.
MENTION = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}|(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9]*+[._][A-Za-z0-9._]*[A-Za-z0-9]")

WORD = re.compile(r"[^\W\d_]{1,30}")
DATE = re.compile(r"[12][0-9]{3}([-.])[01][0-9]\1[0-3][0-9]")

#: Cue words are learned from about so many documents.
TRAINING_DOCUMENTS = 20_000
#: A cue word stands beside at least so many different numbers or addresses of a kind.
CUE_MENTIONS = 5
#: Cue words stand so near a mention, in characters.
NEARBY = 30
#: Chance that a mention which no pattern accepts is personal data, before its words and neighbours are seen.
PRIOR = np.array([0.005] * len(KINDS) + [1 - 0.005 * len(KINDS)])
#: Chance that two mentions that look alike are the same thing.
SAME = 0.95
ROUNDS = 8

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in ADDRESS_CHARS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def base_spans(text: str) -> list[Span]:
    """(start, kind, end) of every pattern match that holds, in order."""
    spans = [(start, 0, end) for start, end in emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if 12 <= len(digits := digits_of(match[0])) <= 19 and luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(digits_of(match[0])) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def likeness(text: str, kind: int | None = None) -> str:
    """What mentions of the same thing share: the last ten digits, or an address's name part."""
    if kind == 0:
        return text.partition("@")[0].lower()
    digits = digits_of(text)
    return digits[-10:] if len(digits) >= 7 and not text[0].isalpha() else text.lower()


def possible(text: str) -> np.ndarray:
    """Which labels the form of a mention allows."""
    allowed = np.zeros(NONE + 1)
    allowed[NONE] = 1
    digits = digits_of(text)
    if text[0].isalpha():
        allowed[0] = 1
    elif not DATE.match(text):
        allowed[2] = 12 <= len(digits) <= 19 and luhn(digits)
        allowed[3] = 7 <= len(digits) <= 15
    return allowed


def words_around(text: str, start: int, end: int) -> set[str]:
    """Up to three words before a mention and one after it, in lower case."""
    before = WORD.findall(text[max(0, start - NEARBY):start].lower())
    return {*before[-3:], *WORD.findall(text[end:end + NEARBY].lower())[:1]}


def evidence(text: str, spans: list[Span]) -> Iterator[tuple[str, int, int]]:
    """(key, kind, mention) for each word beside a sure mention, for the kind before it, and for the mention itself."""
    for i, (start, kind, end) in enumerate(spans):
        mention = zlib.crc32(likeness(text[start:end], kind).encode())
        keys = words_around(text, start, end) | {""} | ({str(spans[i - 1][1])} if i else set())
        yield from ((key, kind, mention) for key in keys)


class Field:
    """Potentials of the random field.

    ``counts`` has, for each key of ``evidence``, how many different mentions of each kind it
    goes with, and then how often it occurs as a word; the key "" has the totals.
    """

    def __init__(self, counts: dict[str, list[int]]):
        *mentions, words = counts.get("", [0] * (NONE + 1))
        mentions = np.array(mentions) + 10.0
        # How much more often a word stands beside mentions of a kind than the text's length explains.
        self.cues = {}
        for key, (*beside, n) in counts.items():
            if key.isalpha():
                usual = min(1.0, 4 * n / max(words, 1))
                beside = np.array(beside)
                self.cues[key] = np.where(beside >= CUE_MENTIONS, (beside + 10 * usual) / mentions / usual, 1.0)
        follow = np.array([counts.get(str(kind), [0] * (NONE + 1))[:NONE] for kind in range(NONE)]) + 1.0
        # Neighbours say little, as what they are not is unknown: the square root flattens them.
        self.follow = np.ones((NONE + 1, NONE + 1))
        self.follow[:NONE, :NONE] = np.sqrt(follow * follow.sum() / follow.sum(0) / follow.sum(1, keepdims=True)).clip(0.5, 2)
        self.skip = np.diag(SAME / PRIOR) + 1 - SAME

    def unary(self, text: str, start: int, end: int) -> np.ndarray:
        """What form and surrounding words say about a mention; of several cue words the strongest counts."""
        cues = [self.cues[word] for word in words_around(text, start, end) if word in self.cues]
        weights = PRIOR * possible(text[start:end])
        weights[:NONE] *= np.max(cues, axis=0, initial=1.0) if cues else 1.0
        return weights + 1e-12


def mentions_beside(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Whole numbers and names that might be personal data and overlap no sure mention."""
    covered, ahead = 0, iter(spans)
    span = next(ahead, None)
    for match in MENTION.finditer(text):
        start, end = match.span()
        while span and span[0] < end:
            covered = max(covered, span[2])
            span = next(ahead, None)
        if start >= covered and not text[start - 1:start].isalnum() and not text[end:end + 1].isalnum():
            yield start, end


def added_spans(text: str, spans: list[Span], field: Field) -> list[Span]:
    """Mentions that the field labels as personal data, beside the sure ones.

    A mention that neither its words nor a like mention speak for can't get a label, as
    neighbours alone never outweigh ``PRIOR``; such mentions are left out of the field.
    """
    known = {likeness(text[start:end], kind) for start, kind, end in spans}
    others = [(start, end, field.unary(text, start, end)) for start, end in mentions_beside(text, spans)] if known or field.cues else []
    known |= {likeness(text[start:end]) for start, end, unary in others if (unary[:NONE] > 2 * PRIOR[:NONE]).any()}
    nodes = [(start, kind, end, np.eye(NONE + 1)[kind] + 1e-12) for start, kind, end in spans]
    nodes += [(start, NONE, end, unary) for start, end, unary in others if likeness(text[start:end]) in known]
    if len(nodes) == len(spans):
        return []
    nodes.sort(key=lambda node: node[:3])
    along = [(i, i + 1) for i in range(len(nodes) - 1)]
    alike, last = [], {}
    for i, (start, kind, end, _) in enumerate(nodes):
        like = likeness(text[start:end], kind)
        if like in last:
            alike.append((last[like], i))
        last[like] = i
    labels = pass_messages(np.array([unary for *_, unary in nodes]), [(along, field.follow), (alike, field.skip)]).argmax(axis=1)
    return [(start, int(label), end) for (start, kind, end, _), label in zip(nodes, labels) if kind == NONE and label != NONE]


def pass_messages(unary: np.ndarray, edges: list[tuple[list[tuple[int, int]], np.ndarray]]) -> np.ndarray:
    """Beliefs of each node after loopy sum-product message passing over groups of edges that share a table."""
    sides = []
    for pairs, table in edges:
        first, second = np.array(pairs, np.int64).reshape(-1, 2).T
        sides += [(first, second, table), (second, first, table.T)]
    messages = [np.zeros((len(source), unary.shape[1])) for source, _, _ in sides]
    for step in range(ROUNDS + 1):
        beliefs = np.log(unary)
        for (_, to, _), message in zip(sides, messages):
            np.add.at(beliefs, to, message)
        if step == ROUNDS:
            return beliefs
        # The message that came the other way along an edge isn't sent back.
        incoming = [beliefs[source] - messages[i ^ 1] for i, (source, _, _) in enumerate(sides)]
        for i, (_, _, table) in enumerate(sides):
            sent = np.exp(incoming[i] - incoming[i].max(axis=1, keepdims=True, initial=-np.inf)) @ table
            messages[i] = np.log(sent / sent.max(axis=1, keepdims=True, initial=0) + 1e-300)


def learn_field(docs: DataFrame, text_col: str = "text", max_documents: int = TRAINING_DOCUMENTS) -> Field:
    """Fit the field on the pattern matches of about ``max_documents`` documents, taken by a hash.

    Copies of a document count once: a word is a cue by the number of different mentions beside it.
    """
    share = F.lit(min(1.0, max_documents / max(1, docs.count())))
    rows = docs.select(F.col(text_col).alias("text")).filter(F.col("text").isNotNull() & sampled(F.col("text"), share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0).to_pylist():
                found.update(evidence(text, base_spans(text)))
                words = Counter(match[0].lower() for match in WORD.finditer(text))
                found.update({(word, NONE, 0): n for word, n in words.items()} | {("", NONE, 0): words.total()})
            keys, kinds, mentions = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(kinds, pa.int32()), pa.array(mentions, pa.int64()),
                                              pa.array(found.values(), pa.int64())], names=["key", "kind", "mention", "n"])

    found = rows.mapInArrow(count, "key string, kind int, mention long, n long").groupBy("key", "kind", "mention").agg(F.sum("n").alias("n"))
    counts = found.groupBy("key").agg(*[F.count_if(F.col("kind") == k).alias(KINDS[k]) for k in range(NONE)],
                                      F.sum(F.when(F.col("kind") == NONE, F.col("n")).otherwise(0)).alias("words"))
    cues = counts.filter((F.greatest(*KINDS) >= CUE_MENTIONS) | (F.col("key") == ""))
    return Field({key: numbers for key, *numbers in cues.collect()})


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of each row: ``id_col``, a count of pattern matches for each kind, ``base_sha256``, ``spans``.

    ``spans`` lists all mentions as kind:start:end in code points, those that the field adds
    included; ``base_sha256`` is the digest of the pattern matches alone. A null text counts
    as empty; repeated rows get equal results; other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [], [], []
            for text in batch.column(1).to_pylist():
                base = base_spans(text or "")
                counts.append([sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))])
                digests.append(hashlib.sha256(written(base).encode()).hexdigest())
                spans.append(written(base + added_spans(text or "", base, field)))
            counts = np.array(counts, np.int64).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts.T.copy()), pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                names=["id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.mapInArrow(find, f"id {kind}, {counts}, base_sha256 string, spans string").withColumnRenamed("id", id_col)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_corpus(spark, sf_dir)
    return find_personal_data(docs, learn_field(docs))
