"""Tokenising by word: each distinct word is encoded once and remembered."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

SLICE_CHARS = 1_000_000


#: About what a remembered word takes besides its characters, and the longest one that is remembered.
ENTRY_BYTES, LONGEST_WORD = 250, 100


class WordMemo:
    """What a tokenizer gives for a word, for as many words as fit in about ``limit`` bytes.

    Both tokenizers served here never join characters across a space between
    two words, so a text's encoding is its words' encodings in a row. Natural
    text repeats its words: most lookups never reach the tokenizer. Long words
    are encoded each time.
    """

    def __init__(self, encode_many: Callable[[list[str]], list], limit: int = 100_000_000):
        self.encode_many, self.limit, self.known, self.size = encode_many, limit, {}, 0

    def __call__(self, words: list[str]) -> Iterator:
        new = set(words).difference(self.known)
        if not new:
            return map(self.known.__getitem__, words)
        size = ENTRY_BYTES * len(new) + 5 * sum(map(len, new))
        if self.size + size > self.limit:
            self.known, self.size, new = {}, 0, set(words)
        new = list(new)
        found = dict(zip(new, self.encode_many(new)))
        short = {word: value for word, value in found.items() if len(word) <= LONGEST_WORD}
        self.known.update(short)
        self.size += ENTRY_BYTES * len(short) + 5 * sum(map(len, short))
        if len(short) == len(found):
            return map(self.known.__getitem__, words)
        return (found[word] if len(word) > LONGEST_WORD else self.known[word] for word in words)


def slices(text: str, boundary: re.Pattern, size: int = SLICE_CHARS) -> Iterator[str]:
    """Cut a long text at the first boundary after every ``size`` characters.

    ``boundary`` matches a space that may be dropped; what lies around it is
    encoded apart. Memory stays bounded by the slice, not by the text.
    """
    start = 0
    while len(text) - start > size and (cut := boundary.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:] if start else text
