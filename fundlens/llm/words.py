"""Words of texts as rows of numbers, computed once for each different word."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute

# Digits, fractions, raised and circled numbers: word characters that are no letters.
NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha())
# A run of letters of any script.
LETTERS = re.compile(rf"[^\W_{NUMERALS}]+")
# The same, but for the numerals that are no decimal digits: a long list of exceptions makes a pattern slow.
NEARLY_LETTERS = re.compile(r"[^\W\d_]+")
# Turns the ASCII characters that are no letters into spaces and leaves all other bytes of UTF-8 as they are.
SPACED = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
# New words that are computed at once, which bounds the memory that a block of texts takes.
COMPUTED = 1 << 13


def letter_runs(token: str) -> list[str]:
    """Runs of letters in a text that is lower-cased already."""
    if token.isalpha():
        return [token]
    return [part for w in NEARLY_LETTERS.findall(token) for part in ([w] if w.isalpha() else LETTERS.findall(w))]


def letter_words(text: str | None) -> list[str]:
    """Runs of letters in the lower-cased text."""
    return letter_runs(text.lower()) if text else []


def numbered_words(texts: Iterable[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The ``letter_words`` of all texts, each listed about once, their numbers in this list in the order of the
    texts, and where each text begins in that order; the last entry is the total."""
    spaced = pa.array([t.lower().encode().translate(SPACED).strip() if t else b"" for t in texts], pa.binary()).cast(pa.string())
    lists = pa.compute.ascii_split_whitespace(spaced)
    tokens = lists.flatten().dictionary_encode()
    words, token = tokens.dictionary.to_pylist(), tokens.indices.to_numpy()
    if all(map(str.isalpha, words)):
        return words, token, lists.offsets.to_numpy()
    # Tokens of empty texts, or with other characters beyond ASCII than letters, stand for any number of words.
    words, first = flat(map(letter_runs, words))
    counts = np.diff(first)[token]
    ends = np.concatenate([[0], np.cumsum(counts)])
    return words, np.arange(ends[-1]) + np.repeat(first[token] - ends[:-1], counts), ends[lists.offsets.to_numpy()]


class WordTable:
    """Remembers what ``compute`` returned for each word: one row of ``width`` numbers."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], width: int, most_words: int = 1 << 18):
        self.compute, self.most_words = compute, most_words
        self.index: dict[str, int] = {}
        self.rows = np.zeros((1 << 12, width), np.float32)

    def look_up(self, words: list[str]) -> np.ndarray:
        if len(self.index) > self.most_words:
            self.index = {}
        new = list({w for w in words if w not in self.index})
        if new:
            at = len(self.index)
            while at + len(new) > len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            for i in range(0, len(new), COMPUTED):
                part = new[i:i + COMPUTED]
                self.rows[at + i:at + i + len(part)] = self.compute(part)
            self.index.update(zip(new, range(at, at + len(new))))
        return self.rows[np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))]


def flat(lists: Iterable[list[str]]) -> tuple[list[str], np.ndarray]:
    """All lists one after another, and where each begins; the last entry is the total."""
    words, starts = [], [0]
    for x in lists:
        words += x
        starts.append(len(words))
    return words, np.array(starts)
