"""Hashes of words, shingles and byte strings, computed for a whole block of texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)
# The inverse of STEP modulo 2**64.
STEP_BACK = np.uint64(pow(int(STEP), -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Bytes of text that are hashed at once.  A worker keeps the powers for them, which take up to 32 times as much memory.
HASHED_BYTES = 1 << 19
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def powers(size: int, step: int) -> np.ndarray:
    out = np.full(size, np.uint64(step))
    out[0] = 1
    return np.multiply.accumulate(out)


class RunningHash:
    """Hashes of any stretch of a string, in constant time each; ``values`` has a random number for every symbol."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        size = 1 << max(16, int(len(data)).bit_length())  # few different sizes, so that the powers are kept
        self.back = powers(size, int(STEP_BACK))
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers(size, int(STEP))[:len(data)], dtype=np.uint64)])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.back[starts])

    def sliding(self, width: int) -> np.ndarray:
        """Hashes of all stretches of ``width`` bytes, in order."""
        return mixed((self.total[width:] - self.total[:-width]) * self.back[:len(self.total) - width])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A to Z in lower case, and where each text's words begin; the last entry is the total."""
    data = LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    space = IS_SPACE[data]
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
    bounds = np.cumsum([1, *[len(t) + 1 for t in texts]])
    return RunningHash(data)(starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(texts: list[bytes], size: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    words, starts = word_hashes(texts)
    rolled = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        rolled = mixed(rolled + words[k:k + len(rolled)] + np.uint64(k))
    sets = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= size:
            sets.append(np.unique(rolled[a:b - size + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mixed(whole + words[k:k + 1])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
