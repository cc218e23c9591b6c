"""Suffix arrays by two-stage sorting, and the common prefixes of neighbours."""

from __future__ import annotations

import numpy as np


def suffix_order(data: bytes, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Starts of the suffixes, sorted by their first ``depth`` bytes at least.

    ``wanted`` marks the starts of interest; with it, only they and the few that place them are returned.

    Only suffixes smaller than the one that starts a byte later are sorted directly.  A scan over the buckets of
    first bytes, in order, puts the others in place: each comes where its successor was met.
    """
    text = np.frombuffer(data, np.uint8)
    if not len(text):
        return np.zeros(0, np.int64)
    change = np.where(text[:-1] != text[1:], np.arange(len(text) - 1), len(text))
    change = np.append(np.minimum.accumulate(change[::-1])[::-1], len(text))
    inside = change < len(text)
    smaller = np.zeros(len(text), bool)
    smaller[inside] = text[change[inside]] < text[change[inside] + 1]
    if wanted is None:
        wanted = np.ones(len(text), bool)
    else:  # a suffix is placed by its successor, up to the next one that is sorted directly
        stop = np.where(smaller, np.arange(len(text)), len(text) - 1)
        stop = np.minimum.accumulate(stop[::-1])[::-1]
        steps = np.bincount(np.flatnonzero(wanted), minlength=len(text) + 1) - np.bincount(stop[wanted] + 1, minlength=len(text) + 1)
        wanted = np.cumsum(steps[:-1]) > 0
    direct = np.array(sorted(np.flatnonzero(smaller & wanted).tolist(), key=lambda i: data[i:i + depth]), np.int64)
    ends = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if wanted[-1]:
        induced[text[-1]].append(np.array([len(text) - 1]))
    out = []
    for c in np.unique(text).tolist():
        bucket = [np.concatenate(induced[c])] if induced[c] else []
        while bucket and len(bucket[-1]):  # runs of one byte induce their own bucket
            before = bucket[-1] - 1
            before = before[before >= 0]
            bucket.append(before[(text[before] == c) & wanted[before]])
        bucket = np.concatenate([*bucket, direct[ends[c]:ends[c + 1]]])
        out.append(bucket)
        before = bucket - 1
        before = before[before >= 0]
        before = before[(text[before] > c) & wanted[before]]
        before = before[np.argsort(text[before], kind="stable")]
        values, starts = np.unique(text[before], return_index=True)
        for value, part in zip(values.tolist(), np.split(before, starts[1:])):
            induced[value].append(part)
    return np.concatenate(out)


def common_prefixes(data: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of each suffix and the next in order, counted up to ``depth``."""
    padded = data + bytes(3 * depth)
    left, right = order[:-1], order[1:]
    length = np.zeros(len(left), np.int64)

    def extend(rows: np.ndarray, width: int) -> None:
        """Add ``width`` where that many more bytes are equal."""
        stretch = np.ndarray(len(data) + 2 * depth, f"V{width}", padded, strides=(1,))
        for part in np.split(rows, range(1 << 14, len(rows), 1 << 14)):  # the stretches are copied to be compared
            length[part] += width * (stretch[left[part] + length[part]] == stretch[right[part] + length[part]])

    extend(np.arange(len(left)), depth)
    rest = np.flatnonzero(length < depth)
    for bit in reversed(range(depth.bit_length())):
        if 1 << bit <= depth:
            extend(rest, 1 << bit)
    return np.minimum(np.minimum(length, len(data) - np.maximum(left, right)), depth)
