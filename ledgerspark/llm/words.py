"""Hashing the words of many texts at once.

A word is a run of bytes other than ASCII white space. Words become 64-bit
hashes straight from the bytes of the texts, with no Python object per word,
so a task needs a few arrays the size of one chunk of text and no dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)
_LETTERS = np.random.Generator(np.random.PCG64(20_000)).integers(1, 1 << 63, 256, np.uint64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, CHUNK_BYTES + 4096)
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)]) for b in (_BASE, _INVERSE))
    return _powers


def window_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each window, whatever its length or place."""
    power, inverse = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def chunks(texts: list[bytes], size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of whole texts holding about ``size`` bytes each; a longer text stands alone."""
    first = held = 0
    for i, text in enumerate(texts):
        if i > first and held + len(text) > size:
            yield slice(first, i)
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


class Words:
    """The words of some texts: ``hashes``, and where each text's words begin (``bounds``, one more than texts)."""

    def __init__(self, texts: list[bytes], fold_case: bool = False, letters_only: bool = False):
        self.bytes = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        letters, space = _LETTERS, np.zeros(256, bool)
        space[_SPACES] = True
        if fold_case:
            letters = letters.copy()
            letters[65:91] = letters[97:123]
        if letters_only:
            space[[b for b in range(128) if not chr(b).isalnum()]] = True
        gap = space[self.bytes]
        self.starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        self.ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        self.letters = letters[self.bytes]
        self.hashes = window_hashes(self.letters, self.starts, self.ends)
        first = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.bounds = np.searchsorted(self.starts, first)


def shingle_windows(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every run of ``size`` words within a text; a shorter text is one run."""
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(bounds[0], bounds[-1])
    keep = (start + size <= bounds[1:][text]) | (start == bounds[:-1][text])
    start, text = start[keep], text[keep]
    return start, np.minimum(start + size, bounds[1:][text]), text


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of every run of ``size`` words of one text; no words give none."""
    start, end, _ = shingle_windows(np.array([0, len(words)]), size)
    return np.unique(window_hashes(words, start, end))
