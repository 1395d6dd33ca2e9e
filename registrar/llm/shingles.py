"""Hashed word shingles of whole texts, computed on arrays of bytes."""

from __future__ import annotations

import functools

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)

    def steps(x: int) -> np.ndarray:
        return np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(size, x, np.uint64))))

    return steps(_BASE), steps(inverse)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word: runs of anything but ASCII white space, with A-Z in lower case."""
    data = _LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    borders = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = borders[::2], borders[1::2]
    up, down = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[: len(data)])))
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one shingle, one without words none."""
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    if not size:
        return hashes
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = total + mixed(hashes[i : len(hashes) - size + 1 + i] * _PLACES[i] + np.uint64(i))
    return np.unique(mixed(total))
