"""Stable 64-bit hashes of words and word runs, for many texts at once.

Whole batches are hashed in numpy: a word's hash is a sum of one random value
for each byte times a power for its place, so no word becomes a Python object.
The values depend on fixed constants only; every task computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLANKS = b" \t\n\x0b\x0c\r"
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
#: Bytes of text hashed at a time, unless a single text is longer.
CHUNK = 500_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _place_values(length: int) -> np.ndarray:
    global _powers
    if length > len(_powers):
        size = max(length, 64)
        _powers = np.concatenate(([np.uint64(1)], np.cumprod(np.full(size - 1, _MULTIPLIER, np.uint64))))
    return _powers


def _fold(separators: bytes) -> np.ndarray:
    """Byte values with A to Z in lower case and separators as 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


def word_hashes(texts: list[bytes], separators: bytes = BLANKS) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words, A to Z in lower case."""
    fold = _fold(separators + b"\0")
    chunk: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        chunk.append(text)
        size += len(text) + 1
        if size > CHUNK or i == len(texts) - 1:
            yield from _hash_chunk(chunk, fold)
            chunk, size = [], 0


def _hash_chunk(texts: list[bytes], fold: np.ndarray) -> Iterator[np.ndarray]:
    data = fold[np.frombuffer(b"\0".join([*texts, b""]), np.uint8)]
    inside = data != 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        yield from (np.empty(0, np.uint64) for _ in texts)
        return
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    longest = int((np.flatnonzero(inside & ~np.append(inside[1:], False)) - starts).max()) + 1
    powers = _place_values(longest)
    values = np.where(inside[starts[0] :], _VALUES[data[starts[0] :]], np.uint64(0)) * powers[np.minimum(place, longest - 1)]
    hashes = mix(np.add.reduceat(values, starts - starts[0]))
    ends = np.cumsum([len(t) + 1 for t in texts])
    cuts = np.searchsorted(starts, ends)
    yield from np.split(hashes, cuts[:-1])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words, in order; fewer words make one run, none make none."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        runs = runs * _MULTIPLIER + words[i : i + len(runs)]
    return mix(runs)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in ``known``, which is sorted and not empty."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
