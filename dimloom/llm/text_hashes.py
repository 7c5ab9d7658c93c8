"""64-bit hashes of the words of a text, computed on whole arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Bytes that separate words: tab, line feed, vertical tab, form feed, return and space.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
#: A fixed 64-bit value for each byte.
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_PIECE = 1 << 20
_powers: list[np.ndarray] = []


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def followed(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hash of each sequence in ``hashes`` with one more word after it."""
    return mixed(hashes * np.uint64(_BASE) + words)


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size`` of each."""
    if not _powers or len(_powers[0]) < size:
        bases = (_BASE, pow(_BASE, -1, 1 << 64))
        _powers[:] = [np.cumprod(np.r_[np.uint64(1), np.full(max(size, _PIECE), b, np.uint64)]) for b in bases]
    return _powers


def hashed_words(raw: bytes, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first byte and end of every word in ``raw``; ``gap`` says which byte values lie between words."""
    found, starts, ends, begin = [], [], [], 0
    while begin < len(raw):
        end = begin + _PIECE
        while end < len(raw) and not gap[raw[end]]:
            end += 1
        data = np.frombuffer(raw[begin:end], np.uint8)
        between = gap[data]
        edges = np.flatnonzero(np.diff(np.r_[True, between, True]))
        first = edges[::2]
        if len(first):
            power, inverse = _power_tables(len(data))
            values = np.where(between, np.uint64(0), _BYTES[data]) * power[: len(data)]
            found.append(mixed(np.add.reduceat(values, first) * inverse[first]))
            starts.append(first + begin)
            ends.append(edges[1::2] + begin)
        begin = end
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(found), np.concatenate(starts), np.concatenate(ends)


def in_slices(texts: Iterable[bytes], size: int = 1 << 22) -> Iterable[list[int]]:
    """Numbers of neighbouring texts that hold about ``size`` bytes together; a longer text is alone or comes last."""
    held, n = [], 0
    for i, text in enumerate(texts):
        held.append(i)
        n += len(text)
        if n >= size:
            yield held
            held, n = [], 0
    if held:
        yield held
