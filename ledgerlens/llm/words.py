"""Hashes of words and of word sequences, computed for whole texts at once.

Words are runs of bytes other than ASCII white space. A word's hash is a
polynomial of its bytes modulo 2**64, read off one running sum over the text,
and then mixed; a sequence's hash is a polynomial of its words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base % (1 << 64), np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_up = _powers(_BASE, BLOCK + 1)
_down = _powers(pow(_BASE, -1, 1 << 64), BLOCK + 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _blocks(data: bytes) -> Iterator[bytes]:
    """Parts of at most ``BLOCK`` bytes cut at spaces or line ends; a longer word stays whole."""
    at = 0
    while len(data) - at > BLOCK:
        end = max(data.rfind(b" ", at, at + BLOCK), data.rfind(b"\n", at, at + BLOCK))
        if end <= at:
            end = min((e for e in (data.find(b" ", at + BLOCK), data.find(b"\n", at + BLOCK)) if e >= 0), default=-1)
        if end < 0:
            break
        yield data[at:end]
        at = end
    yield data[at:]


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, in order."""
    found = []
    for part in _blocks(data):
        codes = np.frombuffer(part, np.uint8)
        up, down = (_up, _down) if len(codes) <= BLOCK else (
            _powers(_BASE, len(codes) + 1),
            _powers(pow(_BASE, -1, 1 << 64), len(codes) + 1),
        )
        inside = np.zeros(len(codes) + 2, bool)
        np.logical_and(codes != 32, codes - np.uint8(9) > 4, out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=sums[1:])
        starts, ends = edges[::2], edges[1::2]
        found.append(mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).view(np.uint64)))
    return np.concatenate(found)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` neighbouring words, by its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total *= np.uint64(_BASE)
        total += words[k : k + n]
    return mixed(total)
