"""Words of whole texts as 64-bit fingerprints, computed on the UTF-8 bytes with numpy.

A word is a run of bytes other than ASCII white space; only A-Z may be lower-cased. A word's fingerprint
is the polynomial of its bytes' fixed random values, so all words of a text come from one running sum. Modulo
2**64, such polynomials can agree for different words of about a thousand bytes, so long words are hashed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at once; a longer text is cut at white space, so the tables stay small.
_PIECE = 1 << 20
#: Longest word, in bytes, whose fingerprint is a polynomial.
_LONGEST = 256

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


class Fingerprints:
    """Fingerprints of any ranges of a byte array, each computed in constant time from one running sum."""

    def __init__(self, data: np.ndarray, values: np.ndarray):
        power, self._inverse = _power_tables(len(data) + 1)
        self._total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values.take(data) * power[: len(data)], out=self._total[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._total[ends] - self._total[starts]) * self._inverse[starts])

    def rolling(self, size: int) -> np.ndarray:
        """Unmixed fingerprints of all ranges of ``size`` bytes; their high bits are the well spread ones."""
        return (self._total[size:] - self._total[:-size]) * self._inverse[: len(self._total) - size]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(max(n, 1 << 16), base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return hashes ^ (hashes >> np.uint64(33))


def _pieces(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    start = 0
    while len(data) - start > _PIECE:
        end = start + _PIECE
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield start, data[start:end]
        start = end
    yield start, data[start:]


def words(text: bytes, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and fingerprint of every word of a text given as UTF-8 bytes; ``fold`` lower-cases A-Z."""
    found = []
    for at, data in _pieces(np.frombuffer(text, np.uint8)):
        space = np.ones(len(data) + 2, bool)
        _SPACE.take(data, out=space[1:-1])
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        hashes = Fingerprints(data, _FOLDED if fold else _VALUE).of(starts, ends)
        for i in np.flatnonzero(ends - starts > _LONGEST):
            word = data[starts[i] : ends[i]].tobytes()
            hashes[i] = xxhash.xxh3_64_intdigest(word.lower() if fold else word)
        found.append((starts + at, ends + at, hashes))
    return found[0] if len(found) == 1 else tuple(map(np.concatenate, zip(*found)))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of all runs of ``width`` consecutive words, in text order."""
    n = len(hashes) - width + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + hashes[i : i + n]
    return mix(total)
