"""Shingles of texts and lines as arrays of hashes, and their MinHash signatures."""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word of ``text``, A to Z in lower case; words are split by
    spaces, tabs and line ends."""
    raw = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    inside = np.ones(len(raw) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (raw != 0x20) & ((raw < 0x09) | (raw > 0x0D))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(12, int(len(raw)).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(size, BASE)[: len(raw)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _powers(size, pow(BASE, -1, 2**64))[starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct runs of ``words`` words of ``text`` as sorted 64-bit hashes. A shorter text
    is one run; a text without words has none."""
    hashes = word_hashes(text or "")
    runs = hashes[: max(1, len(hashes) - words + 1)]
    for i in range(1, min(words, len(hashes))):
        runs = _mix(runs * np.uint64(BASE) + hashes[i : i + len(runs)])
    return np.unique(runs)


def character_runs(lines: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each run of ``size`` characters of each of ``lines``, and where each
    line's runs begin. A shorter line is one run. ``size`` is a power of two."""
    codes = np.frombuffer(("\0" * size).join([*lines, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.array([len(line) for line in lines])
    begins = np.cumsum(lengths + size) - lengths - size
    hashes, width = _mix(codes + np.uint64(1)), 1
    while width < size:
        hashes = hashes[:-width] * np.uint64(pow(BASE, width, 2**64)) + hashes[width:]
        width *= 2
    runs = np.maximum(lengths - size + 1, 1)
    starts = np.cumsum(runs) - runs
    return hashes[np.repeat(begins - starts, runs) + np.arange(runs.sum())], starts


def character_set(line: str, size: int) -> np.ndarray:
    """The distinct runs of ``size`` characters of ``line`` as sorted hashes."""
    return np.unique(character_runs([line], size)[0])


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values of a set of shingles."""
    factors = _mix(np.arange(1, 2 * size + 1, dtype=np.uint64)).astype(np.uint32)
    low = np.full(size, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        mixed = (factors[:size, None] | np.uint32(1)) * short[None, at : at + 4096] + factors[size:, None]
        np.minimum(low, mixed.min(1), out=low)
    return low


def signatures(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` MinHash values for each set of ``shingles``; sets begin at ``starts``."""
    factors = _mix(np.arange(1, 2 * size + 1, dtype=np.uint64)).astype(np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((factors[i] | np.uint32(1)) * short + factors[size + i], starts) for i in range(size)], 1)


def band_keys(low: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each ``rows`` values of a signature, or of each row of signatures."""
    bands = low.reshape(*low.shape[:-1], -1, rows).astype(np.uint64)
    keys = np.arange(bands.shape[-2], dtype=np.uint64)
    for i in range(rows):
        keys = _mix(keys * np.uint64(BASE) + bands[..., i])
    return keys.view(np.int64)


def fewest_matches(compared: int, similarity: float, miss: float) -> int:
    """How many of ``compared`` signature values must agree so that a pair may still reach
    ``similarity``: with fewer, the posterior probability of that (from a uniform prior) is
    below ``miss``."""
    # The posterior is a beta distribution; its upper tail is a lower tail of a binomial one.
    below = 0.0
    for matches in range(compared + 1):
        below += comb(compared + 1, matches) * similarity**matches * (1 - similarity) ** (compared + 1 - matches)
        if below >= miss:
            return matches
    return compared
