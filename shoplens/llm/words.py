"""Words of whole texts as arrays of 64-bit hashes, straight from Arrow string buffers.

Texts are read as UTF-8 bytes with A-Z lower-cased. Both word rules here only name ASCII
characters as separators, so they hold byte by byte and no text is decoded. Two different
words share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
# A word is a run of anything but blank and tab to carriage return.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
# A word is a run of ASCII letters and digits and of anything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=U) * U(2) + U(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {+1: np.ones(1, U), -1: np.ones(1, U)}

SLICE_BYTES = 1 << 20


def _power_table(n: int, sign: int) -> np.ndarray:
    """At least n powers of the base (or of its inverse) modulo 2^64, kept for later calls."""
    table = _powers[sign]
    if len(table) < n:
        base = _BASE if sign > 0 else pow(_BASE, -1, 2**64)
        while len(table) < n:
            table = np.concatenate([table, table * U(pow(base, len(table), 2**64))])
        _powers[sign] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text; a longer text has a range of its own."""
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


def split(texts: pa.Array, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts, in order (NULL has none).

    Returns each word's hash, the first word of each text (one more entry for the end), the
    lower-cased bytes, and each word's first and past-the-end byte in them.
    """
    texts = texts.cast(pa.string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    size = int(bounds[-1] - bounds[0])
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8, size, int(bounds[0]))] if size else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = is_word[data]
    edge = np.zeros(size + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    first, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(size + 1, U)
    np.cumsum(_BYTE[data] * _power_table(size, 1)[:size], out=sums[1:])
    hashes = mix((sums[last] - sums[first]) * _power_table(size + 1, -1)[first])
    return hashes, np.searchsorted(first, bounds), data, first, last


def shingles(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct k-word shingles of each text, hashed.

    A text of fewer words, but not none, has all its words as its one shingle.
    """
    for start, stop in slices(texts):
        words, at, *_ = split(texts.slice(start, stop - start), SPACED)
        weight = [U(pow(0xD6E8FEB86659FD93, j, 2**64)) for j in range(k)]
        runs = np.zeros(max(0, len(words) - k + 1), U)
        for j, w in enumerate(weight):
            runs += words[j : j + len(runs)] * w
        runs = mix(runs)
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b - a >= k:
                yield np.unique(runs[a : b - k + 1])
            else:
                short = words[a:b] * np.array(weight[: b - a], U)
                yield mix(short.sum(keepdims=True, dtype=U) + U(b - a)) if b > a else np.zeros(0, U)
