"""Words of whole Arrow text columns as 64-bit hashes, found with numpy.

A word is a longest run of bytes other than space and ``\\t\\n\\v\\f\\r``; the
letters A-Z are lower-cased before hashing, unless asked otherwise.  Columns are worked through in
slices of half a MB cut at any byte, so a single very long text, even one without
any white space, costs no more scratch memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


#: A fixed random 64-bit value per byte; white space has none, and with letters folded A-Z have those of a-z.
_EXACT = np.random.Generator(np.random.PCG64(21)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_EXACT[SPACE] = 0
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_TABLES: dict[str, np.ndarray] = {}


def _tables() -> tuple[np.ndarray, np.ndarray]:
    if not _TABLES:
        _TABLES["up"] = _powers(_BASE, SLICE)
        _TABLES["down"] = _powers(pow(_BASE, -1, 1 << 64), SLICE)
    return _TABLES["up"], _TABLES["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_runs(column: pa.Array, limit: int = 500_000) -> Iterator[slice]:
    """Cut texts into runs of up to ``limit`` bytes, as each byte takes many more to look at.

    A longer text is a run of its own; without texts there is one empty run."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    lo = 0
    while lo < len(column) or lo == 0:
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + limit, "right")))
        yield slice(lo, hi)
        lo = hi


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the n+1 offsets of its rows; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


class Words(NamedTuple):
    """``bounds[i]:bounds[i + 1]`` are the words of row i; starts are byte positions."""
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> Words:
    """Hash every word of the rows that ``offsets`` cuts out of ``data``; ``fold`` lower-cases A-Z."""
    values = _FOLDED if fold else _EXACT
    up, down = _tables()
    n = len(data)
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    hashes, starts = [], []
    open_at, before = -1, False          # start of the word that reaches into this slice
    for lo in range(0, n, SLICE):
        part = data[lo:lo + SLICE]
        solid = ~SPACE[part]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        begins[0] &= not before
        here = first[np.searchsorted(first, lo):np.searchsorted(first, lo + len(part))] - lo
        begins[here] = solid[here]
        at = np.flatnonzero(begins)
        terms = values[part]
        terms *= up[:len(part)]
        head = int(at[0]) if len(at) else len(part)
        if head and solid[0] and open_at >= 0:
            rest = int(terms[:head].sum(dtype=np.uint64)) * pow(_BASE, lo - open_at, 1 << 64)
            hashes[-1][-1] = (int(hashes[-1][-1]) + rest) & _MASK
        if len(at):
            hashes.append(np.add.reduceat(terms, at) * down[at])
            starts.append(at + lo)
            open_at = int(at[-1]) + lo
        before = bool(solid[-1])
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    hashes = mix(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    return Words(np.searchsorted(starts, offsets), hashes, starts)


def words_of(column: pa.Array) -> Words:
    """Hashed words of a text column; null and blank texts have none."""
    return find_words(*text_bytes(column))


def chain(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` neighbouring values; n values give n - size + 1."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += hashes[k:k + n]
    return mix(out)
