"""A two-level n-gram trie in Elias-Fano form, for batches of queries.

The first level holds contexts, each with a pointer to where its followers begin
in the second level.  Both the pointers and the followers are monotone sequences:
a follower is stored as its own rank plus a base that grows with its context.  An
Elias-Fano sequence keeps the low bits of its values packed, and the high bits as
a unary bit map; a successor search jumps to the values with the same high bits
and searches the low bits only.
"""

from __future__ import annotations

import mmap

import numpy as np

_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)
_NTH = np.zeros((256, 8), np.uint8)
for _b in range(256):
    _set = [k for k in range(8) if _b >> k & 1]
    _NTH[_b, :len(_set)] = _set


def _mapped(array: np.ndarray) -> np.ndarray:
    """Move an array to a memory map of its own, which is returned to the system when unused."""
    if not array.nbytes:
        return array
    out = np.frombuffer(mmap.mmap(-1, array.nbytes), array.dtype).reshape(array.shape)
    out[:] = array
    return out


class EliasFano:
    """A nondecreasing sequence of integers below ``universe``."""

    def __init__(self, values: np.ndarray, universe: int):
        n = len(values)
        self.n, self.universe = n, universe
        self.low_bits = max(0, (universe // max(n, 1)).bit_length() - 1)
        values = values.astype(np.uint64)
        packed = np.zeros(n * self.low_bits // 8 + 9, np.uint8)
        shifts = np.arange(self.low_bits, dtype=np.uint64)
        for lo in range(0, n if self.low_bits else 0, 1 << 16):      # each piece fills whole bytes
            bits = (values[lo:lo + (1 << 16), None] >> shifts & np.uint64(1)).astype(np.uint8)
            piece = np.packbits(bits.ravel(), bitorder="little")
            packed[lo * self.low_bits // 8:][:len(piece)] = piece
        self.lows = _mapped(packed)
        high = np.zeros(((n + (universe >> self.low_bits) + 1) // 64 + 1) * 64, bool)
        high[(values >> np.uint64(self.low_bits)).astype(np.int64) + np.arange(n)] = True
        self.highs = _mapped(np.packbits(high, bitorder="little").reshape(-1, 8))
        ones = _ONES[self.highs].sum(1, dtype=np.int64)
        self.ones_before = np.cumsum(ones) - ones
        self.zeros_before = np.arange(len(ones)) * 64 - self.ones_before

    def _select(self, before: np.ndarray, k: np.ndarray, flip: int) -> np.ndarray:
        """Position in the bit map of the k-th one (flip 0) or zero (flip 255)."""
        word = np.searchsorted(before, k, side="right") - 1
        octets = self.highs[word] ^ np.uint8(flip)
        rest = k - before[word]
        sums = np.cumsum(_ONES[octets], axis=1, dtype=np.uint8)
        octet = (sums <= rest[:, None]).sum(1)
        row = np.arange(len(k))
        rest = rest - np.where(octet > 0, sums[row, octet - 1], 0)
        return word * 64 + octet * 8 + _NTH[octets[row, octet], rest]

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i * self.low_bits
        window = np.ndarray((len(self.lows) - 7,), "<u8", self.lows, strides=(1,))
        return (window[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """Values at the positions ``i``."""
        high = self._select(self.ones_before, i, 0) - i
        return high << self.low_bits | self._low(i).astype(np.int64)

    def find(self, x: np.ndarray) -> np.ndarray:
        """Position of each x, or -1 where the successor of x in the sequence isn't x itself."""
        out = np.full(len(x), -1, np.int64)
        for at in range(0, len(x) if self.n else 0, 1 << 18):
            part = x[at:at + (1 << 18)]
            high, low = part >> self.low_bits, (part & ((1 << self.low_bits) - 1)).astype(np.uint64)
            first = np.where(high > 0, self._select(self.zeros_before, np.maximum(high - 1, 0), 255) - high + 1, 0)
            last = self._select(self.zeros_before, high, 255) - high
            lo, hi = first, last.copy()
            open_ = np.flatnonzero(lo < hi)
            while len(open_):
                mid = (lo[open_] + hi[open_]) >> 1
                less = self._low(mid) < low[open_]
                lo[open_[less]] = mid[less] + 1
                hi[open_[~less]] = mid[~less]
                open_ = open_[lo[open_] < hi[open_]]
            inside = np.flatnonzero(lo < last)
            hit = inside[self._low(lo[inside]) == low[inside]]
            out[at + hit] = lo[hit]
        return out


#: Quantised logarithms: 16 bits cover 0.001 to 10**15 in steps of under 0.1 %.
LEAST, STEP = np.log(1e-3), (np.log(1e15) - np.log(1e-3)) / 65534


def quantise(x: np.ndarray) -> np.ndarray:
    """Codes from 1 for positive numbers."""
    return (1 + np.rint((np.log(x) - LEAST) / STEP)).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    """The numbers behind the codes; 0 where the code is 0."""
    return np.where(codes > 0, np.exp((codes.astype(np.float64) - 1) * STEP + LEAST), 0.0)


class Trie:
    """Followers of contexts with the quantised probability mass of each pair.

    Built from parallel arrays of context hash, follower hash and count, in any
    order and with repeats.  ``discount`` is taken off each pair's count and left
    to the lower level, which is what smooths the probabilities.
    """

    def __init__(self, contexts: np.ndarray, followers: np.ndarray, counts: np.ndarray, discount: float):
        seen = counts > 0
        self.contexts, context = np.unique(contexts[seen], return_inverse=True)
        self.followers, follower = np.unique(followers[seen], return_inverse=True)
        self.width = max(1, len(self.followers))
        key = context * self.width + follower
        order = np.argsort(key)
        key = key[order]
        new = np.flatnonzero(np.diff(key, prepend=-1))
        mass = np.add.reduceat(counts[seen][order], new) if len(new) else np.zeros(0, np.int64)
        key = key[new]
        self.level = EliasFano(key, len(self.contexts) * self.width + 1)
        self.codes = _mapped(quantise(mass - discount))
        starts = np.searchsorted(key, np.arange(len(self.contexts) + 1) * self.width)
        self.pointers = EliasFano(starts, len(key) + 1)

    def n_followers(self, contexts: np.ndarray) -> np.ndarray:
        """Distinct followers of each context, by the distance between its pointers."""
        if not len(self.contexts):
            return np.zeros(len(contexts), np.int64)
        rank = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        return np.where(self.contexts[rank] == contexts, self.pointers.get(rank + 1) - self.pointers.get(rank), 0)

    def lookup(self, contexts: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """Codes of the pairs; 0 for a pair that isn't in the trie."""
        out = np.zeros(len(contexts), np.uint16)
        if not len(self.contexts) or not len(contexts):
            return out
        rank = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        word = np.minimum(np.searchsorted(self.followers, followers), self.width - 1)
        known = np.flatnonzero((self.contexts[rank] == contexts) & (self.followers[word] == followers))
        at = self.level.find(rank[known] * self.width + word[known])
        out[known[at >= 0]] = self.codes[at[at >= 0]]
        return out
