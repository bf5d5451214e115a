"""Minimal perfect hashing: n known keys to the numbers 0 to n-1, in a few bits per key.

Keys are hashed into a bit array about twice their number. A key that is alone in its bit keeps
it; the others go on to a further, smaller array. A key's number is the count of set bits
before its own. Unknown keys would get a number too, so each slot also keeps a fingerprint.
"""

from __future__ import annotations

import numpy as np

from fleetledger.llm.words import mix

_LEVEL = 0x9E3779B97F4A7C15


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64((level + 1) * _LEVEL & 0xFFFFFFFFFFFFFFFF)) % np.uint64(size)).astype(np.int64)


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """``sizes``: bits of each level; ``bits``: all levels one after another, packed."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray):
        self.sizes, self.packed, self.fingerprints = sizes, bits, fingerprints
        self.bits = np.unpackbits(bits)[: int(sizes.sum())]
        self.rank = np.concatenate([[0], np.cumsum(self.bits, dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct 64-bit integers."""
        sizes, levels, rest = [], [], keys
        while len(rest):
            size = 2 * len(rest) + 1
            place = _place(rest, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            rest = rest[~alone[place]]
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        made = cls(np.array(sizes, np.int64), np.packbits(bits), np.zeros(len(keys), np.uint32))
        made.fingerprints[made._slots(keys)] = fingerprint(keys)
        return made

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, open_, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = start + _place(keys[open_], level, size)
            hit = self.bits[place] == 1
            slots[open_[hit]] = self.rank[place[hit]]
            open_, start = open_[~hit], start + size
        return slots

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for keys that are not in the set."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == fingerprint(keys[known])
        return np.where(known, slots, -1)
