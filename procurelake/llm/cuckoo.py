"""Cuckoo filters over 64-bit keys: set membership that also supports deletion.

A key leaves a 16-bit fingerprint in one of two buckets of four slots. Lookups
never miss a stored key and let about 0.01 % of the others through.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
KICKS = 500
MIX = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def split_key(key: int, buckets: int) -> tuple[int, int, int]:
    """Fingerprint (never 0) and the two buckets of a key; ``buckets`` is a power of two."""
    print_ = (key >> 48) & 0xFFFF or 1
    first = key & (buckets - 1)
    return print_, first, other_bucket(first, print_, buckets)


def other_bucket(bucket: int, print_: int, buckets: int) -> int:
    return bucket ^ (((print_ * MIX) & MASK) >> 32 & (buckets - 1))


def insert(table: np.ndarray, key: int) -> bool:
    """Store a key in a (buckets, SLOTS) table; False when the table is full."""
    print_, first, second = split_key(key, len(table))
    for bucket in (first, second):
        free = np.flatnonzero(table[bucket] == 0)
        if len(free):
            table[bucket, free[0]] = print_
            return True
    bucket = first
    for kick in range(KICKS):
        slot = (kick * 7 + print_) % SLOTS
        print_, table[bucket, slot] = int(table[bucket, slot]), print_
        bucket = other_bucket(bucket, print_, len(table))
        free = np.flatnonzero(table[bucket] == 0)
        if len(free):
            table[bucket, free[0]] = print_
            return True
    return False


def delete(table: np.ndarray, key: int) -> None:
    """Take out one copy of a key that was inserted before."""
    print_, first, second = split_key(key, len(table))
    for bucket in (first, second):
        held = np.flatnonzero(table[bucket] == print_)
        if len(held):
            table[bucket, held[0]] = 0
            return


def contains(tables: np.ndarray, shard: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in its shard's filter; ``tables`` is (shards, buckets, SLOTS)."""
    buckets = tables.shape[1]
    prints = (keys >> np.uint64(48)).astype(np.uint16)
    prints[prints == 0] = 1
    first = (keys & np.uint64(buckets - 1)).astype(np.int64)
    jump = ((prints.astype(np.uint64) * np.uint64(MIX)) >> np.uint64(32)).astype(np.int64)
    second = first ^ (jump & (buckets - 1))
    sought = prints[:, None]
    return ((tables[shard, first] == sought).any(axis=1)
            | (tables[shard, second] == sought).any(axis=1))
