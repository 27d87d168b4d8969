"""Minimal perfect hashing of 64-bit keys, using the hash-and-displace algorithm.

The n keys are hashed into n buckets. Each bucket stores a pilot: a salt that maps its keys to free
slots or, for a single-key bucket, the slot itself encoded as a negative number. Looking up a key's
slot therefore reads exactly one pilot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from tallyhouse.llm.batches import splitmix64


def bucket_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes % size).view(np.int64)


def slot_indices(hashes: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    """Return the slot of each key hash, given the pilot of its bucket."""
    salted_slots = bucket_indices(
        splitmix64(hashes ^ splitmix64(pilots.astype(np.uint64))), size
    )
    return np.where(pilots < 0, ~pilots, salted_slots)


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map n distinct hashes to slots 0 to n - 1 without collisions."""
    size = len(hashes)
    buckets = bucket_indices(hashes, max(size, 1))
    bucket_sizes = np.bincount(buckets, minlength=size)[buckets]
    pilots = np.zeros(size, np.int32)
    occupied = np.zeros(size, bool)
    # Place the largest buckets first, while most slots are free; equal-sized buckets are batched.
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        salts = count(1)
        while len(pending):
            pending_buckets = buckets[pending]
            pilots[pending_buckets] = next(salts)
            slots = slot_indices(hashes[pending], pilots[pending_buckets], size)
            is_first_in_slot = np.zeros(len(slots), bool)
            is_first_in_slot[np.unique(slots, return_index=True)[1]] = True
            has_collision = np.isin(
                pending_buckets, pending_buckets[occupied[slots] | ~is_first_in_slot]
            )
            occupied[slots[~has_collision]] = True
            pending = pending[has_collision]
    pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
    return pilots
