"""Binary fuse filters: static sets in about nine bits a key.

A key is stored as an 8-bit mark, the XOR of three slots in neighbouring
segments. A member is always found; about one stranger in 256 is, too.
"""

from __future__ import annotations

import numpy as np

_SLOT = np.dtype("<u1")


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Keys scrambled under a seed, so that a failed build can try another."""
    with np.errstate(over="ignore"):
        h = keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
        return h ^ (h >> np.uint64(33))


def _places(h: np.ndarray, segments: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots (3, n) and the mark (n) of each scrambled key."""
    first = (h >> np.uint64(32)) % np.uint64(segments)
    within = np.stack([(h >> np.uint64(s)) % np.uint64(length) for s in (0, 11, 21)])
    slots = (first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(length) + within
    return slots.astype(np.int64), ((h >> np.uint64(56)) ^ (h & np.uint64(255))).astype(_SLOT)


def build(keys: np.ndarray) -> bytes:
    """A filter of distinct uint64 keys."""
    n = len(keys)
    length = 1 << max(2, int(np.log2(max(n, 2)) / 1.74 + 2.25))
    segments = max(1, -(-int(n * max(1.125, 0.875 + 0.25 * 13.8 / np.log(max(n, 3)))) // length) - 1)
    for seed in range(1, 1000):
        if seed % 20 == 0:
            segments += 1 + segments // 10
        slots, marks = _places(_mixed(keys, seed), segments, length)
        size = (segments + 2) * length
        count = np.bincount(slots.ravel(), minlength=size)
        owners = np.zeros(size, dtype=np.int64)  # XOR of the keys still in each slot
        np.bitwise_xor.at(owners, slots, np.broadcast_to(np.arange(n), slots.shape))
        rounds, left, open_slots = [], n, np.flatnonzero(count == 1)
        while len(open_slots):
            key, at = np.unique(owners[open_slots], return_index=True)
            rounds.append((key, open_slots[at]))
            left -= len(key)
            touched = slots[:, key]
            np.subtract.at(count, touched, 1)
            np.bitwise_xor.at(owners, touched, np.broadcast_to(key, touched.shape))
            open_slots = np.unique(touched[count[touched] == 1])
        if left:
            continue
        table = np.zeros(size, dtype=_SLOT)
        for key, slot in reversed(rounds):
            table[slot] = 0
            table[slot] = marks[key] ^ np.bitwise_xor.reduce(table[slots[:, key]], axis=0)
        return np.array([seed, segments, length], dtype="<u8").tobytes() + table.tobytes()
    raise ValueError("filter keys must be distinct")


def contains(built: bytes, keys: np.ndarray) -> np.ndarray:
    """Which keys may be members; False is certain."""
    seed, segments, length = np.frombuffer(built[:24], dtype="<u8").tolist()
    slots, marks = _places(_mixed(keys, seed), segments, length)
    table = np.frombuffer(built, dtype=_SLOT, offset=24)
    return np.bitwise_xor.reduce(table[slots], axis=0) == marks
