"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key.

A key's three cells lie in neighbouring segments; their bytes XOR to the key's own check byte.  A key
that is in the set is always found, another key with a chance of 1 in 256.
"""

from __future__ import annotations

import math

import numpy as np

_U = np.uint64


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes every output bit with a chance of one half."""
    h = keys + _U(seed)
    h = (h ^ (h >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


def _cells(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three cells of each hashed key, one in each of three neighbouring segments."""
    first = ((h >> _U(32)) * _U(segments)) >> _U(32)
    within = [(h >> _U(s)) & _U(segment - 1) for s in (0, 18, 36)]
    return np.stack([(first + _U(k)) * _U(segment) + within[k] for k in range(3)]).astype(np.int64)


def build(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """Build a filter over distinct uint64 keys: (seed, segment length, segments, cells)."""
    n = max(len(keys), 2)
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(room / segment) - 2)
    for seed in range(1, 1000):
        if seed % 20 == 0:
            segments += max(1, segments // 10)
        h = _mix(keys, seed)
        cells = _cells(h, segment, segments)
        size = (segments + 2) * segment
        count = np.bincount(cells.ravel(), minlength=size)
        owners = np.bincount(cells.ravel(), weights=np.tile(np.arange(len(keys)), 3), minlength=size)  # sum of key numbers
        order = []
        while len(single := np.flatnonzero(count == 1)):
            key, at = np.unique(owners[single].astype(np.int64), return_index=True)
            order.append((key, single[at]))
            count -= np.bincount(cells[:, key].ravel(), minlength=size)
            owners -= np.bincount(cells[:, key].ravel(), weights=np.tile(key, 3), minlength=size)
        if sum(len(k) for k, _ in order) == len(keys):
            table = np.zeros(size, np.uint8)
            check = h.astype(np.uint8)
            for key, cell in reversed(order):  # the last ones found free are filled first
                others = np.bitwise_xor.reduce(table[cells[:, key]], axis=0) ^ table[cell]
                table[cell] = check[key] ^ others
            return seed, segment, segments, table.tobytes()
    raise ValueError("the keys are not distinct")


def contains(keys: np.ndarray, seed: int, segment: int, segments: int, cells: bytes) -> np.ndarray:
    """Whether each key may be in the filter's set."""
    h = _mix(keys, seed)
    table = np.frombuffer(cells, np.uint8)
    return np.bitwise_xor.reduce(table[_cells(h, segment, segments)], axis=0) == h.astype(np.uint8)
