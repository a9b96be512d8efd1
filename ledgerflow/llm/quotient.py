"""Counting quotient filters: compact, lossless counts of packed phrases.

A phrase is a pair of unsigned halves, each holding one or two word ids.  An
invertible permutation scatters the pairs evenly over all values.  Of a permuted
pair the leading bits (the quotient) aren't stored: they name the shard and, in
it, one of ``RUNS`` runs.  What is stored per phrase is the full remainder and its
count, so nothing collides and every phrase can be read back.  Filters are
sorted; those of one shard are merged by adding the counts of equal entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

FILTER = "shard int, runs binary, remainders binary, counts binary"
RUN_BITS = 8
RUNS = 1 << RUN_BITS
ROUND_KEYS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], dtype=np.uint64)

Halves = tuple[np.ndarray, np.ndarray]


def _scrambled(values: np.ndarray, key: np.uint64, bits: int) -> np.ndarray:
    mixed = (values + key) * ROUND_KEYS[3]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * ROUND_KEYS[1]
    return mixed >> np.uint64(64 - bits)


def permuted(left: np.ndarray, right: np.ndarray, bits: int) -> Halves:
    """The pairs of halves of so many bits, scattered over all such pairs."""
    for key in ROUND_KEYS:
        left, right = right, left ^ _scrambled(right, key, bits)
    return left, right


def restored(left: np.ndarray, right: np.ndarray, bits: int) -> Halves:
    """The pairs that ``permuted`` made these of."""
    for key in ROUND_KEYS[::-1]:
        left, right = right ^ _scrambled(left, key, bits), left
    return left, right


def counted(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in order, with the sums of their counts."""
    if not len(left):
        return left, right, counts
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    starts = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])))
    return left[starts], right[starts], np.add.reduceat(counts[order], starts)


def _narrow(values: np.ndarray, size: int) -> bytes:
    """The lowest ``size`` bytes of each value."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _wide(stored: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(stored) // size, 8), dtype=np.uint8)
    out[:, :size] = np.frombuffer(stored, np.uint8).reshape(-1, size)
    return out.view("<u8").ravel()


def remainder_bytes(bits: int, shard_bits: int) -> int:
    """Bytes for what is left of a first half without its quotient."""
    return (bits - shard_bits - RUN_BITS + 7) // 8


def filters(left: np.ndarray, right: np.ndarray, bits: int, shard_bits: int) -> Iterator[tuple]:
    """Count the pairs; one filter for each of the ``2 ** shard_bits`` shards that has some."""
    left, right, counts = counted(*permuted(left, right, bits), np.ones(len(left), dtype=np.int64))
    rest = bits - shard_bits - RUN_BITS
    quotients = (left >> np.uint64(rest)).astype(np.int64)
    left = left & np.uint64((1 << rest) - 1)
    borders = np.searchsorted(quotients, np.arange((1 << shard_bits) + 1) * RUNS)
    for shard, (start, end) in enumerate(zip(borders[:-1], borders[1:])):
        if start == end:
            continue
        some = counts[start:end]
        yield (shard, np.bincount(quotients[start:end] - shard * RUNS, minlength=RUNS).astype(np.uint32).tobytes(),
               _narrow(left[start:end], remainder_bytes(bits, shard_bits)) + _narrow(right[start:end], bits // 8),
               some.astype(np.min_scalar_type(some.max())).tobytes())


def merged(stored: pd.DataFrame, bits: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a shard's filters, still permuted, with their counts added up."""
    size, parts = remainder_bytes(bits, shard_bits), []
    for shard, runs, remainders, counts in zip(stored["shard"], stored["runs"], stored["remainders"], stored["counts"]):
        lengths = np.frombuffer(runs, np.uint32)
        length = int(lengths.sum())
        quotients = np.repeat(np.arange(RUNS, dtype=np.uint64), lengths) + np.uint64(shard * RUNS)
        left = (quotients << np.uint64(bits - shard_bits - RUN_BITS)) | _wide(remainders[:length * size], size)
        parts.append((left, _wide(remainders[length * size:], bits // 8),
                      np.frombuffer(counts, f"<u{len(counts) // length}").astype(np.int64)))
    return counted(*(np.concatenate(column) for column in zip(*parts)))
