"""Log-frequency Bloom filter: rounded counts of very many keys in few bits each.

A key counted n times enters the filter once for each step of a scale that n
reaches.  The scale is fine for small counts and grows by a twentieth later
on.  A count is read back by asking for steps until the last one present is
found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = 4096
HASHES = 4
BITS_PER_ENTRY = 10
# Enough for all entries of a very frequent key.
LEAST_SEGMENT = 1 << 13
MOST_ENTRIES = 1 << 26


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over their whole range."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def scale(least: int, greatest: int) -> np.ndarray:
    """Counts at which a key gets another entry; the j-th is at least j * ``least``."""
    steps = [least]
    while steps[-1] < greatest:
        steps.append(max(steps[-1] + least, steps[-1] * 21 // 20))
    return np.array(steps, np.int64)


@dataclass(frozen=True)
class CountFilter:
    """Filter bits, and the scale of counts that they stand for."""
    bits: np.ndarray
    steps: np.ndarray

    def places(self, keys: np.ndarray, entry: np.ndarray | int) -> Iterator[np.ndarray]:
        """Bits of the given entry of each key; a key's entries share a segment."""
        size, half = np.uint64(len(self.bits) * 8 // SEGMENTS), np.uint64(32)
        spread = mix(keys + np.asarray(entry, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        for i in range(HASHES):
            part = (spread + np.uint64(i) * (spread >> half)) & np.uint64(0xFFFFFFFF)
            yield (keys >> np.uint64(52)) * size + (part * size >> half)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Enter keys with their counts, all of them at least the first step."""
        entries = np.searchsorted(self.steps, counts, "right")
        each = np.arange(entries.sum()) - np.repeat(np.cumsum(entries) - entries, entries) + 1
        for place in self.places(np.repeat(keys, entries), each):
            np.bitwise_or.at(self.bits, place >> np.uint64(3), (1 << (place & np.uint64(7))).astype(np.uint8))

    def holding(self, keys: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        """Whether the filter holds the given entry of each key."""
        found = np.ones(len(keys), bool)
        for place in self.places(keys, entry):
            found &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).view(bool)
        return found

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Rounded count of each key; 0 for those not in the filter."""
        # Entry ``low`` is there and entry ``high`` isn't: first double, then halve the gap.
        low, high = np.zeros(len(keys), np.int64), np.full(len(keys), len(self.steps) + 1)
        left, entry = np.arange(len(keys)), 1
        while len(left) and entry <= len(self.steps):
            found = self.holding(keys[left], entry)
            high[left[~found]] = entry
            left = left[found]
            low[left] = entry
            entry *= 2
        left = np.flatnonzero(high - low > 1)
        while len(left):
            middle = (low[left] + high[left]) // 2
            found = self.holding(keys[left], middle)
            low[left[found]], high[left[~found]] = middle[found], middle[~found]
            left = left[high[left] - low[left] > 1]
        following = np.append(self.steps[1:], self.steps[-1] + 1) - 1
        return np.append(0, np.sqrt(self.steps * following.astype(float)))[low]


def least_count(total: int, most: int = MOST_ENTRIES) -> int:
    """Lowest count that a filter of at most ``most`` entries holds, if all counts sum up to ``total``."""
    return max(1, -(-total // most))


def build_filter(counted: DataFrame, total: int, most: int = MOST_ENTRIES) -> CountFilter:
    """Filter of the keys in ``counted``, which has (``key`` long, ``n`` long).

    Keys may come in several rows; ``total`` is the sum of all ``n``.  A key
    takes part if it has at least one in ``most`` of all counts.  So there are
    never more than ``most`` entries, at 10 bits each: the filter has 4 MB at
    least and 84 MB by default at most, whatever the input.  Keys below
    :func:`least_count` have to be looked up in ``counted`` itself.
    """
    least = least_count(total, most)
    size = max(LEAST_SEGMENT, (BITS_PER_ENTRY * min(total, most) // SEGMENTS // 8 + 1) * 8)
    steps = scale(least, max(total, least))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = CountFilter(np.zeros(size * SEGMENTS // 8, np.uint8), steps)
        filled: set[int] = set()
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            part.add(keys, batch.column(1).to_numpy())
            filled.update(np.unique(keys >> np.uint64(52)).tolist())
        for segment in sorted(filled):
            bits = part.bits[segment * size // 8:(segment + 1) * size // 8]
            yield pa.record_batch([pa.array([segment], pa.int32()), pa.array([bits.tobytes()])], ["segment", "bits"])

    keys = (counted.withColumn("segment", F.shiftrightunsigned("key", 52)).repartition("segment")
            .groupBy("segment", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key", "n"))
    whole = np.zeros((SEGMENTS, size // 8), np.uint8)
    for row in keys.mapInArrow(fill, "segment int, bits binary").collect():
        whole[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return CountFilter(whole.reshape(-1), steps)
