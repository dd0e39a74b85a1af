"""SimHash fingerprints and near-duplicate groups by a binary-trie self-join.

Two fingerprints link when they differ in at most ``max_bits`` bits.  The 64
bits are cut into ``max_bits + 2`` blocks; linked fingerprints agree on at
least two of them, so every pair of blocks gives one table of buckets that
share those bits.  Within a bucket the fingerprints form a binary trie, which
is joined with itself: pairs of nodes are followed down together, differing
bits add up, and a pair is left as soon as they exceed the allowance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlab.llm.components import components
from flowlab.session import materialize

SHINGLES_AT_ONCE = 1 << 16
NODE_PAIRS_AT_ONCE = 1 << 16
_SIGN = np.uint64(1 << 63)


def simhash(text: bytes | None, width: int = 4) -> int:
    """Signed 64-bit SimHash over ``width``-word shingles of UTF-8 ``text``.

    A-Z count as a-z and words end at ASCII white space.  Fewer words than
    ``width`` make one shingle; no words (or null) give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, SHINGLES_AT_ONCE):
        part = words[at:at + SHINGLES_AT_ONCE + width - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42)
                           for s in zip(*(part[i:] for i in range(width)))], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint(text, width: int = 4):
    """Column of SimHash values of a string column."""
    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), width) for t in texts], pa.int64())
    return of_batch(F.col(text).cast("binary"))


def _block_masks(max_bits: int) -> list[int]:
    """Signed masks of every pair of the ``max_bits + 2`` blocks."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


class _Groups:
    """Groups of positions 0..n-1, each labelled by its smallest position."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self._count_changes()

    def _count_changes(self) -> None:
        self.changes = np.concatenate([[0], np.cumsum(self.label[1:] != self.label[:-1])])

    def unite(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self.label[i], self.label[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.label, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.label[self.label], self.label):
                self.label = up
        self._count_changes()

    def joined(self, lo, hi, lo2, hi2) -> np.ndarray:
        """Whether everything in both ranges is one group already."""
        return ((self.label[lo] == self.label[lo2]) & (self.changes[lo] == self.changes[hi - 1])
                & (self.changes[lo2] == self.changes[hi2 - 1]))


def trie_join(values: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """Label each value by the first position of its group of linked values.

    ``values`` are uint64, ascending and distinct within each bucket;
    ``starts`` holds the first position of every bucket.  A trie node is a
    range of positions with a common prefix.  Node pairs wait on a stack in
    slices of bounded size, deepest first, and pairs whose leaves are all in
    one group already are skipped, so a dense group costs little more than
    its size.
    """
    n = len(values)
    groups = _Groups(n)
    ends = np.append(starts[1:], n)
    many = ends - starts > 1
    ones_before: dict[int, np.ndarray] = {}
    lo, hi = starts[many], ends[many]
    stack = [(0, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
    while stack:
        depth, lo, hi, lo2, hi2, apart = stack.pop()
        if len(lo) > NODE_PAIRS_AT_ONCE:
            half = len(lo) // 2
            stack.append((depth, *(x[half:] for x in (lo, hi, lo2, hi2, apart))))
            lo, hi, lo2, hi2, apart = (x[:half] for x in (lo, hi, lo2, hi2, apart))
            stack.append((depth, lo, hi, lo2, hi2, apart))
            continue
        go = ~groups.joined(lo, hi, lo2, hi2)
        lo, hi, lo2, hi2, apart = (x[go] for x in (lo, hi, lo2, hi2, apart))
        leaves = (hi - lo == 1) & (hi2 - lo2 == 1)
        if leaves.any():
            i, j = lo[leaves], lo2[leaves]
            near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
            groups.unite(i[near], j[near])
            lo, hi, lo2, hi2, apart = (x[~leaves] for x in (lo, hi, lo2, hi2, apart))
        if not len(lo):
            continue
        if depth not in ones_before:
            bit = (values >> np.uint64(63 - depth)) & np.uint64(1)
            ones_before[depth] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])
        ones = ones_before[depth]
        mid, mid2 = hi - (ones[hi] - ones[lo]), hi2 - (ones[hi2] - ones[lo2])
        cross = lo != lo2
        pairs = [(lo, mid, lo2, mid2, apart), (mid, hi, mid2, hi2, apart), (lo, mid, mid2, hi2, apart + 1),
                 tuple(x[cross] for x in (mid, hi, lo2, mid2, apart + 1))]
        lo, hi, lo2, hi2, apart = (np.concatenate(x) for x in zip(*pairs))
        go = (lo < hi) & (lo2 < hi2) & (apart <= max_bits) & ((lo != lo2) | (hi - lo > 1))
        stack.append((depth + 1, *(x[go] for x in (lo, hi, lo2, hi2, apart))))
    return groups.label


def _links(batches: Iterator[pa.RecordBatch], max_bits: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Star links within each bucket; rows arrive sorted by bucket and value."""
    def joined(table: list[np.ndarray]) -> pa.RecordBatch:
        prints, starts = table[-1], _starts(table)
        label = trie_join(prints.view(np.uint64) ^ _SIGN, starts, max_bits)
        moved = label != np.arange(len(label))
        return pa.record_batch([pa.array(prints[moved]), pa.array(prints[label[moved]])], ["a", "b"])

    def _starts(table: list[np.ndarray]) -> np.ndarray:
        new = np.zeros(len(table[0]), bool)
        new[:1] = True
        for key in table[:-1]:
            new[1:] |= key[1:] != key[:-1]
        return np.flatnonzero(new)

    held: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        came = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held = came if held is None else [np.concatenate(x) for x in zip(held, came)]
        last = _starts(held)[-1]  # this bucket may go on in the next batch
        if last >= rows:
            yield joined([x[:last] for x in held])
            held = [x[last:] for x in held]
    if held is not None:
        yield joined(held)


def near_links(prints: DataFrame, max_bits: int = 4, bucket_rows: int = 50_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all near fingerprints of ``prints``.

    ``prints`` holds distinct longs in ``fingerprint``.  Not every near pair
    is listed, but near pairs always end up connected.  A bucket of more than
    ``bucket_rows`` is cut into parts, and every two parts meet in a task of
    their own, so no task holds more than two parts.
    """
    buckets = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _block_masks(max_bits)])).alias("block", "shared"))
    sizes = materialize(buckets.groupBy("block", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    part, parts = F.pmod(F.xxhash64("fingerprint"), F.col("parts")), F.col("parts")
    meetings = F.when(parts == 1, F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), parts - 1), lambda x: x != part),
        lambda x: F.least(x, part) * parts + F.greatest(x, part)))
    dealt = (buckets.join(sizes.withColumn("parts", F.ceil(F.col("n") / bucket_rows)), ["block", "shared"])
             .select("block", "shared", F.explode(meetings).alias("meeting"), "fingerprint")
             .repartition("block", "shared", "meeting")
             .sortWithinPartitions("block", "shared", "meeting", "fingerprint"))
    return dealt.mapInArrow(lambda b: _links(b, max_bits, bucket_rows), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    Returns one row per input row: the id, ``fingerprint`` (long),
    ``group_print`` (a fingerprint that names the group) and ``component_id``
    (the smallest id in the group).  Texts without words, null ones included,
    have fingerprint zero and link like any other.  A null id never becomes a
    component id, unless the whole group has none.  Other columns are ignored.
    """
    prints = materialize(docs.select(F.col(id_column).alias("id"),
                                     fingerprint(text_column, width).alias("fingerprint")))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = components(near_links(nodes.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    # Written first, so that adaptive execution can split the join at a very large group.
    firsts = materialize(nodes.groupBy("root").agg(F.min("first_id").alias("component_id")))
    nodes = nodes.select("fingerprint", "root").join(firsts, "root")
    return (prints.join(nodes, "fingerprint")
            .select(F.col("id").alias(id_column), "fingerprint", F.col("root").alias("group_print"), "component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         width: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one row of each near-duplicate group: that of the smallest id.

    Columns stay as they are.  Of rows that share the id and the fingerprint,
    one stays; null ids come last.
    """
    groups = near_duplicates(docs, id_column, text_column, width, max_bits)
    kept = (groups.groupBy("group_print")
            .agg(F.min(F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"),
                                F.col("fingerprint").alias("print"))).alias("_kept"))
            .select("_kept.id", "_kept.print"))
    rows = docs.select(F.struct("*").alias("_doc"), F.col(id_column).alias("_id"),
                       fingerprint(text_column, width).alias("_print"))
    rows = rows.join(kept, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_print") == F.col("print")), "left_semi")
    one = Window.partitionBy("_id", "_print").orderBy(F.xxhash64("_doc"))
    return rows.withColumn("_row", F.row_number().over(one)).where("_row = 1").select("_doc.*")
