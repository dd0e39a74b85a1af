"""Trie of the turns that conversations begin with, summed up by subtree.

Conversations that start alike share nodes, so the trie shows how much text a
cache of prefixes saves and where conversations part.

Totals over subtrees come from a centroid decomposition of the parent edges,
weighted by conversations.  In a component whose top has 2^k up to 2^(k+1)
conversations, the nodes with at least 2^k form one path, from the top down to
the component's centroid; without that path, only components of under 2^k
conversations remain, which are split in the same way.  A node's own count
thus tells its level, so all levels are split at once.  Every component's total
is then added to the paths above it, of which there are at most as many as the
number of conversations has binary digits, however deep the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.operators.ordered import exclusive_prefix_sums
from flowlab.session import materialize

ROOT = "root"


def join_unique(rows: DataFrame, table: DataFrame, key: str, uses: str, most: int = 1 << 16) -> DataFrame:
    """Join ``rows`` with the one row that ``table`` has for each ``key``.

    ``uses`` is the column of ``table`` that says how many rows hold the key.
    Keys of at least one in ``most`` rows can't be more than ``most``, so they
    are broadcast; no key is left that could fill a task of the other join.
    """
    total = table.agg(F.sum(uses)).first()[0] or 0
    often = F.broadcast(table.where(F.col(uses) * most >= total))
    return (rows.join(often, key)
            .unionByName(rows.join(often.select(key), key, "left_anti")
                         .join(table.where(F.col(uses) * most < total), key)))


def number_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """Turns as (``conv``, ``position`` from 1, ``role``, ``text``).

    Turns follow their number; a null number comes first and equal numbers go
    by role and text, repeated rows included.  Null roles and texts become
    empty.  Turns of no conversation (a null id) are left out.
    """
    said = turns.select(
        F.col(conversation).alias("conv"), F.lit(1).cast("long").alias("one"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                 F.coalesce(text, F.lit("")).alias("text")).alias("said")).where("conv is not null")
    placed = exclusive_prefix_sums(said, ["conv"], "said", ["one"])
    return placed.select("conv", (F.col("before_one") + 1).alias("position"), "said.role", "said.text")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes that each conversation passes, from the root down.

    A node is named by its depth and two sums of 64-bit hashes over its turns,
    each hashed with its position.
    """
    key = [F.col("position"), F.col("role"), F.col("text")]
    hashed = turns.select("conv", "position", F.octet_length("text").cast("long").alias("bytes"),
                          F.xxhash64(*key).cast("decimal(20,0)").alias("a"),
                          F.xxhash64(F.lit("b"), *key).cast("decimal(20,0)").alias("b"))
    sums = exclusive_prefix_sums(hashed, ["conv"], "position", ["a", "b"])
    name = lambda depth, a, b: F.when(depth == 0, ROOT).otherwise(F.md5(F.concat_ws(",", depth, a, b)))
    depth, a, b = F.col("position"), F.col("before_a"), F.col("before_b")
    below = sums.select("conv", depth.alias("depth"), name(depth, a + F.col("a"), b + F.col("b")).alias("node"),
                        name(depth - 1, a, b).alias("parent"), "bytes")
    top = conversations.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"),
                               F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("bytes"))
    return materialize(below.unionByName(top))


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: Sequence[str]) -> DataFrame:
    """``nodes`` with each of ``values`` summed over the node's subtree.

    ``nodes`` has (``node``, ``depth``, ``conv_id``, ``n_convs``) and the
    values; ``paths`` lists the nodes of each conversation (``conv``,
    ``depth``, ``node``).
    """
    level = F.length(F.bin("n_convs")).alias("level")
    passed = join_unique(paths.select("conv", "depth", "node"), nodes.select("node", "n_convs", level), "node", "n_convs")
    # Where each conversation enters and leaves the centroid path of each level.
    stretches = materialize(passed.groupBy("conv", "level").agg(
        F.min_by("node", "depth").alias("path"), F.max_by("node", "depth").alias("last")))
    placed = materialize(nodes.withColumn("level", level).join(
        stretches.select(F.col("conv").alias("conv_id"), "level", "path"), ["conv_id", "level"]))
    own = placed.groupBy("path", "level").agg(F.min("conv_id").alias("conv"), *[F.sum(v).alias(v) for v in values])
    above = stretches.select("conv", F.col("level").alias("upper"), F.col("last").alias("node"))
    hanging = (own.join(above, "conv").where("upper > level")
               .groupBy("node").agg(*[F.sum(v).alias(f"hung_{v}") for v in values]))
    with_hung = placed.join(hanging, "node", "left").withColumns(
        {v: F.col(v) + F.coalesce(f"hung_{v}", F.lit(0)) for v in values}).withColumn("height", -F.col("depth"))
    summed = exclusive_prefix_sums(with_hung, ["path"], "height", values)
    return summed.select(*[c for c in nodes.columns if c not in values],
                         *[(F.col(v) + F.col(f"before_{v}")).alias(v) for v in values])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie, and the node at which each conversation ends.

    ``turns`` comes from :func:`number_turns`.  ``conversations`` lists all ids
    in ``conv``, those without turns too; they end at the root.  Repeated ids
    count once, and null ids don't count.  No conversations give no nodes.

    Nodes have ``node`` (a name), ``depth`` (turns from the root), ``conv_id``
    (the smallest conversation that passes), ``parent_conv_id`` (that of the
    parent), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the
    subtree, the node included) and ``saved_tokens``: UTF-8 bytes of the
    subtree's texts that need no second reading when prefixes are cached.  Ends
    are rows (``node``, ``conv``).
    """
    paths = _paths(turns, conversations.where("conv is not null").select("conv").distinct())
    nodes = materialize(paths.groupBy("node").agg(
        F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("conv").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.min("bytes").alias("bytes")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").select(
        "node", "depth", "parent", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")))
    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("uses"))
    totals = materialize(subtree_totals(nodes, paths, ["n_leaves", "saved_tokens"]))
    below = join_unique(totals, parents, "parent", "uses").drop("uses")
    top = totals.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType))
    ends = paths.groupBy("conv").agg(F.max_by("node", "depth").alias("node"))
    return below.unionByName(top).drop("parent"), ends.select("node", "conv")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (key, item) rows as comma-joined blocks (key, first item, text)."""
    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        blocks = []
        for key, group in groupby(rows, itemgetter(0)):
            items = [item for _, item in group]
            blocks.append((key, items[0], ",".join(map(str, items))))
        if blocks:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*blocks), [pa.string(), batch.column(1).type, pa.string()])],
                                  ["key", "first", "text"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's blocks, which come in order, one after another."""
    row = lambda key, state: pa.record_batch([pa.array([key]), pa.array([state.hexdigest()])], ["key", "sha256"])
    last, state = None, None
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(2)):
            if key != last:
                if state:
                    yield row(last, state)
                last, state = key, hashlib.sha256()
            else:
                state.update(b",")
            state.update(text.as_buffer())
    if state:
        yield row(last, state)


def list_digests(rows: DataFrame, key: str, item: str) -> DataFrame:
    """SHA-256 of each key's distinct items, ascending and joined by commas.

    Many tasks join the items of a key that very many rows have; the one that
    hashes it reads only their blocks.  Returns (``key``, ``sha256``).
    """
    kind = rows.schema[item].dataType.simpleString()
    blocks = (rows.select(F.col(key).alias("key"), F.col(item).alias("item")).repartitionByRange("key", "item")
              .sortWithinPartitions("key", "item").mapInArrow(_joined, f"key string, first {kind}, text string"))
    return (blocks.repartition("key").sortWithinPartitions("key", "first")
            .mapInArrow(_hashed, "key string, sha256 string"))
