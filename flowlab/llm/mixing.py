"""Choice of documents so that sources reach target shares of the tokens."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.session import materialize

MAX_BROADCAST_LEAVES = 50_000
_BUCKET_BITS = 12


def _node(levels: Sequence[Column]) -> Column:
    """Path of a tree node as JSON text, which keeps nulls apart from strings."""
    return F.to_json(F.array(*[c.cast("string") for c in levels]), {"ignoreNullFields": "false"})


def _share_out(nodes: DataFrame) -> DataFrame:
    """Split ``given`` among the children of ``parent`` by ``weight``, none
    above its ``room``.

    What a full child leaves over goes to its siblings by their weights.  With
    siblings in order of room by weight, running sums give the level (tokens
    per weight) that the rest would reach if all before were full.  It rises
    as long as they are, so its maximum is the level where the others stand.
    """
    order = Window.partitionBy("parent").orderBy(F.col("room") / F.col("weight"), "node")
    full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("level").over(Window.partitionBy("parent"))
    return (nodes.withColumn("level", (F.col("given") - full) / rest)
            .withColumn("given", F.least(F.col("room"), level * F.col("weight"))))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float],
                 total: float | None = None, max_epochs: float = 4.0) -> DataFrame:
    """Tokens that each leaf of the source tree contributes.

    ``leaves`` has one row per leaf: its path in the columns ``levels``, top
    first, and ``tokens``.  ``weights`` gives a node's weight among its
    siblings by its path, such as ``("web", "en")``.  Other nodes weigh 1;
    0 leaves a node out.  ``total`` is by default what all leaves hold.  A
    leaf gives at most ``max_epochs`` times its tokens.  If it has too few,
    its siblings make up for them, then those of its parent, and so on; if
    all together have too few, all is taken.

    Returns ``leaf`` (its path as JSON), ``tokens`` and ``budget``.
    """
    spark = leaves.sparkSession
    path = [_node([F.col(c) for c in levels[:d]]).alias(f"node_{d}") for d in range(1, len(levels) + 1)]
    rows = leaves.select(F.lit("[]").alias("node_0"), *path, F.col("tokens").cast("double").alias("tokens"))
    given_weights = [(json.dumps(list(p), ensure_ascii=False, separators=(",", ":")), float(w)) for p, w in weights.items()]
    own = spark.createDataFrame(given_weights, "node string, own double")
    open_ = F.lit(True)
    for depth in range(1, len(levels) + 1):
        rows = (rows.join(own.withColumnRenamed("node", f"node_{depth}"), f"node_{depth}", "left")
                .withColumn(f"weight_{depth}", F.coalesce("own", F.lit(1.0))).drop("own"))
        open_ = open_ & (F.col(f"weight_{depth}") > 0)
    rows = materialize(rows.withColumn("room", F.when(open_, F.col("tokens") * max_epochs).otherwise(0.0)))
    if total is None:
        total = rows.agg(F.sum("tokens")).first()[0] or 0.0
    given = spark.createDataFrame([("[]", float(total))], "parent string, given double")
    for depth in range(1, len(levels) + 1):
        nodes = (rows.where("room > 0").groupBy(F.col(f"node_{depth - 1}").alias("parent"), F.col(f"node_{depth}").alias("node"))
                 .agg(F.sum("room").alias("room"), F.first(f"weight_{depth}").alias("weight")))
        given = _share_out(nodes.join(given, "parent")).select(F.col("node").alias("parent"), "given")
    leaf = F.col(f"node_{len(levels)}")
    return (rows.join(given, leaf == F.col("parent"), "left")
            .select(leaf.alias("leaf"), "tokens", F.coalesce("given", F.lit(0.0)).alias("budget")))


def _place(seed: int, epoch: Column, id_: Column) -> Column:
    """Place of a document in the shuffled order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch.cast("long"), id_)


def mix(docs: DataFrame, levels: Mapping[str, str], weights: Mapping[tuple, float], id_column: str = "doc_id",
        tokens: Column | None = None, total: float | None = None, max_epochs: float = 4.0, seed: int = 0) -> DataFrame:
    """Documents in the amounts that :func:`leaf_budgets` allots to their leaf.

    ``levels`` names the levels of the source tree, top first, each with the SQL
    expression that gives it.  A leaf's documents pass in seeded epochs, each in an order
    of its own: whole ones as long as the budget lasts, then as many from the
    next as fit before the first that doesn't.  ``tokens`` is by default the
    number of words of ``text``; nulls count 0.

    Returns the columns of ``docs`` and ``epoch`` (from 1, replacing a column
    of that name), a row for every copy.  Rows with the same id, or none,
    stand at one place of the order and are taken or left together.
    """
    tokens = F.regexp_count(F.col("text"), F.lit(r"\S+")) if tokens is None else tokens
    paths = [F.expr(level) for level in levels.values()]
    leaf = _node(paths)
    names = [f"level_{i}" for i in range(len(levels))]
    sizes = materialize(docs.select(*[c.cast("string").alias(n) for n, c in zip(names, paths)], leaf.alias("leaf"),
                                    F.col(id_column).alias("id"), F.coalesce(tokens.cast("long"), F.lit(0)).alias("tokens")))
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0)
    plan = materialize(leaf_budgets(leaves, names, weights, total, max_epochs).withColumn("whole", whole)
                       .withColumn("part", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens")))
                       .select("leaf", "whole", "part"))
    small = plan.count() <= MAX_BROADCAST_LEAVES
    hinted = lambda table: F.broadcast(table) if small else table

    # Where the last epoch ends: first by slices of the order, then within one slice.
    shift = 64 - _BUCKET_BITS
    placed = (sizes.join(hinted(plan.where("part > 0")), "leaf")
              .withColumn("place", _place(seed, F.col("whole"), F.col("id")))
              .withColumn("slice", F.shiftright("place", shift)))
    upto = Window.partitionBy("leaf").orderBy("slice")
    slices = (placed.groupBy("leaf", "slice", "part").agg(F.sum("tokens").alias("tokens"))
              .withColumn("before", F.coalesce(F.sum("tokens").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .where("before <= part and before + tokens > part").select("leaf", "slice", "before"))
    inside = Window.partitionBy("leaf", "slice").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    ends = (placed.join(hinted(slices), ["leaf", "slice"])
            .withColumn("fits", F.col("before") + F.sum("tokens").over(inside) <= F.col("part"))
            .groupBy("leaf").agg(F.min(F.when(~F.col("fits"), F.col("place"))).alias("until")))
    plan = materialize(plan.join(ends, "leaf", "left"))

    rows = docs.select(F.struct("*").alias("doc"), leaf.alias("leaf"), F.col(id_column).alias("id")).join(hinted(plan), "leaf")
    more = F.coalesce(_place(seed, F.col("whole"), F.col("id")) < F.col("until"), F.lit(False))
    copies = F.col("whole") + more.cast("long")
    rows = rows.where(copies > 0).withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    return rows.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != "epoch"], "epoch")
