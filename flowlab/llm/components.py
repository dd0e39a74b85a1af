"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.session import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges with the least ``b`` of their ``a`` in ``low``.

    The least ones are written first: a join of two plain tables is one that
    adaptive execution can split where ``a`` is a hub.
    """
    return edges.join(materialize(edges.groupBy("a").agg(F.min("b").alias("low"))), "a")


def components(edges: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type.  Returns
    (``node``, ``root``) for all nodes except the roots themselves; no edges
    give no rows.  Self-links, repeated edges and nulls are ignored.

    Alternates large-star and small-star contraction: every node hands its
    larger, then its smaller neighbours over to the smallest one it knows.
    The edge table never grows, a hub is only ever a join key (adaptive
    execution splits it), and each step is cut off in the checkpoint folder.
    """
    stars = materialize(edges.toDF("a", "b").where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        # Equal sums of edge hashes mean that the last step changed nothing.
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or now[0] == 0:
            return stars.toDF("node", "root")
        seen = now
        both = stars.union(stars.select("b", "a"))
        large = (_with_least(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = (_with_least(large)
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        stars = materialize(small)
