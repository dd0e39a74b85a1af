"""Patterns of attacks: telling combinations of values, and hosts that pass attacks on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def frequent_combinations(flows: DataFrame, cols: Sequence[str], share: float = 0.01, label: str = "label") -> DataFrame:
    """Combinations of values of ``cols`` that at least ``share`` of all flows have.

    Returns ``cols`` (null where a combination leaves the column open), ``flows``
    and ``attacks``.  Every value of a frequent combination is frequent by
    itself, and a column has at most 1 / ``share`` such values.  So all other
    values are blanked first; what is left are few distinct rows, and only
    those are taken apart into combinations.
    """
    total = flows.count()
    values = flows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in cols])))
    frequent = (values.where("value is not null").groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= F.lit(share) * total).groupBy("name").agg(F.collect_set("value").alias("v")).collect())
    known = {r["name"]: r["v"] for r in frequent}
    blanked = flows.select(label, *[F.when(F.col(c).isin(known.get(c, [])), F.col(c)).alias(c) for c in cols])
    rows = blanked.groupBy(*cols).agg(F.count(F.lit(1)).alias("flows"), F.count_if(F.col(label) == 1).alias("attacks"))
    fixed = [[c for i, c in enumerate(cols) if mask >> i & 1] for mask in range(1, 1 << len(cols))]
    parts = F.array(*[F.when(F.forall(F.array(*[F.col(c).isNotNull() for c in chosen]), lambda there: there),
                             F.struct(*[(F.col(c) if c in chosen else F.lit(None).cast("string")).alias(c) for c in cols]))
                      for chosen in fixed])
    found = rows.select("flows", "attacks", F.explode(F.array_compact(parts)).alias("c")).select("c.*", "flows", "attacks")
    return (found.groupBy(*cols).agg(F.sum("flows").alias("flows"), F.sum("attacks").alias("attacks"))
            .where(F.col("flows") >= F.lit(share) * total))


def pivots(attacks: DataFrame, within: int = DAY) -> DataFrame:
    """Attacks sent by a host that had been attacked at most ``within`` seconds before.

    The entry is the latest attack that the host received at an earlier second;
    among equals, that with the greatest id.  It depends only on the host and
    the second, so hosts are cut into blocks of ``within`` seconds, each with one
    row per second at most, however many attacks a host sends.
    """
    between = attacks.where("srcip <> dstip").select("flow_id", "srcip", "dstip", "stime")
    block = lambda shift=0: (F.expr(f"floor(stime / {int(within)})") + shift)
    received = (between.groupBy(F.col("dstip").alias("host"), "stime")
                .agg(F.max(F.struct("flow_id", "srcip")).alias("e"))
                .select("host", "stime", F.struct("e.flow_id", "e.srcip", "stime").alias("entry"),
                        F.explode(F.array(block(), block(1))).alias("block")))
    sent = between.select(F.col("srcip").alias("host"), "stime", F.lit(None).cast(received.schema["entry"].dataType).alias("entry"),
                          block().alias("block")).distinct()
    before = Window.partitionBy("host", "block").orderBy("stime").rangeBetween(Window.unboundedPreceding, -1)
    known = (received.unionByName(sent).withColumn("last", F.last("entry", ignorenulls=True).over(before))
             .where(F.col("entry").isNull() & (F.col("stime") - F.col("last.stime") <= within)))
    return (between.withColumnRenamed("srcip", "host").join(known.select("host", "stime", "last"), ["host", "stime"])
            .select("flow_id", "host", "stime", F.col("last.flow_id").alias("entry_flow_id"),
                    F.col("last.srcip").alias("entry_srcip"), F.col("last.stime").alias("entry_stime")))
