"""Running sums over an ordered key, without one task per group.

A window ``partitionBy(group).orderBy(key)`` puts a whole group in one
task; when one group may hold a third of all rows that does not scale.
Here rows are range-partitioned on (group, key), each range partition runs
its own local window, and each partition's offset per group comes from a
small table of per-partition totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exclusive_prefix_sums(df: DataFrame, group: Sequence[str], order: str,
                          values: Sequence[str], partitions: int | None = None,
                          prefix: str = "before_", total_prefix: str | None = None) -> DataFrame:
    """Add ``before_<v>`` = sum of ``v`` over rows of the same group with a
    smaller ``order`` value, and, with ``total_prefix``, the sum over the whole
    group.  (group, order) must be unique, as after an aggregation by them."""
    from flowlab.session import materialize
    group = list(group)
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    # Range bounds are sampled once: both uses below read the same copy.
    ranged = materialize(df.repartitionByRange(n, *group, order)
                         .withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumns({f"_local_{v}": F.coalesce(F.sum(v).over(local), F.lit(0)) for v in values})
    totals = ranged.groupBy("_part", *group).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = [F.sum(f"_tot_{v}").over(Window.partitionBy(*group)).alias(f"{total_prefix}{v}") for v in values if total_prefix]
    offsets = totals.select("_part", *group, *whole, *[
        F.coalesce(F.sum(f"_tot_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in values])
    out = ranged.join(offsets, ["_part", *group])
    out = out.withColumns({f"{prefix}{v}": F.col(f"_local_{v}") + F.col(f"_off_{v}") for v in values})
    return out.drop("_part", *[f"_local_{v}" for v in values], *[f"_off_{v}" for v in values])


def greatest_before(df: DataFrame, order: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = greatest ``value`` among rows with a smaller ``order`` value.

    Each range partition finds its own running maximum; the maxima of those
    before it come from a table of one row per partition.
    """
    from flowlab.session import materialize
    dealt = df.repartitionByRange(partitions, order) if partitions else df.repartitionByRange(order)
    ranged = materialize(dealt.withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part").agg(F.max(value).alias("_most")).select("_part", F.max("_most").over(earlier).alias("_before"))
    return (ranged.withColumn("_own", F.max(value).over(local)).join(F.broadcast(parts), "_part")
            .withColumn(name, F.greatest("_own", "_before")).drop("_part", "_own", "_before"))


def value_at_rank(df: DataFrame, value: str, rank: int, bins: int = 1024) -> float | None:
    """The exact ``rank``-th smallest number (from 1) of a column, without sorting it.

    Counts values in ``bins`` equal steps between two bounds, then looks closer
    at the step with the rank, until that step holds one distinct value.  Nulls
    don't count; None if there are fewer values.  NaN counts as the greatest.
    """
    x = F.col(value).cast("double")
    low, high, n = df.agg(F.min(x), F.max(x), F.count(x)).first()
    if not 1 <= rank <= n:
        return None
    before = 0
    while low < high:
        width = high / bins - low / bins
        step = F.least(F.floor((x - low) / width), F.lit(bins - 1)) if width else F.when(x > low, 1).otherwise(0)
        steps = (df.where(x.between(low, high)).groupBy(step.alias("step"))
                   .agg(F.count(F.lit(1)).alias("n"), F.min(x).alias("low"), F.max(x).alias("high")).orderBy("step").collect())
        for found in steps:
            if before + found["n"] >= rank:
                break
            before += found["n"]
        low, high = found["low"], found["high"]
    return low
