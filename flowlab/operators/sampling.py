"""Keyed sampling, balancing, splitting and sharding.

Every draw is :func:`flowlab.functions.keys.keyed_uniform` of a row key, so
results do not depend on partitioning, survive task retries unchanged and
keep copies of a row together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlab.functions.keys import keyed_uniform


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str = "flow_id") -> DataFrame:
    """Bernoulli sample without replacement: keep rows with u(key) < fraction."""
    return df.where(keyed_uniform(key, seed) < F.lit(fraction))


def class_ratio(df: DataFrame, label: str = "label") -> int:
    """floor(n0 / n1) from one aggregate; raises when it is undefined or 0."""
    row = df.agg(F.count_if(F.col(label) == 0).alias("n0"),
                 F.count_if(F.col(label) == 1).alias("n1")).first()
    n0, n1 = row["n0"], row["n1"]
    if n1 == 0:
        raise ValueError("cannot undersample: there are no rows of class 1")
    ratio = n0 // n1
    if ratio == 0:
        raise ValueError(f"cannot undersample: class 0 ({n0} rows) is smaller than class 1 ({n1} rows)")
    return ratio


def undersample(df: DataFrame, seed: int, label: str = "label", key: str = "flow_id") -> DataFrame:
    """Keep every class-1 row and a 1/floor(n0/n1) keyed share of class 0.

    Rows with a null label are dropped.  Only two counts reach the driver.
    """
    labelled = df.where(F.col(label).isNotNull())
    ratio = class_ratio(labelled, label)
    keep0 = (F.col(label) == 0) & (keyed_uniform(key, seed) < F.lit(1.0 / ratio))
    return labelled.where((F.col(label) == 1) | keep0)


def split_column(key: str, weights=(0.7, 0.3), seed: int = 25,
                 names=("train", "test")):
    """Split name by cumulative weights of the keyed draw."""
    total = float(sum(weights))
    u = keyed_uniform(key, seed)
    expr = None
    acc = 0.0
    for w, name in list(zip(weights, names))[:-1]:
        acc += w / total
        expr = (F.when(u < F.lit(acc), F.lit(name)) if expr is None
                else expr.when(u < F.lit(acc), F.lit(name)))
    last = F.lit(names[len(weights) - 1])
    return last if expr is None else expr.otherwise(last)


def train_test_split(df: DataFrame, weights=(0.7, 0.3), seed: int = 25,
                     key: str = "flow_id") -> DataFrame:
    """Adds a ``split`` column ('train' or 'test'); disjoint and complete."""
    return df.withColumn("split", split_column(key, weights, seed))


def fold_column(key: str, folds: int = 3, seed: int = 25):
    """0-based fold number floor(u(key) * folds)."""
    return F.floor(keyed_uniform(key, seed) * F.lit(folds)).cast("int")


def shuffle_into_shards(df: DataFrame, key: str, shards: int, seed: int,
                        partitions: int | None = None) -> DataFrame:
    """Permute rows into ``shards`` seeded shards with a fixed order in each.

    shard = floor(u(key) * shards); inside a shard rows are ordered by
    (u(key), key) and numbered from 1.  A shard can be far larger than a
    task, so numbering avoids one window per shard: rows are range-partitioned
    on (shard, u, key), numbered inside each partition, and offset by the
    row counts of earlier partitions of the same shard (a table with one row
    per partition and shard).
    """
    u = keyed_uniform(key, seed)
    rows = df.withColumn("_u", u).withColumn("shard", F.floor(F.col("_u") * F.lit(shards)).cast("int"))
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    from flowlab.session import materialize
    # Stored once, so partition ids and sequence numbers are fixed for both uses.
    ordered = materialize(rows.repartitionByRange(n, "shard", "_u", key)
                          .sortWithinPartitions("shard", "_u", key)
                          .withColumn("_part", F.spark_partition_id())
                          .withColumn("_seq", F.monotonically_increasing_id()))
    counts = (ordered.groupBy("_part", "shard")
                     .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")))
    w = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "shard", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    pos = F.col("_before") + (F.col("_seq") - F.col("_first")) + F.lit(1)
    return (ordered.join(offsets, ["_part", "shard"])
                   .withColumn("position", pos.cast("bigint"))
                   .drop("_u", "_part", "_seq", "_first", "_before"))
