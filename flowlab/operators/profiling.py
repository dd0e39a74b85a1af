"""Profiling aggregates over flow tables: counts, distributions, moments,
correlations and top-k reports.

All of them are single-scan aggregations: Spark runs a partial aggregate in
every scan task and shuffles only the partial results, so hot values (one
source may send a third of all rows) are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Number of rows, optionally of those matching ``where``."""
    if where is not None:
        df = df.where(where)
    return df.agg(F.count(F.lit(1)).alias("rows"))


def label_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Total, normal (0), attack (1) and null-label rows in one pass."""
    lab = F.col(label)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(lab == 0).alias("normal_rows"),
        F.count_if(lab == 1).alias("attack_rows"),
        F.count_if(lab.isNull()).alias("null_label_rows"),
    )


def blank_counts(df: DataFrame, col: str, by: str) -> DataFrame:
    """Rows whose ``col`` is the empty string, grouped by ``by``."""
    return (df.where(F.length(F.col(col)) == 0)
              .groupBy(by).agg(F.count(F.lit(1)).alias("instances")))


def sentinel_counts(df: DataFrame, col: str, token: str = "-") -> DataFrame:
    """Rows whose ``col`` equals a placeholder token exactly."""
    return (df.where(F.col(col) == F.lit(token))
              .groupBy(col).agg(F.count(F.lit(1)).alias("instances")))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column, null included."""
    return df.select(col).distinct()


def value_counts(df: DataFrame, col: str, name: str = "instances") -> DataFrame:
    """Rows per value of a column, null included."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def long_value_counts(df: DataFrame, cols: Sequence[str],
                      exprs: dict[str, Column] | None = None) -> DataFrame:
    """Frequencies of several columns in one scan, as (feature, value, instances).

    Each row is exploded into one (feature, value-as-text) pair per column and
    counted by a single aggregation; null values form their own rows.
    """
    exprs = exprs or {}
    pairs = F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 exprs.get(c, F.col(c)).cast("string").alias("value"))
        for c in cols
    ])
    return (df.select(F.inline(pairs))
              .groupBy("feature", "value")
              .agg(F.count(F.lit(1)).alias("instances")))


def distinct_counts(df: DataFrame, cols: Sequence[str], suffix: str = "_levels") -> DataFrame:
    """Exact distinct non-null values of each column, one row."""
    return df.agg(*[F.count_distinct(F.col(c)).alias(f"{c}{suffix}") for c in cols])


def _top(counts: DataFrame, value: str, k: int, ascending: bool) -> DataFrame:
    order = [F.col("instances").asc() if ascending else F.col("instances").desc(),
             F.col(value).asc_nulls_last()]
    ranked = counts.orderBy(*order).limit(k)
    # The window below only ever sees the k rows that survive the limit.
    w = Window.orderBy(*order)
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


def top_values(df: DataFrame, cols: Sequence[str], k: int = 5,
               exprs: dict[str, Column] | None = None, ascending: bool = False) -> DataFrame:
    """The ``k`` most (or least) frequent values of each column, from one
    exploded aggregation."""
    return ranked_values(long_value_counts(df, cols, exprs), k, ascending)


def ranked_values(counts: DataFrame, k: int, ascending: bool = False) -> DataFrame:
    """The ``k`` most (or least) frequent values of each feature in
    :func:`long_value_counts`.

    Spark keeps only the first ``k`` of every task's part before it brings a
    feature's values together.  Ties break by value, null last.
    """
    instances = F.col("instances").asc() if ascending else F.col("instances").desc()
    order = Window.partitionBy("feature").orderBy(instances, F.col("value").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("feature", "rank", "value", "instances")


def modal_values(df: DataFrame, cols: Sequence[str],
                 exprs: dict[str, Column] | None = None) -> DataFrame:
    """Most common value of each column with its count; null loses ties."""
    return top_values(df, cols, 1, exprs).select("feature", "value", "instances")


def rarest_values(df: DataFrame, col: str, k: int = 5) -> DataFrame:
    """The ``k`` least frequent values of a column, ties by value."""
    counts = value_counts(df, col)
    return _top(counts, col, k, ascending=True).select("rank", col, "instances")


def round_half_away(c: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(c, places)


def byte_moments(df: DataFrame, cols: Sequence[str] = ("sbytes", "dbytes"),
                 places: int = 2) -> DataFrame:
    """Mean and population variance of each column, rounded."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [round_half_away(F.avg(x), places).alias(f"mean_{c}"),
                 round_half_away(F.var_pop(x), places).alias(f"var_{c}")]
    return df.agg(*aggs)


def traffic_totals(df: DataFrame, places: int = 2) -> DataFrame:
    """Byte and TTL sums per direction and the mean bytes-to-TTL ratio."""
    from flowlab.functions.cleaning import dst_rate, src_rate
    return df.agg(
        F.sum(F.col("sbytes").cast("bigint")).alias("total_sbytes"),
        F.sum(F.col("dbytes").cast("bigint")).alias("total_dbytes"),
        F.sum(F.col("sttl").cast("bigint")).alias("total_sttl"),
        F.sum(F.col("dttl").cast("bigint")).alias("total_dttl"),
        round_half_away(F.avg(src_rate()), places).alias("mean_src_rate"),
        round_half_away(F.avg(dst_rate()), places).alias("mean_dst_rate"),
    )


def mean_and_pop_stddev(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and population deviation of each column, one row."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"mean_{c}"), F.stddev_pop(x).alias(f"stddev_{c}")]
    return df.agg(*aggs)


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson r over rows where both are non-null; null for fewer than two
    such rows or a zero deviation (Spark's ``corr`` would give NaN)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    a, b = a.cast("double"), b.cast("double")
    both = a.isNotNull() & b.isNotNull()
    a2, b2 = F.when(both, a), F.when(both, b)
    r = F.try_divide(F.covar_pop(a2, b2), F.stddev_pop(a2) * F.stddev_pop(b2))
    n = F.count(a2)
    # Clamp tiny floating overshoot so |r| never exceeds 1.
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((n >= 2) & (F.stddev_pop(a2) > 0) & (F.stddev_pop(b2) > 0), r)


def pair_correlation(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Pearson r of each named column pair, in one pass."""
    return df.agg(*[pearson(a, b).alias(name) for name, (a, b) in pairs.items()])


def histogram(df: DataFrame, col: str, width: float = 1.0) -> DataFrame:
    """Fixed-width histogram; null values form one bucket with a null start."""
    bucket = F.floor(F.col(col).cast("double") / F.lit(width))
    return (df.select((bucket * F.lit(width)).cast("double").alias("bucket_start"))
              .groupBy("bucket_start").agg(F.count(F.lit(1)).alias("instances")))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by``, a defined top-n."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
