"""Evaluation over prediction tables: decoding, confusion cells, per-class
and weighted metrics, log losses, score errors and exact curve areas.

Every metric of hard predictions derives from the confusion cells (one
aggregate with at most k*k rows per run), so one pass serves them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.functions.arrays import argmax, has_nan
from flowlab.operators.ordered import exclusive_prefix_sums
from flowlab.operators.quality import dedupe

EPS = 1e-7


def scored_rows(scores: DataFrame, key: str = "score_id") -> DataFrame:
    """Distinct examples with a label and a NaN-free score list, plus
    ``prediction`` (first largest score) and ``k`` (list length)."""
    rows = dedupe(scores, key)
    ok = F.col("label").isNotNull() & F.col("scores").isNotNull() & ~has_nan("scores")
    return rows.where(ok).withColumns({"prediction": argmax("scores"),
                                       "k": F.size("scores").cast("int")})


def decode(scores: DataFrame, key: str = "score_id") -> DataFrame:
    """Prediction and top score per distinct example; null for missing or NaN lists."""
    rows = dedupe(scores, key)
    pred = argmax("scores")
    top = F.when(pred.isNotNull(), F.element_at("scores", pred + 1))
    return rows.withColumns({"prediction": pred, "top_score": top})


def confusion_cells(rows: DataFrame, group: str = "run_id") -> DataFrame:
    """Counts by (group, actual, predicted), zero cells included.

    The class grid of each group (k*k cells, k the list length) is generated
    from a per-group aggregate and left-joined to the observed counts.
    """
    counts = (rows.groupBy(group, F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
                  .agg(F.count(F.lit(1)).alias("instances")))
    ks = rows.groupBy(group).agg(F.max("k").alias("k"))
    grid = ks.select(group, F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("actual"), "k") \
             .select(group, "actual", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("predicted"))
    cells = grid.join(counts, [group, "actual", "predicted"], "left")
    return cells.select(group, F.col("actual").cast("int"), F.col("predicted").cast("int"),
                        F.coalesce("instances", F.lit(0)).cast("bigint").alias("instances"))


def normalized_confusion(cells: DataFrame, group: str = "run_id") -> DataFrame:
    """Each cell over its actual-class total (null when that total is 0)."""
    totals = cells.groupBy(group, "actual").agg(F.sum("instances").alias("_t"))
    return (cells.join(totals, [group, "actual"])
                 .select(group, "actual", "predicted",
                         F.try_divide(F.col("instances").cast("double"), F.col("_t").cast("double")).alias("share")))


def per_class_recall(cells: DataFrame, group: str = "run_id") -> DataFrame:
    """Correct, total and recall per actual class."""
    return (cells.groupBy(group, F.col("actual").alias("class_id"))
                 .agg(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("instances"))
                            .otherwise(0)).cast("bigint").alias("correct"),
                      F.sum("instances").cast("bigint").alias("total"))
                 .withColumn("recall", F.try_divide(F.col("correct").cast("double"),
                                                    F.col("total").cast("double"))))


def accuracy(rows: DataFrame, group: str = "run_id") -> DataFrame:
    """Rows and share of correct predictions per group."""
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def _class_table(rows: DataFrame, group: str) -> DataFrame:
    """Per (group, class occurring as a label): label count, predicted count, correct."""
    lab = rows.groupBy(group, F.col("label").alias("c")).agg(
        F.count(F.lit(1)).alias("n_label"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
    pred = rows.groupBy(group, F.col("prediction").alias("c")).agg(F.count(F.lit(1)).alias("n_pred"))
    return lab.join(pred, [group, "c"], "left").fillna(0, ["n_pred"])


def weighted_precision(rows: DataFrame, group: str = "run_id") -> DataFrame:
    """Per-class precision (0 if never predicted) weighted by true class size."""
    t = _class_table(rows, group)
    p = F.coalesce(F.try_divide(F.col("n_correct").cast("double"), F.col("n_pred").cast("double")), F.lit(0.0))
    return t.groupBy(group).agg(
        (F.sum(p * F.col("n_label")) / F.sum("n_label")).alias("weighted_precision"))


def weighted_f1(rows: DataFrame, group: str = "run_id") -> DataFrame:
    """Per-class F1 (0 when precision and recall are 0) weighted by true class size."""
    t = _class_table(rows, group)
    p = F.coalesce(F.try_divide(F.col("n_correct").cast("double"), F.col("n_pred").cast("double")), F.lit(0.0))
    r = F.col("n_correct").cast("double") / F.col("n_label")
    f1 = F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))
    return t.groupBy(group).agg((F.sum(f1 * F.col("n_label")) / F.sum("n_label")).alias("weighted_f1"))


def categorical_log_loss(rows: DataFrame, group: str = "run_id", eps: float = EPS) -> DataFrame:
    """Mean -ln p[label], scores clipped to [eps, 1-eps] and renormalised."""
    clipped = F.transform("scores", lambda s: F.least(F.greatest(s, F.lit(eps)), F.lit(1 - eps)))
    total = F.aggregate(clipped, F.lit(0.0), lambda a, s: a + s)
    p = F.try_element_at(clipped, F.col("label") + 1) / total
    return rows.groupBy(group).agg(F.avg(-F.ln(p)).alias("log_loss"))


def score_errors(rows: DataFrame, group: str = "run_id") -> DataFrame:
    """MSE and MAE of score lists against one-hot labels, over rows and positions."""
    diffs = F.transform("scores", lambda s, i: s - F.when(i == F.col("label"), F.lit(1.0)).otherwise(F.lit(0.0)))
    sq = F.aggregate(diffs, F.lit(0.0), lambda a, d: a + d * d)
    ab = F.aggregate(diffs, F.lit(0.0), lambda a, d: a + F.abs(d))
    return rows.groupBy(group).agg((F.sum(sq) / F.sum("k")).alias("mse"),
                                   (F.sum(ab) / F.sum("k")).alias("mae"))


def binary_log_loss(df: DataFrame, p: str, label: str, group: str = "run_id",
                    eps: float = EPS, base: float = 10.0) -> DataFrame:
    """Mean binary cross-entropy in ``base`` (10 by default)."""
    q = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    loss = -(y * F.log(base, q) + (1 - y) * F.log(base, 1 - q))
    return df.groupBy(group).agg(F.avg(loss).alias("log_loss"))


def _score_counts(df: DataFrame, score: str, label: str, group: str) -> DataFrame:
    return df.groupBy(group, F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def roc_area(df: DataFrame, score: str, label: str, group: str = "run_id") -> DataFrame:
    """Exact ROC area: P(score of a random positive > a random negative),
    ties counting one half; null when a group lacks either class."""
    counts = _score_counts(df, score, label, group)
    pre = exclusive_prefix_sums(counts, [group], "s", ["neg"])
    return pre.groupBy(group).agg(
        F.try_divide(F.sum(F.col("pos") * (F.col("before_neg") + 0.5 * F.col("neg"))),
                     F.sum("pos").cast("double") * F.sum("neg")).alias("roc_area"))


def pr_area(df: DataFrame, score: str, label: str, group: str = "run_id") -> DataFrame:
    """Trapezoid area under the precision-recall curve over descending
    thresholds, starting at recall 0 with the first threshold's precision;
    null when a group has no positive."""
    counts = _score_counts(df, score, label, group).withColumn("neg_s", -F.col("s"))
    pre = exclusive_prefix_sums(counts, [group], "neg_s", ["pos", "neg"])
    tp, fp = F.col("before_pos") + F.col("pos"), F.col("before_neg") + F.col("neg")
    prev_tp, prev_fp = F.col("before_pos"), F.col("before_neg")
    first_prec = F.col("pos") / (F.col("pos") + F.col("neg"))
    prec = tp / (tp + fp)
    prev_prec = F.when(prev_tp + prev_fp == 0, first_prec).otherwise(prev_tp / (prev_tp + prev_fp))
    totals = counts.groupBy(group).agg(F.sum("pos").alias("_P"))
    area = (tp - prev_tp) * (prec + prev_prec) / 2.0
    return (pre.join(totals, group)
               .groupBy(group).agg(F.try_divide(F.sum(area), F.first("_P").cast("double")).alias("pr_area")))


def first_rows(df: DataFrame, group: str, order: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` per group, ranked from 1.

    ``row_number() <= n`` lets Spark insert a per-task group limit before
    the shuffle, so at most n rows per group and task are moved.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(group).orderBy(order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
