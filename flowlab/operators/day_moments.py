"""Gaussian naive Bayes that learns day by day from sums that add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_moments(rows: DataFrame, size: int) -> DataFrame:
    """Count and moments of each of ``size`` predictors by day and label.

    ``rows`` has ``day``, ``label`` and the array ``features``; labels other
    than 0 and 1 teach nothing.  This is all that has to be kept of a day.
    """
    x = [F.col("features")[i] for i in range(size)]
    each = F.array(*[F.struct(F.lit(i).alias("predictor"), F.avg(v).alias("mean"),
                              (F.var_pop(v) * F.count(F.lit(1))).alias("spread"), F.min(v).alias("low"), F.max(v).alias("high"))
                     for i, v in enumerate(x)])
    return (rows.where(F.col("label").isin(0, 1)).groupBy("day", "label")
            .agg(F.count(F.lit(1)).alias("n"), each.alias("m")).select("day", "label", "n", F.inline("m")))


def models_before(days: DataFrame, learned: DataFrame) -> DataFrame:
    """For each day in ``days``, the model learned from all earlier days.

    ``learned`` holds rows of :func:`day_moments`.  Returns ``day``, ``n0`` and
    ``n1`` (flows per label) and ``fit``, an array of means and variances in
    the order of the predictors.  Sums are taken around the first day's mean,
    which keeps them exact.  Predictors that never varied get equal numbers for
    both labels, so they have no say.
    """
    first = Window.partitionBy("predictor").orderBy("day", "label")
    around = F.col("mean") - F.first("mean").over(first)
    sums = learned.select("day", "label", "predictor", "n", "low", "high", F.first("mean").over(first).alias("centre"),
                          (F.col("n") * around).alias("s"), (F.col("spread") + F.col("n") * around * around).alias("q"))
    # One row per asked day and predictor, so that days without flows of a label have a model too.
    predictors = learned.select("predictor").distinct()
    asked = days.select("day").distinct().join(F.broadcast(predictors.groupBy().agg(F.collect_set("predictor").alias("p"))))
    asked = asked.select("day", F.explode("p").alias("predictor"))
    of = lambda label, c: F.sum(F.when(F.col("label") == label, F.col(c)))
    by_day = sums.groupBy("day", "predictor").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.first("centre").alias("centre"),
        *[of(label, c).alias(f"{c}{label}") for label in (0, 1) for c in ("n", "s", "q")])
    earlier = Window.partitionBy("predictor").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c)
    summed = (asked.withColumn("asked", F.lit(True)).join(by_day, ["day", "predictor"], "full").select(
        "day", "predictor", "asked", F.first("centre", ignorenulls=True).over(earlier).alias("centre"),
        (F.min("low").over(earlier) < F.max("high").over(earlier)).alias("varies"),
        *[total(f"{c}{label}") for label in (0, 1) for c in ("n", "s", "q")])).where("asked")

    def variance(n: Column, s: Column, q: Column) -> Column:
        return F.greatest(F.try_divide(q, n) - F.pow(F.try_divide(s, n), 2), F.lit(0.0))
    floor = 1e-9 * variance(*[F.col(f"{c}0") + F.col(f"{c}1") for c in ("n", "s", "q")])
    numbers = []
    for label in (0, 1):
        n, s, q = (F.col(f"{c}{label}") for c in ("n", "s", "q"))
        numbers += [F.when(F.col("varies"), F.col("centre") + F.try_divide(s, n)).otherwise(0.0).alias(f"mean{label}"),
                    F.when(F.col("varies"), variance(n, s, q) + floor).otherwise(1.0).alias(f"variance{label}")]
    fit = F.sort_array(F.collect_list(F.struct("predictor", *numbers)))
    return summed.groupBy("day").agg(F.first("n0").alias("n0"), F.first("n1").alias("n1"), fit.alias("fit"))


def attack_probability(size: int) -> Column:
    """Posterior of label 1 by ``fit``, ``n0`` and ``n1``; null until both labels were seen."""
    odds = F.log(F.try_divide("n1", "n0"))
    for i in range(size):
        x, fit = F.col("features")[i], F.try_element_at("fit", F.lit(i + 1))
        far = lambda label: F.pow(x - fit[f"mean{label}"], 2) / fit[f"variance{label}"] + F.log(fit[f"variance{label}"])
        odds = odds + (far(0) - far(1)) / 2
    return F.when((F.col("n0") > 0) & (F.col("n1") > 0), 1 / (1 + F.exp(-odds)))
