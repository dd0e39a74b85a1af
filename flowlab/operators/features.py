"""Feature engineering: indexing, assembly, scaling, reduction and pixels.

Fitted operators learn their statistics on one DataFrame (the training rows)
and apply them to any other.  Learned parameters are a handful of numbers
per feature; rows never leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def index_categories(fit_on: DataFrame, cols: Sequence[str], apply_to: DataFrame | None = None,
                     suffix: str = "_index") -> DataFrame:
    """Category to 0-based index by falling frequency, ties by value.

    Null and unseen values get index = number of levels.  The indexer
    collects one row per level, so use it on low-cardinality columns.
    """
    indexer = StringIndexer(inputCols=list(cols), outputCols=[f"{c}{suffix}" for c in cols],
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    model = indexer.fit(fit_on)
    return model.transform(apply_to if apply_to is not None else fit_on)


def assemble_array(exprs: Sequence[Column], name: str = "features") -> tuple[Column, Column]:
    """(array of doubles, true-when-complete) for the given expressions."""
    arr = F.array(*[e.cast("double") for e in exprs]).alias(name)
    complete = F.forall(F.array(*[e.cast("double") for e in exprs]),
                        lambda v: v.isNotNull() & ~F.isnan(v))
    return arr, complete


def _merge_moments(parts: Iterable[tuple]) -> tuple[float, np.ndarray, np.ndarray]:
    """Put (rows, mean, sum of squared deviations as a matrix) of several parts together."""
    n, mean, spread = 0.0, 0.0, 0.0
    for m, part_mean, part_spread in parts:
        apart = np.asarray(part_mean) - mean if n else np.zeros(len(part_mean))
        mean = mean + apart * (m / (n + m)) if n else np.asarray(part_mean)
        spread = spread + np.reshape(part_spread, (len(part_mean), -1)) + np.outer(apart, apart) * (n * m / (n + m))
        n += m
    return n, mean, spread


def moments(rows: DataFrame, col: str) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample covariance of an array column, in one pass over ``rows``.

    Each task reduces its rows to one matrix and a second step merges those,
    so at most 64 of them reach the driver.  Constant positions have a
    variance of exactly 0; under two rows, all have.
    """
    schema = "lane int, n double, mean array<double>, spread array<double>"

    def as_row(lane: int, n: float, mean: np.ndarray, spread: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"lane": [lane], "n": [n], "mean": [mean], "spread": [spread.ravel()]})

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def of_batches():
            for batch in batches:
                if len(batch):
                    x = np.stack(batch["x"])
                    shifted = x - x[0]
                    centre = shifted.mean(axis=0)
                    shifted -= centre
                    yield float(len(x)), x[0] + centre, shifted.T @ shifted
        n, mean, spread = _merge_moments(of_batches())
        if n:
            yield as_row(TaskContext.get().partitionId() % 64, n, mean, spread)

    def of_lane(pdf: pd.DataFrame) -> pd.DataFrame:
        return as_row(pdf["lane"].iloc[0], *_merge_moments(zip(pdf["n"], pdf["mean"], pdf["spread"])))

    merged = rows.select(F.col(col).alias("x")).mapInPandas(of_task, schema).groupBy("lane").applyInPandas(of_lane, schema)
    n, mean, spread = _merge_moments((r["n"], r["mean"], r["spread"]) for r in merged.orderBy("lane").collect())
    if not n:
        raise ValueError("no rows to learn from")
    return mean, spread / max(n - 1, 1)


def standardized(col: str, mean: np.ndarray, covariance: np.ndarray) -> Column:
    """(x - mean) / sample sd per position of an array column; sd 0 gives 0."""
    deviation = np.sqrt(np.diag(covariance))
    return F.array(*[(F.col(col)[i] - float(m)) / float(d) if d else F.lit(0.0)
                     for i, (m, d) in enumerate(zip(mean, deviation))])


def principal_components(covariance: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` leading unit eigenvectors (columns) of the standardised
    columns' covariance, by eigenvalue descending, each signed so its
    largest-magnitude entry is positive."""
    deviation = np.sqrt(np.diag(covariance))
    scale = np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 0)
    sizes, vectors = np.linalg.eigh(covariance * np.outer(scale, scale))
    leading = vectors[:, np.argsort(-sizes, kind="stable")[:k]]
    largest = leading[np.argmax(np.abs(leading), axis=0), np.arange(leading.shape[1])]
    return leading * np.where(largest < 0, -1.0, 1.0)


def project(col: str, components: np.ndarray) -> Column:
    """Dot product of an array column with each component, as an array."""
    d, k = components.shape
    return F.array(*[
        sum((F.col(col)[i] * F.lit(float(components[i, j])) for i in range(d)), F.lit(0.0))
        for j in range(k)])


def min_max_bounds(fit_on: DataFrame, col: str) -> tuple[Column, Column]:
    """Scalar subqueries for the min and max of a column on the fitting rows."""
    b = fit_on.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return b.select("lo").scalar(), b.select("hi").scalar()


def min_max_scale(fit_on: DataFrame, apply_to: DataFrame, col: str, out: str) -> DataFrame:
    """(x - lo) / (hi - lo) with bounds from ``fit_on``; 0.5 when hi = lo."""
    lo, hi = min_max_bounds(fit_on, col)
    x = F.col(col).cast("double")
    scaled = F.when(x.isNull(), None).when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))
    return apply_to.withColumn(out, scaled)


def pixel_moments(train: DataFrame, by: str, pixels: str = "pixels") -> DataFrame:
    """Per group, mean and population deviation over every pixel of every row.

    Each row contributes (count, sum, sum of squares) of its list, so the
    aggregate never explodes the pixels.
    """
    per_row = train.select(
        by, F.size(pixels).cast("double").alias("_n"),
        F.aggregate(pixels, F.lit(0.0), lambda a, v: a + v.cast("double")).alias("_s"),
        F.aggregate(pixels, F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double")).alias("_q"))
    g = per_row.groupBy(by).agg(F.sum("_n").alias("n"), F.sum("_s").alias("s"), F.sum("_q").alias("q"))
    mean = F.col("s") / F.col("n")
    var = F.greatest(F.col("q") / F.col("n") - mean * mean, F.lit(0.0))
    return g.select(by, mean.alias("pixel_mean"), F.sqrt(var).alias("pixel_sd"))


def standardize_pixels(train: DataFrame, apply_to: DataFrame, by: str = "dataset",
                       pixels: str = "pixels") -> DataFrame:
    """(p - mean) / sd with one mean and population sd per group learned on
    ``train``; sd 0 gives 0."""
    m = pixel_moments(train, by, pixels)
    j = apply_to.join(m, by, "left")
    sd, mu = F.col("pixel_sd"), F.col("pixel_mean")
    out = F.transform(pixels, lambda p: F.when(sd == 0, F.lit(0.0))
                      .otherwise((p.cast("double") - mu) / sd))
    return j.withColumn(pixels, out).drop("pixel_mean", "pixel_sd")


def l2_normalize_columns(df: DataFrame, pixels: str = "pixels", out: str = "pixels",
                         height: str = "height", width: str = "width",
                         channels: str = "channels") -> DataFrame:
    """Scale each (column x, channel c) of a row-major, channel-last image to
    unit length over its ``height`` values; an all-zero column stays zero.

    The column norms are computed once per image as their own array column,
    then every pixel is divided by the norm of its column.
    """
    h, w, ch = F.col(height), F.col(width), F.col(channels)
    p = F.col(pixels)
    # Norm of every (x, c) column, indexed by x * channels + c.
    norms = F.transform(F.sequence(F.lit(0), w * ch - 1), lambda xc: F.sqrt(F.aggregate(
        F.sequence(F.lit(0), h - 1), F.lit(0.0),
        lambda acc, y: acc + F.pow(p[y * w * ch + xc].cast("double"), 2))))
    df = df.withColumn("_norms", norms)
    n = F.col("_norms")
    scaled = F.transform(p, lambda v, i: F.when(n[i % (w * ch)] == 0, F.lit(0.0))
                         .otherwise(v.cast("double") / n[i % (w * ch)]))
    return df.withColumn(out, scaled).drop("_norms")


def l2_normalize_image(pixels: str = "pixels") -> Column:
    """Scale a whole pixel list to unit Euclidean length; all-zero stays zero."""
    norm = F.sqrt(F.aggregate(pixels, F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double")))
    return F.transform(pixels, lambda v: F.when(norm == 0, F.lit(0.0)).otherwise(v.cast("double") / norm))


# CIFAR-10 class names, in label order 0-9.
COLOUR_CLASS_NAMES = ["airplane", "automobile", "bird", "cat", "deer",
                      "dog", "frog", "horse", "ship", "truck"]


def name_labels(label: str, names: Sequence[str]) -> Column:
    """Class id to name from a literal list; null for null or out of range."""
    lab = F.col(label)
    arr = F.array(*[F.lit(n) for n in names])
    return F.when((lab >= 0) & (lab < len(names)), F.try_element_at(arr, lab + 1))
