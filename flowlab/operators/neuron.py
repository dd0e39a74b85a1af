"""One logistic neuron: scoring and full-batch gradient descent.

Examples stay in a DataFrame; each epoch is one aggregation that returns
the gradient sums and the loss, so only the weights live on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPS = 1e-7


def weighted_sum(cols: Sequence[str], weights: Sequence[float], bias: float) -> Column:
    """bias + sum of weight * column."""
    z = F.lit(float(bias))
    for c, w in zip(cols, weights):
        z = z + F.col(c) * F.lit(float(w))
    return z


def sigmoid(z: Column) -> Column:
    """Logistic function of a column."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score(df: DataFrame, cols: Sequence[str], weights: Sequence[float], bias: float) -> DataFrame:
    """Adds the weighted sum and the neuron's output p."""
    z = weighted_sum(cols, weights, bias)
    return df.withColumns({"weighted_sum": z, "p": sigmoid(z)})


def log10_loss(p: Column, y: Column) -> Column:
    """Binary cross-entropy in base 10 with p clipped to [1e-7, 1 - 1e-7]."""
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return -(y * F.log10(q) + (F.lit(1.0) - y) * F.log10(F.lit(1.0) - q))


def train(df: DataFrame, cols: Sequence[str], label: str, weights: Sequence[float],
          bias: float, lr: float = 0.01, epochs: int = 50) -> list[tuple]:
    """Full-batch gradient descent; returns (epoch, loss, *weights, bias) per
    epoch, the loss taken before that epoch's update."""
    w = [float(v) for v in weights]
    b = float(bias)
    y = F.col(label).cast("double")
    history = []
    for epoch in range(1, epochs + 1):
        p = sigmoid(weighted_sum(cols, w, b))
        err = y - p
        row = df.agg(F.avg(log10_loss(p, y)).alias("loss"), F.avg(err).alias("gb"),
                     *[F.avg(err * F.col(c)).alias(f"g{i}") for i, c in enumerate(cols)]).first()
        if row["loss"] is None:
            raise ValueError("no training rows")
        w = [w[i] + lr * row[f"g{i}"] for i in range(len(cols))]
        b = b + lr * row["gb"]
        history.append((epoch, row["loss"], *w, b))
    return history


def history_frame(spark, history: list[tuple], n_weights: int) -> DataFrame:
    """Per-epoch history rows (epoch, loss, weights, bias) as a DataFrame."""
    fields = [T.StructField("epoch", T.IntegerType()), T.StructField("loss", T.DoubleType())]
    fields += [T.StructField(f"w{i}", T.DoubleType()) for i in range(n_weights)]
    fields += [T.StructField("bias", T.DoubleType())]
    return spark.createDataFrame(history, T.StructType(fields))
