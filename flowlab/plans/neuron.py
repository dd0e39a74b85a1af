"""Logistic-neuron jobs over flows: per-flow scores and full-batch training."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators import neuron
from flowlab.operators.quality import dedupe
from flowlab.sources.tables import read_flows

INPUTS = ["x0", "x1", "x2"]


def neuron_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flows with complete inputs: x = log10(1 + max(v, 0)) / 10 of
    sload, sintpkt and dload, y = label."""
    flows = dedupe(read_flows(spark, root, ["flow_id", "sload", "sintpkt", "dload", "label"]))
    flows = flows.dropna(subset=["sload", "sintpkt", "dload", "label"])

    def x(c):
        return F.log10(F.lit(1.0) + F.greatest(F.col(c).cast("double"), F.lit(0.0))) / F.lit(10.0)

    return flows.select("flow_id", x("sload").alias("x0"), x("sintpkt").alias("x1"),
                        x("dload").alias("x2"), F.col("label").alias("y"))


def score_logistic_neuron(spark: SparkSession, root: str, weights=(0.1, 0.1, 0.1),
                          bias: float = 0.5) -> DataFrame:
    """Per flow: weighted sum and sigmoid score of one logistic neuron."""
    scored = neuron.score(neuron_inputs(spark, root), INPUTS, weights, bias)
    return scored.select("flow_id", "weighted_sum", "p")


def _x_sql(c: str) -> str:
    return f"(log10(1 + greatest({c}::DOUBLE, 0)) / 10)"


NEURON_INPUTS_SQL = f"""
i AS (SELECT DISTINCT flow_id, {_x_sql('sload')} AS x0, {_x_sql('sintpkt')} AS x1, {_x_sql('dload')} AS x2, label AS y
      FROM netflows WHERE sload IS NOT NULL AND sintpkt IS NOT NULL AND dload IS NOT NULL AND label IS NOT NULL)"""

SCORE_LOGISTIC_NEURON_SQL = "WITH " + NEURON_INPUTS_SQL + """
SELECT flow_id, 0.5 + 0.1 * x0 + 0.1 * x1 + 0.1 * x2 AS weighted_sum,
       1 / (1 + exp(-(0.5 + 0.1 * x0 + 0.1 * x1 + 0.1 * x2))) AS p FROM i"""


def logistic_neuron_training(spark: SparkSession, root: str, weights=(0.1, 0.1, 0.1),
                             bias: float = 0.5, lr: float = 0.01, epochs: int = 50) -> DataFrame:
    """Loss and weights per epoch of full-batch gradient descent.

    The inputs are persisted once (memory, spilling to disk) because every
    epoch scans them; they are released when training ends.
    """
    inputs = neuron_inputs(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        history = neuron.train(inputs, INPUTS, "y", weights, bias, lr, epochs)
    finally:
        inputs.unpersist()
    return neuron.history_frame(spark, history, len(INPUTS))
