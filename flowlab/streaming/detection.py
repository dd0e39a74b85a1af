"""An attack detector fitted on stored flows that scores captured lines as they arrive."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.functions.cleaning import dst_rate
from flowlab.operators.classifiers import FEATURES, LABEL, boosted_trees
from flowlab.sources.tables import MODEL_PREDICTORS
from flowlab.streaming.flows import run_line_ingest

INDEXED = ["state", "service"]
MEASURED = [c for c in MODEL_PREDICTORS if c not in ("state_index", "service_index")]


def detector_input(flows: DataFrame) -> DataFrame:
    """Flows with the measured predictors complete.

    All of them are zero or more where they are known, so -1 tells the trees
    that a value is missing.
    """
    flows = flows.withColumn("dtrate", dst_rate())
    known = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    return flows.withColumns({c: F.coalesce(known(c), F.lit(-1.0)) for c in MEASURED})


def fit_detector(flows: DataFrame, path: str, seed: int = 25) -> PipelineModel:
    """Fit boosted trees on the labelled ``flows``, save them under ``path``
    and return the detector as loaded from there.

    Both classes weigh the same in total, so a rare class isn't ignored.
    States and services that the flows don't have share one index.
    """
    rows = detector_input(flows.where("label in (0, 1)")).withColumn(LABEL, F.col("label").cast("double"))
    sizes = {r[LABEL]: r["count"] for r in rows.groupBy(LABEL).count().collect()}
    if len(sizes) < 2:
        raise ValueError("a detector needs attacks and normal flows to learn from")
    rows = rows.withColumn("weight", F.when(F.col(LABEL) == 1, 0.5 / sizes[1.0]).otherwise(0.5 / sizes[0.0]) * sum(sizes.values()))
    indexer = StringIndexer(inputCols=INDEXED, outputCols=[f"{c}_index" for c in INDEXED],
                            stringOrderType="frequencyDesc", handleInvalid="keep").fit(rows)
    levels = max(len(labels) for labels in indexer.labelsArray) + 1
    trees = boosted_trees(seed, weightCol="weight", maxBins=max(32, levels))
    model = Pipeline(stages=[indexer, VectorAssembler(inputCols=MODEL_PREDICTORS, outputCol=FEATURES), trees]).fit(rows)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def score_flows(flows: DataFrame, detector: PipelineModel) -> DataFrame:
    """Probability of an attack for every captured flow, and the prediction."""
    scored = detector.transform(detector_input(flows))
    return (scored.withColumn("attack", vector_to_array("probability")[1])
            .select("line_id", "file_name", "label", F.col("attack").alias("probability"),
                    (F.col("attack") > 0.5).cast("int").alias("prediction")))


def run_detection(lines: DataFrame, detector: PipelineModel, out: str, checkpoint: str) -> DataFrame:
    """Score capture lines as they arrive; returns all that are stored so far.

    Lines are parsed, deduplicated and quarantined as by
    :func:`~flowlab.streaming.flows.run_line_ingest`, so a restart neither
    loses nor repeats one.
    """
    run_line_ingest(lines, out, checkpoint, lambda flows: score_flows(flows, detector))
    return lines.sparkSession.read.parquet(f"{out}/flows").select("line_id", "label", "probability", "prediction")
