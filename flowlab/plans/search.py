"""Parameter searches for the detectors that read far fewer rows than a full grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlab.functions.keys import keyed_uniform
from flowlab.operators import classifiers as clf
from flowlab.operators.halving import Halved, halve
from flowlab.plans import models

# Samples must not follow the folds, which have a seed of their own.
SAMPLE_SEED = models.SEED + 1


def _search_table(spark: SparkSession, found: Halved, columns: dict[str, str], metric: str) -> DataFrame:
    """One row per candidate; ``columns`` maps parameters to output columns with types."""
    rows = []
    for i, candidate in enumerate(found.candidates):
        value = {p.name: v for p, v in candidate.items()}
        rows.append((*[value[name] for name in columns], found.share[i], found.metrics[i], i == found.best))
    return spark.createDataFrame(rows, ", ".join([*columns.values(), "row_share double", f"{metric} double", "chosen boolean"]))


def halve_lr(train: DataFrame) -> Halved:
    """Successive halving over the logistic-regression grid by ROC area."""
    lr = clf.logistic_regression()
    return halve(lr, clf.grid(lr, **models.LR_GRID), clf.roc_evaluator(), train, "fold",
                 keyed_uniform("flow_id", SAMPLE_SEED))


def search_binary_detector(spark: SparkSession, root: str) -> DataFrame:
    """Successive halving of the logistic-regression grid.

    Each candidate has the share of training flows that it was last scored on
    (``row_share``) and its mean ROC area over the folds there.
    """
    with models.persisted(models.model_input(spark, root)) as rows:
        found = halve_lr(models.binary_sets(rows)[0])
    return _search_table(spark, found, {"regParam": "reg_param double", "elasticNetParam": "elastic_net double",
                                        "maxIter": "max_iter int"}, "mean_roc_area")


def halve_rf(train: DataFrame) -> Halved:
    """Successive halving over the random-forest grid by weighted F1."""
    rf = clf.random_forest(models.SEED)
    return halve(rf, clf.grid(rf, **models.RF_GRID), clf.f1_evaluator(), train, "fold",
                 keyed_uniform("flow_id", SAMPLE_SEED))


def search_attack_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Successive halving of the attack-type random forest's grid.

    Each candidate has the share of training flows that it was last scored on
    (``row_share``) and its mean weighted F1 over the folds there.
    """
    with models.persisted(models.model_input(spark, root)) as rows:
        found = halve_rf(models.multiclass_sets(rows)[0])
    return _search_table(spark, found, {"numTrees": "num_trees int", "maxDepth": "max_depth int"}, "mean_f1")
