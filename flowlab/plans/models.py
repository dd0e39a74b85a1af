"""Classifier jobs over the five-component flow model input: binary
detectors, attack-type classifiers, tuning and comparison tables.

The model input is persisted once per job and shared by every fit of that
job (cross-validation included), then released.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlab.operators import classifiers as clf
from flowlab.operators import evaluation as ev
from flowlab.operators.sampling import fold_column
from flowlab.plans.analysis import model_input
from flowlab.session import fresh_path

SEED = 25
FOLDS = 3


@contextmanager
def persisted(df: DataFrame):
    """Persist a DataFrame (memory, spilling to disk) for the block, then release it."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def _with_fold(df: DataFrame) -> DataFrame:
    return df.withColumn("fold", fold_column("flow_id", FOLDS, SEED))


def binary_sets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows with a label, every test row) ready for MLlib."""
    train = rows.where((F.col("split") == "train") & F.col("label").isNotNull())
    test = rows.where(F.col("split") == "test")
    return (_with_fold(clf.as_training(train, "pc", "label")), clf.as_training(test, "pc", "label"))


def multiclass_sets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test rows with attack_cat_index fitted on training rows
    (falling frequency, ties by name); test categories unseen in training
    are dropped."""
    train = rows.where(F.col("split") == "train")
    indexer = StringIndexer(inputCol="attack_cat", outputCol="attack_cat_index",
                            stringOrderType="frequencyDesc", handleInvalid="skip").fit(train)
    test = indexer.transform(rows.where(F.col("split") == "test"))
    train = indexer.transform(train)
    return (_with_fold(clf.as_training(train, "pc", "attack_cat_index")),
            clf.as_training(test, "pc", "attack_cat_index"))


def binary_predictions(model, test: DataFrame) -> DataFrame:
    """flow_id, label, probability of class 1 and hard prediction of a fitted model."""
    pred = model.transform(test)
    return pred.select("flow_id", "label", vector_to_array("probability")[1].alias("probability"),
                       F.col("prediction").cast("int").alias("prediction"))


def multiclass_predictions(model, test: DataFrame) -> DataFrame:
    """flow_id, attack category, its index and the predicted index."""
    return model.transform(test).select("flow_id", "attack_cat", "attack_cat_index", "prediction")


def _fit_binary(spark, root, estimator) -> DataFrame:
    with persisted(model_input(spark, root)) as rows:
        train, test = binary_sets(rows)
        model = estimator.fit(train)
    return binary_predictions(model, test)


def logistic_regression_detector(spark: SparkSession, root: str) -> DataFrame:
    """Unpenalised logistic regression labelling held-out flows."""
    return _fit_binary(spark, root, clf.logistic_regression())


def boosted_trees_detector(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees (20 trees, depth 5, step 0.1) labelling held-out flows."""
    return _fit_binary(spark, root, clf.boosted_trees(SEED))


@dataclass
class DetectorRun:
    predictions: DataFrame
    cv_roc_area: float
    test_roc_area_hard: float


def naive_bayes_detector_run(spark: SparkSession, root: str) -> DetectorRun:
    """Gaussian naive Bayes: three-fold cross-validation with one candidate,
    refit on all training rows, and the ROC area of hard test predictions."""
    with persisted(model_input(spark, root)) as rows:
        train, test = binary_sets(rows)
        nb = clf.naive_bayes()
        tuned = clf.tune(nb, [{}], clf.roc_evaluator(), train, "fold")
        pred = binary_predictions(tuned.model, test)
        hard = ev.roc_area(pred.where(F.col("label").isNotNull())
                           .withColumns({"run_id": F.lit(0), "s": F.col("prediction").cast("double")}),
                           "s", "label").first()["roc_area"]
    return DetectorRun(pred, tuned.metrics[0], hard)


def naive_bayes_detector(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gaussian naive Bayes labelling held-out flows.

    ``out`` receives the ROC areas of the cross-validated scores and of the hard
    predictions for the test flows.
    """
    run = naive_bayes_detector_run(spark, root)
    areas = [("cross_validation", float(run.cv_roc_area)), ("hard_test_predictions", run.test_roc_area_hard)]
    (spark.createDataFrame(areas, "measured_on string, roc_area double").coalesce(1)
          .write.parquet(out or fresh_path(spark, "naive_bayes_roc_areas")))
    return run.predictions


def _fit_multiclass(spark, root, estimator) -> DataFrame:
    with persisted(model_input(spark, root)) as rows:
        train, test = multiclass_sets(rows)
        model = estimator.fit(train)
    return multiclass_predictions(model, test)


def naive_bayes_attack_types(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes predicting the attack-category index."""
    return _fit_multiclass(spark, root, clf.naive_bayes())


def random_forest_attack_types(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (20 trees, depth 5, Gini) predicting the attack-category index."""
    return _fit_multiclass(spark, root, clf.random_forest(SEED))


def decision_tree_attack_types(spark: SparkSession, root: str) -> DataFrame:
    """One decision tree (depth 5, 32 bins, Gini) predicting the attack-category index."""
    return _fit_multiclass(spark, root, clf.decision_tree(SEED))


# Grids searched by the tuning jobs, in search order.
LR_GRID = dict(regParam=[0.1, 0.01], elasticNetParam=[0.2, 0.6, 0.8], maxIter=[10, 20, 30])
NB_GRID = dict(smoothing=[0.0, 1.0, 3.0, 5.0])
RF_GRID = dict(numTrees=[5, 20, 50], maxDepth=[2, 5, 10])
DT_GRID = dict(maxDepth=[2, 5, 10])


def _tuning_table(spark, tuned: clf.Tuned, columns: list[tuple[str, str, str]], metric: str) -> DataFrame:
    """One row per candidate: parameters, mean fold metric, chosen flag."""
    fields = [T.StructField(out, {"double": T.DoubleType(), "int": T.IntegerType()}[typ])
              for _, out, typ in columns]
    fields += [T.StructField(metric, T.DoubleType()), T.StructField("chosen", T.BooleanType())]
    rows = []
    for i, (cand, m) in enumerate(zip(tuned.candidates, tuned.metrics)):
        by_name = {p.name: v for p, v in cand.items()}
        vals = [float(by_name[n]) if t == "double" else int(by_name[n]) for n, _, t in columns]
        rows.append((*vals, float(m), i == tuned.best))
    return spark.createDataFrame(rows, T.StructType(fields))


def tune_lr(train: DataFrame) -> clf.Tuned:
    """Keyed three-fold search of the logistic-regression grid by ROC area."""
    lr = clf.logistic_regression()
    return clf.tune(lr, clf.grid(lr, **LR_GRID), clf.roc_evaluator(), train, "fold")


def tune_binary_detector(spark: SparkSession, root: str) -> DataFrame:
    """Three-fold keyed grid search of logistic regression by ROC area of raw
    scores; the winner is refitted on all training rows."""
    with persisted(model_input(spark, root)) as rows:
        train, _ = binary_sets(rows)
        tuned = tune_lr(train)
    cols = [("regParam", "reg_param", "double"), ("elasticNetParam", "elastic_net", "double"),
            ("maxIter", "max_iter", "int")]
    return _tuning_table(spark, tuned, cols, "mean_roc_area")


def tune_rf(train: DataFrame) -> clf.Tuned:
    """Keyed three-fold search of the random-forest grid by weighted F1."""
    rf = clf.random_forest(SEED)
    return clf.tune(rf, clf.grid(rf, **RF_GRID), clf.f1_evaluator(), train, "fold")


def tune_attack_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Three-fold keyed grid search of the attack-type random forest by
    weighted F1; the winner is refitted on all training rows."""
    with persisted(model_input(spark, root)) as rows:
        train, _ = multiclass_sets(rows)
        tuned = tune_rf(train)
    cols = [("numTrees", "num_trees", "int"), ("maxDepth", "max_depth", "int")]
    return _tuning_table(spark, tuned, cols, "mean_f1")


_METRIC_SCHEMA = "model string, stage string, metric string, value double"


def _comparison(test: DataFrame, fitted: dict[tuple[str, str], object], predictions, metrics) -> DataFrame:
    """Metrics of all fitted models, by (name, stage).

    Each model scores the test rows once; then every metric is one grouped
    aggregation over the predictions of all models.
    """
    scored = reduce(DataFrame.unionByName, [predictions(model, test).withColumn("run_id", F.lit("/".join(name)))
                                            for name, model in fitted.items()])
    with persisted(scored) as rows:
        found = [(*r["run_id"].split("/"), metric, r["value"]) for metric, table in metrics(rows).items()
                 for r in table.toDF("run_id", "value").collect()]
    return test.sparkSession.createDataFrame(found, _METRIC_SCHEMA)


def _binary_metrics(pred: DataFrame) -> dict[str, DataFrame]:
    """ROC and PR areas of hard predictions and ROC area of scores, by run."""
    rows = pred.where(F.col("label").isNotNull()).withColumn("hard", F.col("prediction").cast("double"))
    return {"roc_area_hard": ev.roc_area(rows, "hard", "label"), "pr_area_hard": ev.pr_area(rows, "hard", "label"),
            "roc_area_raw": ev.roc_area(rows, "probability", "label")}


def binary_classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression, naive Bayes and boosted trees on one split, before
    and after tuning, scored on the test rows."""
    with persisted(model_input(spark, root)) as rows:
        train, test = binary_sets(rows)
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lr, nb, gbt = clf.logistic_regression(), clf.naive_bayes(), clf.boosted_trees(SEED)
            tuned = {"lr": tune_lr(train).model,
                     "nb": clf.tune(nb, clf.grid(nb, **NB_GRID), clf.roc_evaluator(), train, "fold").model,
                     "gbt": clf.tune(gbt, [{}], clf.roc_evaluator(), train, "fold").model}
            fitted = {(name, "default"): est.fit(train) for name, est in (("lr", lr), ("nb", nb), ("gbt", gbt))}
            fitted |= {(name, "tuned"): model for name, model in tuned.items()}
            return _comparison(test, fitted, binary_predictions, _binary_metrics)
        finally:
            train.unpersist()


def _multiclass_metrics(pred: DataFrame) -> dict[str, DataFrame]:
    """Accuracy, weighted F1 and weighted precision, by run."""
    rows = pred.withColumns({"label": F.col("attack_cat_index").cast("int"), "prediction": F.col("prediction").cast("int")})
    return {"accuracy": ev.accuracy(rows).drop("rows"), "weighted_f1": ev.weighted_f1(rows),
            "weighted_precision": ev.weighted_precision(rows)}


def multiclass_classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes, random forest and decision tree on attack types, before
    and after tuning, scored on the test rows."""
    with persisted(model_input(spark, root)) as rows:
        train, test = multiclass_sets(rows)
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
        test = test.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            nb, rf, dt = clf.naive_bayes(), clf.random_forest(SEED), clf.decision_tree(SEED)
            tuned = {"nb": clf.tune(nb, clf.grid(nb, **NB_GRID), clf.f1_evaluator(), train, "fold").model,
                     "rf": tune_rf(train).model,
                     "dt": clf.tune(dt, clf.grid(dt, **DT_GRID), clf.f1_evaluator(), train, "fold").model}
            fitted = {(name, "default"): est.fit(train) for name, est in (("nb", nb), ("rf", rf), ("dt", dt))}
            fitted |= {(name, "tuned"): model for name, model in tuned.items()}
            return _comparison(test, fitted, multiclass_predictions, _multiclass_metrics)
        finally:
            train.unpersist()
            test.unpersist()
