import numpy as np
import pytest

from flowlab.plans import models


def _accuracy_beats_majority(rows, label, pred):
    n = len(rows)
    acc = sum(1 for r in rows if r[label] is not None and float(r[label]) == float(r[pred])) / n
    counts = {}
    for r in rows:
        counts[r[label]] = counts.get(r[label], 0) + 1
    return acc, max(counts.values()) / n


@pytest.mark.parametrize("job", [models.logistic_regression_detector, models.naive_bayes_detector,
                                 models.boosted_trees_detector])
def test_binary_detectors_learn(spark, root, job):
    rows = [r for r in job(spark, root).collect() if r["label"] is not None]
    assert rows and all(r["prediction"] in (0, 1) for r in rows)
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    acc, majority = _accuracy_beats_majority(rows, "label", "prediction")
    assert acc > majority


@pytest.mark.parametrize("job", [models.naive_bayes_attack_types, models.random_forest_attack_types,
                                 models.decision_tree_attack_types])
def test_attack_classifiers_learn(spark, root, job):
    rows = job(spark, root).collect()
    classes = {r["attack_cat_index"] for r in rows}
    assert rows and all(r["prediction"] == int(r["prediction"]) and r["prediction"] >= 0 for r in rows)
    acc, majority = _accuracy_beats_majority(rows, "attack_cat_index", "prediction")
    assert acc > majority


def test_naive_bayes_matches_closed_form(spark, root):
    from flowlab.plans.analysis import model_input
    rows = model_input(spark, root)
    train = np.array([(r["label"], *r["pc"]) for r in rows.where("split = 'train' AND label IS NOT NULL").collect()])
    y, x = train[:, 0], train[:, 1:]
    eps = 1e-9 * x.var(0).max()
    stats = []
    for c in (0, 1):
        xc = x[y == c]
        stats.append((np.log(len(xc) / len(x)), xc.mean(0), xc.var(0) + eps))
    pred = {r["flow_id"]: r["prediction"] for r in models.naive_bayes_detector(spark, root).collect()}
    test = rows.where("split = 'test'").collect()
    agree = 0
    for r in test:
        v = np.array(r["pc"])
        ll = [p - 0.5 * np.sum(np.log(2 * np.pi * var) + (v - m) ** 2 / var) for p, m, var in stats]
        agree += int(np.argmax(ll)) == pred[r["flow_id"]]
    assert agree == len(test)
    run = models.naive_bayes_detector_run(spark, root)
    assert 0.5 < run.test_roc_area_hard <= 1.0 and 0.5 < run.cv_roc_area <= 1.0


def test_multiclass_naive_bayes_matches_closed_form(spark, root):
    from pyspark.sql import functions as F
    from flowlab.plans import models as m
    from flowlab.plans.analysis import model_input
    rows = model_input(spark, root)
    train, test = m.multiclass_sets(rows)
    data = np.array([(r["attack_cat_index"], *r["pc"]) for r in train.select("attack_cat_index", "pc").collect()])
    y, x = data[:, 0].astype(int), data[:, 1:]
    eps = 1e-9 * x.var(0).max()
    classes = sorted(set(y))
    stats = [(np.log((y == c).mean()), x[y == c].mean(0), x[y == c].var(0) + eps) for c in classes]
    pred = {r["flow_id"]: r["prediction"] for r in m.naive_bayes_attack_types(spark, root).collect()}
    agree = total = 0
    for r in test.select("flow_id", "pc").collect():
        v = np.array(r["pc"])
        ll = [p - 0.5 * np.sum(np.log(2 * np.pi * var) + (v - mu) ** 2 / var) for p, mu, var in stats]
        agree += classes[int(np.argmax(ll))] == pred[r["flow_id"]]
        total += 1
    assert total and agree == total


def test_written_training_rows_are_balanced(spark, root):
    from flowlab.plans import reports
    counts = {(r["split"], r["label"]): r["count"] for r in
              reports.prepare_model_input(spark, root).groupBy("split", "label").count().collect()}
    assert 0.6 < counts["train", 0] / counts["train", 1] < 1.7
    assert counts["test", 0] > 3 * counts["test", 1]


def test_comparisons_agree_with_single_models(spark, root, monkeypatch):
    from flowlab.operators import evaluation as ev
    from pyspark.sql import functions as F
    monkeypatch.setattr(models, "LR_GRID", dict(regParam=[0.1], elasticNetParam=[0.2], maxIter=[10]))
    monkeypatch.setattr(models, "RF_GRID", dict(numTrees=[5], maxDepth=[2]))
    for grid, values in (("NB_GRID", dict(smoothing=[1.0])), ("DT_GRID", dict(maxDepth=[2]))):
        monkeypatch.setattr(models, grid, values)
    table = lambda df: {(r["model"], r["stage"], r["metric"]): r["value"] for r in df.collect()}
    binary, multi = (table(job(spark, root)) for job in (models.binary_classifier_comparison, models.multiclass_classifier_comparison))
    assert len(binary) == len(multi) == 18 and all(0 <= v <= 1 for v in [*binary.values(), *multi.values()])
    one = models.logistic_regression_detector(spark, root).where("label is not null").withColumn("run_id", F.lit(0))
    assert abs(binary["lr", "default", "roc_area_raw"] - ev.roc_area(one, "probability", "label").first()["roc_area"]) < 1e-6
    one = models.decision_tree_attack_types(spark, root)
    share = one.agg(F.avg((F.col("prediction") == F.col("attack_cat_index")).cast("double"))).first()[0]
    assert abs(multi["dt", "default", "accuracy"] - share) < 1e-9
