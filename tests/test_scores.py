import pytest

from flowlab.operators import evaluation as ev
from flowlab.plans import scores
from tests.conftest import assert_same

CASES = [
    (scores.decode_predictions, scores.DECODE_PREDICTIONS_SQL),
    (scores.confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    (scores.normalized_confusion, scores.NORMALIZED_CONFUSION_SQL),
    (scores.per_class_accuracy, scores.PER_CLASS_ACCURACY_SQL),
    (scores.prediction_accuracy, scores.PREDICTION_ACCURACY_SQL),
    (scores.prediction_errors, scores.PREDICTION_ERRORS_SQL),
    (scores.weighted_f1, scores.WEIGHTED_F1_SQL),
    (scores.weighted_precision, scores.WEIGHTED_PRECISION_SQL),
    (scores.categorical_log_loss, scores.CATEGORICAL_LOG_LOSS_SQL),
    (scores.score_errors, scores.SCORE_ERRORS_SQL),
    (scores.binary_log_loss, scores.BINARY_LOG_LOSS_SQL),
    (scores.roc_area, scores.ROC_AREA_SQL),
    (scores.pr_area, scores.PR_AREA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, root, job, sql):
    assert_same(job(spark, root), duck, sql, approx=1e-9)


def _hard(spark, tp, fn, fp, tn):
    # Hard predictions made up for the test.
    rows = ([(1, 1, 1.0)] * tp + [(1, 1, 0.0)] * fn + [(1, 0, 1.0)] * fp + [(1, 0, 0.0)] * tn)
    return spark.createDataFrame(rows, "run_id long, label int, score double")


def test_hard_prediction_areas(spark):
    # TP 6, FN 2, FP 3, TN 9: ROC area 0.75 and PR area 0.633333.
    df = _hard(spark, 6, 2, 3, 9)
    assert abs(ev.roc_area(df, "score", "label").first()["roc_area"] - 0.75) < 1e-12
    assert abs(ev.pr_area(df, "score", "label").first()["pr_area"] - 0.6333333333) < 1e-9


def test_areas_match_mllib(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    import random
    rnd = random.Random(7)
    rows = [(1, int(rnd.random() < 0.4), round(rnd.random(), 2)) for _ in range(500)]
    df = spark.createDataFrame(rows, "run_id long, label int, score double")
    mine_roc = ev.roc_area(df, "score", "label").first()["roc_area"]
    mine_pr = ev.pr_area(df, "score", "label").first()["pr_area"]
    d2 = df.selectExpr("cast(label as double) label", "score")
    e = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    assert abs(mine_roc - e.setMetricName("areaUnderROC").evaluate(d2)) < 1e-9
    assert abs(mine_pr - e.setMetricName("areaUnderPR").evaluate(d2)) < 1e-9


def test_prefix_sums_independent_of_partitions(spark):
    from flowlab.operators.ordered import exclusive_prefix_sums
    rows = [(g, i, i % 5) for g in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, o int, v int")
    for parts in (1, 3, 17):
        got = {(r["g"], r["o"]): r["before_v"]
               for r in exclusive_prefix_sums(df, ["g"], "o", ["v"], partitions=parts).collect()}
        for g in range(3):
            run = 0
            for i in range(200):
                assert got[(g, i)] == run
                run += i % 5


def test_scored_rows_skip_nan_and_null(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, 1, 1, 0, [0.2, 0.8]), (2, 1, 2, 1, [nan, 0.5]),
                                (3, 1, 3, None, [0.6, 0.4]), (4, 1, 4, 1, None),
                                (5, 1, 5, 0, [0.5, 0.5]), (5, 1, 5, 0, [0.5, 0.5])],
                               "score_id long, run_id long, example_id long, label int, scores array<double>")
    got = {r["score_id"]: r["prediction"] for r in ev.scored_rows(df).collect()}
    assert got == {1: 1, 5: 0}


def test_prefix_sums_on_shuffled_input_match_brute_force(spark):
    from pyspark.sql import functions as F
    from flowlab.operators.ordered import exclusive_prefix_sums
    df = (spark.range(90000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 90001).alias("o"),
                                    (F.col("id") % 11).alias("v"))
          .repartition(5, F.rand(3)))
    got = {(r["g"], r["o"]): r["before_v"]
           for r in exclusive_prefix_sums(df, ["g"], "o", ["v"], partitions=7).collect()}
    rows = sorted((r["g"], r["o"], r["v"]) for r in df.collect())
    running, last_g = 0, None
    for g, o, v in rows:
        if g != last_g:
            running, last_g = 0, g
        assert got[(g, o)] == running
        running += v
