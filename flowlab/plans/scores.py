"""Evaluation jobs over the class scores that runs gave examples
(``model_scores``): one row per run unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators import evaluation as ev
from flowlab.sources.tables import read_table

_COLS = ["score_id", "run_id", "example_id", "label", "scores"]


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return ev.scored_rows(read_table(spark, root, "model_scores", _COLS))


def _two_class(spark: SparkSession, root: str) -> DataFrame:
    """Rows of two-class lists, with score = the second value."""
    return _rows(spark, root).where(F.col("k") == 2).withColumn("score", F.col("scores")[1])


# Base rows in DuckDB: distinct score_id with label and a NaN-free list.
ROWS_SQL = """
b AS (SELECT DISTINCT ON (score_id) score_id, run_id, example_id, label, scores FROM model_scores),
r AS (SELECT *, len(scores)::INTEGER AS k, (list_position(scores, list_max(scores)) - 1)::INTEGER AS prediction
      FROM b WHERE label IS NOT NULL AND scores IS NOT NULL
        AND NOT coalesce(list_bool_or(list_transform(scores, lambda s: isnan(s))), false)),
two AS (SELECT *, scores[2] AS score FROM r WHERE k = 2)"""


def decode_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class (first largest score) and top score per example."""
    out = ev.decode(read_table(spark, root, "model_scores", _COLS))
    return out.select("score_id", "run_id", "example_id", "label", "prediction", "top_score")


DECODE_PREDICTIONS_SQL = """
WITH b AS (SELECT DISTINCT ON (score_id) * FROM model_scores),
d AS (SELECT *, scores IS NULL OR len(scores) = 0
        OR coalesce(list_bool_or(list_transform(scores, lambda s: isnan(s))), false) AS bad FROM b)
SELECT score_id, run_id, example_id, label,
       CASE WHEN bad THEN NULL ELSE (list_position(scores, list_max(scores)) - 1)::INTEGER END AS prediction,
       CASE WHEN bad THEN NULL ELSE list_max(scores) END AS top_score
FROM d
"""


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts by run, actual and predicted class, zero cells included."""
    return ev.confusion_cells(_rows(spark, root))


CONFUSION_SQL = ROWS_SQL + """,
ks AS (SELECT run_id, max(k) AS k FROM r GROUP BY run_id),
g1 AS (SELECT run_id, k, unnest(range(k))::INTEGER AS actual FROM ks),
grid AS (SELECT run_id, actual, unnest(range(k))::INTEGER AS predicted FROM g1),
cnt AS (SELECT run_id, label AS actual, prediction AS predicted, count(*) AS n FROM r GROUP BY ALL),
cells AS (SELECT g.run_id, g.actual, g.predicted, coalesce(c.n, 0)::BIGINT AS instances
          FROM grid g LEFT JOIN cnt c USING (run_id, actual, predicted))"""
CONFUSION_MATRIX_SQL = "WITH " + CONFUSION_SQL + "\nSELECT * FROM cells"


def normalized_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cells as shares of their actual class."""
    return ev.normalized_confusion(ev.confusion_cells(_rows(spark, root)))


NORMALIZED_CONFUSION_SQL = "WITH " + CONFUSION_SQL + """
SELECT run_id, actual, predicted,
       instances::DOUBLE / NULLIF(sum(instances) OVER (PARTITION BY run_id, actual), 0) AS share
FROM cells"""


def per_class_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Correct over total for each actual class of each run."""
    return ev.per_class_recall(ev.confusion_cells(_rows(spark, root)))


PER_CLASS_ACCURACY_SQL = "WITH " + CONFUSION_SQL + """
SELECT run_id, actual AS class_id, sum(CASE WHEN actual = predicted THEN instances ELSE 0 END)::BIGINT AS correct,
       sum(instances)::BIGINT AS total,
       sum(CASE WHEN actual = predicted THEN instances ELSE 0 END)::DOUBLE / NULLIF(sum(instances), 0) AS recall
FROM cells GROUP BY run_id, actual"""


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of correctly predicted examples per run."""
    return ev.accuracy(_rows(spark, root))


PREDICTION_ACCURACY_SQL = "WITH " + ROWS_SQL + """
SELECT run_id, count(*) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM r GROUP BY run_id"""


def prediction_errors(spark: SparkSession, root: str, n: int = 10, correct: bool = False) -> DataFrame:
    """The first ``n`` wrongly (or rightly) predicted examples of each run."""
    rows = _rows(spark, root)
    hit = F.col("prediction") == F.col("label")
    rows = rows.where(hit if correct else ~hit)
    out = ev.first_rows(rows, "run_id", "score_id", n)
    return out.select("run_id", "rank", "score_id", "example_id", "label", "prediction")


PREDICTION_ERRORS_SQL = "WITH " + ROWS_SQL + """,
w AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY score_id)::INTEGER AS rank
      FROM r WHERE prediction <> label)
SELECT run_id, rank, score_id, example_id, label, prediction FROM w WHERE rank <= 10"""

_CLASS_SQL = ROWS_SQL + """,
lab AS (SELECT run_id, label AS c, count(*) AS n_label,
               count(*) FILTER (WHERE prediction = label) AS n_correct FROM r GROUP BY 1, 2),
pred AS (SELECT run_id, prediction AS c, count(*) AS n_pred FROM r GROUP BY 1, 2),
m AS (SELECT lab.*, CASE WHEN coalesce(n_pred, 0) = 0 THEN 0.0 ELSE n_correct::DOUBLE / n_pred END AS p,
             n_correct::DOUBLE / n_label AS rr
      FROM lab LEFT JOIN pred USING (run_id, c))"""


def weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    """Per-class F1 weighted by true class size, per run."""
    return ev.weighted_f1(_rows(spark, root))


WEIGHTED_F1_SQL = "WITH " + _CLASS_SQL + """
SELECT run_id, sum(CASE WHEN p + rr = 0 THEN 0.0 ELSE 2 * p * rr / (p + rr) END * n_label) / sum(n_label) AS weighted_f1
FROM m GROUP BY run_id"""


def weighted_precision(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision weighted by true class size, per run."""
    return ev.weighted_precision(_rows(spark, root))


WEIGHTED_PRECISION_SQL = "WITH " + _CLASS_SQL + """
SELECT run_id, sum(p * n_label) / sum(n_label) AS weighted_precision FROM m GROUP BY run_id"""


def categorical_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean categorical cross-entropy of each run's (renormalised) scores."""
    return ev.categorical_log_loss(_rows(spark, root))


CATEGORICAL_LOG_LOSS_SQL = "WITH " + ROWS_SQL + """,
c AS (SELECT run_id, label, list_transform(scores, lambda s: least(greatest(s, 1e-7), 1 - 1e-7)) AS cl FROM r)
SELECT run_id, avg(-ln(cl[label + 1] / list_sum(cl))) AS log_loss FROM c GROUP BY run_id"""


def score_errors(spark: SparkSession, root: str) -> DataFrame:
    """MSE and MAE of score lists against one-hot labels, per run."""
    return ev.score_errors(_rows(spark, root))


SCORE_ERRORS_SQL = "WITH " + ROWS_SQL + """,
d AS (SELECT run_id, k, list_transform(scores, lambda s, i: s - CASE WHEN i - 1 = label THEN 1.0 ELSE 0.0 END) AS df FROM r)
SELECT run_id, sum(list_sum(list_transform(df, lambda x: x * x))) / sum(k) AS mse,
       sum(list_sum(list_transform(df, lambda x: abs(x)))) / sum(k) AS mae
FROM d GROUP BY run_id"""


def binary_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean binary cross-entropy in base 10 of each two-class run."""
    return ev.binary_log_loss(_two_class(spark, root), "score", "label")


BINARY_LOG_LOSS_SQL = "WITH " + ROWS_SQL + """,
q AS (SELECT run_id, label, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM two)
SELECT run_id, avg(-(label * log10(p) + (1 - label) * log10(1 - p))) AS log_loss FROM q GROUP BY run_id"""


def roc_area(spark: SparkSession, root: str, hard: bool = False) -> DataFrame:
    """Exact ROC area of each two-class run's second score (or of its hard
    prediction when ``hard``)."""
    rows = _two_class(spark, root)
    if hard:
        rows = rows.withColumn("score", (F.col("scores")[1] > F.col("scores")[0]).cast("double"))
    return ev.roc_area(rows, "score", "label")


ROC_AREA_SQL = "WITH " + ROWS_SQL + """
SELECT p.run_id, avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS roc_area
FROM two p JOIN two n ON p.run_id = n.run_id AND p.label = 1 AND n.label = 0
GROUP BY p.run_id
UNION ALL
SELECT run_id, NULL FROM two GROUP BY run_id
HAVING count(*) FILTER (WHERE label = 1) = 0 OR count(*) FILTER (WHERE label = 0) = 0"""


def pr_area(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid precision-recall area of each two-class run's second score."""
    return ev.pr_area(_two_class(spark, root), "score", "label")


PR_AREA_SQL = "WITH " + ROWS_SQL + """,
c AS (SELECT run_id, score AS s, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM two GROUP BY 1, 2),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY run_id) AS total_pos
        FROM c WINDOW w AS (PARTITION BY run_id ORDER BY s DESC ROWS UNBOUNDED PRECEDING)),
pts AS (SELECT *, tp::DOUBLE / (tp + fp) AS prec,
               first_value(tp::DOUBLE / (tp + fp)) OVER (PARTITION BY run_id ORDER BY s DESC) AS p1,
               lag(tp::DOUBLE / (tp + fp)) OVER (PARTITION BY run_id ORDER BY s DESC) AS prev_prec
        FROM cum)
SELECT run_id, sum(pos::DOUBLE * (prec + coalesce(prev_prec, p1)) / 2) / NULLIF(max(total_pos), 0) AS pr_area
FROM pts GROUP BY run_id"""
