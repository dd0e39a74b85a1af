"""Jobs that look for attacks nobody has labelled, and for what attacks have in common."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.cleaning import clean_service
from flowlab.functions.keys import keyed_uniform
from flowlab.operators import features as feat
from flowlab.operators import stats, threats
from flowlab.operators.evaluation import binary_log_loss
from flowlab.operators.ordered import value_at_rank
from flowlab.operators.quality import dedupe
from flowlab.operators.sampling import split_column
from flowlab.plans.analysis import LABEL_FEATURES, _label_corr_exprs, assemble_features
from flowlab.plans.models import SEED, naive_bayes_detector, persisted
from flowlab.plans.profile import CLEAN_SERVICE_SQL
from flowlab.session import fresh_path
from flowlab.sources.tables import DISCRETE_COLUMNS, SCREENED_CATEGORICALS, read_flows


def attack_signatures(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Frequent combinations of address, protocol, state and service that mark mostly attacks."""
    flows = dedupe(read_flows(spark, root, ["flow_id", "label", *SCREENED_CATEGORICALS])).where("label in (0, 1)")
    flows = flows.withColumn("service", clean_service("service"))
    found = threats.frequent_combinations(flows, SCREENED_CATEGORICALS, share)
    return found.withColumn("attack_share", F.col("attacks") / F.col("flows")).where("attack_share > 0.5")


_KEPT = ", ".join(SCREENED_CATEGORICALS)
ATTACK_SIGNATURES_SQL = f"""
WITH f AS (SELECT DISTINCT ON (flow_id) srcip, dstip, proto, state, {CLEAN_SERVICE_SQL} AS service, label
           FROM netflows WHERE label IN (0, 1)),
c AS (SELECT {_KEPT}, count(*) AS flows, count(*) FILTER (WHERE label = 1) AS attacks,
             {", ".join(f"grouping({c}) AS open_{c}" for c in SCREENED_CATEGORICALS)} FROM f GROUP BY CUBE ({_KEPT}))
SELECT {_KEPT}, flows, attacks, attacks / flows AS attack_share FROM c
WHERE flows >= 0.01 * (SELECT count(*) FROM f) AND attacks * 2 > flows
  AND {" AND ".join(f"(open_{c} = 1) = ({c} IS NULL)" for c in SCREENED_CATEGORICALS)}
  AND {" + ".join(f"open_{c}" for c in SCREENED_CATEGORICALS)} < {len(SCREENED_CATEGORICALS)}
"""


def attack_pivots(spark: SparkSession, root: str, within: int = 86_400) -> DataFrame:
    """Attacks from hosts that had themselves been attacked at most ``within`` seconds before."""
    flows = dedupe(read_flows(spark, root, ["flow_id", "srcip", "dstip", "stime", "label"]).where("label = 1"))
    return threats.pivots(flows, within)


ATTACK_PIVOTS_SQL = """
WITH a AS (SELECT DISTINCT ON (flow_id) * FROM netflows WHERE label = 1 AND srcip <> dstip)
SELECT s.flow_id, s.srcip AS host, s.stime, r.flow_id AS entry_flow_id, r.srcip AS entry_srcip, r.stime AS entry_stime
FROM a s JOIN a r ON r.dstip = s.srcip AND r.stime < s.stime AND r.stime >= s.stime - 86400
QUALIFY row_number() OVER (PARTITION BY s.flow_id ORDER BY r.stime DESC, r.flow_id DESC) = 1
"""


def choose_features(correlations: dict[tuple[str, str], float | None], target: str, least: float) -> list[tuple]:
    """Features by relevance to ``target`` less their mean correlation with those chosen before.

    Returns (rank, name, relevance, score).
    """
    size = lambda a, b: abs(correlations.get((a, b)) or 0.0)
    left = {a for a, b in correlations if b == target and a != target and size(a, b) >= least}
    chosen: list[tuple] = []
    while left:
        repeats = {name: sum(size(name, c[1]) for c in chosen) / max(len(chosen), 1) for name in left}
        name = min(left, key=lambda n: (repeats[n] - size(n, target), n))
        score = size(name, target) - repeats[name]
        if score <= 0:
            break
        chosen.append((len(chosen) + 1, name, size(name, target), score))
        left.remove(name)
    return chosen


def compact_feature_set(spark: SparkSession, root: str, least: float = 0.15) -> DataFrame:
    """Features that tell attacks from normal flows without repeating each other.

    One pass over the flows gives all correlations; the choice needs only those.
    """
    features = [*LABEL_FEATURES, "strate", "dtrate", "label"]
    flows = read_flows(spark, root, DISCRETE_COLUMNS).withColumns({n: e for n, e in _label_corr_exprs().items() if n.endswith("trate")})
    found = {(r["col_a"], r["col_b"]): r["corr"] for r in stats.correlation_matrix(flows, features).collect()}
    return spark.createDataFrame(choose_features(found, "label", least), "rank int, name string, relevance double, score double")


def unusual_flows(spark: SparkSession, root: str, false_alarms: float = 0.01, components: int = 5,
                  out: str | None = None) -> DataFrame:
    """Flows that don't resemble normal traffic, so that unknown attacks stand out.

    Normal training flows span what is usual; the distance from it that at most
    ``false_alarms`` of the normal test flows exceed is the threshold.  Under
    ``out``, ``model`` keeps all that is needed to judge later flows and
    ``report`` the shares of normal test flows and of attacks that were flagged.
    """
    out = out or fresh_path(spark, "unusual_flows")
    rows = assemble_features(spark, root).select("flow_id", "label", "features").dropDuplicates(["flow_id"])
    with persisted(rows.withColumn("split", split_column("flow_id", (0.7, 0.3), SEED))) as rows:
        mean, covariance = feat.moments(rows.where("split = 'train' and label = 0"), "features")
        usual = feat.principal_components(covariance, components)
        rows = flow_distances(rows, mean, covariance, usual)
        path = f"{out}/distances"
        rows.write.parquet(path)
    rows = spark.read.parquet(path)
    normal = rows.where("split = 'test' and label = 0")
    n = normal.count()
    threshold = value_at_rank(normal, "distance", n - math.floor(false_alarms * n))
    spark.createDataFrame([(mean.tolist(), covariance.ravel().tolist(), usual.ravel().tolist(), components, threshold)],
                          "mean array<double>, covariance array<double>, usual array<double>, components int, threshold double"
                          ).write.parquet(f"{out}/model")
    judged = rows.withColumn("unusual", F.col("distance") > F.lit(threshold).cast("double"))
    share = lambda rows: F.avg(F.when(rows, F.col("unusual").cast("int")))
    judged.agg(share((F.col("split") == "test") & (F.col("label") == 0)).alias("false_alarms"),
               share(F.col("label") == 1).alias("attacks_found")).write.parquet(f"{out}/report")
    return judged.select("flow_id", "label", "distance", "unusual")


def flow_distances(rows: DataFrame, mean: np.ndarray, covariance: np.ndarray, usual: np.ndarray) -> DataFrame:
    """Add ``distance``, how far each flow's ``features`` lie from what is usual."""
    scaled = rows.withColumn("_scaled", feat.standardized("features", mean, covariance))
    scaled = scaled.withColumn("_inside", feat.project("_scaled", usual))
    apart = [F.col("_scaled")[i] - sum((F.col("_inside")[j] * float(c) for j, c in enumerate(row)), F.lit(0.0))
             for i, row in enumerate(usual)]
    return scaled.withColumn("distance", F.sqrt(sum((a * a for a in apart), F.lit(0.0)))).drop("_scaled", "_inside", "features")


def judge_flows(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Judge flows with ``features`` by a stored ``model`` of :func:`unusual_flows`."""
    m = model.first()
    size = len(m["mean"])
    found = flow_distances(rows, np.array(m["mean"]), np.reshape(m["covariance"], (size, size)), np.reshape(m["usual"], (size, -1)))
    return found.withColumn("unusual", F.col("distance") > F.lit(m["threshold"]).cast("double"))


def calibrated_detector(spark: SparkSession, root: str, fit_share: float = 0.85, out: str | None = None) -> DataFrame:
    """Naive Bayes scores as probabilities that match the observed share of attacks.

    A non-decreasing function of the score is fitted to one part of the test
    flows and applied to the rest.  Scores have six decimals, so at most a
    million and one distinct ones are fitted, however many flows there are.
    ``out`` receives the log loss of the labelled rest before and after, where no
    probability counts as surer than half a flow among all fitted ones.
    """
    out = out or fresh_path(spark, "calibration")
    flows = naive_bayes_detector(spark, root).select("flow_id", "label", F.round("probability", 6).alias("score"))
    with persisted(flows.dropDuplicates(["flow_id"]).withColumn("u", keyed_uniform("flow_id", SEED))) as flows:
        fitting = (flows.where((F.col("u") < fit_share) & F.col("label").isin(0, 1)).groupBy("score")
                   .agg(F.avg("label").alias("attacks"), F.count(F.lit(1)).cast("double").alias("n")))
        rest = flows.where(F.col("u") >= fit_share)
        fitted = fitting.agg(F.sum("n")).first()[0] or 0
        if not fitted:
            rest = rest.withColumn("calibrated", F.lit(None).cast("double"))
        else:
            model = IsotonicRegression(featuresCol="score", labelCol="attacks", weightCol="n", predictionCol="calibrated").fit(fitting)
            rest = model.transform(rest)
        rest.select("flow_id", "label", "score", "calibrated").write.parquet(f"{out}/flows")
    rest = spark.read.parquet(f"{out}/flows")
    surest = 0.5 / max(fitted, 1)
    known = rest.where(F.col("label").isin(0, 1) & F.col("calibrated").isNotNull()).withColumn("part", F.lit("rest"))
    before, after = (binary_log_loss(known, c, "label", "part", surest).select(F.lit(c).alias("probability"), "log_loss") for c in ("score", "calibrated"))
    before.unionByName(after).write.parquet(f"{out}/log_loss")
    return rest
