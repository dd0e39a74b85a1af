"""Jobs about unlabelled attacks and what attacks have in common."""

import tempfile

import numpy as np
import pytest

from flowlab.operators import threats as ops
from flowlab.operators.ordered import value_at_rank
from flowlab.plans import analysis, threats
from tests.conftest import assert_same


def test_signatures_match_the_sql(spark, duck, root):
    assert_same(threats.attack_signatures(spark, root), duck, threats.ATTACK_SIGNATURES_SQL)


def test_pivots_match_the_sql(spark, duck, root):
    assert_same(threats.attack_pivots(spark, root), duck, threats.ATTACK_PIVOTS_SQL)


def test_pivot_takes_the_latest_entry_within_a_day(spark):
    # Made-up attacks: (id, sender, receiver, second).
    rows = [(1, "x", "h", 0), (2, "y", "h", 100), (3, "z", "h", 100), (4, "h", "h", 150),
            (5, "h", "v", 100), (6, "h", "v", 101), (7, "h", "v", 86_500), (8, "h", "v", 86_501), (9, "h", "v", 0)]
    got = ops.pivots(spark.createDataFrame(rows, "flow_id long, srcip string, dstip string, stime long"))
    assert sorted((r["flow_id"], r["entry_flow_id"]) for r in got.collect()) == [(5, 1), (6, 3), (7, 3)]


@pytest.mark.parametrize("values", [[5.0], [1.0] * 50, [3.0, -1.0, None, 2.5, 2.5, 9e300, -9e300], list(range(5000))])
def test_value_at_rank_is_exact(spark, values):
    rows = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    known = sorted(v for v in values if v is not None)
    for rank in {1, 2, len(known) // 2, len(known)}:
        assert value_at_rank(rows, "x", rank, bins=8) == (known[rank - 1] if 1 <= rank <= len(known) else None)
    assert value_at_rank(rows, "x", len(known) + 1) is None


def test_unusual_flows_follow_the_numpy_formula(spark, root):
    out = tempfile.mkdtemp(prefix="unusual-") + "/model"
    got = {r["flow_id"]: r for r in threats.unusual_flows(spark, root, out=out).collect()}
    rows = analysis.assemble_features(spark, root).dropDuplicates(["flow_id"])
    split = threats.split_column("flow_id", (0.7, 0.3), threats.SEED)
    rows = rows.withColumn("split", split).toPandas()
    x, normal = np.stack(rows["features"]), (rows["label"] == 0).to_numpy()
    train, test = normal & (rows["split"] == "train").to_numpy(), normal & (rows["split"] == "test").to_numpy()
    deviation = x[train].std(axis=0, ddof=1)
    z = (x - x[train].mean(axis=0)) / np.where(deviation > 0, deviation, np.inf)
    _, vectors = np.linalg.eigh(np.cov(z[train].T))
    usual = vectors[:, -5:]
    distance = np.linalg.norm(z - z @ usual @ usual.T, axis=1)
    assert np.allclose([got[i]["distance"] for i in rows["flow_id"]], distance, atol=1e-6)
    flagged = np.array([got[i]["unusual"] for i in rows["flow_id"]])
    report = spark.read.parquet(f"{out}/report").first()
    assert flagged[test].mean() == pytest.approx(report["false_alarms"]) and 0.005 < report["false_alarms"] <= 0.01
    attacks = (rows["label"] == 1).to_numpy()
    assert flagged[attacks].mean() == pytest.approx(report["attacks_found"]) and report["attacks_found"] > 0.5
    # The stored model judges the same flows alike.
    later = threats.judge_flows(analysis.assemble_features(spark, root), spark.read.parquet(f"{out}/model"))
    assert all(r["unusual"] == got[r["flow_id"]]["unusual"] for r in later.select("flow_id", "unusual").collect())


def test_calibration_is_the_best_monotone_fit(spark, root):
    out = tempfile.mkdtemp(prefix="calibration-") + "/out"
    rows = threats.calibrated_detector(spark, root, out=out).toPandas().sort_values("score")
    assert rows["flow_id"].is_unique and (rows["calibrated"].diff().dropna() >= 0).all()
    assert rows["calibrated"].between(0, 1).all()
    flows = threats.naive_bayes_detector(spark, root).dropDuplicates(["flow_id"]).withColumn(
        "u", threats.keyed_uniform("flow_id", threats.SEED)).toPandas()
    fit = flows[(flows["u"] < 0.85) & flows["label"].isin([0, 1])].assign(score=lambda f: f["probability"].round(6))
    blocks = []  # (sum of labels, flows, scores), pooled while they fall
    for score, group in fit.groupby("score"):
        blocks.append([group["label"].sum(), len(group), [score]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    known = [(s, b[0] / b[1]) for b in blocks for s in b[2]]
    assert np.allclose(rows["calibrated"], np.interp(rows["score"], *zip(*known)), atol=1e-9)
    assert spark.read.parquet(f"{out}/log_loss").count() == 2


def test_chosen_features_equal_a_plain_choice(spark, root):
    names = [*threats.LABEL_FEATURES, "strate", "dtrate"]
    flows = threats.read_flows(spark, root).toPandas()
    for rate, size, ttl in (("strate", "sbytes", "sttl"), ("dtrate", "dbytes", "dttl")):
        flows[rate] = flows[size] / flows[ttl].where(flows[ttl] != 0)
    r = flows[[*names, "label"]].astype("float64").corr().abs().fillna(0)
    left, chosen = [n for n in names if r.loc[n, "label"] >= 0.15], []
    while left:
        score = {n: r.loc[n, "label"] - (r.loc[n, chosen].mean() if chosen else 0) for n in left}
        best = min(left, key=lambda n: (-score[n], n))
        if score[best] <= 0:
            break
        chosen.append(best)
        left.remove(best)
    got = threats.compact_feature_set(spark, root).orderBy("rank").collect()
    assert [g["name"] for g in got] == chosen and got[0]["score"] == got[0]["relevance"]


def test_repeated_feature_is_left_out():
    sizes = {("a", "y"): 0.9, ("b", "y"): 0.9, ("c", "y"): -0.5, ("d", "y"): None, ("y", "y"): 1.0,
             ("b", "a"): 1.0, ("c", "a"): 0.1, ("b", "c"): 0.95}
    assert [c[1] for c in threats.choose_features(sizes, "y", 0.15)] == ["a", "c"]


def test_naive_bayes_reports_its_roc_areas(spark, root):
    out = tempfile.mkdtemp(prefix="areas-") + "/out"
    from flowlab.plans.models import naive_bayes_detector
    naive_bayes_detector(spark, root, out)
    areas = {r["measured_on"]: r["roc_area"] for r in spark.read.parquet(out).collect()}
    assert set(areas) == {"cross_validation", "hard_test_predictions"} and min(areas.values()) > 0.8
