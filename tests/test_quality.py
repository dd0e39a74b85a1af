import pytest

from flowlab.plans import quality
from tests.conftest import assert_same

CASES = [
    (quality.dedupe_flows, quality.DEDUPE_FLOWS_SQL),
    (quality.validate_flows, quality.VALIDATE_FLOWS_SQL),
    (quality.late_flow_report, quality.LATE_FLOW_REPORT_SQL),
    (quality.source_fan_out, quality.SOURCE_FAN_OUT_SQL),
    (quality.hourly_traffic_by_label, quality.HOURLY_TRAFFIC_BY_LABEL_SQL),
    (quality.attack_profile_by_service, quality.ATTACK_PROFILE_BY_SERVICE_SQL),
    (quality.attack_incidents, quality.ATTACK_INCIDENTS_SQL),
    (quality.sample_flows, quality.SAMPLE_FLOWS_SQL),
    (quality.undersample_normal_flows, quality.UNDERSAMPLE_NORMAL_FLOWS_SQL),
    (quality.train_test_split_flows, quality.TRAIN_TEST_SPLIT_FLOWS_SQL),
    (quality.shuffle_into_shards, quality.SHUFFLE_INTO_SHARDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, root, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_approx_distinct_sources(spark, duck, root):
    got = {r["dstip"]: (r["flows"], r["est_sources"])
           for r in quality.approx_distinct_sources_per_destination(spark, root).collect()}
    exact = dict((d, (n, s)) for d, n, s in duck.execute(
        "SELECT dstip, count(*), count(DISTINCT srcip) FROM netflows GROUP BY dstip").fetchall())
    assert got.keys() == exact.keys()
    close = 0
    for d, (n, s) in exact.items():
        assert got[d][0] == n
        assert abs(got[d][1] - s) <= 0.25 * s
        close += abs(got[d][1] - s) <= 0.10 * s
    assert close >= 0.95 * len(exact)


def test_approx_duration_quantiles(spark, duck, root):
    import math
    rows = quality.approx_duration_quantiles(spark, root).collect()
    assert len(rows) == 1 + duck.execute(
        "SELECT count(DISTINCT label) FROM netflows").fetchone()[0]
    for r in rows:
        where = "true" if r["label"] is None else f"label = {r['label']}"
        vals = sorted(v for (v,) in duck.execute(
            f"SELECT dur::DOUBLE FROM netflows WHERE dur IS NOT NULL AND {where}").fetchall())
        n = len(vals)
        for q, got in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, got
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n


def test_heavy_hitters(spark, duck, root):
    got = {r["srcip"]: r["est_flows"] for r in quality.heavy_hitter_sources(spark, root).collect()}
    n = duck.execute("SELECT count(*) FROM netflows").fetchone()[0]
    exact = dict(duck.execute("SELECT srcip, count(*) FROM netflows GROUP BY srcip").fetchall())
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.005 * n:
            assert s not in got
    for s, e in got.items():
        assert abs(e - exact[s]) <= 0.001 * n


def test_shards_do_not_depend_on_partitioning(spark, root):
    from flowlab.operators import sampling
    from flowlab.sources.tables import read_table
    p = read_table(spark, root, "trial_patients").dropDuplicates(["patient_id"])
    a = sampling.shuffle_into_shards(p, "patient_id", 16, 12345, partitions=3)
    b = sampling.shuffle_into_shards(p.repartition(7), "patient_id", 16, 12345, partitions=11)
    key = ["patient_id", "shard", "position"]
    assert sorted(a.select(key).collect()) == sorted(b.select(key).collect())


def test_undersample_errors(spark):
    from flowlab.operators import sampling
    # Labels made up for the test.
    only_zero = spark.createDataFrame([(1, 0), (2, 0)], "flow_id long, label int")
    with pytest.raises(ValueError):
        sampling.undersample(only_zero, 25)
    more_ones = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "flow_id long, label int")
    with pytest.raises(ValueError):
        sampling.undersample(more_ones, 25)


def test_late_arrivals_do_not_depend_on_partitions(spark):
    from flowlab.operators.quality import late_arrivals
    rows = [(i, 1000 + i * 10) for i in range(1, 3000)] + [(3000, 500), (3001, 40000), (3002, 39000),
                                                           (3002, 39000)]
    df = spark.createDataFrame(rows, "flow_id long, stime long")
    expected = [(3000, 500, 30990, 30490), (3002, 39000, 40000, 1000)]
    for parts in (1, 7, 200):
        assert sorted(tuple(r) for r in late_arrivals(df, partitions=parts).collect()) == expected


def test_incidents_end_after_a_pause(spark):
    from flowlab.operators.quality import incidents
    # Times made up for the test: pauses of exactly the gap, and of a second more.
    rows = [("a", t) for t in (-5, 0, 1800, 1800, 3600, 5401, 9000)] + [("b", 3599), (None, 7), ("a", None)]
    got = incidents(spark.createDataFrame(rows, "srcip string, stime long")).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(
        [("a", t, -5) for t in (-5, 0, 1800, 1800, 3600)] + [("a", 5401, 5401), ("a", 9000, 9000), ("b", 3599, 3599),
         (None, 7, 7), ("a", None, None)], key=key)
