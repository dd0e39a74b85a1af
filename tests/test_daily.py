"""Jobs that keep flows, summaries and learning by day."""

import datetime
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flowlab.plans import daily
from flowlab.sources import day_store
from flowlab.sources.tables import FLOW_COLUMNS, read_flows, read_table
from tests.conftest import assert_same

DAY = 86_400
MARCH_3 = datetime.date(2026, 3, 3)


def _new(name):
    return os.path.join(tempfile.mkdtemp(prefix="daily-"), name)


def _files(path):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_flows_by_day_match_the_sql(spark, duck, root):
    assert_same(daily.flows_by_day(spark, root), duck, daily.FLOWS_BY_DAY_SQL)


def _lines(spark, rows):
    """Capture lines made up for the test, from (id, file, start time)."""
    text = lambda stime: ",".join({"stime": str(stime), "label": "1", "sbytes": "5"}.get(c, "0") for c in FLOW_COLUMNS)
    return spark.createDataFrame([(i, f, i, text(t)) for i, f, t in rows], "line_id long, file_name string, line_no int, line string")


def test_late_files_touch_only_their_days_and_count_once(spark):
    path = _new("store")
    one = _lines(spark, [(1, "a", 10), (2, "a", DAY + 10)])
    flows, _ = day_store.parse_flow_lines(one, ["line_id"])
    day_store.start_flow_store(flows.withColumnRenamed("line_id", "flow_id"), path)
    before = _files(f"{path}/flows/day=1970-01-01")
    day_store.start_flow_store(flows.withColumnRenamed("line_id", "flow_id"), path)
    late = _lines(spark, [(3, "b", DAY + 20), (4, "b", DAY + 30)])
    for _ in range(2):
        day_store.add_capture_files(late, path)
    # The same file, delivered again with one more line.
    day_store.add_capture_files(late.union(_lines(spark, [(5, "b", DAY + 40)])), path)
    got = {str(r["day"]): tuple(r)[1:] for r in daily.day_profile(day_store.read_flow_store(spark, path)).collect()}
    assert got == {"1970-01-01": (1, 1, 5, 0), "1970-01-02": (4, 4, 20, 1)}
    assert _files(f"{path}/flows/day=1970-01-01") == before


def test_stopped_delivery_is_neither_lost_nor_repeated(spark, monkeypatch):
    path = _new("store")
    lines = _lines(spark, [(1, "a", 10), (2, "b", DAY)])
    day_store.start_flow_store(read_flows_like(spark), path)
    with monkeypatch.context() as m:
        m.setattr(day_store, "_enter", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            day_store.add_capture_files(lines, path)
    assert day_store.read_flow_store(spark, path).count() == 0
    day_store.add_capture_files(lines, path)
    assert day_store.read_flow_store(spark, path).count() == 2


def read_flows_like(spark):
    """No flows, but with all columns."""
    flows, _ = day_store.parse_flow_lines(_lines(spark, [(1, "a", 10)]).where("false"), ["line_id"])
    return flows.withColumnRenamed("line_id", "flow_id")


def test_one_day_reads_only_its_folder(spark, root):
    path = _new("store")
    day_store.start_flow_store(read_flows(spark, root).distinct(), path)
    stored = day_store.read_flow_store(spark, path).where(F.col("day") == MARCH_3)
    assert stored.count() > 0
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_period_summary_is_close_to_exact_counts(spark, root):
    days = {}
    flows = read_flows(spark, root, ["srcip", "dstip", "dur", "stime"]).toPandas()
    flows["day"] = flows["stime"] // DAY
    for r in daily.period_traffic_summary(spark, root).collect():
        start = (r["start_day"] - datetime.date(1970, 1, 1)).days
        length = {"day": 1, "week": 7, "all": 10_000}[r["period"]]
        own = flows[(flows["day"] >= start) & (flows["day"] < start + length)]
        days[r["period"]] = days.get(r["period"], 0) + len(own)
        assert r["flows"] == len(own)
        assert abs(r["est_sources"] / own["srcip"].nunique() - 1) < 0.05
        assert abs(r["est_destinations"] / own["dstip"].nunique() - 1) < 0.05
        durations = own["dur"].dropna().astype("float64").sort_values()
        for q in (50, 90, 99):
            value, rank = r[f"q{q}"], -(-q * len(durations) // 100)
            low, high = durations.searchsorted(value, "left") + 1, durations.searchsorted(value, "right")
            assert low <= high and low - 0.01 * len(durations) <= rank <= high + 0.01 * len(durations)
    assert days["day"] == days["week"] == days["all"] == len(flows)


def test_summarising_a_day_again_replaces_it(spark):
    path = _new("summaries")
    row = lambda host, stime, dur: (host, "d", dur, stime)
    frame = lambda rows: spark.createDataFrame(rows, "srcip string, dstip string, dur float, stime long")
    daily.summarize_days(frame([row("a", 5, None), row("a", DAY, 1.0)]), path)
    daily.summarize_days(frame([row("a", DAY, 3.0), row("b", DAY, 2.0), row("c", DAY, 7.0)]), path)
    got = {(r["period"], str(r["start_day"])): tuple(r)[2:] for r in daily.summarize_periods(
        spark.read.parquet(path).withColumn("day", F.col("day").cast("date"))).collect()}
    assert got[("day", "1970-01-01")] == (1, 1, 1, None, None, None)
    assert got[("day", "1970-01-02")] == (3, 3, 1, 3.0, 7.0, 7.0)
    assert got[("all", "1970-01-01")] == got[("week", "1969-12-29")] == (4, 3, 1, 3.0, 7.0, 7.0)


def test_learning_day_by_day_equals_one_fit(spark, duck, root):
    assert_same(daily.learn_day_by_day(spark, root), duck, daily.LEARN_DAY_BY_DAY_SQL, approx=1e-9)


def test_new_day_is_learned_without_earlier_flows(spark, root):
    flows = read_table(spark, root, "netflows").distinct()
    rows = daily.numeric_features(flows)
    whole, steps = _new("whole"), _new("steps")
    size = len(daily.NUMERIC_PREDICTORS)
    day_store.write_days(daily.day_moments(rows, size), whole)
    for day in sorted(r["day"] for r in rows.select("day").distinct().collect())[:4]:
        day_store.write_days(daily.day_moments(rows.where(F.col("day") == day), size), steps)
    asked = rows.where(F.col("day") == datetime.date(2026, 3, 6))
    judged = [sorted(map(tuple, daily.judge_days(asked, spark.read.parquet(p)).collect())) for p in (whole, steps)]
    assert judged[0] and [r[0] for r in judged[0]] == [r[0] for r in judged[1]]
    assert all(a[3] == pytest.approx(b[3], abs=1e-9) for a, b in zip(*judged))
