import os
import tempfile


from flowlab.sources.flow_text import parse_flow_lines
from flowlab.sources.tables import FLOW_FIELDS, flow_schema
from flowlab.streaming import flows as st


def _row(flow_id, stime, attack_cat=""):
    # A flow record made up for the test.
    values = {n: None for n, _ in FLOW_FIELDS}
    values.update(stime=stime, ltime=stime, attack_cat=attack_cat, service="-", label=0,
                  srcip="10.0.0.1", dstip="10.0.0.2", proto="tcp", state="CON")
    return (flow_id, *[values[n] for n, _ in FLOW_FIELDS])


def _drop_file(spark, source, rows, i):
    path = os.path.join(source, f"part-{i:03d}")
    spark.createDataFrame(rows, flow_schema(with_id="flow_id")).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (1_600_000_000 + i, 1_600_000_000 + i))


def test_clean_stream_restart_neither_loses_nor_repeats(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    source, sink, ckpt = (os.path.join(base, x) for x in ("src", "sink", "ckpt"))
    os.makedirs(source)
    _drop_file(spark, source, [_row(1, 100, " Fuzzers "), _row(2, 200)], 0)
    glob = os.path.join(source, "*", "*.parquet")
    st.run_append(st.clean_flow_stream(st.flow_stream(spark, glob)), sink, ckpt)
    _drop_file(spark, source, [_row(3, 300, "Backdoors")], 1)
    st.run_append(st.clean_flow_stream(st.flow_stream(spark, glob)), sink, ckpt)
    got = sorted((r["flow_id"], r["attack_cat"], r["service"]) for r in spark.read.parquet(sink).collect())
    assert got == [(1, "Fuzzers", "unused"), (2, "None", "unused"), (3, "Backdoor", "unused")]


def test_dedup_stream_drops_later_repeat(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    source, sink, ckpt = (os.path.join(base, x) for x in ("src", "sink", "ckpt"))
    os.makedirs(source)
    _drop_file(spark, source, [_row(1, 1000), _row(2, 1100)], 0)
    _drop_file(spark, source, [_row(1, 1000), _row(3, 1200)], 1)
    glob = os.path.join(source, "*", "*.parquet")
    st.run_append(st.dedup_flow_stream(st.flow_stream(spark, glob)), sink, ckpt)
    assert sorted(r["flow_id"] for r in spark.read.parquet(sink).collect()) == [1, 2, 3]


def test_window_counts_accept_late_rows(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    source, table, ckpt = (os.path.join(base, x) for x in ("src", "table", "ckpt"))
    os.makedirs(source)
    t0 = 1_772_409_600
    _drop_file(spark, source, [_row(1, t0), _row(2, t0 + 6 * 3600)], 0)
    # Six hours late: still inside the seven-hour bound.
    _drop_file(spark, source, [_row(3, t0 + 10), _row(4, t0 + 6 * 3600 + 5)], 1)
    glob = os.path.join(source, "*", "*.parquet")
    st.run_upsert(st.attack_window_counts(st.flow_stream(spark, glob)), table, ckpt,
                  ["window_start", "attack_cat"])
    got = {(r["window_start"].timestamp() if hasattr(r["window_start"], "timestamp") else r["window_start"],
            r["attack_cat"]): r["flows"] for r in st.read_upserted(spark, table).collect()}
    assert sorted(got.values()) == [2, 2]


def test_delayed_capture_lines_are_kept_once(spark):
    import datetime as dt
    base = tempfile.mkdtemp(prefix="stream-")
    source, out, ckpt = (os.path.join(base, x) for x in ("src", "out", "ckpt"))
    # Capture lines made up for the test; the second file comes a day late.
    text = ",".join(["1"] * 49)
    at = dt.datetime(2026, 3, 2)
    deliveries = [[(1, "a", 1, text, at), (2, "a", 2, "short", at)],
                  [(3, "b", 1, text, at - dt.timedelta(days=1)), (1, "a", 1, text, at), (2, "a", 2, "short", at)]]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, st.LINE_SCHEMA).coalesce(1).write.parquet(f"{source}/part-{i}")
        st.run_line_ingest(st.line_stream(spark, f"{source}/*/*.parquet"), out, ckpt)
    assert sorted(r["line_id"] for r in spark.read.parquet(f"{out}/flows").collect()) == [1, 3]
    assert [r["line_id"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == [2]


def test_detector_scores_arriving_lines_once(spark, root):
    from flowlab.sources.tables import read_flows, read_table
    from flowlab.streaming import detection
    base = tempfile.mkdtemp(prefix="stream-")
    source, out, ckpt, saved = (os.path.join(base, x) for x in ("src", "out", "ckpt", "detector"))
    detector = detection.fit_detector(read_flows(spark, root), saved)
    lines = read_table(spark, root, "flow_lines").selectExpr("line_id", "file_name", "line_no", "line",
                                                             "cast(received_at as timestamp) received_at")
    # The second delivery repeats a part of the first.
    for i, part in enumerate(("line_id % 3 > 0", "line_id % 3 < 2")):
        lines.where(part).coalesce(1).write.parquet(f"{source}/part-{i}")
        found = detection.run_detection(st.line_stream(spark, f"{source}/*/*.parquet"), detector, out, ckpt)
    rows = found.collect()
    kept = parse_flow_lines(lines.dropDuplicates(["line_id"]), ["line_id"])[0]
    assert sorted((r["line_id"], r["label"] or 0) for r in rows) == sorted((r["line_id"], r["label"] or 0) for r in kept.collect())
    assert all(0 <= r["probability"] <= 1 and r["prediction"] == (r["probability"] > 0.5) for r in rows)
    right = [[r["prediction"] == label for r in rows if r["label"] == label] for label in (0, 1)]
    assert sum(sum(r) / len(r) for r in right) / 2 >= 0.85


def _attacks(*rows):
    """Attack flows made up for the test, from (id, start time)."""
    flows = [list(_row(i, t, "DoS")) for i, t in rows]
    label = 1 + [n for n, _ in FLOW_FIELDS].index("label")
    for f in flows:
        f[label] = 1
    return [tuple(f) for f in flows]


def test_incidents_are_reported_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    source, sink, ckpt = (os.path.join(base, x) for x in ("src", "sink", "ckpt"))
    os.makedirs(source)
    hour, t0 = 3600, 1_772_409_600
    # A pause of exactly half an hour joins; a late flow joins two incidents; repeats count once.
    deliveries = [_attacks((1, t0), (2, t0 + 1800), (3, t0 + 3601), (4, t0 + 3 * hour), (5, t0 + 4 * hour)),
                  _attacks((6, t0 + 3 * hour + 1800), (4, t0 + 3 * hour), (7, t0 + 30 * hour)),
                  [_row(8, t0 + 60 * hour)]]
    for i, rows in enumerate(deliveries):
        _drop_file(spark, source, rows, i)
        stream = st.attack_incident_stream(st.flow_stream(spark, os.path.join(source, "*", "*.parquet")))
        st.run_append(stream, sink, ckpt, 2)
    got = sorted((r["first_stime"] - t0, r["last_stime"] - t0, r["flows"]) for r in spark.read.parquet(sink).collect())
    assert got == [(0, 1800, 2), (3601, 3601, 1), (3 * hour, 4 * hour, 3), (30 * hour, 30 * hour, 1)]


def test_last_record_closes_what_is_open(spark):
    flows = spark.createDataFrame(_attacks((1, 100), (5, 50)), flow_schema(with_id="flow_id"))
    last = st.last_record(flows).first()
    assert (last["flow_id"], last["stime"], last["srcip"], last["label"]) == (6, 100 + 8 * 3600, None, None)


def test_dedup_and_window_streams_go_on_after_a_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(base, "src")
    os.makedirs(source)
    glob, t0 = os.path.join(source, "*", "*.parquet"), 1_772_409_600
    for i, rows in enumerate([[_row(1, t0), _row(2, t0 + 10)], [_row(1, t0), _row(3, t0 + 20)]]):
        _drop_file(spark, source, rows, i)
        st.run_append(st.dedup_flow_stream(st.flow_stream(spark, glob)), f"{base}/once", f"{base}/ckpt1", 2)
        st.run_upsert(st.attack_window_counts(st.flow_stream(spark, glob)), f"{base}/counts", f"{base}/ckpt2",
                      ["window_start", "attack_cat"], 2)
    assert sorted(r["flow_id"] for r in spark.read.parquet(f"{base}/once").collect()) == [1, 2, 3]
    assert [r["flows"] for r in st.read_upserted(spark, f"{base}/counts").collect()] == [4]
