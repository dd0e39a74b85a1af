from flowlab.plans import analysis, profile, reports
from flowlab.sources.tables import MODEL_PREDICTORS, read_flows


def test_profile_report_agrees_with_single_jobs(spark, root):
    rows = reports.profile_flows(spark, root).collect()
    section = lambda name: sorted(((r["item"], r["value"], r["number"]) for r in rows if r["section"] == name), key=repr)
    same = lambda name, expected: section(name) == sorted(expected, key=repr)
    assert same("distribution", [(r["feature"], r["value"], r["instances"]) for r in profile.category_distributions(spark, root).collect()])
    assert same("mode", [(r["feature"], r["value"], r["instances"]) for r in profile.modal_values(spark, root).collect()])
    assert same("rarest_protocol", [(str(r["rank"]), r["proto"], r["instances"]) for r in profile.rarest_protocols(spark, root).collect()])
    assert same("top_address", [(f"{r['feature']}:{r['rank']}", r["value"], r["instances"]) for r in profile.top_values(spark, root).collect()])
    assert same("placeholder_service", [(r["service"], None, r["instances"]) for r in profile.unused_service_count(spark, root).collect()])
    for name, job in (("levels", profile.proto_service_levels), ("byte_moments", profile.byte_moments),
                      ("row_counts", profile.row_counts), ("traffic_totals", profile.traffic_totals)):
        assert same(name, [(item, None, value) for item, value in job(spark, root).first().asDict().items()])


def test_feature_report_is_complete(spark, root):
    rows = reports.flow_feature_analysis(spark, root).collect()
    found = {(r["step"], r["name"]): r["value"] for r in rows}
    assert len(found) == len(rows)
    for r in analysis.discrete_column_stats(spark, root).collect():
        assert found["discrete_count", r["feature"]] == r["count"] and found["discrete_max", r["feature"]] == r["max"]
    steps = [r["step"] for r in rows]
    assert steps.count("discrete_correlation") == 31 * 31
    assert steps.count("rate_density") == steps.count("rate_x") == 2000
    assert steps.count("continuous_mean") == 12 and steps.count("written_rows") == 2


def test_predictors_are_assembled_in_order(spark, root):
    indexes = {r["flow_id"]: r for r in analysis.index_categories(spark, root).collect()}
    flows = {r["flow_id"]: r for r in read_flows(spark, root).collect()}
    rows = analysis.assemble_features(spark, root).collect()
    assert rows
    for r in rows:
        flow = flows[r["flow_id"]].asDict() | indexes[r["flow_id"]].asDict()
        flow["dtrate"] = flow["dbytes"] / flow["dttl"]
        assert list(r["features"]) == [float(flow[c]) for c in MODEL_PREDICTORS]
