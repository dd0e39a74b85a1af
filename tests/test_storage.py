import os
import tempfile

from flowlab.plans import storage
from flowlab.plans.cleaning import CLEANED_FLOWS_SQL
from tests.conftest import assert_same


def _tmp(name):
    return os.path.join(tempfile.mkdtemp(prefix="flowlab-"), name)


def test_ingest_matches_sql(spark, duck, root):
    out = _tmp("ingest")
    got = storage.ingest_flow_text(spark, root, out)
    assert_same(got, duck, storage.INGEST_FLOW_TEXT_SQL)
    bad = spark.read.parquet(f"{out}/quarantine")
    n_short = duck.execute(
        "SELECT count(*) FROM (SELECT DISTINCT ON (line_id) * FROM flow_lines) "
        "WHERE len(string_split(regexp_replace(line, '\\r$', ''), ',')) < 49 "
        "AND regexp_replace(line, '\\r$', '') <> ''").fetchone()[0]
    assert bad.count() == n_short
    assert set(bad.columns) >= {"file_name", "line_no", "reason"}
    # A restart reads no committed capture file again.
    again = storage.ingest_flow_text(spark, root, out)
    assert again.count() == got.count()


def test_files_delivered_in_parts_are_completed(spark, duck, root):
    base, out = tempfile.mkdtemp(prefix="parts-"), _tmp("ingest")
    lines = spark.read.parquet(f"{root}/flow_lines.parquet")
    for part, rows in (("odd", "line_id % 2 = 1"), ("even", "line_id % 2 = 0 and line_id % 3 > 0")):
        lines.where(rows).write.parquet(f"{base}/{part}/flow_lines.parquet")
        storage.ingest_flow_text(spark, f"{base}/{part}", out)
    assert_same(storage.ingest_flow_text(spark, root, out), duck, storage.INGEST_FLOW_TEXT_SQL)
    assert set(storage.read_ingested(spark, out, "quarantine").columns) == {"line_id", "file_name", "line_no", "fields", "reason"}


def test_only_decimal_numbers_are_floats(spark):
    from flowlab.sources.flow_text import typed_fields
    texts = ["1.5", " -2e3", ".5", "7.", "1.5f", "2d", "0x1p3", "NaN", "", "1 2"]
    rows = spark.createDataFrame([([t],) for t in texts], "f array<string>")
    got = [r[0] for r in rows.select(*typed_fields(rows.f, [("x", "float")])).collect()]
    assert got == [1.5, -2000.0, 0.5, 7.0] + [None] * 6


def test_table_follows_the_folder_registered_last(spark, root):
    counts = []
    for scale in ("sf0.001", "sf0.01"):
        own = os.path.join(os.path.dirname(root), scale)
        storage.register_flow_table(spark, own, db="flowtest2", table="flows")
        counts.append((spark.table("flowtest2.flows").count(), spark.read.parquet(f"{own}/flow_lines.parquet").count()))
    assert counts[0][0] < counts[1][0] and counts[1][0] > 0.9 * counts[1][1]


def test_union_keeps_everything(spark, duck, root):
    n_flows = duck.execute("SELECT count(*) FROM netflows").fetchone()[0]
    n_parsed = duck.execute(f"SELECT count(*) FROM ({storage.INGEST_FLOW_TEXT_SQL})").fetchone()[0]
    got = storage.union_flow_batches(spark, root)
    assert got.count() == n_flows + n_parsed
    assert got.columns[0] == "flow_id" and len(got.columns) == 50


def test_describe(spark, duck, root):
    assert_same(storage.describe_flow_table(spark, root), duck, storage.DESCRIBE_FLOW_TABLE_SQL)


def test_register_twice(spark, root):
    folder = _tmp("capture")
    cols = storage.register_flow_table(spark, root, db="flowtest", table="flows", folder=folder)
    again = storage.register_flow_table(spark, root, db="flowtest", table="flows", folder=folder)
    rows = [tuple(r) for r in cols.orderBy("position").collect()]
    assert rows == [tuple(r) for r in again.orderBy("position").collect()]
    assert len(rows) == 49 and rows[0] == (1, "srcip", "string") and rows[-1] == (49, "label", "int")
    assert spark.catalog.currentDatabase() == "flowtest"
    table = spark.catalog.getTable("flowtest.flows")
    assert table.tableType == "EXTERNAL" and table.description
    assert spark.table("flowtest.flows").count() > 0


def test_clean_job(spark, duck, root):
    got = storage.clean_flows_job(spark, root, _tmp("clean"))
    assert_same(got, duck, CLEANED_FLOWS_SQL)


def test_split_tables(spark, duck, root):
    out = _tmp("features")
    assert_same(storage.split_feature_tables(spark, root, out), duck, storage.SPLIT_FEATURE_TABLES_SQL)
    again = storage.split_feature_tables(spark, root, out)
    assert_same(again, duck, storage.SPLIT_FEATURE_TABLES_SQL)


def test_export_round_trip(spark, duck, root):
    out = _tmp("export")
    assert_same(storage.export_flow_tables(spark, root, out), duck, storage.EXPORT_FLOW_TABLES_SQL)
    from flowlab.sources.tables import read_flows
    tables = storage.analysis_tables(read_flows(spark, root))
    for name in ("clean_data", "attack_category_distribution", "duration_distribution"):
        back = storage.read_exported(spark, f"{out}/{name}", tables[name])
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, tables[name].collect()), key=repr)


def test_text_round_trip_keeps_blanks_and_nulls(spark):
    from flowlab.sources.flow_text import read_delimited, write_delimited
    df = spark.createDataFrame([("", None, " x ", 1), (None, "a", "", None)], "a string, b string, c string, d int")
    path = _tmp("rt")
    write_delimited(df, path)
    back = read_delimited(spark, path, [("a", "string"), ("b", "string"), ("c", "string"), ("d", "int")])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_capture_drift(spark, duck, root):
    assert_same(storage.capture_drift(spark, root), duck, storage.CAPTURE_DRIFT_SQL)


def test_database_is_replaced_by_each_build(spark, duck, root):
    small = os.path.join(os.path.dirname(root), "sf0.001")
    for source in (small, root, root):
        built = {r["table_name"]: r for r in storage.build_flow_database(spark, source, db="flowtest3").collect()}
    assert len(built) == 9
    for name, row in built.items():
        table = spark.table(name)  # the database is selected
        assert table.count() == row["row_count"] and ",".join(table.columns) == row["column_names"] and row["location"]
        assert (row["storage_format"] == "orc") == name.endswith("_features")
    n = duck.execute(f"SELECT count(*) FROM ({storage.INGEST_FLOW_TEXT_SQL})").fetchone()[0]
    assert built["flows"]["row_count"] == built["clean_flows"]["row_count"] == built["discrete_features"]["row_count"] == n
    for name in ("attack_category_distribution", "label_distribution", "protocol_distribution", "duration_distribution"):
        assert spark.table(name).agg({"instances": "sum"}).first()[0] == n
