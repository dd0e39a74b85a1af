"""Hand-built rows covering the cleaning, parsing and statistics rules.

All rows and capture lines here are made up for the test.
"""

from pyspark.sql import functions as F

from flowlab.functions.cleaning import clean_attack_category, clean_service, format_epoch, safe_ratio
from flowlab.operators import features as feat
from flowlab.operators import profiling as prof
from flowlab.operators import sampling
from flowlab.sources.flow_text import FLOW_HEADER, parse_flow_lines


def test_attack_category_rules(spark):
    df = spark.createDataFrame([("",), ("  ",), (None,), (" Fuzzers ",), ("Backdoors",), ("Backdoor",)], "a string")
    got = [r[0] for r in df.select(clean_attack_category("a")).collect()]
    assert got == ["None", "None", "None", "Fuzzers", "Backdoor", "Backdoor"]
    twice = df.select(clean_attack_category(clean_attack_category("a"))).collect()
    assert [r[0] for r in twice] == got


def test_service_rules(spark):
    df = spark.createDataFrame([("-",), ("dns",), (None,)], "s string")
    assert [r[0] for r in df.select(clean_service("s")).collect()] == ["unused", "dns", None]
    assert [r[0] for r in df.select(clean_service("s", "ftp-data")).collect()] == ["unused", "ftp-data", "ftp-data"]


def test_time_text_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # The last one falls into the hour that this zone skips in spring.
        df = spark.createDataFrame([(1421927414,), (None,), (1772937000,)], "t long")
        assert [r[0] for r in df.select(format_epoch("t")).collect()] == ["22-01-2015 11:50:14", None, "08-03-2026 02:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _line(fields):
    return ",".join(fields)


def test_text_parsing_rules(spark):
    good = ["10.0.0.1", "0x0b", "10.0.0.2", "-", "tcp", "CON", "1.5"] + ["1"] * 40 + ["", "0"]
    assert len(good) == 49
    extra = good[:-2] + ["Exploits", "1", "extra", ""]
    rows = [(1, "f", 1, _line(good) + "\r"), (2, "f", 2, _line(good[:10])), (3, "f", 3, ""),
            (4, "f", 4, FLOW_HEADER), (5, "f", 5, _line(extra)), (6, "f", 6, "\r")]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    flows, bad = parse_flow_lines(lines, ["line_id", "file_name", "line_no"])
    got = {r["line_id"]: r for r in flows.collect()}
    assert sorted(got) == [1, 5]
    assert got[1]["sport"] is None and got[1]["dsport"] is None and got[1]["dur"] == 1.5
    assert got[1]["attack_cat"] == "" and got[1]["label"] == 0
    assert got[5]["attack_cat"] == "Exploits" and got[5]["label"] == 1
    assert [(r["line_id"], r["fields"]) for r in bad.collect()] == [(2, 10)]


def test_zero_divisor_rate(spark):
    df = spark.createDataFrame([(4, 2), (1, 0), (None, 3)], "b int, t int")
    assert [r[0] for r in df.select(safe_ratio("b", "t")).collect()] == [2.0, None, None]
    assert df.agg(F.avg(safe_ratio("b", "t"))).first()[0] == 2.0


def test_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0, "train"), (1.0, 3.0, "train"), (1.0, 4.0, "test")],
                               "a double, b double, split string")
    assert df.agg(prof.pearson("a", "b")).first()[0] is None
    scaled = feat.min_max_scale(df.where("split = 'train'"), df, "a", "a01")
    assert [r["a01"] for r in scaled.collect()] == [0.5, 0.5, 0.5]
    arr = df.withColumn("v", F.array("a", "b"))
    out = arr.withColumn("s", feat.standardized("v", *feat.moments(arr.where("split = 'train'"), "v")))
    assert all(r["s"][0] == 0.0 for r in out.collect())


def test_balance_share(spark):
    rows = [(i, 0) for i in range(69)] + [(100 + i, 1) for i in range(10)]
    df = spark.createDataFrame(rows, "flow_id long, label int")
    assert sampling.class_ratio(df) == 6
    out = sampling.undersample(df, 25)
    assert out.where("label = 1").count() == 10


def test_keyed_split_is_complete_and_stable(spark):
    df = spark.range(5000).withColumnRenamed("id", "flow_id")
    a = sampling.train_test_split(df, seed=25)
    b = sampling.train_test_split(df.repartition(13), seed=25)
    assert a.where(F.col("split").isNull()).count() == 0
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.where("split = 'train'").count() / 5000
    assert abs(share - 0.7) < 0.03


def test_one_hot_and_names(spark):
    from flowlab.functions.arrays import argmax, one_hot
    df = spark.createDataFrame([(3,), (None,), (10,), (-1,)], "label int")
    got = [r[0] for r in df.select(one_hot("label", 10)).collect()]
    assert got[0] == [0.0, 0.0, 0.0, 1.0] + [0.0] * 6 and got[1:] == [None, None, None]
    names = [r[0] for r in df.select(feat.name_labels("label", feat.COLOUR_CLASS_NAMES)).collect()]
    assert names == ["cat", None, None, None]
    s = spark.createDataFrame([([0.2, 0.5, 0.5],), ([float("nan"), 1.0],), (None,)], "s array<double>")
    assert [r[0] for r in s.select(argmax("s")).collect()] == [1, None, None]


def test_whole_image_normalisation(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "pixels array<double>")
    got = [r[0] for r in df.select(feat.l2_normalize_image("pixels")).collect()]
    assert got == [[0.6, 0.8], [0.0, 0.0]]
