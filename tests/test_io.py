import os
import tempfile

from flowlab.sources import io


def test_csv_inferred(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "corr.csv")
    # A correlation file made up for the test.
    with open(path, "w") as f:
        f.write("name,corr\nsbytes,0.25\n Spkts,-0.5\n")
    df = io.read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"name": "string", "corr": "double"}
    assert sorted(tuple(r) for r in df.collect()) == [(" Spkts", -0.5), ("sbytes", 0.25)]


def test_query_view_and_tables(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k int, v string")
    got = io.query_view(df, "small_view", "SELECT k, count(*) AS n FROM small_view GROUP BY k")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1), (2, 2)]
    base = tempfile.mkdtemp(prefix="tables-")
    stored = io.save_table(df, "small_table", os.path.join(base, "t"))
    assert stored.count() == 3
    orc = io.save_orc(df, "small_orc", os.path.join(base, "o"))
    assert sorted(tuple(r) for r in orc.collect()) == sorted(tuple(r) for r in df.collect())
    assert any(f.endswith(".snappy.orc") for f in os.listdir(os.path.join(base, "o")))
    # Storing again replaces the table.
    assert io.save_orc(df.limit(1), "small_orc", os.path.join(base, "o")).count() == 1
