"""Property checks over generated values (made up for the test)."""

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowlab.functions.cleaning import clean_attack_category
from flowlab.functions.keys import keyed_uniform, keyed_uniform_sql

TEXT = st.one_of(st.none(), st.text(alphabet=" abBkdoorsFuzer", max_size=12),
                 st.sampled_from(["Backdoors", " Backdoors ", "BackdoorsBackdoors", "", "  "]))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_cleaning_is_idempotent_and_never_blank(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    once = df.select(clean_attack_category("a").alias("a"))
    twice = once.select(clean_attack_category("a").alias("a"))
    a = [r[0] for r in once.collect()]
    assert a == [r[0] for r in twice.collect()]
    assert all(v and v == v.strip() and "Backdoors" not in v for v in a)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=-2**62, max_value=2**62), min_size=1, max_size=300, unique=True),
       st.integers(min_value=0, max_value=10**6))
def test_keyed_draw_matches_sql_and_range(spark, keys, seed):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r["k"]: r["u"] for r in df.select("k", keyed_uniform("k", seed).alias("u")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k BIGINT)")
    con.executemany("INSERT INTO t VALUES (?)", [(k,) for k in keys])
    expected = dict(con.execute(f"SELECT k, {keyed_uniform_sql('k', seed)} FROM t").fetchall())
    for k in keys:
        assert 0.0 <= got[k] < 1.0
        assert abs(got[k] - expected[k]) < 1e-15
