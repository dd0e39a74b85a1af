"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["netflows", "flow_lines", "runs", "run_history", "images", "trial_patients",
          "model_scores", "feature_corr"]


def data_root(scale: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="flowlab-test-")
    session = (SparkSession.builder.master("local[4]").appName("flowlab-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield con
    con.close()


def _norm(v):
    import datetime
    import decimal
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def sort_rows(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, duck_con, sql: str, approx: float = 1e-6):
    """Spark result equals the DuckDB result, in any row order."""
    cur = duck_con.execute(sql)
    right_cols = [d[0] for d in cur.description]
    b = sort_rows(cur.fetchall())
    assert spark_df.columns == right_cols, (spark_df.columns, right_cols)
    a = sort_rows(tuple(r) for r in spark_df.collect())
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= approx * max(1.0, abs(y)), (ra, rb)
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y), (ra, rb)
                for u, w in zip(x, y):
                    if isinstance(u, float) and isinstance(w, float):
                        assert abs(u - w) <= approx * max(1.0, abs(w)), (ra, rb)
                    else:
                        assert u == w, (ra, rb)
            else:
                assert x == y, (ra, rb)
