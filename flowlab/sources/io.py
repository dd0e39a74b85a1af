"""General readers and writers: inferred CSV, SQL over views, stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line and column types inferred from the data.

    Inference reads the file once more; prefer a fixed schema for large inputs.
    """
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view called ``name`` and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def save_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as catalog table ``name`` (replacing it); with ``path``,
    as an external table at that location.  Returns the stored table."""
    writer = df.write.mode("overwrite").format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def save_orc(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Store ``df`` as a Snappy-compressed ORC catalog table."""
    writer = df.write.mode("overwrite").format("orc").option("compression", "snappy")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
