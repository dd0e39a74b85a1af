"""Catalog helpers: databases, external tables and column listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowlab.sources.tables import FLOW_FIELDS

_LISTING = T.StructType([T.StructField("position", T.IntegerType()),
                         T.StructField("col_name", T.StringType()),
                         T.StructField("data_type", T.StringType())])


def register_flows(spark: SparkSession, db: str, table: str, path: str, comment: str) -> None:
    """Create and select ``db``, then declare an external text table of the
    49 flow columns over ``path``; the files stay where they are.  Declaring
    again points the table at the folder given last."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    spark.catalog.setCurrentDatabase(db)
    cols = ", ".join(f"`{n}` {t.upper()}" for n, t in FLOW_FIELDS)
    path_sql = path.replace("'", "\\'")
    comment_sql = comment.replace("'", "\\'")
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS `{db}`.`{table}` ({cols})
        USING csv
        OPTIONS (header 'false', sep ',', quote '\\u0000', nullValue '\\\\N')
        COMMENT '{comment_sql}'
        LOCATION '{path_sql}'""")
    spark.sql(f"ALTER TABLE `{db}`.`{table}` SET LOCATION '{path_sql}'")
    spark.catalog.refreshTable(f"`{db}`.`{table}`")


def list_columns(spark: SparkSession, table: str, db: str | None = None) -> DataFrame:
    """Declared columns of a catalog table: position, name, Spark type name."""
    cols = spark.catalog.listColumns(f"{db}.{table}" if db else table)
    rows = [(i + 1, c.name.lower(), c.dataType) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, _LISTING)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Columns of a DataFrame's schema: position, name, Spark type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, _LISTING)


def table_comment(spark: SparkSession, table: str, db: str) -> str | None:
    """The comment declared on a catalog table."""
    return spark.catalog.getTable(f"{db}.{table}").description
