"""Storage jobs: ingest capture text, declare and describe tables, store the
cleaned flows, write the feature tables and export analysis tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators import profiling as prof
from flowlab.operators.merge import _exists
from flowlab.operators.quality import dedupe
from flowlab.operators.stats import distribution_distance
from flowlab.plans.cleaning import clean_flows
from flowlab.plans.profile import CLEAN_ATTACK_SQL
from flowlab.session import fresh_path
from flowlab.sources import catalog
from flowlab.sources.flow_text import parse_flow_lines, read_delimited, write_delimited
from flowlab.sources.io import save_orc, save_table
from flowlab.sources.tables import (CATEGORICAL_COLUMNS, CONTINUOUS_COLUMNS, DISCRETE_COLUMNS,
                                    FLOW_COLUMNS, FLOW_FIELDS, read_flows, read_table)

LINE_KEYS = ["line_id", "file_name", "line_no"]


def parsed_lines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Typed flows and quarantined short lines from the captured text table,
    each delivered line read once."""
    lines = dedupe(read_table(spark, root, "flow_lines", LINE_KEYS + ["line"]), "line_id")
    return parse_flow_lines(lines, LINE_KEYS)


def ingest_flow_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse capture lines into typed flows; write the flow table and a
    quarantine of short lines (file, line number and reason).

    The folder's ledger knows which lines of each capture file it has seen.  A
    file with the same lines as before is not parsed again.  Of a file that
    was delivered in parts, or has late lines, only those that aren't stored
    yet are added.  A batch counts once its ledger entry is written, after its
    data, so readers see only complete batches.
    """
    out = out or fresh_path(spark, "flows_from_text")
    lines = dedupe(read_table(spark, root, "flow_lines", LINE_KEYS + ["line"]), "line_id")
    # Lines are read and deduplicated once; everything below reuses them.
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"),
                                               F.sum(F.xxhash64("line_id").cast("decimal(38,0)")).alias("line_ids"))
        new = lines
        if _exists(spark, f"{out}/_ledger"):
            files = files.join(spark.read.parquet(f"{out}/_ledger"), ["file_name", "n_lines", "line_ids"], "left_anti")
            stored = read_ingested(spark, out).select("line_id").union(read_ingested(spark, out, "quarantine").select("line_id"))
            new = lines.join(files, "file_name", "left_semi").join(stored, "line_id", "left_anti")
        flows, bad = parse_flow_lines(new, LINE_KEYS)
        batch = f"b{uuid.uuid4().hex[:12]}"
        flows.write.parquet(f"{out}/flows/batch={batch}")
        bad.write.parquet(f"{out}/quarantine/batch={batch}")
        files.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{out}/_ledger")
    finally:
        lines.unpersist()
    return read_ingested(spark, out)


def read_ingested(spark: SparkSession, out: str, part: str = "flows") -> DataFrame:
    """Rows of complete batches: ``flows``, or ``quarantine``."""
    batches = spark.read.parquet(f"{out}/_ledger").select("batch").distinct()
    return spark.read.parquet(f"{out}/{part}").join(batches, "batch", "left_semi").drop("batch")


def union_flow_batches(spark: SparkSession, root: str) -> DataFrame:
    """The flow table with the parsed capture lines appended (line_id as
    flow_id); duplicates are kept."""
    flows = read_flows(spark, root)
    parsed, _ = parsed_lines(spark, root)
    extra = parsed.withColumnRenamed("line_id", "flow_id").drop("file_name", "line_no")
    return flows.unionByName(extra)


def register_flow_table(spark: SparkSession, root: str, db: str = "flowdb",
                        table: str = "flows", folder: str | None = None) -> DataFrame:
    """Write the capture lines as a folder of text files, declare an external
    flow table over it in a (new or existing) database, and list its columns."""
    folder = folder or fresh_path(spark, "capture_text")
    lines = read_table(spark, root, "flow_lines", ["line"])
    lines.write.mode("overwrite").text(folder)
    catalog.register_flows(spark, db, table, folder, "Network flow records from capture files")
    return catalog.list_columns(spark, table, db)


def describe_flow_table(spark: SparkSession, root: str) -> DataFrame:
    """Columns and Spark types of the flow table, in table order."""
    return catalog.describe_schema(spark, read_flows(spark, root))


DESCRIBE_FLOW_TABLE_SQL = """
SELECT ordinal_position::INTEGER AS position, column_name AS col_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'FLOAT' THEN 'float'
                      WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'netflows'
"""


def clean_flows_job(spark: SparkSession, root: str, out: str | None = None,
                    other_service: str | None = None) -> DataFrame:
    """Apply the three cleaning stages in one pass and store the cleaned
    flow table once; returns the stored table."""
    out = out or fresh_path(spark, "clean_flows")
    clean_flows(read_flows(spark, root), other_service).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


FEATURE_TABLES = {
    "categorical_features": CATEGORICAL_COLUMNS,
    "discrete_features": DISCRETE_COLUMNS,
    "continuous_features": CONTINUOUS_COLUMNS,
}
DISTRIBUTIONS = {"attack_category_distribution": "attack_cat", "label_distribution": "label",
                 "protocol_distribution": "proto"}


def write_feature_tables(cleaned: DataFrame, out: str) -> dict[str, str]:
    """Write the three feature families as Snappy-compressed ORC; overwrite."""
    paths = {}
    for name, cols in FEATURE_TABLES.items():
        path = f"{out}/{name}"
        cleaned.select(*cols).write.mode("overwrite").option("compression", "snappy").orc(path)
        paths[name] = path
    return paths


def split_feature_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Categorical, discrete and continuous tables from cleaned flows, as
    compressed ORC; reports each table's columns and stored row count."""
    out = out or fresh_path(spark, "feature_tables")
    paths = write_feature_tables(clean_flows(read_flows(spark, root)), out)
    parts = [spark.read.orc(p).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), F.lit(",".join(FEATURE_TABLES[n])).alias("column_names"),
                     "row_count") for n, p in paths.items()]
    return reduce(DataFrame.unionByName, parts)


SPLIT_FEATURE_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, '{','.join(c)}' AS column_names, count(*) AS row_count FROM netflows"
    for n, c in FEATURE_TABLES.items())


def analysis_tables(flows: DataFrame) -> dict[str, DataFrame]:
    """The exported tables, all derived from cleaned flows."""
    cleaned = clean_flows(flows)
    tables = {"clean_data": cleaned}
    for name, cols in FEATURE_TABLES.items():
        tables[name] = cleaned.select(*cols)
    for name, c in DISTRIBUTIONS.items():
        tables[name] = prof.value_counts(cleaned, c)
    tables["duration_distribution"] = prof.histogram(cleaned, "dur", 1.0)
    return tables


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str,
                  known: dict[str, int] | None = None) -> DataFrame:
    """Overwrite one folder of headerless text per table; report their rows.

    Give the rows of large tables in ``known``; the others' text is read back
    and counted.
    """
    rows = []
    for name, df in tables.items():
        write_delimited(df, f"{out}/{name}")
        rows.append((name, known[name] if known and name in known else spark.read.text(f"{out}/{name}").count()))
    return spark.createDataFrame(rows, "folder string, rows bigint")


def export_flow_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the cleaned flows, the feature tables and the distributions."""
    flows = read_flows(spark, root)
    # These have one row per flow, and Parquet knows the number of flows.
    known = dict.fromkeys(["clean_data", *FEATURE_TABLES], flows.count())
    return export_tables(spark, analysis_tables(flows), out or fresh_path(spark, "exported"), known)


EXPORT_FLOW_TABLES_SQL = f"""
SELECT 'clean_data' AS folder, count(*) AS rows FROM netflows
UNION ALL SELECT 'categorical_features', count(*) FROM netflows
UNION ALL SELECT 'discrete_features', count(*) FROM netflows
UNION ALL SELECT 'continuous_features', count(*) FROM netflows
UNION ALL SELECT 'attack_category_distribution', count(DISTINCT {CLEAN_ATTACK_SQL}) FROM netflows
UNION ALL SELECT 'label_distribution', (SELECT count(*) FROM (SELECT DISTINCT label FROM netflows))
UNION ALL SELECT 'protocol_distribution', (SELECT count(*) FROM (SELECT DISTINCT proto FROM netflows))
UNION ALL SELECT 'duration_distribution', (SELECT count(*) FROM (SELECT DISTINCT floor(dur::DOUBLE) FROM netflows))
"""


def read_exported(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Read an exported folder back with the schema of the table written."""
    spec = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return read_delimited(spark, path, spec)


def _field_sql(i: int, typ: str) -> str:
    f = f"fs[{i + 1}]"
    if typ == "string":
        return f
    duck = {"int": "INTEGER", "bigint": "BIGINT", "float": "FLOAT"}[typ]
    pattern = (r"^\s*[+-]?[0-9]+\s*$" if typ != "float"
               else r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    return f"CASE WHEN regexp_matches({f}, '{pattern}') THEN TRY_CAST({f} AS {duck}) END"


INGEST_FLOW_TEXT_SQL = f"""
WITH l AS (SELECT DISTINCT ON (line_id) line_id, file_name, line_no,
                  regexp_replace(line, '\\r$', '') AS t FROM flow_lines),
f AS (SELECT *, string_split(t, ',') AS fs FROM l
      WHERE t <> '' AND t <> '{",".join(FLOW_COLUMNS)}')
SELECT line_id, file_name, line_no,
       {", ".join(_field_sql(i, t) + " AS " + n for i, (n, t) in enumerate(FLOW_FIELDS))}
FROM f WHERE len(fs) >= 49
"""


DRIFT_COLUMNS = [c for c in DISCRETE_COLUMNS if c != "label"] + CONTINUOUS_COLUMNS


def capture_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the numeric columns of captured lines have drifted from the
    stored flows, on which detectors are trained."""
    stored = dedupe(read_flows(spark, root, ["flow_id", *DRIFT_COLUMNS]))
    captured, _ = parsed_lines(spark, root)
    return distribution_distance(stored, captured, DRIFT_COLUMNS)


def _values_sql(table: str, stored: int) -> str:
    return "\nUNION ALL ".join(f"SELECT '{c}' AS feature, {c}::DOUBLE AS value, {stored} AS stored FROM {table}"
                               for c in DRIFT_COLUMNS)


CAPTURE_DRIFT_SQL = f"""
WITH parsed AS ({INGEST_FLOW_TEXT_SQL}), flows AS (SELECT DISTINCT ON (flow_id) * FROM netflows),
v AS ({_values_sql("flows", 1)}
UNION ALL {_values_sql("parsed", 0)}),
c AS (SELECT feature, value, sum(stored) AS s, count(*) - sum(stored) AS c FROM v
      WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
r AS (SELECT feature, s, c, sum(s) OVER w AS s_upto, sum(c) OVER w AS c_upto,
             sum(s) OVER (PARTITION BY feature) AS s_all, sum(c) OVER (PARTITION BY feature) AS c_all
      FROM c WINDOW w AS (PARTITION BY feature ORDER BY value))
SELECT feature, s_all::BIGINT AS stored_values, c_all::BIGINT AS captured_values,
       max(abs(s_upto / s_all - c_upto / c_all)) AS distance
FROM r GROUP BY ALL
"""


def build_flow_database(spark: SparkSession, root: str, db: str = "flow_analysis", out: str | None = None) -> DataFrame:
    """Build the flow database from captured text and select it.

    Stores and registers nine tables: typed flows, cleaned flows, the three
    feature tables (Snappy-compressed ORC) and four distributions.  Each build
    goes to a new folder, and a table points to it once it is complete, so
    readers never see half of one.  Returns each table's columns, rows, format
    and location.
    """
    out = out or fresh_path(spark, "flow_database")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    stored: list[str] = []

    def save(name: str, df: DataFrame, orc: bool = False) -> DataFrame:
        stored.append(name)
        return (save_orc if orc else save_table)(df, f"`{db}`.`{name}`", f"{out}/{name}")

    flows = save("flows", parsed_lines(spark, root)[0].select(*FLOW_COLUMNS))
    cleaned = save("clean_flows", clean_flows(flows))
    for name, cols in FEATURE_TABLES.items():
        save(name, cleaned.select(*cols), orc=True)
    for name, col in DISTRIBUTIONS.items():
        save(name, prof.long_value_counts(cleaned, [col]).select("value", "instances"))
    save("duration_distribution", prof.histogram(cleaned, "dur", 1.0))
    spark.catalog.setCurrentDatabase(db)
    return spark.createDataFrame([_storage_details(spark, db, name) for name in stored],
                                 "table_name string, column_names string, row_count bigint, storage_format string, location string")


def _storage_details(spark: SparkSession, db: str, name: str) -> tuple[str, str, int, str, str]:
    """Columns, rows, format and location of a table as the catalog has them."""
    table = spark.table(f"`{db}`.`{name}`")
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE FORMATTED `{db}`.`{name}`").collect()}
    return name, ",".join(table.columns), table.count(), details["Provider"].lower(), details["Location"]
