"""Headerless comma-separated flow text: parsing, reading and writing.

The format is the one the capture sensors and the export jobs use: one flow
per line, 49 fields in file order, no quoting, ``\\N`` for null.  Parsing
is built-in column expressions (split and ``try_cast``), so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.sources.tables import FLOW_COLUMNS, FLOW_FIELDS

# Decimal notation; casts alone would also take 1.5f, 2d and 0x1p3.
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# A header line: the 49 column names joined by commas.
FLOW_HEADER = ",".join(FLOW_COLUMNS)
NULL_TOKEN = "\\N"


def strip_cr(line: str | Column = "line") -> Column:
    """Drop one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, F.lit("\r\\z"), F.lit(""))


def split_fields(text: Column) -> Column:
    """All comma-separated fields, trailing empty ones included."""
    return F.split(text, ",", -1)


def typed_fields(fields: Column, fields_spec=FLOW_FIELDS, null_token: str | None = None) -> list[Column]:
    """Cast each field by position; unparsable numbers become null and
    string fields keep their exact text.  With ``null_token`` set, that
    token reads as null in any column."""
    out = []
    for i, (name, typ) in enumerate(fields_spec):
        raw = F.try_element_at(fields, F.lit(i + 1))
        if null_token is not None:
            raw = F.when(raw == F.lit(null_token), F.lit(None).cast("string")).otherwise(raw)
        if typ == "float":
            raw = F.when(raw.rlike(_DECIMAL), raw)
        value = raw if typ == "string" else raw.try_cast(typ)
        out.append(value.alias(name))
    return out


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``_text`` (CR stripped), ``_fields``, ``_n`` and ``_kind``:
    'skip' for empty and header lines, 'short' below 49 fields, else 'flow'."""
    text = strip_cr(line)
    lines = lines.withColumn("_text", text).withColumn("_fields", split_fields(F.col("_text")))
    lines = lines.withColumn("_n", F.size("_fields"))
    kind = (F.when((F.col("_text") == "") | (F.col("_text") == F.lit(FLOW_HEADER)), F.lit("skip"))
             .when(F.col("_n") < len(FLOW_FIELDS), F.lit("short"))
             .otherwise(F.lit("flow")))
    return lines.withColumn("_kind", kind)


def parse_flow_lines(lines: DataFrame, keep: list[str], line: str = "line") -> tuple[DataFrame, DataFrame]:
    """(typed flows, quarantine) from a DataFrame of text lines.

    Flows carry the ``keep`` columns and the 49 typed columns; quarantine
    rows carry ``keep``, the field count and a reason.
    """
    c = classify_lines(lines, line)
    flows = c.where(F.col("_kind") == "flow").select(*keep, *typed_fields(F.col("_fields")))
    bad = c.where(F.col("_kind") == "short").select(
        *keep, F.col("_n").alias("fields"), F.lit("fewer than 49 fields").alias("reason"))
    return flows, bad


def write_delimited(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headerless comma-separated text: no quoting,
    ``\\N`` for null, an empty string as an empty field, spaces kept."""
    (df.write.mode("overwrite")
       .option("header", "false").option("sep", ",").option("quote", "\u0000")
       .option("nullValue", NULL_TOKEN).option("emptyValue", "")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def read_delimited(spark: SparkSession, path: str, fields_spec) -> DataFrame:
    """Read text written by :func:`write_delimited` back with a fixed schema."""
    lines = spark.read.text(path)
    fields = split_fields(strip_cr("value"))
    return lines.select(*typed_fields(fields, fields_spec, NULL_TOKEN))


def read_flow_text(spark: SparkSession, path: str) -> DataFrame:
    """Capture text as typed flows, skipping empty and header lines;
    short lines yield no row (see :func:`parse_flow_lines` to keep them)."""
    lines = spark.read.text(path)
    flows, _ = parse_flow_lines(lines, [], "value")
    return flows
