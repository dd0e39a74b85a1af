"""Per-row cleaning and projection jobs over the flow table.

These are narrow transformations: no shuffle, one fused projection per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.cleaning import (clean_attack_category, clean_service,
                                        cleaned_flow_columns, format_epoch)
from flowlab.plans.profile import CLEAN_ATTACK_SQL
from flowlab.sources.tables import FLOW_COLUMNS, MODELLING_COLUMNS, read_flows


def clean_flows(df: DataFrame, other_service: str | None = None) -> DataFrame:
    """All three cleaning stages in one projection; every row and column kept.

    service '-' becomes 'unused' (with ``other_service`` set, every other
    value becomes it); stime and ltime become day-first UTC text; attack_cat
    is trimmed, 'Backdoors' is spelled 'Backdoor' and blanks become 'None'.
    """
    return df.withColumns(cleaned_flow_columns(other_service))


def clean_service_names(spark: SparkSession, root: str, other: str | None = None) -> DataFrame:
    """Replace the '-' service placeholder by 'unused'."""
    flows = read_flows(spark, root, ["flow_id", "service"])
    return flows.select("flow_id", clean_service("service", other).alias("service"))


CLEAN_SERVICE_NAMES_SQL = """
SELECT flow_id, CASE WHEN service = '-' THEN 'unused' ELSE service END AS service FROM netflows
"""


def clean_attack_categories(spark: SparkSession, root: str) -> DataFrame:
    """Trim, singular spelling and 'None' for blank attack categories."""
    flows = read_flows(spark, root, ["flow_id", "attack_cat"])
    return flows.select("flow_id", clean_attack_category("attack_cat").alias("attack_cat"))


CLEAN_ATTACK_CATEGORIES_SQL = f"SELECT flow_id, {CLEAN_ATTACK_SQL} AS attack_cat FROM netflows"


def format_flow_times(spark: SparkSession, root: str) -> DataFrame:
    """Flow start and end epochs as 'dd-MM-yyyy HH:mm:ss' UTC text."""
    flows = read_flows(spark, root, ["flow_id", "stime", "ltime"])
    return flows.select("flow_id", format_epoch("stime").alias("stime_text"),
                        format_epoch("ltime").alias("ltime_text"))


def epoch_text_sql(c: str) -> str:
    """Epoch seconds as day-first UTC text, in DuckDB SQL."""
    return f"strftime(make_timestamp({c} * 1000000), '%d-%m-%Y %H:%M:%S')"


FORMAT_FLOW_TIMES_SQL = f"""
SELECT flow_id, {epoch_text_sql('stime')} AS stime_text, {epoch_text_sql('ltime')} AS ltime_text
FROM netflows
"""


def attack_text_functions(spark: SparkSession, root: str) -> DataFrame:
    """Length, trimmed value, singular spelling and blankness of raw attack text."""
    flows = read_flows(spark, root, ["flow_id", "attack_cat"])
    a = F.col("attack_cat")
    return flows.select(
        "flow_id", "attack_cat",
        F.length(a).alias("text_length"),
        F.trim(a).alias("trimmed"),
        F.regexp_replace(a, F.lit("Backdoors"), F.lit("Backdoor")).alias("singular"),
        F.coalesce(F.length(a) == 0, F.lit(False)).alias("is_blank"),
    )


ATTACK_TEXT_FUNCTIONS_SQL = """
SELECT flow_id, attack_cat, length(attack_cat)::INTEGER AS text_length, trim(attack_cat) AS trimmed,
       replace(attack_cat, 'Backdoors', 'Backdoor') AS singular,
       coalesce(length(attack_cat) = 0, false) AS is_blank
FROM netflows
"""


def flow_math_functions(spark: SparkSession, root: str) -> DataFrame:
    """Rounding, logarithm, exponential and absolute value on flow numbers."""
    flows = read_flows(spark, root, ["flow_id", "dur", "sbytes", "sttl", "dttl"])
    dur = F.col("dur").cast("double")
    sb = F.col("sbytes")
    return flows.select(
        "flow_id",
        F.round(dur, 2).alias("dur_2"),
        F.when(sb > 0, F.log10(sb.cast("double"))).alias("log_sbytes"),
        F.exp(-dur).alias("decay"),
        F.abs(F.col("sttl") - F.col("dttl")).alias("ttl_gap"),
    )


FLOW_MATH_FUNCTIONS_SQL = """
SELECT flow_id, round(dur::DOUBLE, 2) AS dur_2,
       CASE WHEN sbytes > 0 THEN log10(sbytes::DOUBLE) END AS log_sbytes,
       exp(-dur::DOUBLE) AS decay, abs(sttl - dttl)::INTEGER AS ttl_gap
FROM netflows
"""


def modelling_columns(spark: SparkSession, root: str) -> DataFrame:
    """Only the modelling columns; the Parquet scan reads nothing else."""
    return read_flows(spark, root, ["flow_id"] + MODELLING_COLUMNS)


MODELLING_COLUMNS_SQL = f"SELECT flow_id, {', '.join(MODELLING_COLUMNS)} FROM netflows"


def normal_flows(spark: SparkSession, root: str) -> DataFrame:
    """Flows labelled normal (0); the filter is pushed to the Parquet scan."""
    return read_flows(spark, root).where(F.col("label") == 0)


NORMAL_FLOWS_SQL = "SELECT * FROM netflows WHERE label = 0"


def clean_service_sql(other: str | None = None) -> str:
    """The service cleaning rule in DuckDB SQL."""
    rest = "service" if other is None else f"'{other}'"
    return f"CASE WHEN service = '-' THEN 'unused' ELSE {rest} END"


def cleaned_flows_sql(other: str | None = None) -> str:
    """SELECT list of the cleaned flow table in DuckDB SQL."""
    exprs = []
    for c in ["flow_id"] + FLOW_COLUMNS:
        if c == "service":
            exprs.append(f"{clean_service_sql(other)} AS service")
        elif c in ("stime", "ltime"):
            exprs.append(f"{epoch_text_sql(c)} AS {c}")
        elif c == "attack_cat":
            exprs.append(f"{CLEAN_ATTACK_SQL} AS attack_cat")
        else:
            exprs.append(c)
    return "SELECT " + ", ".join(exprs) + " FROM netflows"


CLEANED_FLOWS_SQL = cleaned_flows_sql()
