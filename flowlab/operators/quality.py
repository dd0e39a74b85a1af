"""Record-quality operators: dedup, rule checks and late-arrival detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.functions.cleaning import clean_attack_category
from flowlab.operators.ordered import greatest_before


def dedupe(df: DataFrame, key: str = "flow_id", copies_identical: bool = True) -> DataFrame:
    """One row per key.

    When rows sharing a key are identical copies (as repeated deliveries
    are), a whole-row ``distinct`` gives the same result and is planned as a
    hash aggregate with map-side partial dedup; ``dropDuplicates`` on the key
    would keep a ``first()`` buffer per column and fall back to sorting.
    """
    return df.distinct() if copies_identical else df.dropDuplicates([key])


def rule_checks(df: DataFrame, key: str = "flow_id") -> dict[str, Column]:
    """Flow record rules; each expression is true when the rule is broken."""
    others = [c for c in df.columns if c != key]
    lab = F.col("label")
    cleaned = clean_attack_category("attack_cat")
    return {
        "null_field": F.greatest(*[F.col(c).isNull() for c in others]) if len(others) > 1
        else F.col(others[0]).isNull(),
        "bad_label": F.coalesce(~lab.isin(0, 1), F.lit(True)),
        "time_order": F.coalesce(F.col("ltime") < F.col("stime"), F.lit(False)),
        "label_mismatch": F.coalesce(((lab == 1) & (cleaned == "None"))
                                     | ((lab == 0) & (cleaned != "None")), F.lit(False)),
    }


def flow_violations(df: DataFrame, key: str = "flow_id") -> DataFrame:
    """One row per (key, broken rule); flows breaking no rule give no row."""
    checks = rule_checks(df, key)
    broken = F.filter(
        F.array(*[F.when(expr, F.lit(name)) for name, expr in checks.items()]),
        lambda r: r.isNotNull())
    return (df.select(F.col(key), F.explode(broken).alias("rule"))
              .dropDuplicates([key, "rule"]))


def valid_flows(df: DataFrame, key: str = "flow_id") -> DataFrame:
    """Rows that break no rule, unchanged."""
    checks = rule_checks(df, key)
    ok = ~F.greatest(*checks.values())
    return df.where(ok)


def late_arrivals(df: DataFrame, key: str = "flow_id", time: str = "stime", allowed: int = 600,
                  partitions: int | None = None) -> DataFrame:
    """Rows whose ``time`` lies more than ``allowed`` before the greatest
    ``time`` among rows with a smaller ``key``."""
    rows = greatest_before(df.select(key, time), key, time, "seen_max", partitions)
    late = rows.where(F.col(time) < F.col("seen_max") - F.lit(allowed))
    return (late.select(key, time, "seen_max", (F.col("seen_max") - F.col(time)).alias("lateness_seconds"))
                .dropDuplicates([key]))


def incidents(df: DataFrame, source: str = "srcip", time: str = "stime", gap: int = 1800) -> DataFrame:
    """Adds ``incident``, the start time of the incident that a row belongs to.

    Rows of one source belong together as long as each comes at most ``gap``
    after the one before.  Rows within one block of ``gap`` seconds always do,
    so only a source's blocks are put in order, never all its rows: a busy
    source has 48 half-hour blocks a day, however many rows it sends.  Rows
    without a time form an incident of their own.
    """
    rows = df.withColumn("_block", F.expr(f"floor(`{time}` / {int(gap)})"))
    blocks = rows.groupBy(source, "_block").agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
    order = Window.partitionBy(source).orderBy("_block")
    new = F.coalesce(F.col("_first") - F.lag("_last").over(order) > gap, F.lit(True))
    blocks = blocks.withColumn("_start", F.when(new, F.struct(F.col("_first").alias("at"))))
    blocks = blocks.select(F.col(source).alias("_source"), F.col("_block").alias("_of"),
                           F.last("_start", ignorenulls=True).over(order)["at"].alias("incident"))
    same = F.col(source).eqNullSafe(F.col("_source")) & F.col("_block").eqNullSafe(F.col("_of"))
    return rows.join(blocks, same).drop("_block", "_source", "_of")
