"""Jobs that keep flows, summaries and what was learned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.cleaning import dst_rate
from flowlab.operators.day_moments import attack_probability, day_moments, models_before
from flowlab.operators.features import assemble_array
from flowlab.operators.quality import dedupe
from flowlab.plans.storage import INGEST_FLOW_TEXT_SQL, LINE_KEYS
from flowlab.session import fresh_path
from flowlab.sources.day_store import add_capture_files, read_flow_store, start_flow_store, utc_day, write_days
from flowlab.sources.tables import MODEL_PREDICTORS, read_flows, read_table

DAY_SQL = "make_date(1970, 1, 1) + floor(stime / 86400)::INTEGER"


def day_profile(stored: DataFrame) -> DataFrame:
    """Flows, attacks, bytes and contributing capture files of each day."""
    size = lambda c: F.coalesce(F.col(c).cast("long"), F.lit(0))
    return stored.groupBy("day").agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(F.col("label") == 1).alias("attacks"),
        F.sum(size("sbytes") + size("dbytes")).alias("total_bytes"),
        F.count_distinct(F.nullif("file_name", F.lit(""))).alias("capture_files"))


def flows_by_day(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the flows by day, add the capture files, and profile each day."""
    out = out or fresh_path(spark, "flows_by_day")
    start_flow_store(dedupe(read_flows(spark, root)), out)
    add_capture_files(dedupe(read_table(spark, root, "flow_lines", LINE_KEYS + ["line"]), "line_id"), out)
    return day_profile(read_flow_store(spark, out))


FLOWS_BY_DAY_SQL = f"""
WITH f AS (SELECT DISTINCT ON (flow_id) stime, label, sbytes, dbytes, NULL AS file_name FROM netflows
           UNION ALL SELECT * FROM (SELECT stime, label, sbytes, dbytes, file_name FROM ({INGEST_FLOW_TEXT_SQL})))
SELECT {DAY_SQL} AS day, count(*) AS flows, count(*) FILTER (WHERE label = 1) AS attacks,
       sum(coalesce(sbytes, 0)::BIGINT + coalesce(dbytes, 0))::BIGINT AS total_bytes,
       count(DISTINCT file_name) AS capture_files
FROM f GROUP BY 1
"""


def summarize_days(flows: DataFrame, path: str) -> None:
    """Store a small summary of each day in ``flows``, in place of its earlier one.

    Distinct hosts are HyperLogLog sketches (0.8 % standard error) and durations
    quantile sketches (ranks within 0.5 %); both can be merged.
    """
    duration = F.col("dur").cast("double")
    write_days(flows.groupBy(utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(duration.isNotNull() & ~F.isnan(duration)).alias("durations"),
        F.hll_sketch_agg("srcip", 14).alias("sources"), F.hll_sketch_agg("dstip", 14).alias("destinations"),
        F.kll_sketch_agg_double(F.coalesce(duration, F.lit(float("nan"))), 800).alias("duration")), path)


def summarize_periods(days: DataFrame) -> DataFrame:
    """Traffic of each day, each week from Monday on and all days, from their summaries alone."""
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.alias("first"))
    periods = F.array(period("day", F.col("day")), period("week", F.next_day(F.date_sub("day", 7), "Mon")),
                      period("all", F.lit(None).cast("date")))
    merged = days.select("*", F.inline(periods)).groupBy("period", "first").agg(
        F.min("day").alias("earliest"), F.sum("flows").alias("flows"), F.sum("durations").alias("durations"),
        F.hll_union_agg("sources").alias("sources"), F.hll_union_agg("destinations").alias("destinations"),
        F.kll_merge_agg_double("duration").alias("duration"))
    quantile = lambda q: F.when(F.col("durations") > 0, F.kll_sketch_get_quantile_double("duration", F.lit(q)))
    return merged.select(
        "period", F.coalesce("first", "earliest").alias("start_day"), "flows",
        F.hll_sketch_estimate("sources").alias("est_sources"), F.hll_sketch_estimate("destinations").alias("est_destinations"),
        *[quantile(q / 100).alias(f"q{q}") for q in (50, 90, 99)])


def period_traffic_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct hosts and duration quantiles of days, weeks and all time, from stored daily summaries."""
    out = out or fresh_path(spark, "traffic_summaries")
    summarize_days(read_flows(spark, root, ["srcip", "dstip", "dur", "stime"]), out)
    return summarize_periods(spark.read.parquet(out).withColumn("day", F.col("day").cast("date")))


# Predictors that are numbers in the flow itself, not indexes learned from a table.
NUMERIC_PREDICTORS = [c for c in MODEL_PREDICTORS if not c.endswith("_index")]


def numeric_features(flows: DataFrame) -> DataFrame:
    """Day, label and numeric predictors of flows that have all of them."""
    features, complete = assemble_array([F.col(c) for c in NUMERIC_PREDICTORS])
    return flows.withColumn("dtrate", dst_rate()).where(complete).select("flow_id", utc_day().alias("day"), "label", features)


def judge_days(rows: DataFrame, learned: DataFrame) -> DataFrame:
    """Label flows by what was learned from the days before theirs."""
    size = len(NUMERIC_PREDICTORS)
    judged = rows.join(models_before(rows.select("day"), learned), "day", "left").withColumn("probability", attack_probability(size))
    return judged.select("flow_id", "day", "label", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))


def learn_day_by_day(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Label each day's flows with Gaussian naive Bayes learned from all earlier days.

    What was learned from a day is stored in a few rows, so a new day is
    learned without the flows of others.
    """
    out = out or fresh_path(spark, "learned_days")
    columns = [c for c in NUMERIC_PREDICTORS if c != "dtrate"]
    rows = numeric_features(dedupe(read_flows(spark, root, ["flow_id", "stime", "label", "dbytes", "dttl", *columns])))
    write_days(day_moments(rows, len(NUMERIC_PREDICTORS)), out)
    return judge_days(rows, spark.read.parquet(out).withColumn("day", F.col("day").cast("date")))


_VALUES_SQL = ", ".join(f"{'dbytes::DOUBLE / nullif(dttl, 0)' if c == 'dtrate' else c + '::DOUBLE'} AS {c}" for c in NUMERIC_PREDICTORS)
LEARN_DAY_BY_DAY_SQL = f"""
WITH f AS (SELECT DISTINCT ON (flow_id) flow_id, {DAY_SQL} AS day, label, {_VALUES_SQL} FROM netflows),
v AS (SELECT flow_id, day, label, predictor, x FROM f UNPIVOT INCLUDE NULLS (x FOR predictor IN ({", ".join(NUMERIC_PREDICTORS)}))),
r AS (SELECT flow_id, day, label FROM v GROUP BY ALL HAVING bool_and(x IS NOT NULL AND NOT isnan(x))),
d AS (SELECT DISTINCT day FROM r),
t AS (SELECT d.day, v.label, v.predictor, v.x FROM d JOIN v ON v.day < d.day SEMI JOIN r ON v.flow_id = r.flow_id WHERE v.label IN (0, 1)),
a AS (SELECT day, predictor, 1e-9 * var_pop(x) AS least, min(x) < max(x) AS varies FROM t GROUP BY ALL),
m AS (SELECT day, label, predictor, count(*) AS n, avg(x) AS mean, var_pop(x) + any_value(least) AS var
      FROM t JOIN a USING (day, predictor) WHERE varies GROUP BY ALL),
c AS (SELECT day, count(*) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label = 0) AS share
      FROM t WHERE predictor = 'dtrate' GROUP BY day),
o AS (SELECT v.flow_id, v.day, v.label, ln(any_value(share)) + sum((m.label * 2 - 1) * -0.5 * ((x - mean) ** 2 / var + ln(var))) AS odds
      FROM v SEMI JOIN r ON v.flow_id = r.flow_id JOIN m ON v.day = m.day AND v.predictor = m.predictor JOIN c ON c.day = v.day
      WHERE share > 0 AND share < 1e300 GROUP BY ALL)
SELECT flow_id, r.day, r.label, CASE WHEN odds IS NOT NULL THEN 1 / (1 + exp(least(-odds, 700))) END AS probability, (odds > 0)::INTEGER AS prediction
FROM r LEFT JOIN o USING (flow_id)
"""
