"""Dedup, validation, arrival-order and per-host traffic jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.cleaning import clean_attack_category, clean_service
from flowlab.functions.keys import keyed_uniform_sql
from flowlab.operators import quality, sampling
from flowlab.plans.profile import CLEAN_ATTACK_SQL
from flowlab.session import fresh_path
from flowlab.sources.tables import FLOW_COLUMNS, read_flows, read_table


def dedupe_flows(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct flow_id: repeated deliveries dropped."""
    return quality.dedupe(read_flows(spark, root), "flow_id")


DEDUPE_FLOWS_SQL = "SELECT DISTINCT * FROM netflows"


def validate_flows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Broken record rules per flow, written as a quarantine table.

    Writes ``<out>/violations`` (flow_id, rule) and ``<out>/valid`` (flows
    breaking no rule, unchanged) and returns the stored violations.
    """
    flows = read_flows(spark, root)
    out = out or fresh_path(spark, "validate_flows")
    quality.flow_violations(flows).write.mode("overwrite").parquet(f"{out}/violations")
    quality.valid_flows(flows).write.mode("overwrite").parquet(f"{out}/valid")
    return spark.read.parquet(f"{out}/violations")


_NULL_ANY = " OR ".join(f"{c} IS NULL" for c in FLOW_COLUMNS)
VALIDATE_FLOWS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM netflows)
SELECT flow_id, 'null_field' AS rule FROM f WHERE {_NULL_ANY}
UNION ALL SELECT flow_id, 'bad_label' FROM f WHERE label IS NULL OR label NOT IN (0, 1)
UNION ALL SELECT flow_id, 'time_order' FROM f WHERE ltime < stime
UNION ALL SELECT flow_id, 'label_mismatch' FROM f
  WHERE (label = 1 AND {CLEAN_ATTACK_SQL} = 'None') OR (label = 0 AND {CLEAN_ATTACK_SQL} <> 'None')
"""


def late_flow_report(spark: SparkSession, root: str, allowed: int = 600) -> DataFrame:
    """Flows whose start lies more than ``allowed`` seconds before a start
    already seen among smaller flow_ids."""
    return quality.late_arrivals(read_flows(spark, root, ["flow_id", "stime"]), "flow_id",
                                 "stime", allowed)


LATE_FLOW_REPORT_SQL = """
WITH f AS (SELECT DISTINCT flow_id, stime FROM netflows),
s AS (SELECT flow_id, stime, max(stime) OVER (ORDER BY flow_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max FROM f)
SELECT flow_id, stime, seen_max, seen_max - stime AS lateness_seconds
FROM s WHERE stime < seen_max - 600
"""


def source_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Per source: flows, distinct destinations and ports, attack share.

    Distinct counts are planned as an expanded partial aggregation keyed by
    (srcip, value), so a scanner that sends a third of all rows is spread
    over many tasks before the final per-source merge.
    """
    flows = quality.dedupe(read_flows(spark, root, ["flow_id", "srcip", "dstip", "dsport", "label"]))
    lab = F.col("label")
    return flows.groupBy("srcip").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_distinct("dstip").alias("distinct_destinations"),
        F.count_distinct("dsport").alias("distinct_ports"),
        F.try_divide(F.count_if(lab == 1).cast("double"),
                     F.count(lab).cast("double")).alias("attack_share"),
    )


SOURCE_FAN_OUT_SQL = """
WITH f AS (SELECT DISTINCT flow_id, srcip, dstip, dsport, label FROM netflows)
SELECT srcip, count(*) AS flows, count(DISTINCT dstip) AS distinct_destinations,
       count(DISTINCT dsport) AS distinct_ports,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / NULLIF(count(label), 0) AS attack_share
FROM f GROUP BY srcip
"""


def hourly_traffic_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Hourly flows, bytes and distinct sources per label (UTC hours)."""
    flows = quality.dedupe(read_flows(spark, root, ["flow_id", "stime", "label", "sbytes",
                                                    "dbytes", "srcip"]))
    hour = F.timestamp_seconds(F.col("stime") - F.pmod(F.col("stime"), F.lit(3600)))
    return (flows.withColumn("hour_start", hour)
                 .groupBy("hour_start", "label").agg(
                     F.count(F.lit(1)).alias("flows"),
                     F.sum(F.col("sbytes").cast("bigint")).alias("total_sbytes"),
                     F.sum(F.col("dbytes").cast("bigint")).alias("total_dbytes"),
                     F.count_distinct("srcip").alias("distinct_sources")))


HOURLY_TRAFFIC_BY_LABEL_SQL = """
WITH f AS (SELECT DISTINCT flow_id, stime, label, sbytes, dbytes, srcip FROM netflows)
SELECT make_timestamp((stime - (stime % 3600 + 3600) % 3600) * 1000000) AS hour_start, label,
       count(*) AS flows, sum(sbytes)::BIGINT AS total_sbytes, sum(dbytes)::BIGINT AS total_dbytes,
       count(DISTINCT srcip) AS distinct_sources
FROM f GROUP BY 1, 2
"""


def attack_profile_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Attack flows by cleaned service and category: size and sources."""
    flows = quality.dedupe(read_flows(spark, root, ["flow_id", "service", "attack_cat", "label",
                                                    "dur", "sbytes", "srcip"]))
    return (flows.where(F.col("label") == 1)
                 .select(clean_service("service").alias("service"),
                         clean_attack_category("attack_cat").alias("attack_cat"),
                         "dur", "sbytes", "srcip")
                 .groupBy("service", "attack_cat").agg(
                     F.count(F.lit(1)).alias("flows"),
                     F.avg(F.col("dur").cast("double")).alias("mean_dur"),
                     F.avg(F.col("sbytes").cast("double")).alias("mean_sbytes"),
                     F.count_distinct("srcip").alias("distinct_sources")))


ATTACK_PROFILE_BY_SERVICE_SQL = f"""
WITH f AS (SELECT DISTINCT flow_id, service, attack_cat, label, dur, sbytes, srcip FROM netflows)
SELECT CASE WHEN service = '-' THEN 'unused' ELSE service END AS service, {CLEAN_ATTACK_SQL} AS attack_cat,
       count(*) AS flows, avg(dur::DOUBLE) AS mean_dur, avg(sbytes::DOUBLE) AS mean_sbytes,
       count(DISTINCT srcip) AS distinct_sources
FROM f WHERE label = 1 GROUP BY 1, 2
"""


def sample_flows(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 25) -> DataFrame:
    """Keyed Bernoulli sample of flows; copies stay together."""
    return sampling.sample_rows(read_flows(spark, root), fraction, seed, "flow_id")


SAMPLE_FLOWS_SQL = f"SELECT * FROM netflows WHERE {keyed_uniform_sql('flow_id', 25)} < 0.1"


def undersample_normal_flows(spark: SparkSession, root: str, seed: int = 25) -> DataFrame:
    """All attack flows plus a 1/floor(n0/n1) keyed share of normal flows."""
    return sampling.undersample(read_flows(spark, root), seed, "label", "flow_id")


UNDERSAMPLE_NORMAL_FLOWS_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
           FROM netflows)
SELECT netflows.* FROM netflows, c
WHERE label = 1 OR (label = 0 AND {keyed_uniform_sql('flow_id', 25)} < 1.0 / (c.n0 // c.n1))
"""


def train_test_split_flows(spark: SparkSession, root: str, seed: int = 25) -> DataFrame:
    """Keyed 70/30 split of flows into 'train' and 'test'."""
    flows = read_flows(spark, root, ["flow_id"])
    return sampling.train_test_split(flows, (0.7, 0.3), seed, "flow_id")


TRAIN_TEST_SPLIT_FLOWS_SQL = f"""
SELECT flow_id, CASE WHEN {keyed_uniform_sql('flow_id', 25)} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM netflows
"""


def shuffle_into_shards(spark: SparkSession, root: str, shards: int = 16,
                        seed: int = 12345) -> DataFrame:
    """Trial participants permuted into seeded shards with a fixed order."""
    patients = quality.dedupe(read_table(spark, root, "trial_patients",
                                         ["patient_id", "age", "side_effect"]), "patient_id")
    out = sampling.shuffle_into_shards(patients, "patient_id", shards, seed)
    return out.select("patient_id", "age", "side_effect", "shard", "position")


SHUFFLE_INTO_SHARDS_SQL = f"""
WITH p AS (SELECT DISTINCT patient_id, age, side_effect FROM trial_patients),
u AS (SELECT *, {keyed_uniform_sql('patient_id', 12345)} AS u FROM p)
SELECT patient_id, age, side_effect, floor(u * 16)::INTEGER AS shard,
       row_number() OVER (PARTITION BY floor(u * 16) ORDER BY u, patient_id) AS position
FROM u
"""


def approx_distinct_sources_per_destination(spark: SparkSession, root: str,
                                            rsd: float = 0.02) -> DataFrame:
    """Per destination: exact flows and a HyperLogLog++ estimate of distinct
    sources (2% relative standard deviation, a few KB of state per group)."""
    flows = read_flows(spark, root, ["dstip", "srcip"])
    return flows.groupBy("dstip").agg(
        F.count(F.lit(1)).alias("flows"),
        F.approx_count_distinct("srcip", rsd).alias("est_sources"))


def approx_duration_quantiles(spark: SparkSession, root: str,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration, overall
    (label null) and per non-null label, from one rollup scan."""
    flows = read_flows(spark, root, ["label", "dur"])
    q = F.percentile_approx(F.col("dur").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = (flows.rollup("label").agg(q.alias("_q"), F.grouping_id().alias("_g"))
                .where((F.col("_g") == 1) | F.col("label").isNotNull()))
    return agg.select(F.when(F.col("_g") == 0, F.col("label")).alias("label"),
                      F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                      F.col("_q")[2].alias("q99"))


def heavy_hitter_sources(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Sources sending at least ``share`` of all flows.

    Counts are exact (a partial-aggregated group-by is cheap and already
    inside the allowed error); the row total is a scalar subquery.
    """
    flows = read_flows(spark, root, ["srcip"])
    total = flows.agg(F.count(F.lit(1)))
    counts = flows.groupBy("srcip").agg(F.count(F.lit(1)).alias("est_flows"))
    return counts.where(F.col("est_flows") >= F.lit(share) * total.scalar())


def attack_incidents(spark: SparkSession, root: str, gap: int = 1800) -> DataFrame:
    """Attack flows of each source grouped into incidents: an incident ends
    when the source starts no attack for more than ``gap`` seconds."""
    cols = ["flow_id", "srcip", "dstip", "stime", "attack_cat", "sbytes", "dbytes"]
    attacks = quality.dedupe(read_flows(spark, root, cols + ["label"]).where("label = 1").select(*cols))
    kind = clean_attack_category("attack_cat")
    size = lambda c: F.coalesce(F.col(c).cast("long"), F.lit(0))
    return (quality.incidents(attacks, gap=gap).groupBy("srcip", "incident")
            .agg(F.min("stime").alias("first_stime"), F.max("stime").alias("last_stime"),
                 F.count(F.lit(1)).alias("flows"), F.count_distinct("dstip").alias("destinations"),
                 F.count_distinct(F.when(kind != "None", kind)).alias("attack_types"),
                 F.sum(size("sbytes") + size("dbytes")).alias("total_bytes"))
            .drop("incident"))


ATTACK_INCIDENTS_SQL = f"""
WITH a AS (SELECT DISTINCT ON (flow_id) *, {CLEAN_ATTACK_SQL} AS kind FROM netflows WHERE label = 1),
m AS (SELECT *, coalesce(stime - lag(stime) OVER (PARTITION BY srcip ORDER BY stime, flow_id) > 1800, true) AS new FROM a),
i AS (SELECT *, sum(new::INTEGER) OVER (PARTITION BY srcip ORDER BY stime, flow_id) AS incident FROM m)
SELECT srcip, min(stime) AS first_stime, max(stime) AS last_stime, count(*) AS flows,
       count(DISTINCT dstip) AS destinations, count(DISTINCT kind) FILTER (WHERE kind <> 'None') AS attack_types,
       sum(coalesce(sbytes, 0)::BIGINT + coalesce(dbytes, 0))::BIGINT AS total_bytes
FROM i GROUP BY srcip, incident
"""
