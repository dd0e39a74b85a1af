"""Profiling jobs over the flow table.

Each job reads ``<root>/netflows.parquet`` (only the columns it needs, so the
scan is pruned) and returns a small DataFrame.  Next to each job is the same
computation in DuckDB SQL over a ``netflows`` view, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.cleaning import clean_attack_category, clean_service, dst_rate, src_rate
from flowlab.operators import profiling as prof
from flowlab.sources.tables import read_flows

# Cleaned attack category and service in DuckDB SQL.
CLEAN_ATTACK_SQL = ("CASE WHEN length(replace(trim(attack_cat), 'Backdoors', 'Backdoor')) > 0 "
                    "THEN replace(trim(attack_cat), 'Backdoors', 'Backdoor') ELSE 'None' END")
CLEAN_SERVICE_SQL = "CASE WHEN service = '-' THEN 'unused' ELSE service END"


def attack_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many flows fall in each attack category after cleaning."""
    flows = read_flows(spark, root, ["attack_cat"])
    return (flows.select(clean_attack_category("attack_cat").alias("attack_cat"))
                 .groupBy("attack_cat").agg(F.count(F.lit(1)).alias("instances")))


ATTACK_CATEGORY_COUNTS_SQL = f"""
SELECT {CLEAN_ATTACK_SQL} AS attack_cat, count(*) AS instances
FROM netflows GROUP BY 1
"""


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """All flows, and flows of each label value, in one scan."""
    return prof.label_counts(read_flows(spark, root, ["label"]))


ROW_COUNTS_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE label = 0) AS normal_rows,
       count(*) FILTER (WHERE label = 1) AS attack_rows,
       count(*) FILTER (WHERE label IS NULL) AS null_label_rows
FROM netflows
"""


def blank_attack_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flows whose raw attack category is the empty string, by label."""
    return prof.blank_counts(read_flows(spark, root, ["attack_cat", "label"]), "attack_cat", "label")


BLANK_ATTACK_COUNTS_SQL = """
SELECT label, count(*) AS instances FROM netflows
WHERE length(attack_cat) = 0 GROUP BY label
"""


def unused_service_count(spark: SparkSession, root: str) -> DataFrame:
    """Flows whose service holds the '-' placeholder."""
    return prof.sentinel_counts(read_flows(spark, root, ["service"]), "service", "-")


UNUSED_SERVICE_COUNT_SQL = """
SELECT service, count(*) AS instances FROM netflows WHERE service = '-' GROUP BY service
"""


def distinct_attack_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw attack category values, null included."""
    return prof.distinct_values(read_flows(spark, root, ["attack_cat"]), "attack_cat")


DISTINCT_ATTACK_VALUES_SQL = "SELECT DISTINCT attack_cat FROM netflows"


def category_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every raw value of srcip, dstip and state."""
    cols = ["srcip", "dstip", "state"]
    return prof.long_value_counts(read_flows(spark, root, cols), cols)


CATEGORY_VALUE_COUNTS_SQL = """
SELECT 'srcip' AS feature, srcip AS value, count(*) AS instances FROM netflows GROUP BY srcip
UNION ALL SELECT 'dstip', dstip, count(*) FROM netflows GROUP BY dstip
UNION ALL SELECT 'state', state, count(*) FROM netflows GROUP BY state
"""


def proto_service_levels(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct protocols and services."""
    return prof.distinct_counts(read_flows(spark, root, ["proto", "service"]), ["proto", "service"])


PROTO_SERVICE_LEVELS_SQL = """
SELECT count(DISTINCT proto) AS proto_levels, count(DISTINCT service) AS service_levels
FROM netflows
"""


def byte_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population variance of source and destination bytes."""
    return prof.byte_moments(read_flows(spark, root, ["sbytes", "dbytes"]))


BYTE_MOMENTS_SQL = """
SELECT round(avg(sbytes::DOUBLE), 2) AS mean_sbytes, round(var_pop(sbytes::DOUBLE), 2) AS var_sbytes,
       round(avg(dbytes::DOUBLE), 2) AS mean_dbytes, round(var_pop(dbytes::DOUBLE), 2) AS var_dbytes
FROM netflows
"""


def traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Byte and TTL sums per direction and the mean per-flow bytes/TTL."""
    return prof.traffic_totals(read_flows(spark, root, ["sbytes", "dbytes", "sttl", "dttl"]))


TRAFFIC_TOTALS_SQL = """
SELECT sum(sbytes)::BIGINT AS total_sbytes, sum(dbytes)::BIGINT AS total_dbytes,
       sum(sttl)::BIGINT AS total_sttl, sum(dttl)::BIGINT AS total_dttl,
       round(avg(sbytes::DOUBLE / NULLIF(sttl, 0)), 2) AS mean_src_rate,
       round(avg(dbytes::DOUBLE / NULLIF(dttl, 0)), 2) AS mean_dst_rate
FROM netflows
"""


def interpacket_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of the inter-packet times."""
    return prof.mean_and_pop_stddev(read_flows(spark, root, ["sintpkt", "dintpkt"]),
                                    ["sintpkt", "dintpkt"])


INTERPACKET_STATS_SQL = """
SELECT avg(sintpkt::DOUBLE) AS mean_sintpkt, stddev_pop(sintpkt::DOUBLE) AS stddev_sintpkt,
       avg(dintpkt::DOUBLE) AS mean_dintpkt, stddev_pop(dintpkt::DOUBLE) AS stddev_dintpkt
FROM netflows
"""


def interpacket_load_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of inter-packet time with load, per direction."""
    flows = read_flows(spark, root, ["sintpkt", "sload", "dintpkt", "dload"])
    return prof.pair_correlation(flows, {"corr_src": ("sintpkt", "sload"),
                                         "corr_dst": ("dintpkt", "dload")})


def pearson_sql(a: str, b: str) -> str:
    """Pearson r in DuckDB SQL with the null rules of :func:`prof.pearson`."""
    both = f"({a} IS NOT NULL AND {b} IS NOT NULL)"
    x = f"CASE WHEN {both} THEN {a}::DOUBLE END"
    y = f"CASE WHEN {both} THEN {b}::DOUBLE END"
    return (f"CASE WHEN count({x}) >= 2 AND stddev_pop({x}) > 0 AND stddev_pop({y}) > 0 "
            f"THEN greatest(-1.0, least(1.0, covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})))) END")


INTERPACKET_LOAD_CORRELATION_SQL = f"""
SELECT {pearson_sql('sintpkt', 'sload')} AS corr_src, {pearson_sql('dintpkt', 'dload')} AS corr_dst
FROM netflows
"""


def category_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned attack category, label and protocol distributions, long form."""
    flows = read_flows(spark, root, ["attack_cat", "label", "proto"])
    return prof.long_value_counts(flows, ["attack_cat", "label", "proto"],
                                  {"attack_cat": clean_attack_category("attack_cat")})


CATEGORY_DISTRIBUTIONS_SQL = f"""
SELECT 'attack_cat' AS feature, {CLEAN_ATTACK_SQL} AS value, count(*) AS instances FROM netflows GROUP BY 2
UNION ALL SELECT 'label', CAST(label AS VARCHAR), count(*) FROM netflows GROUP BY 2
UNION ALL SELECT 'proto', proto, count(*) FROM netflows GROUP BY 2
"""


def duration_histogram(spark: SparkSession, root: str, width: float = 1.0) -> DataFrame:
    """Fixed-width histogram of flow duration."""
    return prof.histogram(read_flows(spark, root, ["dur"]), "dur", width)


DURATION_HISTOGRAM_SQL = """
SELECT floor(dur::DOUBLE / 1.0) * 1.0 AS bucket_start, count(*) AS instances
FROM netflows GROUP BY 1
"""


def flow_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` flows in arrival (flow_id) order."""
    return prof.preview(read_flows(spark, root), n, order_by=["flow_id"])


FLOW_PREVIEW_SQL = "SELECT * FROM netflows ORDER BY flow_id LIMIT 5"


def top_values(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent source and destination addresses."""
    return prof.top_values(read_flows(spark, root, ["srcip", "dstip"]), ["srcip", "dstip"], k)


TOP_VALUES_SQL = """
WITH c AS (
  SELECT 'srcip' AS feature, srcip AS value, count(*) AS instances FROM netflows GROUP BY srcip
  UNION ALL SELECT 'dstip', dstip, count(*) FROM netflows GROUP BY dstip),
r AS (SELECT feature, row_number() OVER (PARTITION BY feature
        ORDER BY instances DESC, value ASC NULLS LAST)::INTEGER AS rank, value, instances FROM c)
SELECT * FROM r WHERE rank <= 5
"""


def modal_values(spark: SparkSession, root: str) -> DataFrame:
    """Mode with its count of srcip, dstip, proto and cleaned service."""
    cols = ["srcip", "dstip", "proto", "service"]
    return prof.modal_values(read_flows(spark, root, cols), cols,
                             {"service": clean_service("service")})


MODAL_VALUES_SQL = f"""
WITH c AS (
  SELECT 'srcip' AS feature, srcip AS value, count(*) AS instances FROM netflows GROUP BY 2
  UNION ALL SELECT 'dstip', dstip, count(*) FROM netflows GROUP BY 2
  UNION ALL SELECT 'proto', proto, count(*) FROM netflows GROUP BY 2
  UNION ALL SELECT 'service', {CLEAN_SERVICE_SQL}, count(*) FROM netflows GROUP BY 2),
r AS (SELECT *, row_number() OVER (PARTITION BY feature
        ORDER BY instances DESC, value ASC NULLS LAST) AS rn FROM c)
SELECT feature, value, instances FROM r WHERE rn = 1
"""


def rarest_protocols(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` least frequent protocols, ties by name."""
    return prof.rarest_values(read_flows(spark, root, ["proto"]), "proto", k)


RAREST_PROTOCOLS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) ASC, proto ASC NULLS LAST)::INTEGER AS rank,
       proto, count(*) AS instances
FROM netflows GROUP BY proto ORDER BY rank LIMIT 5
"""


def label_category_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Flows per (label, cleaned attack category) pair."""
    flows = read_flows(spark, root, ["label", "attack_cat"])
    return (flows.select("label", clean_attack_category("attack_cat").alias("attack_cat"))
                 .groupBy("label", "attack_cat").agg(F.count(F.lit(1)).alias("instances")))


LABEL_CATEGORY_CROSSTAB_SQL = f"""
SELECT label, {CLEAN_ATTACK_SQL} AS attack_cat, count(*) AS instances FROM netflows GROUP BY 1, 2
"""


def flow_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-flow bytes-to-TTL rate in each direction."""
    flows = read_flows(spark, root, ["flow_id", "sbytes", "sttl", "dbytes", "dttl"])
    return flows.select("flow_id", src_rate().alias("strate"), dst_rate().alias("dtrate"))


FLOW_RATES_SQL = """
SELECT flow_id, sbytes::DOUBLE / NULLIF(sttl, 0) AS strate, dbytes::DOUBLE / NULLIF(dttl, 0) AS dtrate
FROM netflows
"""
