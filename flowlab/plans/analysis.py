"""Feature-analysis jobs: statistics, correlations, screening, densities,
indexing, assembly, scaling and principal components of flows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.cleaning import clean_attack_category, cleaned_flow_columns, dst_rate, src_rate
from flowlab.functions.keys import keyed_uniform_sql
from flowlab.operators import features as feat
from flowlab.operators import sampling, stats
from flowlab.operators.quality import dedupe
from flowlab.plans.profile import CLEAN_ATTACK_SQL, pearson_sql
from flowlab.session import fresh_path
from flowlab.sources.io import query_view, read_csv_inferred
from flowlab.sources.tables import (CONTINUOUS_COLUMNS, DISCRETE_COLUMNS, MODEL_PREDICTORS,
                                    SCREENED_CATEGORICALS, read_flows, read_table)

RATE_SQL = {"strate": "sbytes::DOUBLE / NULLIF(sttl, 0)", "dtrate": "dbytes::DOUBLE / NULLIF(dttl, 0)"}


def _union_sql(selects: list[str]) -> str:
    return "\nUNION ALL ".join(selects)


def discrete_column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample variance, min, max, non-zeros and norms of the 31
    discrete columns, one aggregation pass."""
    return stats.column_stats(read_flows(spark, root, DISCRETE_COLUMNS), DISCRETE_COLUMNS)


DISCRETE_COLUMN_STATS_SQL = _union_sql([
    f"SELECT '{c}' AS feature, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
    f"var_samp({c}::DOUBLE) AS variance, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, "
    f"count(*) FILTER (WHERE {c} <> 0) AS num_nonzeros, sum(abs({c}::DOUBLE)) AS norm_l1, "
    f"sqrt(sum({c}::DOUBLE * {c}::DOUBLE)) AS norm_l2 FROM netflows"
    for c in DISCRETE_COLUMNS])


def discrete_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every ordered pair of discrete columns, long form."""
    return stats.correlation_matrix(read_flows(spark, root, DISCRETE_COLUMNS), DISCRETE_COLUMNS)


DISCRETE_CORRELATION_MATRIX_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, {', '.join(c + '::DOUBLE AS ' + c for c in DISCRETE_COLUMNS)}
           FROM netflows),
l AS (UNPIVOT t ON {', '.join(DISCRETE_COLUMNS)} INTO NAME col VALUE v),
p AS (SELECT a.col AS col_a, b.col AS col_b, a.v AS x, b.v AS y FROM l a JOIN l b USING (rid))
SELECT col_a, col_b,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
            THEN greatest(-1.0, least(1.0, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)))) END AS corr
FROM p GROUP BY 1, 2
"""

LABEL_FEATURES = [c for c in DISCRETE_COLUMNS if c != "label"]


def _label_corr_exprs():
    exprs = {c: F.col(c) for c in LABEL_FEATURES}
    exprs.update({"strate": src_rate(), "dtrate": dst_rate()})
    return exprs


def label_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of each discrete feature and each rate with the label."""
    return stats.target_correlations(read_flows(spark, root, DISCRETE_COLUMNS + []), _label_corr_exprs())


def _label_corr_sql(where: str = "true") -> str:
    exprs = {c: c for c in LABEL_FEATURES} | RATE_SQL
    return _union_sql([f"SELECT '{n}' AS name, {pearson_sql('(' + e + ')', 'label')} AS corr "
                       f"FROM netflows WHERE {where}" for n, e in exprs.items()])


LABEL_CORRELATIONS_SQL = _label_corr_sql()


def approx_label_correlations(spark: SparkSession, root: str, fraction: float = 0.05,
                              seed: int = 25) -> DataFrame:
    """Label correlations estimated from a keyed 5% sample, for very large
    tables: the sample filter runs in the scan, before any aggregation."""
    flows = read_flows(spark, root, ["flow_id"] + DISCRETE_COLUMNS)
    sample = sampling.sample_rows(flows, fraction, seed, "flow_id")
    return stats.target_correlations(sample, _label_corr_exprs())


APPROX_LABEL_CORRELATIONS_SQL = _label_corr_sql(f"{keyed_uniform_sql('flow_id', 25)} < 0.05")


def select_by_correlation(spark: SparkSession, root: str, threshold: float = 0.15,
                          exclude=("ct_state_ttl",)) -> DataFrame:
    """Features whose given label correlation is at least ``threshold`` in
    absolute value, except the excluded names."""
    return stats.select_by_correlation(read_table(spark, root, "feature_corr"), threshold, exclude)


SELECT_BY_CORRELATION_SQL = """
SELECT name, corr FROM feature_corr
WHERE corr IS NOT NULL AND NOT isnan(corr) AND (corr >= 0.15 OR corr <= -0.15)
  AND name NOT IN ('ct_state_ttl')
"""


def screen_correlation_file(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the label correlations as a headed text file, and select
    features from the file by SQL: those of at least 0.15 in absolute value,
    without ct_state_ttl.  Publishing again replaces the file."""
    out = out or fresh_path(spark, "label_correlations")
    label_correlations(spark, root).coalesce(1).write.mode("overwrite").option("header", "true").csv(out)
    return query_view(read_csv_inferred(spark, out), "label_correlation_file", """
        SELECT name, CAST(corr AS DOUBLE) AS corr FROM label_correlation_file
        WHERE NOT isnan(corr) AND (corr >= 0.15 OR corr <= -0.15) AND name <> 'ct_state_ttl'""")


SCREEN_CORRELATION_FILE_SQL = f"""
SELECT name, corr FROM ({LABEL_CORRELATIONS_SQL})
WHERE (corr >= 0.15 OR corr <= -0.15) AND name <> 'ct_state_ttl'
"""


def describe_continuous(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of continuous columns and rates."""
    flows = read_flows(spark, root, CONTINUOUS_COLUMNS + ["sbytes", "sttl", "dbytes", "dttl"])
    exprs = {c: F.col(c) for c in CONTINUOUS_COLUMNS} | {"strate": src_rate(), "dtrate": dst_rate()}
    return stats.describe_columns(flows, exprs)


DESCRIBE_CONTINUOUS_SQL = _union_sql([
    f"SELECT '{n}' AS feature, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, "
    f"min(x) AS min, max(x) AS max FROM (SELECT ({e})::DOUBLE AS x FROM netflows)"
    for n, e in ({c: c for c in CONTINUOUS_COLUMNS} | RATE_SQL).items()])


def _rates(spark: SparkSession, root: str) -> DataFrame:
    flows = read_flows(spark, root, ["flow_id", "sbytes", "sttl", "dbytes", "dttl"])
    return flows.select("flow_id", src_rate().alias("strate"), dst_rate().alias("dtrate"))


def max_abs_scale_rates(spark: SparkSession, root: str) -> DataFrame:
    """Both rates divided by their largest absolute value."""
    scaled = stats.max_abs_scale(_rates(spark, root), ["strate", "dtrate"])
    return scaled.select("flow_id", "strate_scaled", "dtrate_scaled")


MAX_ABS_SCALE_RATES_SQL = f"""
WITH r AS (SELECT flow_id, {RATE_SQL['strate']} AS strate, {RATE_SQL['dtrate']} AS dtrate FROM netflows),
m AS (SELECT max(abs(strate)) AS ms, max(abs(dtrate)) AS md FROM r)
SELECT flow_id,
       CASE WHEN strate IS NULL THEN NULL WHEN ms = 0 THEN 0.0 ELSE strate / ms END AS strate_scaled,
       CASE WHEN dtrate IS NULL THEN NULL WHEN md = 0 THEN 0.0 ELSE dtrate / md END AS dtrate_scaled
FROM r, m
"""


def rate_density(spark: SparkSession, root: str, bw_factor: float = 3.0,
                 points: int = 1000) -> DataFrame:
    """Gaussian kernel density of the max-abs-scaled rates on a fixed grid."""
    rates = ["strate", "dtrate"]
    scaled = stats.max_abs_scale(_rates(spark, root), rates)
    scaled = scaled.select(*[F.col(f"{c}_scaled").alias(c) for c in rates])
    return stats.kernel_densities(scaled, rates, bw_factor, points)


def _density_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS feature, g.i::INTEGER AS point_index, g.x,
       avg(exp(-0.5 * ((g.x - v.x) / s.h) ^ 2) / (s.h * sqrt(2 * pi()))) AS density
FROM (SELECT x FROM sc_{name}) v,
     (SELECT 3 * stddev_samp(x) AS h, min(x) AS lo, max(x) AS hi FROM sc_{name}) s,
     (SELECT i, s2.lo - (s2.hi - s2.lo) / 2 + i * 2 * (s2.hi - s2.lo) / 999 AS x
      FROM range(1000) t(i), (SELECT min(x) AS lo, max(x) AS hi FROM sc_{name}) s2) g
GROUP BY g.i, g.x"""


RATE_DENSITY_SQL = f"""
WITH r AS (SELECT {RATE_SQL['strate']} AS strate, {RATE_SQL['dtrate']} AS dtrate FROM netflows),
sc_strate AS (SELECT strate / (SELECT max(abs(strate)) FROM r) AS x FROM r WHERE strate IS NOT NULL),
sc_dtrate AS (SELECT dtrate / (SELECT max(abs(dtrate)) FROM r) AS x FROM r WHERE dtrate IS NOT NULL)
{_density_sql('strate')}
UNION ALL {_density_sql('dtrate')}
"""


def _cleaned(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    flows = read_flows(spark, root, cols)
    exprs = {k: v for k, v in cleaned_flow_columns().items() if k in cols}
    return flows.withColumns(exprs)


def cardinality_screen(spark: SparkSession, root: str, max_levels: int = 32) -> DataFrame:
    """Levels of each categorical column (null is a level); columns above
    ``max_levels`` are dropped, the target always kept."""
    cols = SCREENED_CATEGORICALS + ["attack_cat"]
    return stats.cardinality_screen(_cleaned(spark, root, cols), cols, "attack_cat", max_levels)


def _clean_sql_expr(c: str) -> str:
    if c == "attack_cat":
        return CLEAN_ATTACK_SQL
    if c == "service":
        return "CASE WHEN service = '-' THEN 'unused' ELSE service END"
    return c


CARDINALITY_SCREEN_SQL = _union_sql([
    f"SELECT '{c}' AS feature, (count(DISTINCT x) + max(CASE WHEN x IS NULL THEN 1 ELSE 0 END))::BIGINT AS levels, "
    f"(count(DISTINCT x) + max(CASE WHEN x IS NULL THEN 1 ELSE 0 END)) <= 32 OR '{c}' = 'attack_cat' AS kept "
    f"FROM (SELECT {_clean_sql_expr(c)} AS x FROM netflows)"
    for c in SCREENED_CATEGORICALS + ["attack_cat"]])


def chi_square_categories(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square independence test of each categorical feature against the
    cleaned attack category: statistic, degrees of freedom and p-value."""
    cols = SCREENED_CATEGORICALS + ["attack_cat"]
    return stats.chi_square(_cleaned(spark, root, cols), SCREENED_CATEGORICALS, "attack_cat")


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    """state and service to 0-based indexes by falling frequency."""
    flows = read_flows(spark, root, ["flow_id", "state", "service"])
    out = feat.index_categories(flows, ["state", "service"])
    return out.select("flow_id", "state", "state_index", "service", "service_index")


def _index_sql(c: str) -> str:
    return f"""(WITH cnt AS (SELECT {c} AS v, count(*) AS n FROM netflows WHERE {c} IS NOT NULL GROUP BY 1)
SELECT v, (row_number() OVER (ORDER BY n DESC, v) - 1)::DOUBLE AS idx, count(*) OVER () AS k FROM cnt)"""


INDEX_CATEGORIES_SQL = f"""
WITH si AS {_index_sql('state')}, vi AS {_index_sql('service')},
ks AS (SELECT count(DISTINCT state)::DOUBLE AS k FROM netflows),
kv AS (SELECT count(DISTINCT service)::DOUBLE AS k FROM netflows)
SELECT f.flow_id, f.state, coalesce(si.idx, ks.k) AS state_index, f.service, coalesce(vi.idx, kv.k) AS service_index
FROM netflows f LEFT JOIN si ON f.state = si.v LEFT JOIN vi ON f.service = vi.v, ks, kv
"""


def assembled_flows(flows: DataFrame, index_fit: DataFrame | None = None) -> DataFrame:
    """flow_id, label, cleaned attack_cat and the fifteen predictors as an
    array<double>, dropping rows with any null or NaN predictor.

    Indexes are fitted on ``index_fit`` (all of ``flows`` by default).
    """
    indexed = feat.index_categories(index_fit if index_fit is not None else flows,
                                    ["state", "service"], apply_to=flows)
    indexed = indexed.withColumn("dtrate", dst_rate())
    arr, complete = feat.assemble_array([F.col(c) for c in MODEL_PREDICTORS])
    return indexed.where(complete).select(
        "flow_id", "label", clean_attack_category("attack_cat").alias("attack_cat"), arr)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen modelling predictors as one vector per complete flow."""
    flows = read_flows(spark, root, ["flow_id", "state", "service", "dbytes", "dttl",
                                     "sload", "dload", "sintpkt", "dintpkt", "ct_state_ttl",
                                     "ct_srv_dst", "ct_dst_ltm", "ct_src_ltm", "ct_srv_src",
                                     "ct_src_dport_ltm", "ct_dst_sport_ltm", "ct_dst_src_ltm",
                                     "attack_cat", "label"])
    return assembled_flows(flows)


def _split_flows(spark: SparkSession, root: str, seed: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Assembled flows with their keyed split, and the mean and covariance of
    the training rows' predictors."""
    rows = assemble_features(spark, root)
    rows = rows.withColumn("split", sampling.split_column("flow_id", (0.7, 0.3), seed))
    return rows, *feat.moments(rows.where(F.col("split") == "train"), "features")


def standard_scale_features(spark: SparkSession, root: str, seed: int = 25) -> DataFrame:
    """Predictors standardised with mean and sample sd of training flows."""
    rows, mean, covariance = _split_flows(spark, root, seed)
    return rows.select("flow_id", "split", "label", feat.standardized("features", mean, covariance).alias("scaled"))


def model_input(spark: SparkSession, root: str, k: int = 5, seed: int = 25) -> DataFrame:
    """Scaled predictors projected on the ``k`` leading principal components
    of the training rows: flow_id, split, label, attack_cat, pc.

    Scaling and components come from one pass over the training rows."""
    rows, mean, covariance = _split_flows(spark, root, seed)
    scaled = rows.withColumn("scaled", feat.standardized("features", mean, covariance))
    return scaled.select("flow_id", "split", "label", "attack_cat",
                         feat.project("scaled", feat.principal_components(covariance, k)).alias("pc"))


def pca_components(spark: SparkSession, root: str, k: int = 5, seed: int = 25) -> DataFrame:
    """Scaled predictors projected on the five leading principal components
    of the training rows (no further centring)."""
    return model_input(spark, root, k, seed).select("flow_id", "split", "label", "pc")


# Image, trial and score-table feature jobs --------------------------------------------


def _distinct_images(spark: SparkSession, root: str) -> DataFrame:
    return dedupe(read_table(spark, root, "images"), "image_id")


def standardize_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Pixels standardised per dataset with one mean and population sd over
    all training pixels."""
    images = _distinct_images(spark, root)
    out = feat.standardize_pixels(images.where(F.col("split") == "train"), images, "dataset")
    return out.select("image_id", "dataset", "split", "label", "pixels")


STANDARDIZE_PIXELS_SQL = """
WITH i AS (SELECT DISTINCT ON (image_id) * FROM images),
p AS (SELECT dataset, unnest(pixels)::DOUBLE AS v FROM i WHERE split = 'train'),
m AS (SELECT dataset, avg(v) AS mu, stddev_pop(v) AS sd FROM p GROUP BY dataset)
SELECT i.image_id, i.dataset, i.split, i.label,
       list_transform(i.pixels, lambda x: CASE WHEN m.sd = 0 THEN 0.0 ELSE (x::DOUBLE - m.mu) / m.sd END) AS pixels
FROM i LEFT JOIN m USING (dataset)
"""


def l2_normalize_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Every pixel column of every image scaled to unit Euclidean length."""
    images = _distinct_images(spark, root)
    full = images.where(F.size("pixels") == F.col("height") * F.col("width") * F.col("channels"))
    return feat.l2_normalize_columns(full).select("image_id", "label", "pixels")


def one_hot_labels(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Image class ids as n-long indicator lists."""
    from flowlab.functions.arrays import one_hot
    images = dedupe(read_table(spark, root, "images", ["image_id", "label"]), "image_id")
    return images.select("image_id", "label", one_hot("label", n).alias("one_hot"))


ONE_HOT_LABELS_SQL = """
SELECT DISTINCT image_id, label,
  CASE WHEN label BETWEEN 0 AND 9 THEN list_transform(range(10), lambda i: CASE WHEN i = label THEN 1.0 ELSE 0.0 END) END AS one_hot
FROM images
"""


def name_image_labels(spark: SparkSession, root: str) -> DataFrame:
    """Class names of image labels: CIFAR-10 names for colour, digits as text."""
    images = dedupe(read_table(spark, root, "images", ["image_id", "dataset", "label"]), "image_id")
    lab = F.col("label")
    digit = F.when((lab >= 0) & (lab <= 9), lab.cast("string"))
    colour = feat.name_labels("label", feat.COLOUR_CLASS_NAMES)
    name = F.when(F.col("dataset") == "colour", colour).when(F.col("dataset") == "digits", digit)
    return images.select("image_id", "dataset", "label", name.alias("label_name"))


NAME_IMAGE_LABELS_SQL = f"""
SELECT DISTINCT image_id, dataset, label,
  CASE WHEN label BETWEEN 0 AND 9 THEN
    CASE dataset WHEN 'colour' THEN {[n for n in feat.COLOUR_CLASS_NAMES]}[label + 1]
                 WHEN 'digits' THEN CAST(label AS VARCHAR) END END AS label_name
FROM images
"""


def pixel_array_functions(spark: SparkSession, root: str) -> DataFrame:
    """Per image: value count against shape, pixel sum and sum of squares."""
    from flowlab.functions.arrays import array_sum, sum_squares
    images = read_table(spark, root, "images")
    expected = (F.col("height") * F.col("width") * F.col("channels")).cast("int")
    return images.select("image_id", F.size("pixels").cast("int").alias("pixel_count"),
                         expected.alias("expected_count"),
                         (F.size("pixels") == expected).alias("shape_ok"),
                         array_sum("pixels").alias("pixel_sum"),
                         sum_squares("pixels").alias("sum_squares"))


PIXEL_ARRAY_FUNCTIONS_SQL = """
SELECT image_id, len(pixels)::INTEGER AS pixel_count, (height * width * channels)::INTEGER AS expected_count,
       len(pixels) = height * width * channels AS shape_ok,
       coalesce(list_sum(list_transform(pixels, lambda x: x::DOUBLE)), 0.0) AS pixel_sum,
       coalesce(list_sum(list_transform(pixels, lambda x: x::DOUBLE * x::DOUBLE)), 0.0) AS sum_squares
FROM images
"""


def min_max_scale_ages(spark: SparkSession, root: str) -> DataFrame:
    """Participant age rescaled with bounds from the training split only."""
    patients = read_table(spark, root, "trial_patients", ["patient_id", "split", "age"])
    out = feat.min_max_scale(patients.where(F.col("split") == "train"), patients, "age", "age_scaled")
    return out.select("patient_id", "split", "age", "age_scaled")


MIN_MAX_SCALE_AGES_SQL = """
WITH b AS (SELECT min(age) AS lo, max(age) AS hi FROM trial_patients WHERE split = 'train')
SELECT patient_id, split, age,
       CASE WHEN age IS NULL THEN NULL WHEN hi = lo THEN 0.5 ELSE (age - lo)::DOUBLE / (hi - lo) END AS age_scaled
FROM trial_patients, b
"""
