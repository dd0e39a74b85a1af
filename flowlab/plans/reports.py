"""Whole-script jobs: the model-input preparation, the feature analysis and
the flow profile, each returning one long report table."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.cleaning import clean_attack_category, clean_service, dst_rate
from flowlab.operators import profiling as prof
from flowlab.operators import sampling
from flowlab.plans import analysis, profile, quality
from flowlab.session import fresh_path, materialize
from flowlab.sources.tables import MODEL_PREDICTORS, read_flows

SEED = 25


def model_input_pipeline(k: int = 5) -> Pipeline:
    """Index state, service and the attack category, assemble the fifteen
    predictors (skipping incomplete rows), standardise, and project on ``k``
    principal components."""
    return Pipeline(stages=[
        StringIndexer(inputCols=["state", "service"], outputCols=["state_index", "service_index"],
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        StringIndexer(inputCol="attack_cat", outputCol="attack_cat_index",
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        VectorAssembler(inputCols=MODEL_PREDICTORS, outputCol="features", handleInvalid="skip"),
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
        PCA(k=k, inputCol="scaled", outputCol="pcaFeatures"),
    ])


def prepare_model_input_run(spark: SparkSession, root: str, out: str | None = None,
                            k: int = 5) -> tuple[PipelineModel, str]:
    """Split flows first, balance the training rows, fit the pipeline on
    them, and write the components of the balanced training rows and of all
    test rows with both targets.  Targets are never among the predictors.  Returns the fitted pipeline and the folder."""
    out = out or fresh_path(spark, "model_input")
    flows = read_flows(spark, root).withColumns({
        "attack_cat": clean_attack_category("attack_cat"), "dtrate": dst_rate()})
    flows = flows.withColumn("split", sampling.split_column("flow_id", (0.7, 0.3), SEED))
    balanced = sampling.undersample(flows.where(F.col("split") == "train"), SEED)
    model = model_input_pipeline(k).fit(balanced)
    result = model.transform(balanced.unionByName(flows.where(F.col("split") == "test"))).select(
        "flow_id", "split", vector_to_array("pcaFeatures").alias("pc"), "label", "attack_cat",
        "attack_cat_index")
    result.write.mode("overwrite").parquet(f"{out}/data")
    model.write().overwrite().save(f"{out}/pipeline")
    return model, out


def prepare_model_input(spark: SparkSession, root: str) -> DataFrame:
    """The five-component model input, with both targets: balanced training flows and all test flows."""
    _, out = prepare_model_input_run(spark, root)
    return spark.read.parquet(f"{out}/data")


def _fields(df: DataFrame, step: str, name: str) -> DataFrame:
    """Every other column of ``df`` as rows of a report (step, name, value)."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(f"{step}_{c}").alias("step"), F.col(name).cast("string").alias("name"),
                 F.col(c).cast("double").alias("value")) for c in df.columns if c != name])))


def flow_feature_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The feature-analysis script as one report (step, name, value):
    statistics and correlations of the discrete columns, description of the
    continuous ones, chi-square tests, cardinality screen, label correlations,
    features selected from the given correlation file, densities of the rates,
    class sizes after balancing, and rows of the written model input."""
    rows = F.count(F.lit(1)).alias("rows")
    density = analysis.rate_density(spark, root).select(
        F.concat_ws(":", "feature", "point_index").alias("point"), "x", "density")
    pairs = analysis.discrete_correlation_matrix(spark, root)
    first, second, corr = pairs.columns
    parts = [
        _fields(analysis.discrete_column_stats(spark, root), "discrete", "feature"),
        _fields(pairs.select(F.concat_ws(":", first, second).alias("pair"), F.col(corr).alias("correlation")), "discrete", "pair"),
        _fields(analysis.describe_continuous(spark, root), "continuous", "feature"),
        _fields(analysis.chi_square_categories(spark, root), "chi_square", "feature"),
        _fields(analysis.cardinality_screen(spark, root), "cardinality", "feature"),
        _fields(analysis.label_correlations(spark, root), "label", "name"),
        _fields(analysis.select_by_correlation(spark, root), "selected", "name"),
        _fields(density, "rate", "point"),
        _fields(quality.undersample_normal_flows(spark, root).groupBy("label").agg(rows), "balanced", "label"),
        _fields(prepare_model_input(spark, root).groupBy("split").agg(rows), "written", "split"),
    ]
    return reduce(DataFrame.unionByName, parts)


def profile_flows(spark: SparkSession, root: str) -> DataFrame:
    """The flow-profiling script as one report (section, item, value, number):
    counts, blank categories, distributions, modes, moments, rate totals,
    interpacket statistics and correlations.  All frequencies come from one
    table of value counts, written once."""
    def scalars(df: DataFrame, section: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("number"))
                          for c in df.columns])
        return df.select(F.inline(pairs)).select(F.lit(section).alias("section"), "item",
                                                 F.lit(None).cast("string").alias("value"), "number")

    def table(df: DataFrame, section: str, item: str, value: str | None, number: str) -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                         (F.col(value).cast("string") if value else F.lit(None).cast("string")).alias("value"),
                         F.col(number).cast("double").alias("number"))

    cols = ["attack_cat", "label", "proto", "service", "srcip", "dstip"]
    flows = read_flows(spark, root, cols).withColumn("raw_service", F.col("service"))
    counts = materialize(prof.long_value_counts(flows, [*cols, "raw_service"], {
        "attack_cat": clean_attack_category("attack_cat"), "service": clean_service("service")}))
    of = lambda *features: counts.where(F.col("feature").isin(*features))
    levels = of("proto", "raw_service").agg(*[
        F.count_if((F.col("feature") == c) & F.col("value").isNotNull()).alias(f"{name}_levels")
        for name, c in (("proto", "proto"), ("service", "raw_service"))])
    addresses = prof.ranked_values(of("srcip", "dstip"), 5)
    parts = [
        scalars(profile.row_counts(spark, root), "row_counts"),
        table(profile.blank_attack_counts(spark, root).withColumn("item", F.lit("blank_attack_cat")),
              "blank_attack_by_label", "item", "label", "instances"),
        table(of("raw_service").where("value = '-'"), "placeholder_service", "value", None, "instances"),
        scalars(levels, "levels"),
        table(of("attack_cat", "label", "proto"), "distribution", "feature", "value", "instances"),
        table(prof.ranked_values(of("srcip", "dstip", "proto", "service"), 1), "mode", "feature", "value", "instances"),
        table(prof.ranked_values(of("proto"), 5, ascending=True), "rarest_protocol", "rank", "value", "instances"),
        table(addresses.withColumn("item", F.concat_ws(":", "feature", "rank")), "top_address", "item", "value", "instances"),
        scalars(profile.byte_moments(spark, root), "byte_moments"),
        scalars(profile.traffic_totals(spark, root), "traffic_totals"),
        scalars(profile.interpacket_stats(spark, root), "interpacket"),
        scalars(profile.interpacket_load_correlation(spark, root), "correlation"),
    ]
    return reduce(DataFrame.unionByName, parts)
