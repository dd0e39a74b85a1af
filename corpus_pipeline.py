"""From raw documents to a training mix, stage by stage.

Every stage takes the session, the documents that the one before it kept and
the folder with the other tables.  All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm import decontamination, lines, mixing, queries, simhash, toxicity
from flowlab.session import fresh_path
from flowlab.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """Ids and texts, and the whole row in ``doc``, where no result can overwrite a column."""
    return docs.select("doc_id", "text", F.struct("*").alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject.

    Null and empty texts are scored as empty; copies of a text share their fate.
    """
    scored = toxicity.score_toxicity(_apart(docs), queries.toxicity_model(spark, docs, root))
    return scored.where(F.col("toxicity") < queries.TOXIC_FROM).select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that many of them share; lengths follow.

    No document goes, however little is left of it; a null text comes out empty.
    The largest id keeps a shared line, and rows of one id count as one.
    """
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return lines.drop_shared_lines(_apart(docs)).select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: that of the smallest id.

    Texts without words, null ones included, are one group; of repeated rows one stays.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of a benchmark item; null and empty texts have none."""
    found = decontamination.find_benchmark_passages(_apart(docs), read_table(spark, root, "benchmark"))
    return found.where(F.size("found.spans") == 0).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the amounts that bring sources to their weights, with their epoch.

    Null sources and languages count as sources and languages of their own.
    """
    return mixing.mix(docs, queries.SOURCE_TREE, queries.SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``.

    Each stage is written to the shared work folder and read again, so a lost
    executor never sends the job back to an earlier stage.
    """
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
