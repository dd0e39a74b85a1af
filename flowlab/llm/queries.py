"""Corpus jobs over a folder of tables, with the settings used in production.

Each function takes the session and the folder that holds the tables as
Parquet, and returns a DataFrame.  Lists and texts come as SHA-256 digests
where only their identity matters.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm import (chat, chunks, decontamination, lines, mixing, prefix_trie, repeats, simhash,
                         token_counts, topk, toxicity, urls)
from flowlab.sources.tables import read_table

TOXIC_FROM = 0.3
URL_RULES = [
    urls.Rule("block", "net"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
]
# The open crawl is one domain and all other sources the second, twice as heavy.
SOURCE_TREE = {
    "domain": "if(source = 'src0', 'crawl', 'collections')",
    "lang": "lang",
    "source": "source",
}
SOURCE_WEIGHTS = {("crawl",): 1.0, ("collections",): 2.0, ("crawl", "en"): 2.0, ("collections", "en"): 2.0}


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def edited_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document before and after e-mail addresses are masked.

    ``vocabulary`` is a rank file, by default the 50k byte-level one in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    tokenizer = token_counts.read_tokenizer(spark, vocabulary)
    return token_counts.count_tokens(docs, tokenizer, token_counts.email_edits(F.col("text"))).drop("text")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a ten-word benchmark passage."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = decontamination.find_benchmark_passages(docs, read_table(spark, root, "benchmark")).select("doc_id", "found.*")
    hit = decontamination.hit_words(F.col("spans"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The best matches, by integer inner product, of every twentieth vector."""
    rows = read_table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), topk.quantized(F.col("embedding"), 64.0).alias("vector"))
    best = topk.top_k(rows.where("id % 20 = 0"), rows, k)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def held_out(id_column: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept from learning: one in ``parts``, by its id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % parts == part, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.ToxicityModel:
    """Model with character statistics of ``docs``, fitted on the labels that aren't held out."""
    return toxicity.fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, root))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of documents that an earlier document has too."""
    return chunks.shared_passages(read_table(spark, root, "documents", ["doc_id", "text"]))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Documents, and how often each is used, that bring sources to their weights."""
    docs = read_table(spark, root, "documents", ["doc_id", "lang", "source", "text"])
    return mixing.mix(docs, SOURCE_TREE, SOURCE_WEIGHTS).drop("text")


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document before and after those that five documents share go."""
    kept = lines.drop_shared_lines(read_table(spark, root, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the allow and block rules for every page."""
    return urls.judge_urls(read_table(spark, root, "pages", ["page_id", "url"]), URL_RULES).drop("url")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of turns and learned text as read back from formatted chats."""
    chats = chat.format_chats(turns).withColumns({"turns": chat.read_turns(F.col("formatted")),
                                                  "learned": chat.learned_text(F.col("segments"))})
    lines_of = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        digest(F.array_join(lines_of, "")).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations have, what it leads to and which end with it."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    digests = prefix_trie.list_digests(ends, "node", "conv").withColumnRenamed("key", "node")
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document, the most repetitive one, and the text without repeated cycles."""
    found = repeats.periodic_runs(docs).withColumn("collapsed", repeats.collapse(F.col("text"), F.col("runs")))
    # Exact comparison of length / period; the earlier run wins a tie.
    better = lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    best = F.aggregate("runs", F.lit(None).cast(found.schema["runs"].dataType.elementType), better)
    lines_of = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        digest(F.array_join(lines_of, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
