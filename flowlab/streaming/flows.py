"""Structured Streaming jobs over arriving flow records and capture lines.

Sources are folders that receive Parquet files; every job keeps its
progress in a checkpoint folder, so a stopped query restarts where it left
off without losing or repeating output.  ``run`` drains what has arrived
(``availableNow``) and stops; on a live feed use a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlab.functions.cleaning import clean_attack_category, cleaned_flow_columns
from flowlab.operators.merge import _exists, merge_batch, read_current
from flowlab.sources.flow_text import parse_flow_lines
from flowlab.sources.tables import flow_schema

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType())])


@contextmanager
def _state_partitions(spark: SparkSession, n: int | None):
    """Number of state-store partitions for a query started inside the block.

    A stateful query fixes this when its checkpoint is created (from
    ``spark.sql.shuffle.partitions``); size it to the expected state, not to
    the batch jobs of the session.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``source``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(source))


def flow_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Flow records (flow_id and the 49 columns) arriving as Parquet files."""
    return read_stream(spark, source, flow_schema(with_id="flow_id"), files_per_batch)


def _event_time(df: DataFrame, col: str = "stime") -> DataFrame:
    return df.withColumn("event_time", F.timestamp_seconds(F.col(col)))


def clean_flow_stream(stream: DataFrame) -> DataFrame:
    """The three cleaning stages applied to every arriving row."""
    return stream.withColumns(cleaned_flow_columns())


def dedup_flow_stream(stream: DataFrame, key: str = "flow_id", limit: str = "1 day") -> DataFrame:
    """Drops repeats of a key; a key's state is kept while its start time is
    within ``limit`` of the latest start time seen."""
    ev = _event_time(stream).withWatermark("event_time", limit)
    return ev.dropDuplicatesWithinWatermark([key]).drop("event_time")


def attack_window_counts(stream: DataFrame, width: str = "5 minutes",
                         lateness: str = "7 hours") -> DataFrame:
    """Flows per start-time window and cleaned attack category; rows up to
    ``lateness`` behind the latest start time still count."""
    ev = _event_time(stream).withWatermark("event_time", lateness)
    counts = (ev.groupBy(F.window("event_time", width).alias("w"),
                         clean_attack_category("attack_cat").alias("attack_cat"))
                .agg(F.count(F.lit(1)).alias("flows")))
    return counts.select(F.col("w.start").alias("window_start"), "attack_cat", "flows")


def run_append(stream: DataFrame, sink: str, checkpoint: str,
               state_partitions: int | None = None) -> None:
    """Append the stream's rows to a Parquet folder (exactly once) and stop
    when the source is drained."""
    with _state_partitions(stream.sparkSession, state_partitions):
        q = (stream.writeStream.format("parquet").outputMode("append")
                   .option("path", sink).option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    q.awaitTermination()


def run_upsert(stream: DataFrame, table: str, checkpoint: str, key: list[str],
               state_partitions: int | None = None) -> None:
    """Run an aggregation in update mode and upsert each micro-batch's
    changed rows into a keyed table; a replayed batch is skipped."""
    spark = stream.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, table, batch.withColumn("_batch", F.lit(batch_id)), key, "_batch", f"batch-{batch_id}")

    with _state_partitions(spark, state_partitions):
        q = (stream.writeStream.outputMode("update").foreachBatch(upsert)
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """The current content of a table kept by :func:`run_upsert`."""
    cur = read_current(spark, table)
    return cur.drop("_batch") if cur is not None else None


def line_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Capture lines arriving as Parquet files."""
    return read_stream(spark, source, LINE_SCHEMA, files_per_batch)


def run_line_ingest(stream: DataFrame, out: str, checkpoint: str,
                    finish: Callable[[DataFrame], DataFrame] = lambda flows: flows, buckets: int = 256) -> None:
    """Parse arriving capture lines into typed flows and quarantine short lines.

    However late a line comes, it is kept, and a repeated delivery is dropped:
    each micro-batch leaves out the line_ids that are stored already.  Both
    sinks, ``flows`` and ``quarantine``, are dealt into buckets by capture file,
    and only the buckets of the files in the micro-batch are read for that.
    Within a bucket, each micro-batch has its own folder, overwritten if the
    batch is replayed.  ``finish`` turns the typed flows into what is stored of
    them; it must keep line_id and file_name.
    """
    spark = stream.sparkSession
    keys = ["line_id", "file_name", "line_no"]
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(buckets)).cast("int").alias("bucket")

    def known(sink: str, used: list[int], batch_id: int) -> DataFrame:
        folders = [f"{out}/{sink}/bucket={b}" for b in used]
        folders = [f for f in folders if _exists(spark, f)]
        stored = spark.read.schema("line_id long, bucket int, batch long").option("basePath", f"{out}/{sink}")
        rows = stored.parquet(*folders) if folders else spark.createDataFrame([], "line_id long, batch long")
        return rows.where(F.col("batch") < batch_id).select("line_id")

    def store(rows: DataFrame, sink: str, batch_id: int) -> None:
        (rows.withColumn("bucket", bucket).withColumn("batch", F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket", "batch").parquet(f"{out}/{sink}"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        used = [r["bucket"] for r in batch.select(bucket).distinct().collect()]
        new = batch.dropDuplicates(["line_id"])
        for sink in ("flows", "quarantine"):
            new = new.join(known(sink, used, batch_id), "line_id", "left_anti")
        flows, bad = parse_flow_lines(new, keys)
        store(finish(flows), "flows", batch_id)
        store(bad, "quarantine", batch_id)
        batch.unpersist()

    q = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    q.awaitTermination()


def attack_incident_stream(stream: DataFrame, gap: int = 1800, lateness: str = "7 hours") -> DataFrame:
    """Attack incidents of each source, each once, when nothing can join it any more.

    An incident goes on as long as its source starts another attack at most
    ``gap`` seconds after the last.  Flows up to ``lateness`` behind the latest
    start time seen still count, and may extend an incident or join two.  State
    is kept only for incidents that are still open: the destinations and attack
    types of each, and the ids of its flows, so that repeated deliveries count
    once.
    """
    # All flows move time on, attacks or not.  A condition on the label alone would be
    # applied before the watermark sees the flows.
    attacks = (_event_time(stream).withWatermark("event_time", lateness)
               .where(F.when(F.col("event_time").isNotNull(), F.col("label") == 1))
               .select("flow_id", "event_time", "srcip", "dstip", "stime", clean_attack_category("attack_cat").alias("kind"),
                       *[F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in ("sbytes", "dbytes")])
               .dropDuplicates(["flow_id", "event_time"]))
    # Start times are whole seconds, so half a second more makes a pause of exactly ``gap`` join.
    session = F.session_window("event_time", f"{gap * 1000 + 500} milliseconds")
    return (attacks.groupBy(session, "srcip").agg(
        F.min("stime").alias("first_stime"), F.max("stime").alias("last_stime"), F.count(F.lit(1)).alias("flows"),
        F.size(F.collect_set("dstip")).cast("long").alias("destinations"),
        F.size(F.collect_set(F.when(F.col("kind") != "None", F.col("kind")))).cast("long").alias("attack_types"),
        F.sum(F.col("sbytes") + F.col("dbytes")).alias("total_bytes")).drop("session_window"))


def last_record(flows: DataFrame, after: int = 8 * 3600) -> DataFrame:
    """The record that ends a feed: a start time ``after`` seconds past all others.

    It has no source and no label.  Put behind the last flows, it moves time on,
    so that a stream gives out what it still held open.
    """
    ends = {"flow_id": F.max("flow_id") + 1, "stime": F.max("stime") + after}
    found = flows.agg(*[v.alias(c) for c, v in ends.items()])
    return found.select(*[F.col(c) if c in ends else F.lit(None).cast(flows.schema[c].dataType).alias(c) for c in flows.columns])
