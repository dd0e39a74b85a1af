"""Tables stored by day, of which a write replaces only the days that it brings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators.merge import _exists
from flowlab.sources.flow_text import parse_flow_lines
from flowlab.sources.tables import FLOW_COLUMNS


def utc_day(seconds: str = "stime") -> Column:
    """UTC date of an epoch second; null if there is none or it isn't a date."""
    return F.date_from_unix_date(F.floor(F.col(seconds) / 86400).try_cast("int"))


def write_days(rows: DataFrame, path: str, *parts: str) -> None:
    """Store ``rows`` by ``day`` and, within a day, by ``parts``.

    Folders that ``rows`` has no rows for stay as they are, those of other days
    included.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", *parts).parquet(path))


def _store(rows: DataFrame, path: str, delivery: str) -> None:
    """Store flows by day, neighbours in time together, in files of similar size."""
    rows = rows.withColumns({"day": utc_day(), "delivery": F.lit(delivery)})
    write_days(rows.repartitionByRange("day", "stime"), f"{path}/flows", "delivery")


def _enter(files: DataFrame, path: str, delivery: str) -> None:
    """Make a delivery count; it does so only now that all its rows are stored."""
    (files.select("file_name", "line_ids", F.lit(delivery).alias("delivery"), F.current_timestamp().alias("at"))
          .write.mode("append").parquet(f"{path}/deliveries"))


def _current(spark: SparkSession, path: str) -> DataFrame:
    """The delivery in force of each capture file; flows of no file have an empty name."""
    found = spark.read.parquet(f"{path}/deliveries").groupBy("file_name")
    return found.agg(F.max_by(F.struct("line_ids", "delivery"), "at").alias("c")).select("file_name", "c.*")


def start_flow_store(flows: DataFrame, path: str) -> None:
    """Begin a flow store with flows that came from no capture file.

    A start that was stopped can be repeated; a finished one is left alone.
    """
    if not _exists(flows.sparkSession, f"{path}/deliveries/_SUCCESS"):
        _store(flows.select("flow_id", F.lit("").alias("file_name"), *FLOW_COLUMNS), path, "start")
        one = flows.sparkSession.range(1).select(F.lit("").alias("file_name"), F.lit(0).cast("decimal(38,0)").alias("line_ids"))
        _enter(one, path, "start")


def add_capture_files(lines: DataFrame, path: str) -> None:
    """Add the flows of whole capture files, however late, to the days they belong to.

    ``lines`` has the distinct lines of the files (``line_id``, ``file_name``,
    ``line_no``, ``line``).  Files that are stored with the same lines already
    are left out.  One that came with other lines is stored anew, and its
    earlier delivery no longer counts.  The same files make the same delivery,
    so a repeated attempt overwrites what a stopped one left behind.
    """
    spark = lines.sparkSession
    files = lines.groupBy("file_name").agg(F.sum(F.xxhash64("line_id").cast("decimal(38,0)")).alias("line_ids"))
    new = files.join(_current(spark, path), ["file_name", "line_ids"], "left_anti").persist()
    count, key = new.agg(F.count(F.lit(1)), F.sum(F.xxhash64("file_name", "line_ids").cast("decimal(38,0)"))).first()
    if count:
        delivery = f"d{int(key) % 16 ** 12:012x}"
        flows, _ = parse_flow_lines(lines.join(new, "file_name", "left_semi"), ["line_id", "file_name"])
        _store(flows.select(F.col("line_id").alias("flow_id"), "file_name", *FLOW_COLUMNS), path, delivery)
        _enter(new, path, delivery)
    new.unpersist()


def read_flow_store(spark: SparkSession, path: str) -> DataFrame:
    """All stored flows with their ``day``; a filter on it reads only those days."""
    return (spark.read.parquet(f"{path}/flows").withColumn("day", F.col("day").cast("date"))
            .join(_current(spark, path), ["file_name", "delivery"], "left_semi").drop("delivery"))
