"""Removal of lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.session import materialize

_SPACE = b" \t\n\x0b\f\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of the normalised line; None for lines too short to judge."""
    line = line.strip(_SPACE)
    # Fewer bytes mean fewer characters; only longer lines need decoding.
    if len(line) < min_chars or not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def _keys_in(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """(key, id) once for every long line of each document."""
    for batch in batches:
        keys, ids = [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = {line_key(line, min_chars) for line in (text.as_py() or b"").split(b"\n")} - {None}
            keys += found
            ids += [doc] * len(found)
        yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(ids, batch.column(0).type)], ["key", "id"])


def _without(min_chars: int):
    """UDF (text, keys to drop) -> remaining text and line counts."""
    @F.arrow_udf("text binary, n_lines long, n_dropped long")
    def cut(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out = []
        for text, drop in zip(texts, drops):
            lines, drop = (text.as_py() or b"").split(b"\n"), set(drop.as_py() or ())
            kept = [x for x in lines if line_key(x, min_chars) not in drop] if drop else lines
            out.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
        columns = list(zip(*out)) or [(), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            ["text", "n_lines", "n_dropped"])
    return cut


def drop_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, but for one holder.

    Lines end at a newline and are compared without white space at both ends
    and with A-Z as a-z; those of under ``min_chars`` characters always stay.
    The document with the largest id keeps all its copies of a shared line.
    Rows with the same id count as one document; rows without an id count as
    none and keep all their lines.

    Returns ``docs`` with the remaining text and two counts, ``n_lines`` and
    ``n_dropped``, which replace columns of these names.  A null or empty
    text is one empty line and comes out empty.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    lines = texts.where("id is not null").mapInArrow(lambda b: _keys_in(b, min_chars), f"key binary, id {kind}")
    # Written first, so that adaptive execution can split the join at a line that very many share.
    shared = materialize(lines.groupBy("key").agg(F.count_distinct("id").alias("n"), F.max("id").alias("last_id"))
                         .where(F.col("n") >= min_docs).select("key", "last_id"))
    drops = (lines.join(shared, "key").where("id <> last_id")
             .groupBy("id").agg(F.collect_set("key").alias("keys")))
    rows = (docs.select(F.struct("*").alias("doc"))
            .join(drops, F.col(f"doc.`{id_column}`") == F.col("id"), "left")
            .withColumn("kept", _without(min_chars)(F.col(f"doc.`{text_column}`").cast("binary"), "keys")))
    new = {text_column: F.col("kept.text").cast("string"), "n_lines": F.col("kept.n_lines"), "n_dropped": F.col("kept.n_dropped")}
    old = [new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]
    return rows.select(*old, *[v.alias(k) for k, v in new.items() if k not in docs.columns])
