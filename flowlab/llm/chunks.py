"""Passages that several documents share, found by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends wherever its top
bits are zero.  Ends depend on the last bytes only, so the same passage falls
into the same chunks wherever it stands, but for its first and last one.
Digests cover two neighbouring chunks each: short chunks lose little at the
ends of a passage, and pairs are long enough not to be common phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlab.session import materialize

WINDOW = 16       # bytes that the hash reaches back
END_BITS = 4      # a chunk end every 2**4 bytes on average, after the shortest length
SHORTEST, LONGEST = 8, 1024
_GEAR = np.random.Generator(np.random.PCG64(1)).integers(0, 1 << 16, 256, dtype=np.uint16)
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def chunk_ends(data: np.ndarray) -> list[int]:
    """End of every chunk of a byte array, the last being its length."""
    rolled, reach = _GEAR[data], 1
    while reach < WINDOW:  # sums over 1, 2, 4, ... bytes, each byte doubled once a step
        rolled[reach:] += rolled[:-reach] << np.uint16(reach)
        reach *= 2
    ends, last = [], 0
    for end in [*(np.flatnonzero(rolled >> np.uint16(16 - END_BITS) == 0) + 1).tolist(), len(data)]:
        while end - last > LONGEST:
            last += LONGEST
            ends.append(last)
        if end - last >= SHORTEST or last < end == len(data):
            ends.append(end)
            last = end
    return ends


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest, document, position in bytes and in words, and size of every pair of chunks.

    A size is the length in bytes times 2^16 plus the number of words: one
    column less for every row to carry through the shuffles.
    """
    for batch in batches:
        digests, ids, places = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            if not text:
                continue
            data = np.frombuffer(text, np.uint8)
            ends = chunk_ends(data)
            starts = [0, *ends[:-1]]
            if len(ends) > 1:
                starts, ends = starts[:-1], ends[1:]
            new_word = ~_SPACE[data]
            new_word[1:] &= _SPACE[data[:-1]]
            words = np.concatenate([[0], np.cumsum(new_word)])
            digests += [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts, ends)]
            ids += [doc] * len(ends)
            starts, ends = np.array(starts), np.array(ends)
            places.append(np.stack([starts, words[starts], (ends - starts << 16) + words[ends] - words[starts]]))
        places = np.concatenate(places, axis=1) if places else np.zeros((3, 0), np.int64)
        yield pa.record_batch([pa.array(np.array(digests, np.uint64).view(np.int64)), pa.array(ids, batch.column(0).type),
                               *(pa.array(p.astype(np.int64)) for p in places)],
                              ["digest", "id", "start", "first_word", "size"])


def shared_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    min_words: int = 12) -> DataFrame:
    """Passages that a document shares with one of a smaller id.

    Returns one row per passage: the id, ``start`` and ``stop`` (bytes of the
    UTF-8 text), ``n_words``, and ``kept_id``, a smaller id whose text has the
    very same passage.  It is made of pairs of chunks that overlap and whose
    first holder is that document, and has ``min_words`` words at least.  The
    first and last chunk of what is really shared reach beyond it and don't
    count, about 50 bytes together; nor do pairs that a still earlier document
    has.  So ``min_words`` should lie well below the length to catch: 12 finds 97
    in 100 passages of 51 words.  A longer passage may come in several parts, with
    different ``kept_id``.  Rows with the same id don't count as
    repeats of each other.  Texts that repeat only within themselves, rows without
    an id and null or empty texts give no rows.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")).where("id is not null")
    kind = texts.schema["id"].dataType.simpleString()
    chunks = texts.mapInArrow(_chunks, f"digest long, id {kind}, start long, first_word long, size long")
    # Sums by digest leave one row a chunk and task; most chunks occur once and go here.
    # Written first, so that adaptive execution can split the join at a chunk that very many share.
    kept = materialize(chunks.groupBy("digest").agg(F.min(F.struct("id", "start")).alias("kept"), F.max("id").alias("last_id"))
                       .where("kept.id <> last_id").select("digest", F.col("kept.id").alias("kept_id"), "kept.start")
                       .withColumnRenamed("start", "kept_start"))
    later = chunks.join(kept, "digest").where("id <> kept_id").select(
        "id", "kept_id", (F.col("start") - F.col("kept_start")).alias("shift"), "start", "first_word", "size")
    # Pairs that lie equally far from their places in one earlier document, and overlap, are one piece of its text.
    order = Window.partitionBy("id", "kept_id", "shift").orderBy("start", "size")
    stop, end_word = F.col("start") + F.shiftright("size", 16), F.col("first_word") + F.col("size").bitwiseAND(F.lit(0xFFFF))
    reached = F.max(stop).over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (later.withColumn("gap", F.coalesce(F.col("start") >= reached, F.lit(False)).cast("long"))
            .withColumn("run", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy("id", "kept_id", "shift", "run")
            .agg(F.min("start").alias("start"), F.max(stop).alias("stop"),
                 (F.max(end_word) - F.min("first_word")).alias("n_words"))
            .where(F.col("n_words") >= min_words)
            .select(F.col("id").alias(id_column), "start", "stop", "n_words", "kept_id"))


def drop_shared_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         min_words: int = 12) -> DataFrame:
    """``docs`` without the passages of :func:`shared_passages`; the document
    with the smallest id keeps its copy.  A cut may leave half a word."""
    @F.arrow_udf("binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans.to_pylist()):
            text, at, left = text.as_py(), 0, []
            for span in sorted(found or (), key=lambda s: s["start"]):
                left.append(text[at:max(at, span["start"])])
                at = max(at, span["stop"])
            out.append(b"".join([*left, text[at:]]) if left else text)
        return pa.array(out, pa.binary())

    spans = (shared_passages(docs, id_column, text_column, min_words)
             .groupBy(F.col(id_column).alias("id")).agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    rows = docs.select(F.struct("*").alias("doc")).join(spans, F.col(f"doc.`{id_column}`") == F.col("id"), "left")
    text = cut(F.col(f"doc.`{text_column}`").cast("binary"), F.col("spans")).cast("string")
    return rows.select(*[(text if c == text_column else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
