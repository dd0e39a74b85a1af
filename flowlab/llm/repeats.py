"""Periodic runs: stretches of a text that repeat one cycle of words over and over.

Periods are handled by octaves: those from 2^k up to 2^(k+1) in tiles whose
length grows with 2^k.  Tiles overlap, so that each sees enough of a run to
recognise it, and are solved on their own: at boundaries 2^k words apart,
Z-functions tell for each period how far the text agrees with itself to both
sides.  The pieces are then shuffled by text and period and joined to runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.session import fresh_path

LEAST_WORDS = 6
LEAST_CYCLES = 4
TILE_WORDS = 4096
# At a boundary inside a run, at least so many words come again one period later.
_SURE = 4


def word_codes(words: list[bytes]) -> np.ndarray:
    """A number for each word, the same for the same word."""
    codes: dict[bytes, int] = {}
    return np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int32, len(words))


def tiles(codes: np.ndarray, tile_words: int = TILE_WORDS) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Tiles (octave, start, end, boundaries) in which a run may lie.

    Only boundaries are listed whose next words come again at a distance of
    the octave.  A tile without any holds no run and is left out.
    """
    n = len(codes)
    if n < LEAST_WORDS:
        return
    mixed = np.zeros(n - _SURE + 1, np.uint64)
    for i in range(_SURE):
        mixed = (mixed ^ codes[i:n - _SURE + 1 + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    kinds, grams = np.unique(mixed, return_inverse=True)
    if len(kinds) == len(grams):
        return
    ordered = np.sort(grams * n + np.arange(len(grams)))
    octave = 0
    while LEAST_CYCLES << octave <= n:
        low, step = 1 << octave, max(tile_words, 16 << octave)
        marks = np.arange(0, len(grams), low)
        from_here = grams[marks] * n + marks
        at = np.searchsorted(ordered, from_here + low)
        again = ordered[np.minimum(at, len(ordered) - 1)]
        same_gram = again // n == grams[marks]
        marks = marks[(at < len(ordered)) & same_gram & (again - from_here < 2 * low)]
        for start in np.unique(np.concatenate([marks // step, np.maximum(marks - 10 * low, 0) // step])) * step:
            end = min(n, start + step + 10 * low)
            yield octave, int(start), int(end), marks[(marks >= start) & (marks < end)]
        octave += 1


def z_function(codes: list[int]) -> list[int]:
    """For each position, how many codes from there on equal those from the start."""
    n = len(codes)
    z, left, right = [0] * n, 0, 0
    for i in range(1, n):
        same = min(right - i, z[i - left]) if i < right else 0
        while i + same < n and codes[same] == codes[i + same]:
            same += 1
        z[i] = same
        if i + same > right:
            left, right = i, i + same
    return z


def agreements(codes: list[int], boundaries: list[int], octave: int) -> list[tuple[int, int, int]]:
    """Stretches (period, start, end) where each code comes again one period later.

    Lists those of at least 2^octave words around the boundaries, whole as far
    as ``codes`` shows them.
    """
    low, found = 1 << octave, []
    for b in boundaries:
        ahead = z_function(codes[b:b + 3 * low + _SURE])
        before, behind = codes[max(0, b - low):b][::-1], codes[b:b + 2 * low - 1][::-1]
        back = z_function(before + [-1] + behind)
        for period in range(low, min(2 * low, len(ahead))):
            # How far the words before the boundary equal those before boundary + period.
            left = back[len(before) + len(behind) + 1 - period] if before else 0
            right = min(ahead[period], low + _SURE)
            if left + right >= low:
                found.append((period, b - left, b + right))
    joined: list[tuple[int, int, int]] = []
    for period, start, end in sorted(found):
        if joined and joined[-1][0] == period and start <= joined[-1][2]:
            joined[-1] = (period, joined[-1][1], max(end, joined[-1][2]))
        else:
            joined.append((period, start, end))
    return joined


def _least_agreement(period):
    """Agreeing words of the shortest run with this period."""
    return max(LEAST_WORDS, LEAST_CYCLES * period) - period


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of each text, with their words as codes."""
    names = ["key", "octave", "start", "n_words", "codes", "boundaries"]
    kinds = [pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            codes = word_codes((text.as_py() or b"").split())
            for octave, start, end, marks in tiles(codes):
                row = [key.as_py(), octave, start, len(codes), codes[start:end].tobytes(),
                       (marks - start).astype(np.int32).tobytes()]
                yield pa.record_batch([pa.array([v], t) for v, t in zip(row, kinds)], names)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces (key, period, start, end) of runs from each tile."""
    for batch in batches:
        out = []
        for tile in batch.to_pylist():
            codes = np.frombuffer(tile["codes"], np.int32).tolist()
            first, more = tile["start"], tile["start"] + len(codes) < tile["n_words"]
            for period, start, end in agreements(codes, np.frombuffer(tile["boundaries"], np.int32).tolist(), tile["octave"]):
                cut_off = (start == 0 and first > 0) or (more and end + period == len(codes))
                if cut_off or end - start >= _least_agreement(period):
                    out.append((tile["key"], period, first + start, first + end))
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), [pa.binary(), *[pa.int64()] * 3])],
                                  ["key", "period", "start", "end"])


def _runs(texts: DataFrame) -> DataFrame:
    """Runs of each distinct text: (``key``, ``runs``)."""
    # Copies of a text give the same tiles; one of each is solved, wherever it lands.
    cut = texts.mapInArrow(_cut, "key binary, octave int, start long, n_words long, codes binary, boundaries binary")
    pieces = cut.dropDuplicates(["key", "octave", "start"]).mapInArrow(_solve, "key binary, period long, start long, end long")
    order = Window.partitionBy("key", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (pieces.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
                 .withColumn("nr", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("key", "period", "nr").agg(F.min("start").alias("start"), F.max("end").alias("end"))
                 .withColumn("length", F.col("end") - F.col("start") + F.col("period"))
                 .where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_CYCLES * F.col("period"))))
    # A run also agrees with itself at multiples of its period.
    runs = stretches.groupBy("key", "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def collapse(text: Column, runs: Column) -> Column:
    """The words of ``text`` with one cycle left of each run, joined by spaces."""
    @F.arrow_udf("string")
    def kept(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(texts, found):
            words = (text.as_py() or b"").split()
            if runs := runs.as_py():
                stay = np.ones(len(words), bool)
                for run in runs:
                    stay[run["start"] + run["period"]:run["start"] + run["length"]] = False
                words = [w for w, s in zip(words, stay.tolist()) if s]
            out.append(b" ".join(words))
        return pa.array(out, pa.binary()).cast(pa.string())
    return kept(text.cast("binary"), runs)


def periodic_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the periodic runs of each text in ``runs``.

    Words end at ASCII white space and are compared byte by byte.  A run is a
    stretch in which every word equals the one a period later, for the
    smallest such period; it has six words and four periods or more, and can't
    be extended.  ``runs`` lists (``start``, ``period``, ``length``), counted in
    words from zero, in order; it is empty for texts without runs, null and
    empty ones included.  A column of that name is replaced.  Rows keep their
    number and other columns; repeated texts are solved once.
    """
    key = F.unhex(F.md5(F.coalesce(F.col(f"doc.`{text_column}`"), F.lit("")).cast("binary")))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("key", key)
    # Stored first: a join of two plain tables is one that adaptive execution can
    # split where many rows hold one text.
    path = fresh_path(docs.sparkSession, "runs")
    _runs(rows.select("key", F.col(f"doc.`{text_column}`").cast("binary").alias("text"))).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    empty = F.array().cast(found.schema["runs"].dataType)
    # The same join at every size: how many texts have runs doesn't change the plan.
    return rows.join(found.hint("merge"), "key", "left").select(
        *[F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != "runs"], F.coalesce("runs", empty).alias("runs"))
