"""Exact top-k search by inner product, one term at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantized(vector: Column, scale: float) -> Column:
    """floor(scale * component) of each component as long; null unless all
    components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows as a dense matrix; missing components at the end are zero."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _postings(rows: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term the rows that have it, and its weights there.  A term in
    most rows is kept for all rows, zeros included, to spare the indirection."""
    out = []
    for weights in rows.T:
        has = np.flatnonzero(weights)
        out.append((slice(None), weights) if 2 * len(has) > len(weights) else (has, weights[has]))
    return out


def accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products (rows x queries), adding up one term's postings after another."""
    terms = min(queries.shape[1], rows.shape[1])
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(terms, 1)
    # Sums below 2**24 are exact in the smaller type.
    kind = np.float32 if reach < 1 << 24 else np.int64
    scores = np.zeros((len(rows), len(queries)), kind)
    queries = queries.astype(kind)
    for term, (at, weights) in enumerate(_postings(rows[:, :terms].astype(kind))):
        asks = queries[:, term]
        if asks.any():
            scores[at] += weights[:, None] * asks
    return scores


def best_of(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
            at_once: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of every query id: (query id, id, score) columns."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    order = np.argsort(query_ids, kind="stable")
    queries = queries[order]
    query_ids, firsts = np.unique(query_ids[order], return_index=True)
    firsts = np.append(firsts, len(queries))
    out = []
    for start in range(0, len(query_ids) if len(rows) else 0, at_once):
        part, own_firsts = query_ids[start:start + at_once], firsts[start:start + at_once + 1]
        asked = queries[own_firsts[0]:own_firsts[-1]]
        # Of several vectors under one query id, the best counts.
        scores = np.concatenate([np.maximum.reduceat(accumulate(asked, rows[a:a + 4096]), own_firsts[:-1] - own_firsts[0], axis=1)
                                 for a in range(0, len(rows), 4096)]).T
        for query, own in zip(part, scores):
            others = np.flatnonzero(ids != query)
            mine = own[others]
            if len(mine) > k:  # all that reach the k-th score; ties go by position
                least = np.partition(mine, len(mine) - k)[len(mine) - k]
                others, mine = others[mine >= least], mine[mine >= least]
            top = np.argsort(-mine, kind="stable")[:k]
            out.append((np.full(len(top), query), ids[others[top]], mine[top].astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def top_k(queries: DataFrame, rows: DataFrame, k: int = 20, query_block: int = 2048,
          row_block: int = 8192) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query.

    Both tables have ``id`` (long) and ``vector`` (array of long, see
    :func:`quantized`).  Rows with the query's own id don't count.  Ties go to
    the smaller id.  Rows without an id or vector take no part; an id that
    occurs twice is two candidates.  As a query it is one: with several
    vectors under its id, a row's score is the highest that any of them gives.  Shorter vectors count as if they ended in
    zeros.  Scores are exact as long as they fit a long.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``.  Both sides
    are dealt into blocks of about the given sizes, and each pair of blocks is
    one group: it scores its rows against its queries and hands on ``k`` rows
    a query, which are merged at the end.
    """
    usable = "id is not null and vector is not null"
    queries, rows = queries.where(usable).select("id", "vector"), rows.where(usable).select("id", "vector")
    queries = queries.distinct()
    query_blocks, row_blocks = (max(1, -(-t.count() // size)) for t, size in ((queries, query_block), (rows, row_block)))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        found = best_of(_matrix(left["vector"]), left["id"].to_numpy(), _matrix(right["vector"]),
                        right["id"].to_numpy(), k)
        return pa.table([pa.array(c, pa.int64()) for c in found], ["query_id", "id", "score"])

    near = (dealt(queries, "q", query_blocks, "r", row_blocks).groupBy("q", "r")
            .cogroup(dealt(rows, "r", row_blocks, "q", query_blocks).groupBy("q", "r"))
            .applyInArrow(scored, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
