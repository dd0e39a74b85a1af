"""Successive halving: a parameter search that gives most rows only to good candidates.

All candidates are scored on a small keyed sample.  The best of them go on to a
sample several times as large, and so on, until the last few are scored on all
rows.  Samples are nested and don't depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame

from flowlab.operators import classifiers as clf


@dataclass
class Halved:
    """``share`` and ``metrics`` hold, for each candidate, the largest share of
    the rows that it was scored on and its mean fold metric there."""

    model: object
    candidates: list[dict]
    share: list[float]
    metrics: list[float]
    best: int
    visited: float  # rows scored, as a share of what scoring every candidate on all rows takes


def halve(estimator, candidates: list[dict], evaluator, train: DataFrame, fold_col: str, draw: Column,
          keep: int = 3, rounds: int = 3) -> Halved:
    """Search ``candidates`` in ``rounds`` rounds of k-fold validation.

    Each round keeps the best one in ``keep`` candidates (rounded up, the first
    ones on ties) and takes ``keep`` times as many rows as the one before it; the last
    takes all.  ``draw`` is a column from 0 up to 1 that samples the rows; it must be
    independent of the folds.  The first sample, a ``keep ** (1 - rounds)`` part of the rows,
    should have rows of every class in each fold.  The winner is fitted on all of ``train``.
    """
    share, metrics = [0.0] * len(candidates), [0.0] * len(candidates)
    sign = -1 if evaluator.isLargerBetter() else 1
    left, visited = list(range(len(candidates))), 0.0
    for at in range(rounds):
        part = float(keep) ** (at + 1 - rounds)
        rows = train if part == 1 else train.where(draw < part)
        tuned = clf.tune(estimator, [candidates[i] for i in left], evaluator, rows, fold_col)
        for i, metric in zip(left, tuned.metrics):
            share[i], metrics[i] = part, float(metric)
        visited += part * len(left) / len(candidates)
        best = left[tuned.best]
        left = sorted(sorted(left, key=lambda i: (sign * metrics[i], i))[:ceil(len(left) / keep)])
    return Halved(tuned.model, candidates, share, metrics, best, visited)
