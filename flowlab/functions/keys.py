"""Keyed, partition-independent randomness.

A row's draw depends only on a seed and its key, so samples, splits, folds
and shards are reproducible on any cluster layout and copies of a row always
land together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_uniform(key: str | Column, seed: int) -> Column:
    """u(k): the first 8 hex digits of md5('<seed>:<k>') over 2^32, in [0, 1)."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def keyed_uniform_sql(key: str, seed: int) -> str:
    """The same draw in DuckDB SQL, for checks."""
    return (f"(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT"
            f" / {TWO_POW_32})")
