"""Ranking within groups.

The window is always partitioned, so each group is ranked in its own task. When the filter is on a literal
rank, Spark inserts a per-partition group limit before the shuffle, so only the candidate rows of each
group are exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """Rows whose dense rank within their group is at most ``n``. Ties share a rank, so a group can return
    more than ``n`` rows."""
    if not keys:
        raise ValueError("a partition key is required; an unpartitioned window runs in one task")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.dense_rank().over(w)).where(F.col(name) <= n)
