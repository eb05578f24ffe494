"""Joins by name of kind and, where needed, strategy.

* ``None``: Spark chooses by the sizes in bytes that it knows or measures. A side below
  ``spark.sql.autoBroadcastJoinThreshold`` is copied to every task, and the large side is then never shuffled; a
  small table that outgrows the threshold is shuffled instead.
* ``merge``: both sides are shuffled and sorted on the key (sort-merge join), the strategy for two large
  tables. Adaptive execution still splits skewed key partitions.

NULL keys never match (equality on NULL is not true).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

_HOW = {
    "inner": "inner", "left": "left", "right": "right", "full": "full",
    "semi": "left_semi", "anti": "left_anti", "left_semi": "left_semi", "left_anti": "left_anti",
}


def join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column, how: str = "inner",
         strategy: str | None = None) -> DataFrame:
    """Join ``left`` to ``right`` with ``how`` in inner, left, right, full, semi, anti. ``strategy="merge"``
    forces a sort-merge join."""
    if strategy not in (None, "merge"):
        raise ValueError(f"unknown join strategy {strategy!r}")
    return left.join(right.hint("merge") if strategy else right, on, _HOW[how])
