"""Splitting a batch into rows that fit a schema and rows rejected with a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check whose condition is not true (false or NULL), or NULL when all pass."""
    expr = None
    for reason, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def conform(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """``df`` with ``status`` ('accepted' or 'rejected') and ``reason`` (first failed check, NULL when
    accepted). One pass; every input row appears once."""
    reason = first_failure(checks)
    return (df.withColumn("reason", reason)
              .withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")))
