"""Labelling rows by ordered conditions (first match wins), as one native CASE expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_bands(bands: Sequence[tuple[Column, str]], default: str, null_label: str | None = None,
                subject: Column | None = None) -> Column:
    """``CASE WHEN cond1 THEN label1 ... ELSE default END``.

    A NULL value satisfies no comparison, so under SQL rules it falls to ``default``. Passing ``subject`` and
    ``null_label`` gives NULL values their own label instead.
    """
    expr = None
    if subject is not None and null_label is not None:
        expr = F.when(subject.isNull(), F.lit(null_label))
    for cond, label in bands:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def delay_bands(delay: Column) -> Column:
    """Six delay bands in minutes, checked in this order: over 360 very long, 120 and over long, 60 and over
    short, over 0 tolerable, exactly 0 none, anything else (negatives and NULL) early."""
    return label_bands(
        [
            (delay > 360, "Very Long Delays"),
            (delay >= 120, "Long Delays"),
            (delay >= 60, "Short Delays"),
            (delay > 0, "Tolerable Delays"),
            (delay == 0, "No Delays"),
        ],
        default="Early",
    )


def on_time_status(delay: Column, tolerance: int = 10) -> Column:
    """'on-time' when the delay is at most ``tolerance`` minutes, else 'delayed' (NULL included)."""
    return label_bands([(delay <= tolerance, "on-time")], default="delayed")
