"""Times without a zone as whole numbers. Casting them to instants would read them in the session's zone, where an hour can
be missing or occur twice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_minutes(ts: Column | str) -> Column:
    """Whole minutes since the start of 1970."""
    days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def clock_micros(ts: Column | str) -> Column:
    """Microseconds since the start of 1970."""
    return clock_minutes(ts) * 60_000_000 + (F.extract(F.lit("SECOND"), F.col(ts) if isinstance(ts, str) else ts) * 1_000_000).cast("long")
