"""Grouped and global aggregates, counts, distinct values, pivots and top-k.

Every grouped aggregate here is a hash aggregate that Spark splits into a map-side partial step and a final
step after the shuffle, so a hot key (one value holding a large share of the rows) is combined inside each
task before anything is shuffled and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ranked_totals(df: DataFrame, keys: Sequence[str], value: str, name: str = "total",
                  where: Column | None = None) -> DataFrame:
    """Sum of ``value`` per key combination (as bigint for integer input), largest first, NULLs last.

    NULL values are ignored; a total is NULL only when every value of its group is NULL.
    """
    if where is not None:
        df = df.where(where)
    return (df.groupBy(*keys)
            .agg(F.sum(value).alias(name))
            .orderBy(F.col(name).desc_nulls_last()))


def group_mean(df: DataFrame, keys: Sequence[str], value: str, name: str = "avg") -> DataFrame:
    """Mean of the non-NULL ``value`` per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.avg(value).alias(name))


def partial_sums(df: DataFrame, keys: Sequence[str], value: str, sum_name: str = "partial_sum",
                 count_name: str = "partial_count") -> DataFrame:
    """Per-group partial sum and count of the non-NULL ``value``s, mergeable later with ``merge_means``."""
    return df.groupBy(*keys).agg(F.sum(value).alias(sum_name), F.count(value).alias(count_name))


def merge_means(partials: DataFrame, keys: Sequence[str], sum_col: str = "partial_sum",
                count_col: str = "partial_count", name: str = "avg") -> DataFrame:
    """Mean per group from mergeable (sum, count) partials: total sum over total count, NULL when the count
    is zero. Equal to ``group_mean`` over the rows the partials came from."""
    return (partials.groupBy(*keys)
            .agg(F.sum(sum_col).alias("_s"), F.sum(count_col).alias("_n"))
            .select(*keys, F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias(name)))


def value_counts(df: DataFrame, col: str, name: str = "count", drop_null: bool = True) -> DataFrame:
    """Rows per value of ``col``, commonest first (ties in any order)."""
    if drop_null:
        df = df.where(F.col(col).isNotNull())
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc())


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows under a total order. Planned as a per-task top-k followed by one merge of k rows per
    task, never a full sort. Add a tie-breaking key to ``order`` for a unique result."""
    return df.orderBy(*order).limit(k)


def summarize(df: DataFrame, measures: Sequence[Column]) -> DataFrame:
    """One-row global aggregate of the given measures (partial aggregates per task, one final merge)."""
    return df.agg(*measures)


def count_distinct(df: DataFrame, col: str, name: str = "distinct") -> DataFrame:
    """Exact number of distinct non-NULL values of ``col`` as one row."""
    return df.agg(F.count_distinct(col).alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` (no order)."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """Number of rows as a one-row DataFrame (Parquet answers it from file footers)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def mean_decimal(total: Column, n: Column, scale: int = 2, precision: int = 10) -> Column:
    """Exact mean ``total / n`` of integers rounded half away from zero to ``scale`` decimals.

    Computed with integer arithmetic from the exact sum and count, so no binary floating point rounding can
    move a value across a rounding boundary; NULL when ``n`` is 0 or NULL.
    """
    factor = 10 ** scale
    # Scaled in decimal(38,0) so that a very large sum cannot overflow 64-bit arithmetic before dividing.
    scaled = F.abs(total).cast("decimal(38,0)") * F.lit(2 * factor).cast("decimal(38,0)") + n
    units = F.signum(total).cast("bigint") * F.call_function("div", scaled, n * 2)
    return F.when(n > 0, (units.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal({precision},{scale})"))


def pivot(df: DataFrame, keys: Sequence[str], on: str, values: Sequence, labels: Sequence[str],
          measures: dict[str, Column]) -> DataFrame:
    """Pivot ``on`` into one column per listed value and measure, named ``<label>_<measure name>``.

    The values are given, so Spark plans a single conditional aggregation without a discovery job. Cells of
    a value with no rows are NULL (counts included; wrap in ``coalesce`` to read them as 0).
    """
    aggs = [m.alias(name) for name, m in measures.items()]
    out = df.groupBy(*keys).pivot(on, list(values)).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for value, label in zip(values, labels):
        for name in measures:
            spark_name = f"{value}_{name}" if len(aggs) > 1 else f"{value}"
            cols.append(F.col(f"`{spark_name}`").alias(f"{label}_{name}"))
    return out.select(*cols)


def tie_breakers(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Extra sort keys for orderings whose ties may come in any order: the other columns, ascending, then a
    row id.

    A global sort range-partitions on its keys and cannot split rows whose keys are equal, so a value held
    by a large share of the rows (one origin, one route's distance) would be sorted by one task. With the
    remaining columns appended, equal keys are split over several partitions wherever the rows differ; the
    final row id (stable for a given input split) also splits large groups of identical copies. Neither
    changes the requested order. Map columns, which cannot be ordered, are skipped.
    """
    from pyspark.sql.types import MapType

    others = [F.col(f"`{f.name}`").asc() for f in df.schema.fields
              if f.name not in keys and not isinstance(f.dataType, MapType)]
    return [*others, F.monotonically_increasing_id().asc()]
