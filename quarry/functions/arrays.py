"""Array expressions over whole columns: element-wise maps, filters, tests, folds and set helpers, all native
higher-order functions evaluated inside generated code (no Python per element)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column | int) -> Column:
    """SQL ``div``: integer division truncating toward zero, as bigint."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def celsius_to_fahrenheit(t: Column) -> Column:
    """``(t * 9) div 5 + 32`` as int."""
    return (int_div(t * 9, 5) + 32).cast("int")


def to_fahrenheit(arr: Column | str) -> Column:
    """Each element converted to Fahrenheit; NULL elements stay NULL, order and length are kept."""
    return F.transform(_col(arr), celsius_to_fahrenheit)


def above(arr: Column | str, limit: int) -> Column:
    """Elements strictly greater than ``limit``, in order, duplicates kept; NULL elements are dropped."""
    return F.filter(_col(arr), lambda t: t > limit)


def contains_value(arr: Column | str, value: int) -> Column:
    """True if some element equals ``value``; else NULL if some element is NULL; else false."""
    return F.exists(_col(arr), lambda t: t == value)


def mean_fahrenheit(arr: Column | str) -> Column:
    """Fold the array to its sum, truncate to the integer mean, then convert: ``((s div n) * 9 div 5) + 32``.

    Returns bigint. An empty or NULL array gives NULL, and so does any NULL element (the sum is NULL).
    """
    a = _col(arr)
    n = F.size(a)
    return F.aggregate(
        a,
        F.lit(0).cast("bigint"),
        lambda acc, t: acc + t,
        lambda acc: F.when(n > 0, int_div(int_div(acc, n) * 9, 5) + 32),
    )


def distinct_elements(arr: Column | str) -> Column:
    """Later repeats removed, first-occurrence order kept, NULL kept once."""
    return F.array_distinct(_col(arr))


def least(arr: Column | str) -> Column:
    """Smallest non-NULL element, NULL if none."""
    return F.array_min(_col(arr))


def greatest(arr: Column | str) -> Column:
    """Largest non-NULL element, NULL if none."""
    return F.array_max(_col(arr))


def sorted_elements(arr: Column | str) -> Column:
    """All elements ascending, NULLs first."""
    return F.sort_array(_col(arr), asc=True)
