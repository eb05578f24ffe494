"""User-defined functions: a row-at-a-time Python function callable from SQL, and an Arrow-batched pandas
version of the same function.

Native expressions are always faster; these exist for logic Spark cannot express. The pandas form moves whole
column batches through Arrow and is the one to use on large tables. Function bodies are built inside factory
functions so they travel to the Python workers by value, whether or not the workers can import this package.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bounds of a 64-bit integer; a cube outside them cannot be returned as bigint.
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def cube_function(null_safe: bool = True) -> Callable[[int | None], int | None]:
    """Plain Python cube. With ``null_safe`` a NULL input, or a cube outside the bigint range, gives NULL
    (SQL does not evaluate ``WHERE`` terms in a fixed order, so a NULL can reach the function)."""

    def cube(x):
        if x is None:
            if null_safe:
                return None
            raise TypeError("cube of NULL")
        y = int(x) ** 3
        return y if _LONG_MIN <= y <= _LONG_MAX else None

    return cube


def register_scalar(spark: SparkSession, name: str, fn: Callable, return_type: T.DataType | str):
    """Register a row-at-a-time Python function under ``name`` for use in SQL; returns the UDF."""
    return spark.udf.register(name, fn, return_type)


def vectorized_cube():
    """Arrow-batched cube as a pandas UDF over bigint columns; NULL in, NULL out; out-of-range cubes are NULL.

    Values are converted to pandas' nullable ``Int64`` first, so a NULL in a batch does not turn the batch
    into floats and lose digits.
    """
    limit = 2_097_151  # largest integer whose cube fits a signed 64-bit integer

    @F.pandas_udf(T.LongType())
    def cube(s: pd.Series) -> pd.Series:
        v = s.astype("Int64")
        fits = v.abs() <= limit
        out = v.where(fits) ** 3
        return out.astype("Int64")

    return cube


def composed(c: Column | str) -> Column:
    """Text with its accents in composed form (NFC), through an Arrow-batched function; NULL stays NULL."""

    @F.pandas_udf(T.StringType())
    def compose(s: pd.Series) -> pd.Series:
        return s.str.normalize("NFC")

    return compose(c)


def row_cube(null_safe: bool = True):
    """Row-at-a-time cube as a UDF column function (bigint in, bigint out)."""
    return F.udf(cube_function(null_safe), T.LongType())


def cubed(c: Column | str, vectorized: bool = True) -> Column:
    """Cube of a numeric column through a user function, NULL-safe."""
    col = F.col(c) if isinstance(c, str) else c
    fn = vectorized_cube() if vectorized else row_cube(True)
    return fn(col.cast("bigint"))
