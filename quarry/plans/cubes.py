"""Cubes of candy counts through user functions: a row-at-a-time function registered for SQL, an
Arrow-batched pandas function, and a NULL-tolerant one over every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.udfs import cube_function, register_scalar, vectorized_cube
from quarry.sources.files import load_table

RANGE_CUBES_SQL = """
SELECT DISTINCT CAST("Count" AS BIGINT) AS id, CAST("Count" AS BIGINT) * "Count" * "Count" AS cubed
FROM candy_counts WHERE "Count" IS NOT NULL
"""

NULL_SAFE_CUBE_SQL = 'SELECT "Count", CAST("Count" AS BIGINT) * "Count" * "Count" AS cubed FROM candy_counts'


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-NULL candy count as a bigint ``id``."""
    counts = load_table(spark, data_dir, "candy_counts")
    return counts.select(F.col("Count").cast("bigint").alias("id")).where(F.col("id").isNotNull()).distinct()


def range_cubes_sql_udf(spark: SparkSession, data_dir: str, view: str = "candy_count_ids") -> DataFrame:
    """Register the Python cube as SQL function ``cubed`` and call it from a SQL query over the ids."""
    distinct_counts(spark, data_dir).createOrReplaceTempView(view)
    register_scalar(spark, "cubed", cube_function(null_safe=True), T.LongType())
    return spark.sql(f"SELECT id, cubed(id) AS cubed FROM {view}")


def range_cubes_vectorized_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same cubes through the Arrow-batched pandas function."""
    ids = distinct_counts(spark, data_dir)
    return ids.select("id", vectorized_cube()(F.col("id")).alias("cubed"))


def null_safe_cube_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every count with its cube through a NULL-tolerant user function (NULL in, NULL out). Batched through
    Arrow, so the Python step costs one call per batch, not per row."""
    counts = load_table(spark, data_dir, "candy_counts")
    return counts.select("Count", vectorized_cube()(F.col("Count").cast("bigint")).alias("cubed"))
