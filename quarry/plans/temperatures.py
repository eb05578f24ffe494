"""Celsius reading arrays: element-wise conversion, filters, tests, folds, expansion and array summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import arrays as A
from quarry.sources.files import load_table

# Declared schema of a reading row.
READING_SCHEMA = "id BIGINT, celcius ARRAY<INT>"


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Celsius reading arrays by id."""
    return load_table(spark, data_dir, "temperature_readings")


# DuckDB: integer division truncating toward zero, written with trunc on exact rationals is avoided;
# `//` floors, so the sign is handled explicitly.
_DUCK_F = "CAST(sign(t * 9) * (abs(t * 9) // 5) + 32 AS INTEGER)"

TEMPERATURES_FAHRENHEIT_SQL = f"""
SELECT id, celcius, list_transform(celcius, lambda t: {_DUCK_F}) AS fahrenheit FROM temperature_readings
"""


def temperatures_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading array converted to Fahrenheit element by element."""
    r = read_readings(spark, data_dir)
    return r.select("id", "celcius", A.to_fahrenheit("celcius").alias("fahrenheit"))


TEMPERATURES_ABOVE_38_SQL = """
SELECT id, celcius, list_filter(celcius, lambda t: t > 38) AS high FROM temperature_readings
"""


def temperatures_above_38(spark: SparkSession, data_dir: str, limit: int = 38) -> DataFrame:
    """Readings above ``limit`` degrees in each array, in order."""
    r = read_readings(spark, data_dir)
    return r.select("id", "celcius", A.above("celcius", limit).alias("high"))


_DUCK_HAS_38 = """CASE WHEN celcius IS NULL THEN NULL
     WHEN list_contains(celcius, 38) THEN TRUE
     WHEN len(list_filter(celcius, lambda t: t IS NULL)) > 0 THEN NULL
     ELSE FALSE END"""

TEMPERATURES_CONTAIN_38_SQL = f"""
SELECT id, celcius, {_DUCK_HAS_38} AS threshold FROM temperature_readings
"""


def temperatures_contain_38(spark: SparkSession, data_dir: str, value: int = 38) -> DataFrame:
    """Whether any element equals ``value`` (three-valued when NULL elements exist)."""
    r = read_readings(spark, data_dir)
    return r.select("id", "celcius", A.contains_value("celcius", value).alias("threshold"))


_DUCK_MEAN_F = """CASE WHEN len(celcius) > 0 AND len(list_filter(celcius, lambda t: t IS NULL)) = 0 THEN
  (SELECT CAST(sign(m * 9) * (abs(m * 9) // 5) + 32 AS BIGINT) FROM
    (SELECT sign(s) * (abs(s) // len(celcius)) AS m FROM (SELECT CAST(list_sum(celcius) AS BIGINT) AS s)))
  END"""

TEMPERATURES_MEAN_FAHRENHEIT_SQL = f"""
SELECT id, celcius, {_DUCK_MEAN_F} AS avgFahrenheit FROM temperature_readings
"""


def temperatures_mean_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean of each array, converted to Fahrenheit, by folding the array."""
    r = read_readings(spark, data_dir)
    return r.select("id", "celcius", A.mean_fahrenheit("celcius").alias("avgFahrenheit"))


TEMPERATURE_ELEMENTS_SQL = """
SELECT id, CAST(pos - 1 AS INTEGER) AS pos, celcius[pos] AS temp
FROM (SELECT id, celcius, unnest(range(1, len(celcius) + 1)) AS pos FROM temperature_readings
      WHERE celcius IS NOT NULL)
"""


def temperature_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per array element with its 0-based position; empty and NULL arrays give no row."""
    r = read_readings(spark, data_dir)
    return r.select("id", F.posexplode("celcius").alias("pos", "temp"))


TEMPERATURE_ARRAY_SUMMARY_SQL = f"""
SELECT id,
  CASE WHEN celcius IS NOT NULL THEN
    list_transform(list_filter(list_zip(celcius, range(1, len(celcius) + 1)),
        lambda p: NOT list_contains(list_transform(celcius[1:p[2] - 1], lambda q: coalesce(q, -2147483648)),
                               coalesce(p[1], -2147483648))), lambda p: p[1]) END AS distinct_temps,
  {_DUCK_HAS_38} AS has_38,
  list_min(celcius) AS min_temp, list_max(celcius) AS max_temp,
  list_sort(celcius, 'ASC', 'NULLS FIRST') AS sorted_temps
FROM temperature_readings
"""


def with_array_summary(readings: DataFrame) -> DataFrame:
    """Per array: distinct values, whether 38 occurs, least and greatest value and the sorted array."""
    return readings.select(
        "id",
        A.distinct_elements("celcius").alias("distinct_temps"),
        A.contains_value("celcius", 38).alias("has_38"),
        A.least("celcius").alias("min_temp"),
        A.greatest("celcius").alias("max_temp"),
        A.sorted_elements("celcius").alias("sorted_temps"),
    )


def temperature_array_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per array: distinct values (first-occurrence order), whether 38 occurs, least and greatest value and
    the sorted array."""
    return with_array_summary(read_readings(spark, data_dir))


def array_examples(readings: DataFrame) -> DataFrame:
    """The four array operations side by side: Fahrenheit, above 38, contains 38, integer mean Fahrenheit."""
    return readings.select(
        "id", "celcius",
        A.to_fahrenheit("celcius").alias("fahrenheit"),
        A.above("celcius", 38).alias("high"),
        A.contains_value("celcius", 38).alias("threshold"),
        A.mean_fahrenheit("celcius").alias("avgFahrenheit"),
    )


ARRAY_EXAMPLES_SQL_TEMPLATE = f"""
SELECT id, celcius,
  list_transform(celcius, lambda t: {_DUCK_F}) AS fahrenheit,
  list_filter(celcius, lambda t: t > 38) AS high,
  {_DUCK_HAS_38} AS threshold,
  {_DUCK_MEAN_F} AS avgFahrenheit
FROM ({{readings}})
"""
