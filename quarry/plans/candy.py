"""Candy colour counts per state: ranked totals for all states and for one state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregates import ranked_totals
from quarry.sources.files import load_table, read_csv

# Reference SQL: total per (State, Color), largest first.
CANDY_TOTALS_BY_STATE_COLOR_SQL = """
SELECT State, Color, CAST(SUM("Count") AS BIGINT) AS Total
FROM candy_counts
GROUP BY State, Color
ORDER BY Total DESC NULLS LAST
"""

# Reference SQL: totals per colour within state 'CA'.
CANDY_TOTALS_FOR_STATE_SQL = """
SELECT State, Color, CAST(SUM("Count") AS BIGINT) AS Total
FROM candy_counts
WHERE State = 'CA'
GROUP BY State, Color
ORDER BY Total DESC NULLS LAST
"""


def read_counts_csv(spark: SparkSession, path: str, sampling_ratio: float | None = None,
                    null_value: str | None = None) -> DataFrame:
    """Candy counts from CSV files with a header line; column types are inferred. ``null_value`` is how the files write a
    missing value; without it, empty fields are missing."""
    return read_csv(spark, path, header=True, infer=True, sampling_ratio=sampling_ratio, null_value=null_value)


def totals_by_state_color(counts: DataFrame) -> DataFrame:
    """Total of Count per (State, Color), largest first; State and Color compared as stored."""
    return ranked_totals(counts.select("State", "Color", "Count"), ["State", "Color"], "Count", "Total")


def candy_totals_by_state_color(spark: SparkSession, counts_csv: str, report: Observation | None = None,
                                null_value: str | None = None) -> DataFrame:
    """Total candy count per state and colour, largest first, from CSV files of counts (header, inferred types).

    ``report`` receives the number of result rows when the result is computed, without a second job: after
    ``df.collect()`` it is ``report.get["rows"]``."""
    totals = totals_by_state_color(read_counts_csv(spark, counts_csv, null_value=null_value))
    return totals.observe(report or Observation("candy_totals"), F.count(F.lit(1)).alias("rows"))


def candy_totals_for_state(spark: SparkSession, data_dir: str, state: str = "CA") -> DataFrame:
    """Totals per colour within one state (exact match), largest first. The state filter reaches the scan."""
    counts = load_table(spark, data_dir, "candy_counts")
    return ranked_totals(counts.select("State", "Color", "Count"), ["State", "Color"], "Count", "Total",
                         where=F.col("State") == state)


CANDY_COLOR_SHARE_BY_STATE_SQL = """
SELECT State, Color, Total, CAST(round(100.0 * Total / SUM(Total) OVER (PARTITION BY State), 2) AS DOUBLE) AS pct
FROM (SELECT State, Color, CAST(SUM("Count") AS BIGINT) AS Total FROM candy_counts GROUP BY State, Color)
"""


def candy_color_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each colour's total and its percentage of its state's total. The window runs over the per-(state,
    colour) totals, a few rows per state, so a state holding a third of the input is no larger here."""
    counts = load_table(spark, data_dir, "candy_counts")
    totals = counts.groupBy("State", "Color").agg(F.sum("Count").alias("Total"))
    state_total = F.sum("Total").over(Window.partitionBy("State"))
    return totals.withColumn("pct", F.round(F.col("Total") * 100.0 / state_total, 2))
