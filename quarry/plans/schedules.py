"""Jobs over scheduled flights and how late they left."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import load_table

#: Days that a period has at least.
LEAST_DAYS = 14


def lasting_periods(values: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Cut a series where its usual value changes for good. Returns the end of each period (exclusive).

    Periods have at least ``least`` values. The cuts are those with the least cost: the squared deviations from each
    period's mean, and for every period twice the series' variance times the logarithm of its length. Of equally cheap cuts
    one with the fewest periods is taken.
    """
    n = len(values)
    if n < 2 * least:
        return [n]
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    penalty = 2 * math.log(n) * squares[-1] / n
    tolerance = 1e-9 * max(squares[-1], 1e-300)
    costs, periods, starts = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    costs[0] = 0
    for end in range(least, n + 1):
        begins = np.arange(0, end - least + 1)
        sizes = end - begins
        inner = squares[end] - squares[begins] - (sums[end] - sums[begins]) ** 2 / sizes
        totals = costs[begins] + inner + penalty
        cheapest = np.flatnonzero(totals <= totals.min() + tolerance)
        start = cheapest[periods[cheapest].argmin()]
        costs[end], periods[end], starts[end] = totals[start], periods[start] + 1, start
    ends = [n]
    while starts[ends[-1]]:
        ends.append(int(starts[ends[-1]]))
    return ends[::-1]


def delay_periods(flights: DataFrame) -> DataFrame:
    """Per origin the periods between lasting changes of its daily mean delay. Flights are averaged by day first, so a task
    gets one short series per airport, however many flights it has."""
    days = flights.where("delay IS NOT NULL").groupBy("origin", F.to_date("scheduled").alias("day")).agg(F.avg("delay").alias("mean"))

    def split(series: pa.Table) -> pa.Table:
        series = series.sort_by("day")
        means, dates = series.column("mean").to_numpy(), series.column("day").to_pylist()
        ends = lasting_periods(means)
        begins = [0, *ends[:-1]]
        return pa.table({
            "origin": pa.array([series.column("origin")[0].as_py()] * len(ends), pa.string()),
            "first_day": pa.array([dates[b] for b in begins], pa.date32()), "last_day": pa.array([dates[e - 1] for e in ends], pa.date32()),
            "days": pa.array([e - b for b, e in zip(begins, ends)], pa.int32()),
            "mean_delay": pa.array([float(means[b:e].mean()) for b, e in zip(begins, ends)], pa.float64())})

    return days.groupBy("origin").applyInArrow(split, "origin string, first_day date, last_day date, days int, mean_delay double")


def airport_delay_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's year split where its usual delay changes for good, to date the start and end of lasting trouble."""
    return delay_periods(load_table(spark, data_dir, "scheduled_flights"))
