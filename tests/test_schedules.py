"""Periods of lasting delays against a search over all cuts."""

import itertools
import math

import numpy as np
import pytest

from quarry.plans.schedules import airport_delay_periods, lasting_periods


def cost(values, ends):
    return sum(((values[b:e] - values[b:e].mean()) ** 2).sum() for b, e in zip([0, *ends], ends)) + (
        2 * math.log(len(values)) * values.var() * len(ends))


@pytest.mark.parametrize("seed", range(12))
def test_cheapest_of_all_cuts(seed):
    draw = np.random.default_rng(seed)
    values = np.repeat(draw.normal(0, 6, 4), draw.integers(2, 5, 4)) + draw.normal(size=1)
    values = values + draw.normal(0, seed % 3, len(values))
    n, least = len(values), 2
    cuts = [(*inner, n) for k in range(n // least) for inner in itertools.combinations(range(1, n), k)]
    allowed = [c for c in cuts if all(e - b >= least for b, e in zip([0, *c], c))]
    best = min(cost(values, c) for c in allowed)
    fewest = min(len(c) for c in allowed if cost(values, c) <= best + 1e-9)
    got = lasting_periods(values, least)
    assert cost(values, got) == pytest.approx(best) and len(got) == fewest


def test_short_and_constant_series_are_one_period():
    assert lasting_periods(np.arange(27.0)) == [27]
    assert lasting_periods(np.full(200, 0.1)) == [200]


def test_periods_cover_the_year(spark, odd):
    rows = airport_delay_periods(spark, odd).collect()
    known = spark.read.parquet(f"{odd}/scheduled_flights.parquet").where("delay IS NOT NULL").selectExpr(
        "origin", "to_date(scheduled) AS day").distinct().groupBy("origin").count().collect()
    days = {}
    for r in rows:
        days[r.origin] = days.get(r.origin, 0) + r.days
    assert days == {r["origin"]: r["count"] for r in known}
