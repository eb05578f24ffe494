"""Neighbour search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import nearest


def brute_force(rows: dict[int, list[float]], asked: list[int], k: int) -> dict[int, list[int]]:
    ids = np.array(sorted(rows))
    data = np.array([rows[i] for i in ids])
    out = {}
    for q in asked:
        products = data @ np.array(rows[q])
        order = [int(ids[j]) for j in np.lexsort((ids, -np.round(products, 12))) if ids[j] != q]
        out[q] = order[:k]
    return out


@pytest.mark.parametrize("block", [16_384, 150])
def test_recall(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", block)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(8, 24)) * 2
    rows = {int(i): (centres[i % 8] + draw.normal(size=24)).tolist() for i in draw.permutation(900)}
    rows |= {2000 + i: rows[3] for i in range(60)}  # many equal vectors
    frame = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == pytest.approx(np.dot(rows[r["query_id"]], rows[r["vec_id"]]), rel=1e-12)
    expected = brute_force(rows, [i for i in rows if i % 20 == 0], 10)
    assert found.keys() == expected.keys()
    assert np.mean([len(set(found[q]) & set(expected[q])) / 10 for q in expected]) > 0.95


def test_far_candidates_are_not_verified():
    draw = np.random.default_rng(1)
    data = draw.normal(size=(40, 48))[draw.integers(0, 40, 6000)] + 0.3 * draw.normal(size=(6000, 48))
    asked, ids = np.arange(0, 6000, 40), np.arange(6000)
    at, rows, verified = nearest.search_block(data, ids, data[asked], asked, 10)
    assert verified < 0.2 * len(asked) * len(data)
    expected = brute_force(dict(enumerate(data.tolist())), asked.tolist(), 10)
    assert np.mean([len(set(rows[at == i]) & set(expected[q])) / 10 for i, q in enumerate(asked)]) > 0.95


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (None, [1.0, 1.0]),
            (5, [0.5, 0.5]), (6, [0.5, 0.5]), (5, [0.5, 0.5]), (7, [1.0]), (8, [float("inf"), 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(frame, F.lit(True)).orderBy("query_id", "rank").collect()
    assert [tuple(r)[:3] for r in found] == [(0, 1, 5), (0, 2, 6), (5, 1, 0), (5, 2, 6), (6, 1, 0), (6, 2, 5)]
    assert nearest.nearest_neighbours(frame.where("false"), F.lit(True)).count() == 0


def test_chi_square_bound():
    assert nearest.chi_square_bound(2, 0.95) == pytest.approx(5.991, abs=1e-3)
    assert nearest.chi_square_bound(8, 0.9) == pytest.approx(13.362, abs=1e-3)
