"""Groups of near-duplicates against a comparison of every two documents."""

import random

import numpy as np
import pytest

from quarry.llm import near_duplicates
from quarry.llm.components import connected_components


def shingles(text: str) -> frozenset:
    words = text.lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def least_reachable(ids: list[int], linked) -> dict[int, int]:
    group = {i: i for i in ids}
    for i in ids:
        for j in ids:
            if j < i and group[i] != group[j] and linked(i, j):
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


@pytest.mark.parametrize("task_shingles", [2_000_000, 1500])
def test_same_as_comparing_all_pairs(spark, monkeypatch, task_shingles):
    """The small task size divides families among several tasks."""
    monkeypatch.setattr(near_duplicates, "TASK_SHINGLES", task_shingles)
    draw = random.Random(4)
    texts = {}
    for _ in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.randint(3, 90))]
        for _ in range(draw.randint(1, 12)):
            words = list(base)
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = f"v{draw.randrange(400)}"
            texts[draw.randrange(10**6)] = " ".join(words)
    sets = {i: shingles(t) for i, t in texts.items()}
    expected = least_reachable(sorted(sets), lambda i, j: 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_duplicates.link_near_duplicates(docs, 80).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) and r["n_shingles"] == len(sets[r["doc_id"]]) for r in rows)


def test_odd_sketch_separates_similarities():
    values = np.random.default_rng(0).integers(0, 2**63, 1300, dtype=np.uint64)

    def apart(shared: int) -> int:
        one, other = values[:1000], np.concatenate([values[1000 - shared:1000], values[1000:2000 - shared]])
        sketches = [np.frombuffer(near_duplicates.odd_sketch(near_duplicates.minhashes(x)), np.uint64) for x in (one, other)]
        return int(np.bitwise_count(sketches[0] ^ sketches[1]).sum())

    assert apart(1000) == 0
    assert apart(900) < near_duplicates.most_differing_bits(0.65) < near_duplicates.most_differing_bits(0.3)


def test_odd_rows(odd_documents, no_documents):
    rows = near_duplicates.link_near_duplicates(odd_documents).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"], r["kept"]) for r in rows if r["doc_id"] != 4) == [
        (0, 5, None, True), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (5, 1, 5, True), (5, 1, 5, True),
        (6, 1, 6, True)]
    assert near_duplicates.drop_near_duplicates(odd_documents).count() == 8
    assert near_duplicates.link_near_duplicates(no_documents).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}
