"""Quotas, repetition limit and permutation blocks of the source mix."""

import math
from collections import Counter

import pytest

from quarry.llm import mixing


@pytest.fixture(scope="module")
def corpus(spark):
    sizes = {"web": 3000, "books": 400, "code": 120, None: 60}
    rows = [(i, s, "word " * (i % 7 + 1)) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").cache()


def tokens_by_source(rows) -> Counter:
    out = Counter()
    for r in rows:
        out[r["source"]] += r["n_tokens"]
    return out


@pytest.mark.parametrize("limit", [1.0, 1.5, 3.0])
def test_quotas_hold_for_each_source(corpus, monkeypatch, limit):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 50)
    found = Counter()
    for r in corpus.select("source", mixing._word_count("text").alias("n")).collect():
        found[r["source"]] += r["n"]
    total = sum(found.values())
    rows = mixing.mix_sources(corpus, repetition_limit=limit).collect()
    dealt = tokens_by_source(rows)
    repeats = {s: dealt[s] / found[s] for s in found}
    assert max(repeats.values()) <= limit + 1e-9
    assert total * 0.98 <= sum(dealt.values()) <= total
    if limit > 1:
        assert repeats[None] > limit * 0.85 and repeats["web"] < 1
    times = Counter(r["doc_id"] for r in rows)
    assert all(times[i] <= math.ceil(limit) for i in times)


def test_entropy_target(spark):
    sources = spark.createDataFrame([(1000.0,), (100.0,), (10.0,)], "tokens double")
    for target in (0.5, 1.0):
        a = mixing.find_exponent(sources, 1110, 1e9, target)
        shares = [n**a / sum(m**a for m in (1000, 100, 10)) for n in (1000, 100, 10)]
        assert -sum(p * math.log(p) for p in shares) == pytest.approx(target, abs=1e-3)


def test_words_count_without_spaces_too(spark):
    texts = ["Two words, été", "漢字かな交じり文", "สวัสดีครับ", "GPU を使う", " \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["n"] for r in docs.orderBy("doc_id").select(mixing._word_count("text").alias("n")).collect()] == [3, 8, 3, 4, 0]


def test_odd_rows(odd_documents, no_documents):
    rows = mixing.mix_sources(odd_documents, repetition_limit=1.0).collect()
    assert {r["doc_id"] for r in rows} == {None, 1, 2, 3, 4, 5, 6} and len(rows) == 8
    assert mixing.mix_sources(no_documents).count() == 0
