"""Toxicity and language models on small made-up texts, and the fingerprints."""

import functools
import os
import random

import numpy as np
import pyarrow as pa

from quarry.llm import language_id, piecewise_hash, toxicity


def sentences(words: list[str], n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(words, k=draw.randint(5, 120))) for _ in range(n)]


def test_toxicity_finds_the_marking_word(spark, odd_documents, no_documents):
    clean = sentences(["river", "stone", "walks", "green", "paper", "seven"], 160, 1)
    rude = [t + " what a zounderkite " + t for t in sentences(["river", "stone", "walks", "green"], 160, 2)]
    labels = np.array([0, 1] * 160, np.float32)
    texts = [t for pair in zip(clean, rude) for t in pair]
    net = toxicity.train(pa.array(texts[:240], pa.large_string()), labels[:240])
    rows = [(i, t) for i, t in enumerate(texts[240:])]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), net).collect()
    assert np.mean([r["predicted"] == labels[240 + r["doc_id"]] for r in scored]) > 0.95
    odd = toxicity.score_toxicity(odd_documents, net)
    assert odd.columns == ["doc_id", "text", "source", "lang_pred", "score", "predicted"]
    assert all(r["score"] == 0 for r in odd.collect() if r["doc_id"] in (1, 2, 3)) and odd.count() == 8
    assert toxicity.score_toxicity(no_documents, net).count() == 0


def test_toxicity_without_texts_of_both_labels(spark):
    docs = spark.createDataFrame([(i, f"some text {i}") for i in range(20)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "0 AS toxic")
    for known in (labels, labels.where("false")):
        scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)).collect()
        assert len(scored) == 20 and all(r["score"] < 1e-9 and r["predicted"] == 0 for r in scored)


def test_windows_cover_every_word():
    places, owners = toxicity.window_places(np.array([0, 0, 1, 49, 200]))
    for text, (begin, end) in enumerate([(0, 0), (0, 1), (1, 49), (49, 200)]):
        own = places[owners == text]
        assert set(own[own >= 0]) == set(range(begin, end))


def test_forward_pass_sums_all_segmentations(monkeypatch):
    pieces = {"▁": 0, "a": 1, "b": 2, "ab": 3, "▁a": 4, "▁ab": 5, "ba": 6}
    chances = np.random.default_rng(0).random((7, 3))

    @functools.cache
    def total(text: str) -> np.ndarray:
        if not text:
            return np.ones(3)
        heads = (chances[pieces[text[:k]]] * total(text[k:]) for k in range(1, len(text) + 1) if text[:k] in pieces)
        return language_id.UNKNOWN * total(text[1:]) + sum(heads)

    scorer = language_id.WordScorer(pieces, chances)
    words = ["ab", "abba", "c", "bacab", "a", "".join(random.Random(1).choices("aabbabc", k=200)).replace("c", "b", 20), "ab" * 50 + "a"]
    assert np.allclose(scorer.score(words), [np.log(total("▁" + w)) for w in words])
    monkeypatch.setattr(language_id, "RUN_SLICE", 7)
    assert np.allclose(scorer.score(words), [np.log(total("▁" + w)) for w in words])
    assert np.isfinite(scorer.score(["ab" * 20_000])).all()


def test_languages(spark, odd_documents, no_documents, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        proto = f.read()
    english = sentences("the of and house water with light from".split(), 40, 3)
    german = sentences("der und haus wasser mit licht von ist".split(), 40, 4)
    docs = spark.createDataFrame([(t, lang) for ts, lang in ((english, "en"), (german, "de")) for t in ts],
                                 "text string, lang string")
    languages, chances = language_id.fit_pieces(docs, proto)
    assert languages == ["de", "en"]
    found = language_id.identify_languages(docs, languages, chances, proto).collect()
    assert all(r["lang"] == r["lang_pred"] for r in found)
    odd = language_id.identify_languages(odd_documents, languages, chances, proto).collect()
    assert all((r["lang_pred"] == "und") == (r["doc_id"] in (1, 2, 3)) for r in odd) and len(odd) == 8
    signs = spark.createDataFrame([("½ ² ① 12 _",)], "text string")
    assert language_id.identify_languages(signs, languages, chances, proto).first()["lang_pred"] == "und"
    long_only = spark.createDataFrame([(" ".join(english) * 3, "en"), (german[0], "de")], "text string, lang string")
    assert language_id.fit_pieces(long_only, proto)[0] == ["de", "en"]
    nothing, none = language_id.fit_pieces(docs.where("false"), proto)
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, nothing, none, proto).collect()} == {"und"}
    assert language_id.identify_languages(no_documents, languages, chances, proto).count() == 0


def test_fingerprints_follow_shared_text():
    one, other = sentences([f"word{i}" for i in range(500)], 2, 5)
    one, other = one * 20, other * 20
    edited = piecewise_hash.fingerprint(one[:len(one) // 2] + other)
    assert piecewise_hash.likeness(piecewise_hash.fingerprint(one), edited) > 0.3
    assert piecewise_hash.likeness(piecewise_hash.fingerprint(one), piecewise_hash.fingerprint(other)) < 0.15
    assert piecewise_hash.fingerprint("") == "0::"


def test_every_text_meets_the_next_in_order(spark, odd_documents, no_documents):
    draw = random.Random(6)
    texts = {i: "".join(draw.choices("abcdé ", k=draw.randint(0, 30))) for i in draw.sample(range(-50, 1000), 97)}
    ids = sorted(texts, reverse=True)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for parts in (1, 7, 200):
        rows = {r["doc_id"]: r for r in piecewise_hash.compare_neighbours(docs, parts).collect()}
        assert sorted(rows, reverse=True) == ids
        for i, following in zip(ids, ids[1:] + ids[:1]):
            edited = piecewise_hash.edited_text(texts[i], texts[following])
            assert rows[i]["edited_fingerprint"] == piecewise_hash.fingerprint(edited)
            assert rows[i]["n_chars"] == len(texts[i])
    found = piecewise_hash.compare_neighbours(odd_documents).collect()
    assert {r["doc_id"] for r in found} == {1, 2, 3, 4, 5, 6}
    assert piecewise_hash.compare_neighbours(no_documents).count() == 0
