"""Change-feed replay, rollback and merges against a plain-Python model, on generated feeds."""

import functools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import lake

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = "id bigint, a int, s string"
FEED = "seq bigint, id bigint, version int, op string, a int, s string, flag boolean"
VALUES = ["a", "s", "flag"]

small_text = st.one_of(st.none(), st.sampled_from(["x", "y", "OR", ""]))


@st.composite
def feeds(draw):
    base_ids = draw(st.lists(st.integers(1, 8), unique=True, max_size=6))
    base = [(i, draw(st.one_of(st.none(), st.integers(0, 9))), draw(small_text)) for i in base_ids]
    n = draw(st.integers(0, 14))
    versions = sorted(draw(st.lists(st.integers(1, 5), min_size=n, max_size=n)))
    feed = []
    for seq, version in enumerate(versions, start=1):
        op = draw(st.sampled_from(["upsert", "upsert", "delete"]))
        key = draw(st.integers(1, 10))
        if op == "delete":
            feed.append((seq, key, version, op, None, None, None))
        else:
            feed.append((seq, key, version, op, draw(st.one_of(st.none(), st.integers(0, 9))), draw(small_text),
                         draw(st.one_of(st.none(), st.booleans()))))
    repeats = draw(st.lists(st.sampled_from(feed), max_size=3)) if feed else []
    return base, feed + repeats


def model_state(base, feed, version=None):
    state = {i: (a, s, None) for i, a, s in base}
    for seq, key, v, op, a, s, flag in sorted(set(feed)):
        if version is not None and v > version:
            continue
        if op == "delete":
            state.pop(key, None)
        else:
            state[key] = (a, s, flag)
    return state


def _frames(spark, base, feed):
    return spark.createDataFrame(base, BASE), spark.createDataFrame(feed, FEED)


def _as_dict(df):
    return {r.id: (r.a, r.s, r.flag) for r in df.collect()}


@SETTINGS
@given(feeds(), st.integers(-1, 6))
def test_replay_matches_model(spark, data, version):
    base, feed = data
    b, f = _frames(spark, base, feed)
    assert _as_dict(lake.state_at(b, f, "id", VALUES, at_version=version)) == model_state(base, feed, version)
    assert _as_dict(lake.state_at(b, f, "id", VALUES)) == model_state(base, feed)


@SETTINGS
@given(feeds(), st.integers(0, 6))
def test_rollback_matches_model(spark, data, version):
    base, feed = data
    b, f = _frames(spark, base, feed)
    now, then = model_state(base, feed), model_state(base, feed, version)
    expected = {}
    for key in set(now) | set(then):
        if key not in now:
            expected[key] = ("insert", then[key])
        elif key not in then:
            expected[key] = ("delete", (None, None, None))
        elif now[key] != then[key]:
            expected[key] = ("update", then[key])
    got = {r.id: (r.action, (r.a, r.s, r.flag))
           for r in lake.rollback_changes(b, f, "id", VALUES, to_version=version).collect()}
    assert got == expected


@SETTINGS
@given(feeds(), st.lists(st.integers(1, 20), max_size=3))
def test_merges_match_model_in_any_batching(spark, data, cuts):
    base, feed = data
    b, f = _frames(spark, base, feed)
    expected = model_state(base, feed)
    reduced = lake.latest_changes(f, "id")
    assert _as_dict(lake.merge_reduced(b, reduced, "id", VALUES)) == expected
    # Stream form: batches cut at arbitrary seq values and applied newest batch first.
    edges = sorted(set(cuts))
    batches, lo = [], 0
    for hi in edges + [10**6]:
        batches.append(f.where((F.col("seq") > lo) & (F.col("seq") <= hi)))
        lo = hi
    saved = [lake.latest_changes(batch, "id").select(*batch.columns) for batch in reversed(batches)]
    state = lake.state_at(b, functools.reduce(DataFrame.unionByName, saved), "id", VALUES)
    assert _as_dict(state) == expected
