"""Lake-table maintenance on small change feeds: update, delete, replay, rollback and stream merges."""

import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators import lake
from quarry.streaming import upsert

BASE = "id bigint, a int, s string"
FEED = "seq bigint, id bigint, version int, op string, a int, s string, flag boolean"


def _rows(df, order="id"):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_update_and_delete_keep_null_condition_rows(spark):
    df = spark.createDataFrame([(1, 5, "OR"), (2, 6, None), (3, 7, "CA")], BASE)
    up = lake.update(df, F.col("s") == "OR", {"s": F.lit("WA")})
    assert _rows(up) == [(1, 5, "WA"), (2, 6, None), (3, 7, "CA")]
    gone = lake.delete(df, F.col("s") == "CA")
    assert _rows(gone) == [(1, 5, "OR"), (2, 6, None)]


def _feed(spark):
    # A made-up snapshot and change feed covering update, delete, re-insert, repeats and a new key.
    base = spark.createDataFrame([(1, 10, "x"), (2, 20, "y"), (3, 30, "z")], BASE)
    changes = spark.createDataFrame([
        (1, 1, 1, "upsert", 11, "x1", None),
        (2, 2, 1, "delete", None, None, None),
        (3, 2, 2, "upsert", 21, None, True),   # re-insert after delete, NULL value kept
        (3, 2, 2, "upsert", 21, None, True),   # exact repeated change row
        (4, 4, 2, "upsert", 40, "new", False),
        (5, 3, 3, "delete", None, None, None),
        (6, 1, 3, "upsert", 12, "x2", None),
    ], FEED)
    return base, changes


def test_state_at_versions(spark):
    base, changes = _feed(spark)
    values = ["a", "s", "flag"]
    assert _rows(lake.state_at(base, changes, "id", values, at_version=0)) == [
        (1, 10, "x", None), (2, 20, "y", None), (3, 30, "z", None)]
    assert _rows(lake.state_at(base, changes, "id", values, at_version=-5)) == _rows(
        lake.state_at(base, changes, "id", values, at_version=0))
    assert _rows(lake.state_at(base, changes, "id", values, at_version=1)) == [(1, 11, "x1", None), (3, 30, "z", None)]
    assert _rows(lake.state_at(base, changes, "id", values)) == [
        (1, 12, "x2", None), (2, 21, None, True), (4, 40, "new", False)]


def test_rollback_restores_earlier_version(spark):
    base, changes = _feed(spark)
    values = ["a", "s", "flag"]
    latest = lake.state_at(base, changes, "id", values)
    for v in (0, 1, 2):
        rb = lake.rollback_changes(base, changes, "id", values, to_version=v)
        kept = latest.join(rb.select("id"), "id", "left_anti")
        restored = kept.unionByName(rb.where(F.col("action") != "delete").select("id", *values))
        assert _rows(restored) == _rows(lake.state_at(base, changes, "id", values, at_version=v))
    rb1 = {r.id: r.action for r in lake.rollback_changes(base, changes, "id", values, to_version=1).collect()}
    assert rb1 == {1: "update", 2: "delete", 3: "insert", 4: "delete"}


def test_merge_is_idempotent(spark):
    base, changes = _feed(spark)
    values = ["a", "s", "flag"]
    once = lake.state_at(base, changes, "id", values)
    twice = lake.state_at(once, changes.withColumn("seq", F.col("seq")), "id", values)
    assert _rows(once) == _rows(twice)


def test_stream_merge_any_batch_order(spark):
    base, changes = _feed(spark)
    values = ["a", "s", "flag"]
    saved = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    upsert.save_changes(changes.where("seq >= 4"), 0, saved, "id")
    for _ in range(2):  # the second time is a replayed batch
        upsert.save_changes(changes.where("seq < 4"), 1, saved, "id")
    got = upsert.read_table(base, saved, changes.schema, "id", values)
    assert _rows(got) == _rows(lake.state_at(base, changes, "id", values))


def test_latest_changes_one_per_key(spark):
    _, changes = _feed(spark)
    latest = lake.latest_changes(changes, "id")
    assert [(r.id, r.seq) for r in latest.orderBy("id").collect()] == [(1, 6), (2, 3), (3, 5), (4, 4)]


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], BASE)
    source = spark.createDataFrame([(2, 20, "B"), (3, 30, "C")], BASE)
    assert _rows(lake.upsert(target, source, ["id"])) == [(1, 1, "a"), (2, 20, "B"), (3, 30, "C")]


def test_upsert_refuses_repeated_keys(spark):
    target = spark.createDataFrame([(1, 1, "a")], BASE)
    source = spark.createDataFrame([(2, 20, "B"), (2, 21, "C")], BASE)
    with pytest.raises(Exception, match="key repeated in the source of an upsert"):
        lake.upsert(target, source, ["id"]).collect()


def test_rolled_back_equals_the_earlier_version(spark):
    base, changes = _feed(spark)
    values = ["a", "s", "flag"]
    for v in (0, 1, 2, 3):
        assert _rows(lake.rolled_back(base, changes, "id", values, to_version=v)) == _rows(
            lake.state_at(base, changes, "id", values, at_version=v))


def test_append_evolving_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(3, 4, "c")], "x int, y int, z string")
    assert [tuple(r) for r in lake.append_evolving(a, b).orderBy("x").collect()] == [(1, 2, None), (3, 4, "c")]


def test_merge_reduced_feed_equals_replay_and_is_idempotent(spark):
    base, changes = _feed(spark)
    values = ["a", "s", "flag"]
    reduced = lake.latest_changes(changes, "id")
    merged = lake.merge_reduced(base, reduced, "id", values)
    assert merged.columns == ["id", "a", "s", "flag"]
    assert _rows(merged) == _rows(lake.state_at(base, changes, "id", values))
    assert _rows(lake.merge_reduced(merged, reduced, "id", values)) == _rows(merged)


def test_stream_onto_an_empty_table(spark):
    _, changes = _feed(spark)
    saved = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    upsert.save_changes(changes, 0, saved, "id")
    got = upsert.read_table(spark.createDataFrame([], BASE), saved, changes.schema, "id", ["a", "s", "flag"])
    assert sorted(tuple(r) for r in got.collect()) == [(1, 12, "x2", None), (2, 21, None, True), (4, 40, "new", False)]
