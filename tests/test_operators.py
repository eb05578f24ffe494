"""Aggregates, ranking, joins and validation on small rows, including their physical plans."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.aggregates import (count_distinct, distinct_values, group_mean, merge_means, partial_sums,
                                         pivot, ranked_totals, top_k, value_counts)
from quarry.operators.joins import join
from quarry.operators.ranking import top_n_per_group
from quarry.operators.validation import conform
from tests.helpers import plan_text


def test_ranked_totals_nulls(spark):
    df = spark.createDataFrame([("CA", "red", 1), ("CA", "red", None), ("ca", "red", 5), ("TX", "blue", None)],
                               "s string, c string, n int")
    rows = [tuple(r) for r in ranked_totals(df, ["s", "c"], "n", "total").collect()]
    assert rows == [("ca", "red", 5), ("CA", "red", 1), ("TX", "blue", None)]


def test_means_from_partials_equal_direct_mean(spark):
    df = spark.createDataFrame([("a", "d1", 1.0), ("a", "d2", 2.0), ("a", "d2", None), ("b", "d1", None),
                                (None, "d1", 4.0)], "k string, day string, v double")
    direct = {r.k: r.avg for r in group_mean(df, ["k"], "v").collect()}
    merged = {r.k: r.avg for r in merge_means(partial_sums(df, ["k", "day"], "v"), ["k"]).collect()}
    assert direct == merged == {"a": 1.5, "b": None, None: 4.0}


def test_counts_and_distincts(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,), ("x ",)], "t string")
    assert count_distinct(df, "t").first()[0] == 3
    assert sorted(r.t for r in distinct_values(df, "t").collect()) == ["x", "x ", "y"]
    assert [tuple(r) for r in value_counts(df, "t").collect()][0] == ("x", 2)


def test_top_k_plans_without_full_sort(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), "id")
    out = top_k(df, [F.col("id").desc()], 3)
    assert [r.id for r in out.collect()] == [999, 998, 997]
    assert "TakeOrderedAndProject" in plan_text(out)


def test_dense_rank_keeps_ties(spark):
    df = spark.createDataFrame([("A", "x", 10), ("A", "y", 10), ("A", "z", 9), ("A", "w", 8), ("A", "v", 7),
                                ("B", "x", None), ("B", "y", 1)], "o string, d string, t bigint")
    got = sorted((r.o, r.d, r.rank) for r in top_n_per_group(df, ["o"], [F.col("t").desc_nulls_last()], 3).collect())
    assert got == [("A", "w", 3), ("A", "x", 1), ("A", "y", 1), ("A", "z", 2), ("B", "x", 2), ("B", "y", 1)]
    with pytest.raises(ValueError):
        top_n_per_group(df, [], [F.col("t")], 3)


def test_pivot_names_and_empty_cells(spark):
    df = spark.createDataFrame([("SFO", 1, 10), ("SFO", 2, 20), ("JFK", 1, 5)], "d string, m int, delay int")
    out = pivot(df, ["d"], "m", [1, 2], ["JAN", "FEB"], {"max": F.max("delay"), "n": F.count("delay")})
    assert out.columns == ["d", "JAN_max", "JAN_n", "FEB_max", "FEB_n"]
    assert {r.d: tuple(r)[1:] for r in out.collect()} == {"SFO": (10, 1, 20, 1), "JFK": (5, 1, None, None)}


def test_join_strategies_show_in_plan(spark):
    big = spark.range(10000).select((F.col("id") % 100).alias("k"), "id")
    small = spark.range(100).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    assert "BroadcastHashJoin" in plan_text(join(big, small, "k"))
    assert "SortMergeJoin" in plan_text(join(big, small, "k", strategy="merge"))
    assert join(big, small, "k", "anti").count() == 0
    with pytest.raises(ValueError):
        join(big, small, "k", strategy="hash")


def test_null_keys_never_match(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 3), ("a", 4)], "k string, y int")
    assert [tuple(r) for r in join(left, right, "k").collect()] == [("a", 2, 4)]


def test_conform_reports_first_failure(spark):
    df = spark.createDataFrame([(1, 5), (-1, 5), (-1, -5), (None, 5)], "a int, b int")
    out = conform(df, [("bad_a", F.col("a") > 0), ("bad_b", F.col("b") > 0)]).collect()
    assert [(r.status, r.reason) for r in out] == [("accepted", None), ("rejected", "bad_a"), ("rejected", "bad_a"),
                                                    ("rejected", "bad_a")]


def test_empty_inputs(spark):
    from quarry.operators import lake
    from quarry.operators.aggregates import summarize

    empty = spark.createDataFrame([], "k string, n int")
    some = spark.createDataFrame([("a", 1), (None, 2)], "k string, n int")
    assert ranked_totals(empty, ["k"], "n").count() == 0
    assert value_counts(empty, "k").count() == 0
    assert [tuple(r) for r in summarize(empty, [F.sum("n"), F.count(F.lit(1)), F.max("n")]).collect()] == [
        (None, 0, None)]
    assert top_n_per_group(empty, ["k"], [F.col("n").desc()], 3).count() == 0
    right = spark.createDataFrame([], "k string, m int")
    assert join(some, right, "k").count() == 0
    assert sorted(join(some, right, "k", "left").collect(), key=repr) == sorted(
        [("a", 1, None), (None, 2, None)], key=repr)
    assert join(some, right, "k", "anti").count() == 2
    assert join(some, right, "k", "semi").count() == 0
    base = spark.createDataFrame([(1, 10)], "id bigint, a int")
    feed = spark.createDataFrame([], "seq bigint, id bigint, version int, op string, a int")
    assert [tuple(r) for r in lake.state_at(base, feed, "id", ["a"]).collect()] == [(1, 10)]
    assert lake.rollback_changes(base, feed, "id", ["a"], to_version=3).count() == 0
