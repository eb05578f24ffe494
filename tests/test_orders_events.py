"""Jobs over orders and events against reference SQL, exact counts and plain Python. Small inputs are made up."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from quarry.plans import arrivals, events, orders
from tests.helpers import assert_same_rows, plan_text

JOBS = [
    (orders.order_value_by_level, orders.ORDER_VALUE_BY_LEVEL_SQL),
    (orders.open_orders_over_time, orders.OPEN_ORDERS_OVER_TIME_SQL),
    (orders.order_price_check, orders.ORDER_PRICE_CHECK_SQL),
    (events.purchase_last_view, events.PURCHASE_LAST_VIEW_SQL),
    (arrivals.delay_booking_reconciliation, arrivals.DELAY_BOOKING_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_job_matches_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_level_tells_unknown_groups_from_totals(spark, tmp_path):
    tables = {"orders": ([(1, 10, 5.0), (2, 99, 7.0), (3, None, None)], "o_orderkey long, o_custkey long, o_totalprice double"),
              "customer": ([(10, 1, None)], "c_custkey long, c_nationkey int, c_mktsegment string"),
              "nation": ([(1, "N", 1)], "n_nationkey int, n_name string, n_regionkey int"),
              "region": ([(1, "R")], "r_regionkey int, r_name string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {tuple(r) for r in orders.order_value_by_level(spark, str(tmp_path)).collect()}
    assert got == {(0, None, None, None, 3, 12.0), (1, "R", None, None, 1, 5.0), (1, None, None, None, 2, 7.0),
                   (2, "R", "N", None, 1, 5.0), (2, None, None, None, 2, 7.0), (3, "R", "N", None, 1, 5.0),
                   (3, None, None, None, 2, 7.0)}


def test_open_spans_against_direct_count(spark):
    pick, start = random.Random(3), dt.datetime(2024, 1, 1)
    spans = []
    for _ in range(80):
        opened = start + dt.timedelta(hours=pick.randrange(100))
        spans.append((opened, None if pick.random() < 0.2 else opened + dt.timedelta(hours=pick.randrange(1, 60))))
    rows = orders.open_over_time(spark.createDataFrame(spans, "opened timestamp_ntz, closed timestamp_ntz")).collect()
    counts = {m: sum(o <= m and (c is None or c > m) for o, c in spans) for m in {x for s in spans for x in s if x}}
    assert {r.moment: r.open_orders for r in rows} == counts
    assert {r.moment for r in rows if r.is_peak} == {m for m, n in counts.items() if n == max(counts.values())}


def test_stored_orders_join_without_shuffle(spark, sf001):
    stored = [spark.table(name) for name in orders.store_orders(spark, sf001, 4)]
    plan = plan_text(orders.compare_prices(*stored))
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    assert [t.count() for t in stored] == [spark.read.parquet(f"{sf001}/{t}.parquet").count() for t in ("orders", "lineitem")]


@pytest.fixture
def zone_with_summer_time(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_last_before_with_ties_and_busy_periods(spark, zone_with_summer_time):
    pick, start = random.Random(5), dt.datetime(2024, 3, 10)
    rows = [(i, pick.choice([1, 2, None]), pick.choice(["view", "purchase", "click", None]),
             None if pick.random() < 0.05 else start + dt.timedelta(minutes=10 * pick.randrange(60))) for i in range(400)]
    rows += rows[:50]
    frame = spark.createDataFrame(rows, "event_id long, user_id long, event_type string, ts timestamp_ntz")
    wanted = []
    for event_id, user, kind, ts in rows:
        if kind == "purchase":
            views = [(t, i) for i, u, k, t in rows if k == "view" and user is not None and u == user and ts and t and t < ts]
            wanted.append((event_id, user, ts, *(max(views)[::-1] if views else (None, None))))
    got = [tuple(r) for r in events.last_before(frame, "purchase", "view").collect()]
    assert sorted(got, key=repr) == sorted(wanted, key=repr)


PROPERTIES = ['{"a":1}', ' {"a":2.5, "b":"x"}\n', '{"\\u0061":-3e2,"c":true}', '{"a":null,"A":[1,2]," a":{"a":9}}', '{}', None, "", "null", "[1]",
              "7", '{"a":1} x', '{"a":1}{"a":1}', '{"a":1},{"a":1}', '{"a":1}],[{"b":2}', '{"a":1,"a":2}', '{"a":{"b":1,"b":1}}', "{'a':1}",
              '{"a":01}', '{"a":NaN}', '{"a":"x\ty"}', '{"a":1,}', '{"a":1}', '{"":false}']


def test_property_profile(spark):
    def no_repeats(pairs):
        assert len(dict(pairs)) == len(pairs)
        return dict(pairs)

    kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", dict: "object"}
    wanted = {}
    for text in PROPERTIES:
        try:
            found = json.loads(text, object_pairs_hook=no_repeats, parse_constant=int) if text is not None else None
            pairs = [(None, "missing", None)] if text is None else [(None, "malformed", None)] if not isinstance(found, dict) else [
                (k, kinds[type(v)], v) for k, v in found.items()] or [(None, "empty", None)]
        except (ValueError, AssertionError):
            pairs = [(None, "malformed", None)]
        for name, kind, value in pairs:
            wanted.setdefault((name, kind), []).append(value)
    rows = spark.createDataFrame([(x,) for x in PROPERTIES], "props string")
    got = {(r.property, r.type): tuple(r)[2:] for r in events.property_profile(rows).collect()}
    assert got == {key: (len(v), *((min(v), max(v), sum(v) / len(v)) if key[1] == "number" else (None,) * 3)) for key, v in wanted.items()}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_returning_buyers_against_exact_sets(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = spark.read.parquet(f"{data_dir}/events.parquet").where("event_type = 'purchase'").select("user_id", F.to_date("ts")).collect()
    days = {}
    for user, day in rows:
        if user is not None and day is not None:
            days.setdefault(day, set()).add(user)
    got = {r.day: r for r in events.returning_buyers(spark, data_dir).collect()}
    assert set(got) == set(days)
    for day, buyers in days.items():
        before = set().union(*(days.get(day - dt.timedelta(n), set()) for n in range(1, 8)))
        week = buyers.union(*(days.get(day - dt.timedelta(n), set()) for n in range(1, 7)))
        assert (got[day].buyers, got[day].week_buyers, got[day].returning_buyers) == (len(buyers), len(week), len(buyers & before))


def test_buyer_sketches_stay_small_and_close(spark):
    rows = spark.range(800_000).select(
        F.lit("purchase").alias("event_type"), (F.col("id") % 600_000).alias("user_id"),
        F.when(F.col("id") < 400_000, F.lit("2024-01-01")).otherwise(F.lit("2024-01-02")).cast("timestamp_ntz").alias("ts"))
    sketches = events.buyer_sketches(rows)
    assert sketches.agg(F.max(F.length("buyers"))).first()[0] < 600_000
    last = events.buyer_trend(sketches).orderBy("day").collect()[1]
    assert abs(last.buyers - 400_000) <= 8_000 and abs(last.week_buyers - 600_000) <= 12_000
    assert abs(last.returning_buyers - 200_000) <= 12_000
