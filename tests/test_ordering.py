"""Ordered results: the order each job promises, checked on the collected rows."""

from pyspark.sql import functions as F

from quarry.plans import blogs, candy, fire_calls, flights
from tests.helpers import plan_text


def _desc_nulls_last(values):
    present = [v for v in values if v is not None]
    return present == sorted(present, reverse=True) and values[len(present):] == [None] * (len(values) - len(present))


def test_sql_and_dataframe_forms_agree_in_order(spark, odd):
    sql_rows = [tuple(r) for r in flights.long_distance_flights(spark, odd).collect()]
    frame_rows = [tuple(r) for r in flights.long_distance_flights_frame(flights.read_delays(spark, odd)).collect()]
    assert sql_rows == frame_rows
    assert [r[0] for r in sql_rows] == sorted((r[0] for r in sql_rows), reverse=True)


def test_delay_bands_order(spark, odd):
    rows = flights.flight_delay_bands(spark, odd).collect()
    keys = [(r.origin, -(r.delay if r.delay is not None else -10**9)) for r in rows]
    assert keys == sorted(keys)


def test_worst_first_and_largest_first(spark, odd):
    assert _desc_nulls_last([r.delay for r in flights.sfo_to_ord_long_delays(spark, odd).collect()])
    assert _desc_nulls_last([r.Total for r in candy.candy_totals_for_state(spark, odd).collect()])
    assert _desc_nulls_last([r["count"] for r in fire_calls.fire_call_type_counts(spark, odd).collect()])
    ids = [r.ID for r in blogs.blogs_by_id_descending(spark, odd).collect()]
    assert ids == sorted(ids, reverse=True)


def test_years_ascending_with_null_first(spark, odd):
    years = [r.year for r in fire_calls.fire_call_years(spark, odd).collect()]
    assert years[0] is None and years[1:] == sorted(years[1:])


def test_top_types_are_unique_and_ordered(spark, odd):
    rows = [(r["count"], r.CallType) for r in fire_calls.top_fire_call_types(spark, odd).collect()]
    assert len(rows) == 10
    assert rows == sorted(rows, key=lambda x: (-x[0], x[1]))


def test_filters_reach_the_scan(spark, odd):
    plan = plan_text(flights.sfo_to_ord_long_delays(spark, odd))
    assert "PushedFilters: [IsNotNull(origin), IsNotNull(destination), IsNotNull(delay), EqualTo(origin,SFO)" in plan
    assert "ReadSchema: struct<date:string,delay:int,origin:string,destination:string>" in plan
    assert "BroadcastHashJoin" not in plan_text(flights.flights_union_with_subset(spark, odd))
    union_plan = plan_text(flights.flights_union_with_subset(spark, odd))
    assert union_plan.count("EqualTo(origin,SEA)") == 2


def test_rank_limit_before_shuffle(spark, odd):
    assert "WindowGroupLimit" in plan_text(flights.top_destinations_by_delay(spark, odd))


def test_hot_key_sort_spreads_ties(spark):
    # Made-up rows: one key value held by every row, which a plain range sort would put in one partition.
    from quarry.operators.aggregates import tie_breakers

    df = spark.range(20000).select(F.lit("ATL").alias("origin"), F.lit(5).alias("delay"), "id")
    spread = df.repartitionByRange(8, "origin", "delay", *tie_breakers(df, ["origin", "delay"]))
    sizes = [r["n"] for r in spread.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) > 1 and max(sizes) < 20000
    copies = df.drop("id").repartition(4)  # 20000 identical rows
    spread = copies.repartitionByRange(8, "origin", "delay", *tie_breakers(copies, ["origin", "delay"]))
    sizes = [r["n"] for r in spread.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) > 1 and max(sizes) < 20000


def test_only_needed_columns_are_read(spark, odd):
    assert "ReadSchema: struct<CallType:string>" in plan_text(fire_calls.fire_call_type_list(spark, odd))
    assert "ReadSchema: struct<NumAlarms:int,Delay:float>" in plan_text(fire_calls.fire_alarm_delay_summary(spark, odd))
    assert "ReadSchema: struct<ID:bigint,Campaigns:array<string>>" in plan_text(blogs.blog_campaign_counts(spark, odd))


def test_broadcast_keeps_flights_unshuffled(spark, odd):
    from quarry.plans import airports

    plan = plan_text(airports.flights_with_both_cities(spark, odd))
    assert plan.count("BroadcastHashJoin LeftOuter BuildRight") == 2
    assert "Exchange hashpartitioning" not in plan  # the only exchanges carry the airport list
