"""Laws between jobs: different strategies or routes to the same answer give the same rows."""

from pyspark.sql import functions as F

from quarry.operators.joins import join
from quarry.plans import candy, cubes, fire_calls, flights, loans
from quarry.sources.files import load_table
from tests.helpers import spark_rows


def test_join_strategies_agree(spark, odd):
    flights_df = flights.read_delays(spark, odd)
    airports = load_table(spark, odd, "airport_codes").select(F.col("IATA").alias("origin"), "City")
    results = [sorted(spark_rows(join(flights_df, airports, "origin", how, strategy=s)), key=repr)
               for how in ("inner", "left", "semi", "anti") for s in (None, "merge")]
    for i in range(0, len(results), 2):
        assert results[i] == results[i + 1]


def test_mean_from_partials_equals_direct_mean(spark, odd):
    direct = {r.CallType: r.avg_delay for r in fire_calls.fire_mean_delay_by_call_type(spark, odd).collect()}
    merged = {r.CallType: r.avg_delay for r in fire_calls.fire_mean_delay_from_partials(spark, odd).collect()}
    assert direct.keys() == merged.keys()
    for k, v in direct.items():
        assert (v is None and merged[k] is None) or abs(v - merged[k]) <= 1e-9 * max(1.0, abs(v))


def test_cube_functions_agree_with_native(spark, odd):
    sql_udf = sorted(spark_rows(cubes.range_cubes_sql_udf(spark, odd)))
    vectorized = sorted(spark_rows(cubes.range_cubes_vectorized_udf(spark, odd)))
    native = sorted(spark_rows(cubes.distinct_counts(spark, odd).select("id", F.col("id") * F.col("id") * F.col("id"))))
    assert sql_udf == vectorized == native
    every_row = cubes.null_safe_cube_udf(spark, odd)
    native_cube = F.col("Count").cast("bigint") * F.col("Count") * F.col("Count")
    assert every_row.where(~F.col("cubed").eqNullSafe(native_cube)).count() == 0


def test_merging_twice_changes_nothing(spark, odd):
    changes = loans.read_changes(spark, odd)
    once = loans.merge_feed(loans.read_loans(spark, odd), changes)
    twice = loans.merge_feed(once, changes)
    assert sorted(spark_rows(once), key=repr) == sorted(spark_rows(twice), key=repr)
    assert sorted(spark_rows(once), key=repr) == sorted(spark_rows(loans.loans_state_at(spark, odd, None)), key=repr)


def test_state_totals_are_rows_of_all_totals(spark, odd):
    counts = load_table(spark, odd, "candy_counts")
    everywhere = {(r.State, r.Color): r.Total for r in candy.totals_by_state_color(counts).collect()}
    for r in candy.candy_totals_for_state(spark, odd).collect():
        assert everywhere[(r.State, r.Color)] == r.Total
    assert sum(v for v in everywhere.values() if v is not None) == counts.agg(F.sum("Count")).first()[0]


def test_union_doubles_the_subset(spark, odd):
    subset = spark_rows(flights.sea_to_sfo_early_january_delays(spark, odd))
    combined = spark_rows(flights.flights_union_with_subset(spark, odd))
    assert sorted(combined, key=repr) == sorted(subset + subset, key=repr)


def test_accepted_plus_rejected_is_the_input(spark, odd):
    from quarry.plans import arrivals
    from quarry.workspace import fresh_dir

    raw = arrivals.read_arrivals(spark, odd)
    written = arrivals.validate_to_tables(spark, raw, fresh_dir(spark, "test_validation"))
    typed, rejected = arrivals.flight_table(written), arrivals.quarantine(written)
    assert typed.count() + rejected.count() == raw.count()
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["string", "int", "int", "string", "string"]
    assert rejected.where("reason IS NULL").count() == 0
    assert sorted(spark_rows(typed), key=repr) == sorted(spark_rows(arrivals.accepted_flights(raw)), key=repr)
