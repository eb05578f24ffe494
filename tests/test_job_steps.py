"""Steps that jobs take beside the rows they return, and jobs that SQL can't state."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from quarry.plans import airports, arrivals, candy, flights, hubs, loans
from quarry.sources.files import load_table, write
from quarry.workspace import fresh_dir
from tests.helpers import plan_text


def test_empty_batch_is_validated(spark, odd):
    none = arrivals.read_arrivals(spark, odd).limit(0)
    written = arrivals.validate_to_tables(spark, none, fresh_dir(spark, "test-empty"))
    assert written.count() == 0 and "status" in written.columns


def test_copies_of_a_line_count_once_in_the_file_report(spark):
    root = fresh_dir(spark, "test-report")
    # made-up lines of one arrival file, one of them delivered twice
    rows = spark.createDataFrame([("f1", 1, "01010900"), ("f1", 1, "01010900"), ("f1", 2, "01020900")],
                                 "file_name string, line_no int, date string")
    rows.withColumn("arrived", F.expr("timestamp_ntz'2024-01-20 00:00:00'")).write.parquet(f"{root}/delay_arrivals.parquet")
    (report,) = arrivals.late_file_report(spark, root).collect()
    assert report.lines == 2 and report.lag_days == 18 and report.late


def test_candy_totals_report_their_row_count(spark, odd):
    folder = fresh_dir(spark, "test-candy")
    write(load_table(spark, odd, "candy_counts"), folder, "csv")
    report = Observation("totals")
    rows = candy.candy_totals_by_state_color(spark, folder, report).collect()
    assert report.get["rows"] == len(rows) > 0


def test_long_distance_flights_leave_the_delay_view_alone(spark, odd):
    folder = fresh_dir(spark, "test-delays")
    write(load_table(spark, odd, "departure_delays"), folder, "csv")
    flights.flight_delays_load(spark, folder)
    flights.long_distance_flights(spark, odd)
    assert "flightdate" in spark.table("us_delay_flights_tbl").columns


def test_untyped_csv_gives_every_value_back(spark):
    folder = fresh_dir(spark, "test-untyped")
    rows = [("01010900", -5, 100, "ATL", "SFO "), (None, None, None, "", "sea"), ("", 0, 7, " A,\"B\"", "x")]
    write(spark.createDataFrame(rows, flights.DELAY_SCHEMA), folder, "csv", nullValue=r"\N")
    got = flights.departure_delays_untyped_csv(spark, folder)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)
    assert spark.table("departureDelays").count() == 3


@pytest.mark.parametrize("job", [loans.loans_rollback_applied, lambda s, d: loans.merge_feed(
    loans.read_loans(s, d), loans.read_changes(s, d))], ids=["rollback", "merge"])
def test_change_feed_is_scanned_once(spark, odd, job):
    plan = plan_text(job(spark, odd))
    assert sum("loan_changes.parquet" in line for line in plan.splitlines() if line.startswith("Location")) == 1


def test_airport_joins_start_no_job(spark, odd):
    spark.sparkContext.setJobGroup("building", "building")
    try:
        load_table(spark, odd, "departure_delays")
        known = len(spark.sparkContext.statusTracker().getJobIdsForGroup("building"))
        frame = flights.read_delays(spark, odd).join(airports.read_airports(spark, odd).select("IATA"), F.lit(True))
        per_frame = len(spark.sparkContext.statusTracker().getJobIdsForGroup("building")) - known
        assert frame is not None
        airports.flights_with_unknown_airports(spark, odd)
        after = len(spark.sparkContext.statusTracker().getJobIdsForGroup("building"))
        assert after - known - per_frame <= per_frame  # only what reading the two tables' schemas takes
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def _solved(pairs: list[tuple[str, str]]) -> dict[str, float]:
    names = sorted({x for p in pairs for x in p})
    n = len(names)
    moves = np.zeros((n, n))
    for a, b in pairs:
        moves[names.index(a), names.index(b)] += 1
    sums = moves.sum(1, keepdims=True)
    moves = np.where(sums > 0, moves / np.maximum(sums, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * moves.T, np.full(n, 0.15 / n))))


def test_hub_scores_solve_their_equations(spark, odd):
    cases = [[("A", "B"), ("A", "B"), ("B", "C"), ("A", "A"), ("D", "A")], [("A", "B")],
             [(r.origin, r.destination) for r in flights.read_delays(spark, odd).collect()]]
    for pairs in cases:
        got = {r.airport: r.score for r in hubs.hub_scores(
            spark.createDataFrame(pairs, "origin string, destination string")).collect()}
        wanted = _solved(pairs)
        assert got.keys() == wanted.keys()
        assert all(abs(got[k] - v) <= 1e-4 * v for k, v in wanted.items())
    assert hubs.hub_scores(spark.createDataFrame([], "origin string, destination string")).count() == 0
