"""Jobs over the table folder compared with their reference SQL in DuckDB, on the regular tables and on the
copy with NULLs, repeated rows and repeated keys."""

import pytest

from quarry.plans import airports, arrivals, blogs, candy, fire_calls, flights, loans, temperatures
from tests.helpers import assert_same_rows

JOBS = [
    (candy.candy_totals_for_state, candy.CANDY_TOTALS_FOR_STATE_SQL),
    (fire_calls.fire_calls_non_medical, fire_calls.FIRE_CALLS_NON_MEDICAL_SQL),
    (fire_calls.fire_call_type_distinct_count, fire_calls.FIRE_CALL_TYPE_DISTINCT_COUNT_SQL),
    (fire_calls.fire_call_type_list, fire_calls.FIRE_CALL_TYPE_LIST_SQL),
    (fire_calls.fire_long_response_delays, fire_calls.FIRE_LONG_RESPONSE_DELAYS_SQL),
    (fire_calls.fire_call_timestamps, fire_calls.FIRE_CALL_TIMESTAMPS_SQL),
    (fire_calls.fire_call_years, fire_calls.FIRE_CALL_YEARS_SQL),
    (fire_calls.fire_call_type_counts, fire_calls.FIRE_CALL_TYPE_COUNTS_SQL),
    (fire_calls.fire_alarm_delay_summary, fire_calls.FIRE_ALARM_DELAY_SUMMARY_SQL),
    (fire_calls.fire_mean_delay_by_call_type, fire_calls.FIRE_MEAN_DELAY_BY_CALL_TYPE_SQL),
    (fire_calls.fire_mean_delay_from_partials, fire_calls.FIRE_MEAN_DELAY_FROM_PARTIALS_SQL),
    (fire_calls.top_fire_call_types, fire_calls.TOP_FIRE_CALL_TYPES_SQL),
    (fire_calls.fire_calls_by_year_and_type, fire_calls.FIRE_CALLS_BY_YEAR_AND_TYPE_SQL),
    (blogs.blog_hits_doubled, blogs.BLOG_HITS_DOUBLED_SQL),
    (blogs.blog_big_hitters, blogs.BLOG_BIG_HITTERS_SQL),
    (blogs.blog_author_ids, blogs.BLOG_AUTHOR_IDS_SQL),
    (blogs.blogs_by_id_descending, blogs.BLOGS_BY_ID_DESCENDING_SQL),
    (blogs.blog_campaign_counts, blogs.BLOG_CAMPAIGN_COUNTS_SQL),
    (flights.long_distance_flights, flights.LONG_DISTANCE_FLIGHTS_SQL),
    (flights.sfo_to_ord_long_delays, flights.SFO_TO_ORD_LONG_DELAYS_SQL),
    (flights.flight_delay_bands, flights.FLIGHT_DELAY_BANDS_SQL),
    (flights.sea_to_sfo_early_january_delays, flights.SEA_TO_SFO_EARLY_JANUARY_DELAYS_SQL),
    (flights.flights_union_with_subset, flights.FLIGHTS_UNION_WITH_SUBSET_SQL),
    (flights.route_delay_totals, flights.ROUTE_DELAY_TOTALS_SQL),
    (flights.top_destinations_by_delay, flights.TOP_DESTINATIONS_BY_DELAY_SQL),
    (flights.sea_to_sfo_flight_status, flights.SEA_TO_SFO_FLIGHT_STATUS_SQL),
    (flights.sea_monthly_delay_pivot, flights.SEA_MONTHLY_DELAY_PIVOT_SQL),
    (temperatures.temperatures_fahrenheit, temperatures.TEMPERATURES_FAHRENHEIT_SQL),
    (temperatures.temperatures_above_38, temperatures.TEMPERATURES_ABOVE_38_SQL),
    (temperatures.temperatures_contain_38, temperatures.TEMPERATURES_CONTAIN_38_SQL),
    (temperatures.temperatures_mean_fahrenheit, temperatures.TEMPERATURES_MEAN_FAHRENHEIT_SQL),
    (temperatures.temperature_elements, temperatures.TEMPERATURE_ELEMENTS_SQL),
    (temperatures.temperature_array_summary, temperatures.TEMPERATURE_ARRAY_SUMMARY_SQL),
    (airports.flights_with_origin_city, airports.FLIGHTS_WITH_ORIGIN_CITY_SQL),
    (airports.flights_with_both_cities, airports.FLIGHTS_WITH_BOTH_CITIES_SQL),
    (airports.airports_with_departure_counts, airports.AIRPORTS_WITH_DEPARTURE_COUNTS_SQL),
    (airports.airports_vs_origins_full, airports.AIRPORTS_VS_ORIGINS_FULL_SQL),
    (airports.origin_month_grid, airports.ORIGIN_MONTH_GRID_SQL),
    (airports.airports_with_departures, airports.AIRPORTS_WITH_DEPARTURES_SQL),
    (airports.flights_with_unknown_airports, airports.FLIGHTS_WITH_UNKNOWN_AIRPORTS_SQL),
    (loans.loans_joined_to_changes, loans.LOANS_JOINED_TO_CHANGES_SQL),
    (loans.loans_to_lake_table, loans.LOANS_TO_LAKE_TABLE_SQL),
    (loans.loans_state_update, loans.LOANS_STATE_UPDATE_SQL),
    (loans.loans_delete_paid_off, loans.LOANS_DELETE_PAID_OFF_SQL),
    (loans.loans_merge_changes, loans.LOANS_MERGE_CHANGES_SQL),
    (loans.loans_as_of_version, loans.LOANS_AS_OF_VERSION_SQL),
    (loans.loans_rollback_changes, loans.LOANS_ROLLBACK_CHANGES_SQL),
    (arrivals.flights_text_load, arrivals.FLIGHTS_TEXT_LOAD_SQL),
    (arrivals.delay_arrivals_validation, arrivals.DELAY_ARRIVALS_VALIDATION_SQL),
    (arrivals.delay_arrivals_schema_evolution, arrivals.DELAY_ARRIVALS_SCHEMA_EVOLUTION_SQL),
    (arrivals.flights_partitioned_rewrite, arrivals.FLIGHTS_PARTITIONED_REWRITE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_job_matches_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_route_percentiles_against_exact_ranks(spark, odd):
    """The approximate percentiles lie within the sketch's rank error of the exact ones."""
    import duckdb

    got = {(r.origin, r.destination): r for r in flights.route_delay_percentiles(spark, odd).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT origin, destination, COUNT(*) AS flights, list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))
        FROM read_parquet('{odd}/departure_delays.parquet') GROUP BY 1, 2""").fetchall()
    assert len(rows) == len(got)
    for origin, destination, n, delays in rows:
        delays = delays or []
        r = got[(origin, destination)]
        assert r.flights == n and r.flights_with_delay == len(delays)
        for q, value in ((0.5, r.median_delay), (0.9, r.p90_delay)):
            if not delays:
                assert value is None
                continue
            slack = max(1, int(len(delays) / 10000) + 1)
            rank = delays.index(value) if value in delays else -1
            target = int(q * len(delays))
            lo, hi = delays[max(0, target - slack - 1)], delays[min(len(delays) - 1, target + slack)]
            assert rank >= 0 and lo <= value <= hi


def test_neighborhood_response_against_exact(spark, odd):
    """Counts and means are exact; the 90th percentile is a value of the group near the exact rank."""
    import duckdb

    got = {(r.Neighborhood, r.year): r for r in fire_calls.fire_response_by_neighborhood(spark, odd).collect()}
    con = duckdb.connect()
    year = fire_calls._DUCK_DATE.format(c="CallDate")
    rows = con.execute(f"""
        SELECT Neighborhood, CAST(year({year}) AS INTEGER) AS y, COUNT(*), AVG(Delay),
               list_sort(list(Delay) FILTER (WHERE Delay IS NOT NULL))
        FROM read_parquet('{odd}/fire_calls.parquet') GROUP BY 1, 2""").fetchall()
    assert len(rows) == len(got)
    for hood, year_, n, mean, delays in rows:
        r = got[(hood, year_)]
        assert r.dispatches == n
        assert (r.avg_delay is None and mean is None) or abs(r.avg_delay - mean) <= 1e-6 * max(1.0, abs(mean))
        delays = delays or []
        if not delays:
            assert r.p90_delay is None
            continue
        target = int(0.9 * len(delays))
        slack = int(len(delays) / 10000) + 2
        lo, hi = delays[max(0, target - slack)], delays[min(len(delays) - 1, target + slack)]
        assert lo <= r.p90_delay <= hi
