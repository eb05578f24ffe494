"""Visits from a stream of events against visits of the whole table taken at once. The events are made up."""

import datetime as dt
import random

import pytest

from quarry.streaming import sessions

SCHEMA = "event_id long, user_id long, ts timestamp_ntz, event_type string"


def visits_at_once(rows):
    by_user = {}
    for event_id, user, ts, _ in set(rows):
        if user is not None and ts is not None:
            by_user.setdefault(user, []).append(ts)
    found = []
    for user, times in by_user.items():
        times.sort()
        start, count = times[0], 0
        for time, following in zip(times, [*times[1:], None]):
            count += 1
            if following is None or following - time > dt.timedelta(minutes=30):
                found.append((user, start, time, count))
                start, count = following, 0
    return sorted(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_stream_equals_whole_table(spark, tmp_path, seed):
    """Events in any order over several runs, with copies in the same and in later runs."""
    pick, start = random.Random(seed), dt.datetime(2024, 3, 31, 23)
    rows = [(i, pick.choice([1, 2, 3, None]), start + dt.timedelta(minutes=10 * pick.randrange(300)), "view") for i in range(250)]
    rows += [(999, 1, None, "view"), *pick.sample(rows, 40)]
    pick.shuffle(rows)
    source, slots, checkpoint = (str(tmp_path / x) for x in ("source", "slots", "checkpoint"))
    for part in range(3):
        spark.createDataFrame(rows[part::3], SCHEMA).coalesce(2).write.mode("append").parquet(source)
        sessions.run_visit_stream(spark, source, SCHEMA, slots, checkpoint, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in sessions.read_visits(spark, slots).collect())
    assert got == visits_at_once(rows)


def test_pause_of_exactly_thirty_minutes_goes_on(spark):
    start = dt.datetime(2024, 1, 1, 0, 10)
    times = [start, start + dt.timedelta(minutes=30), start + dt.timedelta(minutes=60, microseconds=1)]
    events = spark.createDataFrame([(i, 1, t, "view") for i, t in enumerate(times)], SCHEMA)
    assert [r.events for r in sessions.visits(sessions.slots(events)).orderBy("session_start").collect()] == [2, 1]
