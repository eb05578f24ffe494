"""Newly arrived delay files (all fields text): typed loading, validation with quarantine, schema evolution
across batches, and month-partitioned rewrites of the flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import is_int_text, is_missing_text, parse_date_code, parse_int_text
from quarry.operators.lake import append_evolving
from quarry.operators.validation import conform
from quarry.plans.flights import FLIGHT_YEAR, read_delays
from quarry.sources.files import load_table, read, write
from quarry.workspace import fresh_dir, table_path

# Declared schema of an arrival file: text as read from CSV, plus the file's name, line and arrival time.
ARRIVAL_SCHEMA = (
    "file_name STRING, line_no INT, arrived TIMESTAMP_NTZ, date STRING, delay STRING, distance STRING, "
    "origin STRING, destination STRING, carrier STRING"
)


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrived delay rows, all fields text as read from the files."""
    return load_table(spark, data_dir, "delay_arrivals")


def _duck_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END"


FLIGHTS_TEXT_LOAD_SQL = f"""
SELECT file_name, line_no, date, {_duck_int('delay')} AS delay, {_duck_int('distance')} AS distance,
       origin, destination, carrier
FROM delay_arrivals
"""


def typed_arrivals(arrivals: DataFrame) -> DataFrame:
    """Delay and distance converted from text to int once: invalid or missing text gives NULL."""
    return arrivals.select("file_name", "line_no", "date",
                           parse_int_text("delay").alias("delay"), parse_int_text("distance").alias("distance"),
                           "origin", "destination", "carrier")


def flights_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrived rows with delay and distance as integers (all other columns unchanged)."""
    return typed_arrivals(read_arrivals(spark, data_dir))


def arrival_checks(year: int = FLIGHT_YEAR):
    """Checks in order: a real date code of ``year``, three upper-case ASCII letters for both codes, and
    missing-or-valid integer text for delay and distance."""
    code = r"^[A-Z]{3}\z"
    return [
        ("bad_date", parse_date_code("date", year).isNotNull()),
        ("bad_origin", F.col("origin").rlike(code)),
        ("bad_destination", F.col("destination").rlike(code)),
        ("bad_delay", is_missing_text("delay") | is_int_text("delay")),
        ("bad_distance", is_missing_text("distance") | is_int_text("distance")),
    ]


def validated(arrivals: DataFrame) -> DataFrame:
    """Arrival rows with ``status`` and ``reason`` (first failed check)."""
    return conform(arrivals, arrival_checks())


def accepted_flights(arrivals: DataFrame) -> DataFrame:
    """Accepted arrival rows typed like the flight table (missing delay or distance gives NULL)."""
    ok = validated(arrivals).where(F.col("status") == "accepted")
    return ok.select("date", parse_int_text("delay").alias("delay"), parse_int_text("distance").alias("distance"),
                     "origin", "destination")


_DUCK_CODE = "regexp_full_match({c}, '[A-Z]{{3}}')"
_DUCK_OK_INT = f"({{c}} IS NULL OR {{c}} = '' OR ({_duck_int('{c}')}) IS NOT NULL)"
_DUCK_REASON = f"""CASE
  WHEN (CASE WHEN regexp_full_match(date, '[0-9]{{8}}') THEN try_strptime('2024' || date, '%Y%m%d%H%M') END) IS NULL
    THEN 'bad_date'
  WHEN NOT coalesce({_DUCK_CODE.format(c='origin')}, FALSE) THEN 'bad_origin'
  WHEN NOT coalesce({_DUCK_CODE.format(c='destination')}, FALSE) THEN 'bad_destination'
  WHEN NOT {_DUCK_OK_INT.replace('{c}', 'delay')} THEN 'bad_delay'
  WHEN NOT {_DUCK_OK_INT.replace('{c}', 'distance')} THEN 'bad_distance'
END"""

DELAY_ARRIVALS_VALIDATION_SQL = f"""
SELECT file_name, line_no, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM (SELECT file_name, line_no, {_DUCK_REASON} AS reason FROM delay_arrivals)
"""


def validate_to_tables(spark: SparkSession, arrivals: DataFrame, root: str) -> DataFrame:
    """Validate arrivals in one pass and write them once, partitioned by status: the ``status=accepted``
    folder is the typed flight table, ``status=rejected`` the quarantine with raw text and reason. Returns
    the written rows (file_name, line_no, status, reason) read back."""
    checked = validated(arrivals).select(
        "file_name", "line_no", "arrived", "date", "delay", "distance", "origin", "destination", "carrier",
        parse_int_text("delay").alias("delay_int"), parse_int_text("distance").alias("distance_int"),
        "reason", "status")
    write(checked, root, "parquet", partition_by=["status"])
    return read(spark, root, "parquet", schema=checked.schema)  # without rows there is no file to take it from


def flight_table(written: DataFrame) -> DataFrame:
    """The accepted rows as the typed flight table."""
    return written.where(F.col("status") == "accepted").select(
        "date", F.col("delay_int").alias("delay"), F.col("distance_int").alias("distance"), "origin", "destination")


def quarantine(written: DataFrame) -> DataFrame:
    """The rejected rows with their raw text and reason."""
    return written.where(F.col("status") == "rejected").drop("delay_int", "distance_int")


def delay_arrivals_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every arrived row with the first failed check; accepted rows go to the flight table,
    rejected rows to the quarantine, and every input row is in exactly one of them."""
    written = validate_to_tables(spark, read_arrivals(spark, data_dir), fresh_dir(spark, "arrivals_checked"))
    return written.select("file_name", "line_no", "status", "reason")


DELAY_ARRIVALS_SCHEMA_EVOLUTION_SQL = "SELECT * FROM delay_arrivals"


def delay_arrivals_schema_evolution(spark: SparkSession, data_dir: str, cutover: str = "2024-07-01") -> DataFrame:
    """Older arrivals (before ``cutover``, written without the carrier column) and newer ones (with it)
    appended to one Parquet table; read back with the merged schema, carrier NULL for the older rows."""
    arrivals = read_arrivals(spark, data_dir)
    older = arrivals.where(F.col("arrived") < F.lit(cutover).cast("timestamp_ntz")).drop("carrier")
    newer = arrivals.where(F.col("arrived") >= F.lit(cutover).cast("timestamp_ntz"))
    dst = fresh_dir(spark, "arrivals_evolving")
    src = [table_path(data_dir, "delay_arrivals")]
    write(older, dst, "parquet", sources=src)
    write(newer, dst, "parquet", mode="append", sources=src)
    return read(spark, dst, "parquet", mergeSchema="true").select(
        "file_name", "line_no", "arrived", "date", "delay", "distance", "origin", "destination", "carrier")


def stacked_batches(older: DataFrame, newer: DataFrame) -> DataFrame:
    """In-memory form of schema evolution: stack by name, missing columns NULL."""
    return append_evolving(older, newer)


# Flight table with its month folder column, read back under this schema so month stays text ("01").
PARTITIONED_FLIGHT_SCHEMA = "date STRING, delay INT, distance INT, origin STRING, destination STRING, month STRING"

_DUCK_BATCH = f"""
SELECT date, {_duck_int('delay')} AS delay, {_duck_int('distance')} AS distance, origin, destination
FROM delay_arrivals
WHERE ({_DUCK_REASON}) IS NULL AND arrived >= TIMESTAMP '2024-03-01' AND arrived < TIMESTAMP '2024-04-01'
"""

FLIGHTS_PARTITIONED_REWRITE_SQL = f"""
WITH batch AS ({_DUCK_BATCH})
SELECT date, delay, distance, origin, destination, substr(date, 1, 2) AS month FROM departure_delays
WHERE substr(date, 1, 2) IS NULL OR substr(date, 1, 2) NOT IN (SELECT DISTINCT substr(date, 1, 2) FROM batch)
UNION ALL
SELECT date, delay, distance, origin, destination, substr(date, 1, 2) AS month FROM batch
"""


def with_month(df: DataFrame) -> DataFrame:
    """Adds ``month``: the first two characters of the date code, the folder key of the flight table."""
    return df.withColumn("month", F.substring("date", 1, 2))


def flights_partitioned_rewrite(spark: SparkSession, data_dir: str, start: str = "2024-03-01",
                                end: str = "2024-04-01") -> DataFrame:
    """Write the flight table in month folders, then overwrite only the months present in a batch of
    accepted arrivals that arrived in [start, end). Untouched months are not rewritten. Both writes are
    rebalanced on the month, so each month folder holds a few files of reasonable size."""
    root = fresh_dir(spark, "flights_by_month")
    write(with_month(read_delays(spark, data_dir)), root, "parquet", partition_by=["month"], rebalance=True,
          sources=[table_path(data_dir, "departure_delays")])
    arrivals = read_arrivals(spark, data_dir).where(
        (F.col("arrived") >= F.lit(start).cast("timestamp_ntz")) & (F.col("arrived") < F.lit(end).cast("timestamp_ntz")))
    batch = with_month(accepted_flights(arrivals))
    write(batch, root, "parquet", mode="overwrite", partition_by=["month"], replace_partitions_only=True,
          rebalance=True, sources=[table_path(data_dir, "delay_arrivals")])
    return read(spark, root, "parquet", schema=PARTITIONED_FLIGHT_SCHEMA)


ARRIVAL_REJECTION_SUMMARY_SQL = f"""
SELECT CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, COUNT(*) AS rows
FROM (SELECT {_DUCK_REASON} AS reason FROM delay_arrivals) GROUP BY 1, 2
"""


def arrival_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report: arrived rows per status and rejection reason (accepted rows have a NULL reason)."""
    checked = validated(read_arrivals(spark, data_dir))
    return checked.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("rows"))


CARRIER_DELAY_TOTALS_SQL = f"""
SELECT carrier, COUNT(*) AS flights, COUNT(d) AS flights_with_delay, CAST(SUM(d) AS BIGINT) AS total_delay,
       AVG(d) AS avg_delay
FROM (SELECT DISTINCT file_name, line_no, carrier, {_duck_int('delay')} AS d
      FROM delay_arrivals WHERE ({_DUCK_REASON}) IS NULL AND carrier IS NOT NULL)
GROUP BY carrier
"""


def carrier_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, among accepted arrivals that name one (files from July 2024 on): arrival lines (copies
    of a line counted once), lines with a known delay, and their total and mean delay."""
    ok = validated(read_arrivals(spark, data_dir)).where(
        (F.col("status") == "accepted") & F.col("carrier").isNotNull())
    lines = ok.select("file_name", "line_no", "carrier", parse_int_text("delay").alias("d")).dropDuplicates(
        ["file_name", "line_no"])
    return lines.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"), F.count("d").alias("flights_with_delay"),
        F.sum("d").cast("bigint").alias("total_delay"), F.avg("d").alias("avg_delay"))


CARRIER_ON_TIME_RANKING_SQL = f"""
WITH lines AS (
  SELECT DISTINCT file_name, line_no, carrier, CAST(substr(date, 1, 2) AS INTEGER) AS month, {_duck_int('delay')} AS d
  FROM delay_arrivals WHERE ({_DUCK_REASON}) IS NULL AND carrier <> '' AND delay <> ''
), months AS (
  SELECT month, carrier, COUNT(*) AS flights, COUNT(*) FILTER (WHERE d <= 10) AS on_time_flights
  FROM lines GROUP BY month, carrier
)
SELECT month, m.carrier, carrier_name, flights, on_time_flights, on_time_flights / flights AS on_time_share,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY on_time_flights / flights DESC) AS INTEGER) AS rank
FROM months m LEFT JOIN carrier_codes c ON m.carrier = c.carrier
"""


def carrier_on_time_ranking(spark: SparkSession, data_dir: str, tolerance: int = 10) -> DataFrame:
    """Monthly league table: the share of each carrier's accepted flights that were at most ``tolerance`` minutes
    late, and its dense rank in the month. Copies of a line count once; lines without carrier or delay don't count.
    Ranks and names are added to one row per month and carrier."""
    ok = validated(read_arrivals(spark, data_dir)).where(
        (F.col("status") == "accepted") & (F.col("carrier") != "") & (F.col("delay") != ""))
    lines = ok.select("file_name", "line_no", "carrier", F.substring("date", 1, 2).cast("int").alias("month"),
                      parse_int_text("delay").alias("minutes")).dropDuplicates(["file_name", "line_no"])
    months = lines.groupBy("month", "carrier").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("minutes") <= tolerance).alias("on_time_flights"))
    shares = months.withColumn("on_time_share", F.col("on_time_flights") / F.col("flights"))
    rank = F.dense_rank().over(Window.partitionBy("month").orderBy(F.desc("on_time_share")))
    return shares.withColumn("rank", rank).join(load_table(spark, data_dir, "carrier_codes"), "carrier", "left").select(
        "month", "carrier", "carrier_name", "flights", "on_time_flights", "on_time_share", "rank")


LATE_FILE_REPORT_SQL = f"""
SELECT file_name, max(arrived) AS arrived, COUNT(DISTINCT line_no) AS lines,
       max(CASE WHEN regexp_full_match(date, '[0-9]{{8}}') THEN try_strptime('2024' || date, '%Y%m%d%H%M') END)
         AS newest_flight,
       CAST(date_diff('day', CAST(max(CASE WHEN regexp_full_match(date, '[0-9]{{8}}')
                                        THEN try_strptime('2024' || date, '%Y%m%d%H%M') END) AS DATE),
                      CAST(max(arrived) AS DATE)) AS INTEGER) AS lag_days
FROM delay_arrivals GROUP BY file_name
"""

LATE_FILE_REPORT_SQL = f"SELECT *, lag_days > 7 AS late FROM ({LATE_FILE_REPORT_SQL})"


def late_file_report(spark: SparkSession, data_dir: str, year: int = FLIGHT_YEAR, late_after_days: int = 7) -> DataFrame:
    """Pipeline monitoring: per arrival file, its arrival time, line count (copies of a line count once), the
    newest flight it carries (from the valid date codes) and how many days after that flight the file arrived;
    ``late`` marks lags of more than ``late_after_days`` days (NULL when the file has no valid date)."""
    lines = read_arrivals(spark, data_dir).groupBy("file_name", "line_no").agg(
        F.max("arrived").alias("arrived"), F.max(parse_date_code("date", year)).alias("newest_flight"))
    per_file = lines.groupBy("file_name").agg(
        F.max("arrived").alias("arrived"), F.count("line_no").alias("lines"),
        F.max("newest_flight").alias("newest_flight"))
    lag = F.datediff(F.to_date("arrived"), F.to_date("newest_flight"))
    return per_file.withColumn("lag_days", lag).withColumn("late", F.col("lag_days") > late_after_days)


_FLIGHT = ["date", "delay", "distance", "origin", "destination"]

DELAY_BOOKING_RECONCILIATION_SQL = f"""
SELECT date, delay, distance, origin, destination, CAST(SUM(a) AS BIGINT) AS arrived, CAST(SUM(b) AS BIGINT) AS booked,
       CAST(greatest(SUM(a) - SUM(b), 0) AS BIGINT) AS to_book, CAST(greatest(SUM(b) - SUM(a), 0) AS BIGINT) AS to_cancel
FROM (SELECT date, {_duck_int('delay')} AS delay, {_duck_int('distance')} AS distance, origin, destination, 1 AS a, 0 AS b
      FROM delay_arrivals WHERE ({_DUCK_REASON}) IS NULL
      UNION ALL SELECT date, delay, distance, origin, destination, 0, 1 FROM booked_delays)
GROUP BY ALL
"""


def reconcile(arrived: DataFrame, booked: DataFrame) -> DataFrame:
    """Copies of every distinct flight on either side, and how many of them to book or to cancel so that both sides agree.
    Nulls equal nulls. One aggregation over both sides: copies are counted before the shuffle, however many there are."""
    both = arrived.select(*_FLIGHT, F.lit(1).alias("a"), F.lit(0).alias("b")).union(
        booked.select(*_FLIGHT, F.lit(0), F.lit(1)))
    counts = both.groupBy(*_FLIGHT).agg(F.sum("a").alias("arrived"), F.sum("b").alias("booked"))
    missing = F.col("arrived") - F.col("booked")
    return counts.select("*", F.greatest(missing, F.lit(0)).alias("to_book"), F.greatest(-missing, F.lit(0)).alias("to_cancel"))


def delay_booking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted arrivals against the flights that a second system has booked, copy by copy."""
    return reconcile(accepted_flights(read_arrivals(spark, data_dir)), load_table(spark, data_dir, "booked_delays"))
