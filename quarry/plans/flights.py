"""Departure delays: loading, SQL and DataFrame filters, delay bands, unions, route totals with ranking,
status labels and a month pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.labels import delay_bands, on_time_status
from quarry.functions.parsing import month_of_code, parse_date_code, parse_int_text
from quarry.operators.aggregates import mean_decimal, pivot, tie_breakers
from quarry.operators.ranking import top_n_per_group
from quarry.sources.catalog import create_table_as, create_view, use_database
from quarry.sources.files import CSV_NULL, load_table, read_csv

# Declared schema of the departure-delay files; `date` stays text so its leading zero survives.
DELAY_SCHEMA = "date STRING, delay INT, distance INT, origin STRING, destination STRING"

# Origins whose routes are totalled and ranked.
LISTED_ORIGINS = ("SEA", "SFO", "JFK", "DEN", "ORD", "LAX", "ATL")

# Date codes carry no year; the flights are from this one.
FLIGHT_YEAR = 2024


def read_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delays under the declared schema."""
    return load_table(spark, data_dir, "departure_delays", DELAY_SCHEMA)


def flight_delays_load(spark: SparkSession, delays_csv: str, year: int = FLIGHT_YEAR,
                       view: str = "us_delay_flights_tbl", null_value: str | None = None) -> DataFrame:
    """Read delay CSV files (header, declared schema), replace the date code with ``flightdate`` in ``year``
    and register the rows as session view ``view``. ``null_value`` is how the files write a missing
    value; without it, empty fields are missing."""
    raw = read_csv(spark, delays_csv, DELAY_SCHEMA, header=True, null_value=null_value)
    flights = raw.withColumn("flightdate", parse_date_code("date", year)).drop("date")
    create_view(flights, view)
    return flights


def departure_delays_untyped_csv(spark: SparkSession, delays_csv: str, null_value: str = CSV_NULL,
                                 view: str = "departureDelays") -> DataFrame:
    """Read delay CSV files with a header and every column as text, turn delay and distance into integers once, and
    register the typed rows as session view ``view``. ``null_value`` is how the files write a missing value, which
    keeps it apart from empty text."""
    text = read_csv(spark, delays_csv, header=True, null_value=null_value)
    flights = text.select("date", parse_int_text("delay").alias("delay"), parse_int_text("distance").alias("distance"),
                          "origin", "destination")
    create_view(flights, view)
    return flights


# DuckDB form of the date code: eight digits, a real 2024 date and a time up to 23:59.
_DUCK_FLIGHTDATE = (
    "CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN "
    "try_strptime('2024' || date, '%Y%m%d%H%M') END"
)

FLIGHT_DELAYS_LOAD_SQL = f"""
SELECT delay, distance, origin, destination, {_DUCK_FLIGHTDATE} AS flightdate FROM departure_delays
"""

LONG_DISTANCE_FLIGHTS_SQL = """
SELECT distance, origin, destination FROM departure_delays WHERE distance > 1000 ORDER BY distance DESC
"""


def long_distance_flights_frame(flights: DataFrame, min_distance: int = 1000) -> DataFrame:
    """DataFrame form: flights longer than ``min_distance`` miles, longest first (a busy route has one
    distance, so equal distances are split over partitions by the other columns)."""
    rows = flights.select("distance", "origin", "destination").where(F.col("distance") > min_distance)
    return rows.orderBy(F.col("distance").desc(), *tie_breakers(rows, ["distance"]))


def long_distance_flights(spark: SparkSession, data_dir: str, min_distance: int = 1000,
                          view: str = "flight_distances_vw") -> DataFrame:
    """Flights longer than ``min_distance`` miles, longest first, as SQL over a session view of the delays;
    gives the same rows in the same order as ``long_distance_flights_frame``."""
    create_view(read_delays(spark, data_dir), view)
    return spark.sql(
        f"SELECT distance, origin, destination FROM {view} WHERE distance > :d "
        "ORDER BY distance DESC, origin, destination, monotonically_increasing_id()",
        args={"d": min_distance},
    )


SFO_TO_ORD_LONG_DELAYS_SQL = f"""
SELECT {_DUCK_FLIGHTDATE} AS flightdate, delay, origin, destination FROM departure_delays
WHERE origin = 'SFO' AND destination = 'ORD' AND delay > 120 ORDER BY delay DESC
"""


def sfo_to_ord_long_delays(spark: SparkSession, data_dir: str, origin: str = "SFO", destination: str = "ORD",
                           min_delay: int = 120) -> DataFrame:
    """Flights on one route delayed more than ``min_delay`` minutes, worst first. The three conditions
    reach the Parquet scan; the date code is parsed only for the rows that pass."""
    flights = read_delays(spark, data_dir).where(
        (F.col("origin") == origin) & (F.col("destination") == destination) & (F.col("delay") > min_delay))
    rows = flights.select(parse_date_code("date", FLIGHT_YEAR).alias("flightdate"), "delay", "origin", "destination")
    return rows.orderBy(F.col("delay").desc(), *tie_breakers(rows, ["delay"]))


FLIGHT_DELAY_BANDS_SQL = """
SELECT delay, origin, destination,
  CASE WHEN delay > 360 THEN 'Very Long Delays'
       WHEN delay >= 120 THEN 'Long Delays'
       WHEN delay >= 60 THEN 'Short Delays'
       WHEN delay > 0 THEN 'Tolerable Delays'
       WHEN delay = 0 THEN 'No Delays'
       ELSE 'Early' END AS FlightDelays
FROM departure_delays ORDER BY origin, delay DESC
"""


def flight_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with its delay band, ordered by origin then delay descending (a range-partitioned sort;
    a busy origin is split over several tasks by delay, and a busy (origin, delay) by destination)."""
    flights = read_delays(spark, data_dir)
    labelled = flights.select("delay", "origin", "destination", delay_bands(F.col("delay")).alias("FlightDelays"))
    return labelled.orderBy(F.col("origin").asc(), F.col("delay").desc(),
                            *tie_breakers(labelled, ["origin", "delay", "FlightDelays"]))


def early_january_condition(origin: str = "SEA", destination: str = "SFO", prefix: str = "01010"):
    """Delayed flights on one route whose date code starts with ``prefix``."""
    return ((F.col("origin") == origin) & (F.col("destination") == destination)
            & F.col("date").startswith(prefix) & (F.col("delay") > 0))


SEA_TO_SFO_EARLY_JANUARY_DELAYS_SQL = """
SELECT * FROM departure_delays
WHERE origin = 'SEA' AND destination = 'SFO' AND date LIKE '01010%' AND delay > 0
"""


def sea_to_sfo_early_january_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed SEA to SFO flights of 1 January before 10:00 (date code prefix '01010')."""
    return read_delays(spark, data_dir).where(early_january_condition())


FLIGHTS_UNION_WITH_SUBSET_SQL = f"""
SELECT * FROM ({SEA_TO_SFO_EARLY_JANUARY_DELAYS_SQL}) UNION ALL SELECT * FROM ({SEA_TO_SFO_EARLY_JANUARY_DELAYS_SQL})
"""


def flights_union_with_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delays with the early-January subset appended by position (duplicates kept), queried with the
    subset's condition. The filter is pushed through the union into both scans."""
    flights = read_delays(spark, data_dir)
    combined = flights.union(flights.where(early_january_condition()))
    return combined.where(early_january_condition())


ROUTE_DELAY_TOTALS_SQL = """
SELECT origin, destination, CAST(SUM(delay) AS BIGINT) AS totaldelays FROM departure_delays
WHERE origin IN ('SEA','SFO','JFK','DEN','ORD','LAX','ATL') GROUP BY origin, destination
"""


def route_totals(flights: DataFrame, origins=LISTED_ORIGINS) -> DataFrame:
    """Total delay per (origin, destination) for the listed origins (partial sums per task first)."""
    return (flights.where(F.col("origin").isin(list(origins)))
            .groupBy("origin", "destination").agg(F.sum("delay").alias("totaldelays")))


def route_delay_totals(spark: SparkSession, data_dir: str, database: str = "learn_spark_db",
                       table: str = "departurewindow") -> DataFrame:
    """Route totals for the listed origins, materialised with CREATE TABLE ... AS SELECT over a session view
    of the delays (replacing an earlier table) and read back. The result reads that table, so it can't be used
    any more once the job has run again under the same table name."""
    name = f"{use_database(spark, database)}.{table}"
    create_view(read_delays(spark, data_dir), "departure_delays_vw")
    args = {f"o{i}": o for i, o in enumerate(LISTED_ORIGINS)}
    markers = ", ".join(f":{k}" for k in args)
    create_table_as(spark, name, f"""
        SELECT origin, destination, SUM(delay) AS totaldelays
        FROM departure_delays_vw
        WHERE origin IN ({markers})
        GROUP BY origin, destination""", args=args)
    return spark.table(name)


TOP_DESTINATIONS_BY_DELAY_SQL = f"""
SELECT origin, destination, totaldelays AS TotalDelays, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, dense_rank() OVER (PARTITION BY origin ORDER BY totaldelays DESC NULLS LAST) AS rnk
  FROM ({ROUTE_DELAY_TOTALS_SQL})) WHERE rnk <= 3
"""


def top_destinations_by_delay(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per listed origin, destinations within the top ``n`` dense ranks of total delay (ties share a rank)."""
    totals = route_totals(read_delays(spark, data_dir)).withColumnRenamed("totaldelays", "TotalDelays")
    return top_n_per_group(totals, ["origin"], [F.col("TotalDelays").desc_nulls_last()], n, "rank")


SEA_TO_SFO_FLIGHT_STATUS_SQL = """
SELECT date, distance, origin, destination,
       CASE WHEN delay <= 10 THEN 'on-time' ELSE 'delayed' END AS flight_status
FROM departure_delays
WHERE origin = 'SEA' AND destination = 'SFO' AND date LIKE '01010%' AND delay > 0
"""


def sea_to_sfo_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early-January SEA to SFO flights labelled on-time or delayed; the delay is dropped and the status
    column renamed."""
    subset = sea_to_sfo_early_january_delays(spark, data_dir)
    labelled = subset.withColumn("Flight_Status", on_time_status(F.col("delay")))
    return labelled.drop("delay").withColumnRenamed("Flight_Status", "flight_status")


_DUCK_MONTH = "CASE WHEN regexp_matches(date, '^[0-9]{2}') THEN CAST(substr(date, 1, 2) AS INTEGER) END"

SEA_MONTHLY_DELAY_PIVOT_SQL = f"""
WITH m AS (SELECT destination, delay, {_DUCK_MONTH} AS month FROM departure_delays WHERE origin = 'SEA')
SELECT destination,
  CAST(round(SUM(delay) FILTER (WHERE month = 1)::DECIMAL(38,6) / COUNT(delay) FILTER (WHERE month = 1), 2)
       AS DECIMAL(10,2)) AS JAN_AvgDelay,
  MAX(delay) FILTER (WHERE month = 1) AS JAN_MaxDelay,
  CAST(round(SUM(delay) FILTER (WHERE month = 2)::DECIMAL(38,6) / COUNT(delay) FILTER (WHERE month = 2), 2)
       AS DECIMAL(10,2)) AS FEB_AvgDelay,
  MAX(delay) FILTER (WHERE month = 2) AS FEB_MaxDelay
FROM m GROUP BY destination
"""


def sea_monthly_delay_pivot(spark: SparkSession, data_dir: str, origin: str = "SEA") -> DataFrame:
    """Per destination from ``origin``: mean (exact, rounded half away from zero to two decimals) and
    maximum delay in January and February, one column per month and measure."""
    flights = read_delays(spark, data_dir).where(F.col("origin") == origin)
    monthly = flights.select("destination", "delay", month_of_code("date").alias("month"))
    wide = pivot(monthly, ["destination"], "month", [1, 2], ["JAN", "FEB"], {
        "s": F.sum("delay"), "n": F.count("delay"), "MaxDelay": F.max("delay"),
    })
    return wide.select(
        "destination",
        mean_decimal(F.col("JAN_s"), F.col("JAN_n")).alias("JAN_AvgDelay"), "JAN_MaxDelay",
        mean_decimal(F.col("FEB_s"), F.col("FEB_n")).alias("FEB_AvgDelay"), "FEB_MaxDelay",
    )


def route_delay_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per route: flights, flights with a delay, and the approximate median and 90th percentile delay.

    Percentiles come from a mergeable quantile sketch per task (``percentile_approx``), so a route holding a
    large share of the flights needs bounded memory; the rank error is at most 1/``accuracy`` of its rows.
    """
    flights = read_delays(spark, data_dir)
    per_route = flights.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("delay").alias("flights_with_delay"),
        F.percentile_approx("delay", [0.5, 0.9], accuracy).alias("_q"),  # one sketch serves both
    )
    return per_route.select("origin", "destination", "flights", "flights_with_delay",
                            F.col("_q")[0].alias("median_delay"), F.col("_q")[1].alias("p90_delay"))


DELAYS_BY_DEPARTURE_HOUR_SQL = f"""
SELECT CAST(hour({_DUCK_FLIGHTDATE}) AS INTEGER) AS hour, COUNT(*) AS flights, AVG(delay) AS avg_delay,
       COUNT(*) FILTER (WHERE delay > 15) AS delayed_over_15
FROM departure_delays WHERE {_DUCK_FLIGHTDATE} IS NOT NULL GROUP BY 1
"""


def delays_by_departure_hour(spark: SparkSession, data_dir: str, late_after: int = 15) -> DataFrame:
    """Flights, mean delay and flights more than ``late_after`` minutes late per hour of the day, from the
    date codes that name a real time (others are left out)."""
    flights = read_delays(spark, data_dir)
    hours = flights.select(F.hour(parse_date_code("date", FLIGHT_YEAR)).alias("hour"), "delay") \
        .where(F.col("hour").isNotNull())
    return hours.groupBy("hour").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("avg_delay"),
        F.count(F.when(F.col("delay") > late_after, True)).alias(f"delayed_over_{late_after}"))


ORIGIN_DELAY_ROLLING_WEEK_SQL = f"""
WITH days AS (
  SELECT origin, CAST({_DUCK_FLIGHTDATE} AS DATE) AS day, COUNT(*) AS flights, SUM(delay) AS total
  FROM departure_delays WHERE delay IS NOT NULL AND {_DUCK_FLIGHTDATE} IS NOT NULL GROUP BY 1, 2
)
SELECT origin, day, flights, total / flights AS mean_delay, CAST(SUM(flights) OVER week AS BIGINT) AS week_flights,
       SUM(total) OVER week / SUM(flights) OVER week AS week_mean_delay
FROM days WINDOW week AS (PARTITION BY origin ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def origin_delay_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean delay per origin and day, beside those of the seven calendar days that end with it, each
    flight weighing the same. Flights without a delay or a real date are left out. The window goes over one row per
    day, so a busy origin is no larger there."""
    flights = read_delays(spark, data_dir).where(F.col("delay").isNotNull())
    days = (flights.select("origin", F.to_date(parse_date_code("date", FLIGHT_YEAR)).alias("day"), "delay")
            .where(F.col("day").isNotNull()).groupBy("origin", "day")
            .agg(F.count(F.lit(1)).alias("flights"), F.sum("delay").alias("total")))
    week = Window.partitionBy("origin").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    sums = days.withColumns({"week_flights": F.sum("flights").over(week), "week_total": F.sum("total").over(week)})
    return sums.select("origin", "day", "flights", (F.col("total") / F.col("flights")).alias("mean_delay"),
                       "week_flights", (F.col("week_total") / F.col("week_flights")).alias("week_mean_delay"))


ROUTE_ON_TIME_RATE_BY_MONTH_SQL = f"""
SELECT origin, destination, {_DUCK_MONTH} AS month, COUNT(delay) AS flights_with_delay,
       COUNT(*) FILTER (WHERE delay <= 10) AS on_time,
       CASE WHEN COUNT(delay) > 0
            THEN CAST(round(100.0 * (COUNT(*) FILTER (WHERE delay <= 10)) / COUNT(delay), 2) AS DOUBLE) END
         AS on_time_pct
FROM departure_delays WHERE {_DUCK_MONTH} BETWEEN 1 AND 12 GROUP BY 1, 2, 3
"""


def route_on_time_rate_by_month(spark: SparkSession, data_dir: str, tolerance: int = 10) -> DataFrame:
    """Punctuality per route and month: flights with a known delay, how many were at most ``tolerance``
    minutes late, and that share as a percentage (NULL when no delay is known). Months come from the date
    code; codes without a month 1-12 are left out."""
    flights = read_delays(spark, data_dir).select("origin", "destination", "delay",
                                                  month_of_code("date").alias("month"))
    per = (flights.where(F.col("month").between(1, 12))
           .groupBy("origin", "destination", "month")
           .agg(F.count("delay").alias("flights_with_delay"),
                F.count(F.when(F.col("delay") <= tolerance, True)).alias("on_time")))
    return per.withColumn("on_time_pct", F.when(
        F.col("flights_with_delay") > 0,
        F.round(F.col("on_time") * 100.0 / F.col("flights_with_delay"), 2)))
