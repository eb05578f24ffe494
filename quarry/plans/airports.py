"""Flights joined with the airport list: enrichment, departures per airport, set comparisons, a month grid
and data-quality checks.

The airport list is small, so Spark broadcasts it while its size in bytes stays below the session's threshold;
the flight table, the large and skewed side (one origin can hold a large share of the rows), is then never
shuffled for these joins. Where flights are only counted per airport, they are aggregated first (partially inside each task),
so only one row per code reaches the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import month_of_code
from quarry.operators.joins import join
from quarry.plans.flights import read_delays
from quarry.sources.files import load_table


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport list (City, State, Country, IATA)."""
    return load_table(spark, data_dir, "airport_codes")


FLIGHTS_WITH_ORIGIN_CITY_SQL = """
SELECT f.*, a.City, a.State FROM departure_delays f JOIN airport_codes a ON f.origin = a.IATA
"""


def flights_with_origin_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight paired with each airport row of its origin code (inner join)."""
    airports = read_airports(spark, data_dir).select(F.col("IATA").alias("origin"), "City", "State")
    flights = read_delays(spark, data_dir)
    return join(flights, airports, "origin").select(*flights.columns, "City", "State")


FLIGHTS_WITH_BOTH_CITIES_SQL = """
SELECT f.*, o.City AS origin_city, d.City AS destination_city
FROM departure_delays f
LEFT JOIN airport_codes o ON f.origin = o.IATA
LEFT JOIN airport_codes d ON f.destination = d.IATA
"""


def flights_with_both_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with the cities of its origin and destination, keeping flights without a match."""
    airports = read_airports(spark, data_dir).select("IATA", "City")
    origins = airports.select(F.col("IATA").alias("origin"), F.col("City").alias("origin_city"))
    dests = airports.select(F.col("IATA").alias("destination"), F.col("City").alias("destination_city"))
    flights = read_delays(spark, data_dir)
    return (flights.join(origins, "origin", "left").join(dests, "destination", "left")
            .select(*flights.columns, "origin_city", "destination_city"))


def departures_per_origin(flights: DataFrame) -> DataFrame:
    """Flight rows per origin code (map-side partial counts, then one row per code)."""
    return flights.groupBy("origin").agg(F.count(F.lit(1)).alias("departures"))


AIRPORTS_WITH_DEPARTURE_COUNTS_SQL = """
SELECT a.City, a.State, a.Country, a.IATA, coalesce(c.n, 0) AS departures
FROM airport_codes a
LEFT JOIN (SELECT origin, COUNT(*) AS n FROM departure_delays GROUP BY origin) c ON a.IATA = c.origin
"""


def airports_with_departure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport row with the number of flights departing from its code, 0 when none."""
    airports = read_airports(spark, data_dir)
    counts = departures_per_origin(read_delays(spark, data_dir))
    # The counts side has one row per origin code; adaptive execution broadcasts it when its measured
    # shuffle size is small. The airport rows are the preserved side, so they cannot be the broadcast side.
    joined = airports.join(counts, airports["IATA"] == counts["origin"], "left")
    return joined.select("City", "State", "Country", "IATA",
                         F.coalesce(F.col("departures"), F.lit(0).cast("bigint")).alias("departures"))


AIRPORTS_VS_ORIGINS_FULL_SQL = """
SELECT coalesce(a.code, f.code) AS code, a.code IS NOT NULL AS in_airports, f.code IS NOT NULL AS in_departures
FROM (SELECT DISTINCT IATA AS code FROM airport_codes WHERE IATA IS NOT NULL) a
FULL OUTER JOIN (SELECT DISTINCT origin AS code FROM departure_delays WHERE origin IS NOT NULL) f
ON a.code = f.code
"""


def airports_vs_origins_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed airport codes against origin codes seen in flights (full outer join of the two distinct sets)."""
    listed = (read_airports(spark, data_dir).select(F.col("IATA").alias("code")).where(F.col("code").isNotNull())
              .distinct().withColumn("in_airports", F.lit(True)))
    seen = (read_delays(spark, data_dir).select(F.col("origin").alias("code")).where(F.col("code").isNotNull())
            .distinct().withColumn("in_departures", F.lit(True)))
    both = join(listed, seen, "code", "full")
    return both.select("code",
                       F.coalesce("in_airports", F.lit(False)).alias("in_airports"),
                       F.coalesce("in_departures", F.lit(False)).alias("in_departures"))


_DUCK_MONTH = "CASE WHEN regexp_matches(date, '^[0-9]{2}') THEN CAST(substr(date, 1, 2) AS INTEGER) END"

ORIGIN_MONTH_GRID_SQL = f"""
WITH codes AS (SELECT DISTINCT IATA AS code FROM airport_codes WHERE IATA IS NOT NULL),
     months AS (SELECT CAST(m AS INTEGER) AS month FROM range(1, 13) t(m)),
     f AS (SELECT origin, {_DUCK_MONTH} AS month, COUNT(*) AS flights, SUM(delay) AS total_delay
           FROM departure_delays GROUP BY 1, 2)
SELECT c.code, m.month, coalesce(f.flights, 0) AS flights, CAST(coalesce(f.total_delay, 0) AS BIGINT) AS total_delay
FROM codes c, months m LEFT JOIN f ON f.origin = c.code AND f.month = m.month
"""


def origin_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed code with every month 1-12: departures and their total delay, 0 where none.

    The grid is generated per code (a 12-element sequence exploded on each code row, no join) and the flights
    are aggregated to one row per (origin, month) before a single join on both keys.
    """
    codes = (read_airports(spark, data_dir).select(F.col("IATA").alias("code")).where(F.col("code").isNotNull())
             .distinct())
    grid = codes.select("code", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    flights = read_delays(spark, data_dir)
    per_month = (flights.select(F.col("origin").alias("code"), month_of_code("date").alias("month"), "delay")
                 .where(F.col("month").between(1, 12))
                 .groupBy("code", "month")
                 .agg(F.count(F.lit(1)).alias("flights"), F.sum("delay").alias("total_delay")))
    joined = grid.join(per_month, ["code", "month"], "left")
    return joined.select("code", "month",
                         F.coalesce("flights", F.lit(0).cast("bigint")).alias("flights"),
                         F.coalesce("total_delay", F.lit(0).cast("bigint")).alias("total_delay"))


AIRPORTS_WITH_DEPARTURES_SQL = """
SELECT * FROM airport_codes a WHERE EXISTS (SELECT 1 FROM departure_delays f WHERE f.origin = a.IATA)
"""


def airports_with_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport rows whose code has at least one departing flight (semi join against the distinct origins)."""
    origins = read_delays(spark, data_dir).select(F.col("origin").alias("IATA")).distinct()
    airports = read_airports(spark, data_dir)
    return join(airports, origins, "IATA", "semi").select(*airports.columns)


FLIGHTS_WITH_UNKNOWN_AIRPORTS_SQL = """
SELECT * FROM departure_delays f
WHERE f.origin IS NULL OR f.destination IS NULL
   OR NOT EXISTS (SELECT 1 FROM airport_codes a WHERE a.IATA = f.origin)
   OR NOT EXISTS (SELECT 1 FROM airport_codes a WHERE a.IATA = f.destination)
"""


def flights_with_unknown_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose origin or destination is not a listed code (NULL counts as unknown). The distinct codes are
    marked on both ends."""
    codes = read_airports(spark, data_dir).select("IATA").where(F.col("IATA").isNotNull()).distinct()
    known_o = codes.select(F.col("IATA").alias("origin"), F.lit(True).alias("_o"))
    known_d = codes.select(F.col("IATA").alias("destination"), F.lit(True).alias("_d"))
    flights = read_delays(spark, data_dir)
    marked = flights.join(known_o, "origin", "left").join(known_d, "destination", "left")
    return marked.where(F.col("_o").isNull() | F.col("_d").isNull()).select(*flights.columns)


AIRPORT_CITY_DELAYS_SQL = """
SELECT a.City, a.State, a.Country, CAST(SUM(f.flights) AS BIGINT) AS flights,
       CAST(SUM(f.flights_with_delay) AS BIGINT) AS flights_with_delay,
       CAST(SUM(f.total_delay) AS DOUBLE) / NULLIF(SUM(f.flights_with_delay), 0) AS avg_delay
FROM airport_codes a
JOIN (SELECT origin, COUNT(*) AS flights, COUNT(delay) AS flights_with_delay, SUM(delay) AS total_delay
      FROM departure_delays GROUP BY origin) f ON f.origin = a.IATA
GROUP BY a.City, a.State, a.Country
"""


def airport_city_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and mean delay per origin city (City, State, Country as listed). Flights are first reduced
    to one row of counts and delay sum per origin code, then joined to the airport list and summed per city,
    so the mean is weighted by flights, not a mean of airport means. A code listed twice under two spellings
    counts for both rows."""
    per_code = read_delays(spark, data_dir).groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"), F.count("delay").alias("flights_with_delay"),
        F.sum("delay").alias("total_delay"))
    airports = read_airports(spark, data_dir).select("City", "State", "Country", F.col("IATA").alias("origin"))
    per_city = per_code.join(airports, "origin").groupBy("City", "State", "Country").agg(
        F.sum("flights").alias("flights"), F.sum("flights_with_delay").alias("flights_with_delay"),
        F.sum("total_delay").alias("total_delay"))
    return per_city.select("City", "State", "Country", "flights", "flights_with_delay",
                           F.when(F.col("flights_with_delay") > 0,
                                  F.col("total_delay") / F.col("flights_with_delay")).alias("avg_delay"))
