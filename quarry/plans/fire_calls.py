"""Fire-department dispatches: loading under the declared schema, filters, timestamp parsing, counts and
response-delay statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import parse_date, parse_date_time_12h
from quarry.operators.aggregates import (count_distinct, distinct_values, group_mean, merge_means, partial_sums,
                                         summarize, top_k, value_counts)
from quarry.sources.catalog import save_table, use_database
from quarry.sources.files import load_table, write
from quarry.workspace import fresh_dir, table_path

# The declared 28-column schema of the dispatch files, in file order.
FIRE_SCHEMA = (
    "CallNumber INT, UnitID STRING, IncidentNumber INT, CallType STRING, CallDate STRING, "
    "WatchDate STRING, CallFinalDisposition STRING, AvailableDtTm STRING, Address STRING, "
    "City STRING, Zipcode INT, Battalion STRING, StationArea STRING, Box STRING, "
    "OriginalPriority STRING, Priority STRING, FinalPriority INT, ALSUnit BOOLEAN, "
    "CallTypeGroup STRING, NumAlarms INT, UnitType STRING, UnitSequenceInCallDispatch INT, "
    "FirePreventionDistrict STRING, SupervisorDistrict STRING, Neighborhood STRING, "
    "Location STRING, RowID STRING, Delay FLOAT"
)


def read_fire_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch rows under the declared schema (never inferred)."""
    return load_table(spark, data_dir, "fire_calls", FIRE_SCHEMA)


def fire_calls_load(spark: SparkSession, data_dir: str, database: str = "learn_spark_db",
                    table: str = "fire_calls_tbl") -> DataFrame:
    """Persist the dispatches as a new Snappy Parquet folder and as a managed Parquet table; return the table
    read back."""
    src = table_path(data_dir, "fire_calls")
    calls = read_fire_calls(spark, data_dir)
    write(calls, fresh_dir(spark, "fire_calls"), "parquet", compression="snappy", sources=[src])
    name = f"{use_database(spark, database)}.{table}"
    save_table(calls, name, "parquet", mode="overwrite")
    return spark.table(name)


FIRE_CALLS_NON_MEDICAL_SQL = """
SELECT IncidentNumber, AvailableDtTm, CallType FROM fire_calls WHERE CallType <> 'Medical Incident'
"""


def fire_calls_non_medical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident, availability text and call type of every dispatch whose type is not 'Medical Incident'."""
    calls = read_fire_calls(spark, data_dir)
    return calls.select("IncidentNumber", "AvailableDtTm", "CallType").where(F.col("CallType") != "Medical Incident")


FIRE_CALL_TYPE_DISTINCT_COUNT_SQL = """
SELECT CAST(COUNT(DISTINCT CallType) AS BIGINT) AS DistinctCallTypes FROM fire_calls
"""


def fire_call_type_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-NULL call types, compared as stored."""
    return count_distinct(read_fire_calls(spark, data_dir), "CallType", "DistinctCallTypes")


FIRE_CALL_TYPE_LIST_SQL = "SELECT DISTINCT CallType FROM fire_calls WHERE CallType IS NOT NULL"


def fire_call_type_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct non-NULL call types, exactly as stored."""
    return distinct_values(read_fire_calls(spark, data_dir), "CallType")


FIRE_LONG_RESPONSE_DELAYS_SQL = """
SELECT Delay AS ResponseDelayedinMins FROM fire_calls WHERE Delay > 5
"""


def fire_long_response_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response delays over five minutes, renamed ResponseDelayedinMins."""
    calls = read_fire_calls(spark, data_dir).withColumnRenamed("Delay", "ResponseDelayedinMins")
    return calls.select("ResponseDelayedinMins").where(F.col("ResponseDelayedinMins") > 5)


def with_parsed_times(calls: DataFrame) -> DataFrame:
    """Replace CallDate, WatchDate and AvailableDtTm with IncidentDate, OnWatchDate and AvailabilityDtTS."""
    return (calls
            .withColumn("IncidentDate", parse_date("CallDate"))
            .withColumn("OnWatchDate", parse_date("WatchDate"))
            .withColumn("AvailabilityDtTS", parse_date_time_12h("AvailableDtTm"))
            .drop("CallDate", "WatchDate", "AvailableDtTm"))


# Exact-shape date parsing in SQL: MM/dd/yyyy, and MM/dd/yyyy hh:mm:ss AM|PM on a 12-hour clock.
_DUCK_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN "
    "try_strptime({c}, '%m/%d/%Y') END"
)
_DUCK_DT12 = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-9]{{2}}:[0-9]{{2}} (AM|PM)') "
    "THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"
)

FIRE_CALL_TIMESTAMPS_SQL = f"""
SELECT {_DUCK_DATE.format(c='CallDate')} AS IncidentDate,
       {_DUCK_DATE.format(c='WatchDate')} AS OnWatchDate,
       {_DUCK_DT12.format(c='AvailableDtTm')} AS AvailabilityDtTS
FROM fire_calls
"""


def fire_call_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three date and time texts of every dispatch as timestamps (NULL where the text has another shape
    or names no real date)."""
    parsed = with_parsed_times(read_fire_calls(spark, data_dir))
    return parsed.select("IncidentDate", "OnWatchDate", "AvailabilityDtTS")


FIRE_CALL_YEARS_SQL = f"""
SELECT DISTINCT CAST(year({_DUCK_DATE.format(c='CallDate')}) AS INTEGER) AS year
FROM fire_calls ORDER BY year NULLS FIRST
"""


def fire_call_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calendar years of the parsed call dates, ascending; an unparsable date gives a NULL year
    placed first."""
    calls = read_fire_calls(spark, data_dir)
    years = calls.select(F.year(parse_date("CallDate")).alias("year")).distinct()
    return years.orderBy(F.col("year").asc_nulls_first())


FIRE_CALL_TYPE_COUNTS_SQL = """
SELECT CallType, COUNT(*) AS "count" FROM fire_calls WHERE CallType IS NOT NULL
GROUP BY CallType ORDER BY "count" DESC
"""


def fire_call_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch rows per non-NULL call type, commonest first."""
    return value_counts(read_fire_calls(spark, data_dir), "CallType", "count")


FIRE_ALARM_DELAY_SUMMARY_SQL = """
SELECT CAST(SUM(NumAlarms) AS BIGINT) AS total_alarms, AVG(CAST(Delay AS DOUBLE)) AS avg_delay,
       MIN(Delay) AS min_delay, MAX(Delay) AS max_delay
FROM fire_calls
"""


def fire_alarm_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: total alarms and the mean, least and greatest response delay."""
    return summarize(read_fire_calls(spark, data_dir), [
        F.sum("NumAlarms").alias("total_alarms"),
        F.avg("Delay").alias("avg_delay"),
        F.min("Delay").alias("min_delay"),
        F.max("Delay").alias("max_delay"),
    ])


FIRE_MEAN_DELAY_BY_CALL_TYPE_SQL = """
SELECT CallType, AVG(CAST(Delay AS DOUBLE)) AS avg_delay FROM fire_calls GROUP BY CallType
"""


def fire_mean_delay_by_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response delay per call type (NULL call type is a group)."""
    return group_mean(read_fire_calls(spark, data_dir), ["CallType"], "Delay", "avg_delay")


FIRE_MEAN_DELAY_FROM_PARTIALS_SQL = FIRE_MEAN_DELAY_BY_CALL_TYPE_SQL


def fire_mean_delay_from_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response delay per call type, merged from per-(call type, call date) partial sums and counts."""
    partials = partial_sums(read_fire_calls(spark, data_dir), ["CallType", "CallDate"], "Delay",
                            "delay_sum", "delay_count")
    return merge_means(partials, ["CallType"], "delay_sum", "delay_count", name="avg_delay")


TOP_FIRE_CALL_TYPES_SQL = """
SELECT CallType, COUNT(*) AS "count" FROM fire_calls WHERE CallType IS NOT NULL
GROUP BY CallType ORDER BY "count" DESC, CallType ASC LIMIT 10
"""


def top_fire_call_types(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` commonest non-NULL call types; ties broken by name, so the result is unique."""
    counts = read_fire_calls(spark, data_dir).where(F.col("CallType").isNotNull()) \
        .groupBy("CallType").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("CallType").asc()], k)


FIRE_CALLS_BY_YEAR_AND_TYPE_SQL = f"""
SELECT CAST(year({_DUCK_DATE.format(c='CallDate')}) AS INTEGER) AS year, CallType, COUNT(*) AS dispatches
FROM fire_calls GROUP BY 1, 2
"""


def fire_calls_by_year_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch rows per (year of call date, call type); NULL year and NULL type are groups."""
    calls = read_fire_calls(spark, data_dir)
    return (calls.select(F.year(parse_date("CallDate")).alias("year"), "CallType")
            .groupBy("year", "CallType").agg(F.count(F.lit(1)).alias("dispatches")))


FIRE_CALL_FIRST_RESPONSE_SQL = """
SELECT CallNumber, COUNT(*) AS dispatches, COUNT(DISTINCT UnitID) AS units, MIN(Delay) AS first_response,
       MIN(Delay) > 5 AS long_wait
FROM (SELECT DISTINCT CallNumber, RowID, UnitSequenceInCallDispatch, UnitID, Delay FROM fire_calls)
GROUP BY CallNumber
"""


def fire_call_first_response(spark: SparkSession, data_dir: str, long_minutes: float = 5) -> DataFrame:
    """One row per call: dispatches, distinct units, minutes until the first unit responded, and whether that took
    more than ``long_minutes``. Copies of a dispatch (same RowID and sequence number) count once."""
    dispatches = read_fire_calls(spark, data_dir).groupBy("RowID", "UnitSequenceInCallDispatch").agg(
        F.min("CallNumber").alias("CallNumber"), F.min("UnitID").alias("UnitID"), F.min("Delay").alias("Delay"))
    calls = dispatches.groupBy("CallNumber").agg(
        F.count(F.lit(1)).alias("dispatches"), F.count_distinct("UnitID").alias("units"),
        F.min("Delay").alias("first_response"))
    return calls.withColumn("long_wait", F.col("first_response") > long_minutes)


def fire_response_by_neighborhood(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per neighbourhood and call year: dispatch rows, mean response delay and an approximate 90th
    percentile from a mergeable sketch (bounded memory however many dispatches a group holds)."""
    calls = read_fire_calls(spark, data_dir)
    return (calls.select("Neighborhood", F.year(parse_date("CallDate")).alias("year"), "Delay")
            .groupBy("Neighborhood", "year")
            .agg(F.count(F.lit(1)).alias("dispatches"),
                 F.avg("Delay").alias("avg_delay"),
                 F.percentile_approx("Delay", 0.9, accuracy).alias("p90_delay")))
