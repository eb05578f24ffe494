"""Visits of users, from a stream of events that may arrive late, twice or around a restart.

Spark's streaming state holds which events have been seen and, for each user and slot of time, the first, last and number
of events. A slot is as long as the pause that ends a visit, so its events always belong together. Every batch saves the
slots that it changed. Visits are formed from the latest state of the slots: a user has no more of them than a timeline has
slots, however many events there are. A late event changes its slot, and so extends a visit or joins two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from quarry.functions.times import clock_minutes
from quarry.streaming.ingest import file_stream

PAUSE_MINUTES = 30
SLOT_SCHEMA = "user_id BIGINT, slot BIGINT, first TIMESTAMP_NTZ, last TIMESTAMP_NTZ, events BIGINT, batch BIGINT"


def _minutes(n: int) -> Column:
    return F.make_dt_interval(mins=F.lit(n))


def slots(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """First, last and number of distinct events per user and slot. Events without user or time are left out."""
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("event_id", "user_id", "ts")
    return known.dropDuplicates(["event_id", "user_id", "ts"]).groupBy(
        "user_id", F.floor(clock_minutes("ts") / pause_minutes).alias("slot")).agg(
            F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"))


def visits(slotted: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """user_id, session_start, session_end and events of every visit, from one row per user and slot."""
    timeline = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(timeline)
    begun = slotted.withColumn("begins", F.coalesce(pause > _minutes(pause_minutes), F.lit(True)).cast("int"))
    numbered = begun.withColumn("visit", F.sum("begins").over(timeline))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events")).drop("visit")


def run_visit_stream(spark: SparkSession, source_dir: str, schema: StructType | str, slots_dir: str, checkpoint_dir: str,
                     pause_minutes: int = PAUSE_MINUTES, max_files_per_trigger: int | None = None) -> None:
    """Take in every event file that has arrived and is not yet counted, then stop. Run again with the same folders, it goes
    on where it stopped; a batch that was interrupted writes its own folder anew."""
    def save(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{slots_dir}/batch={batch_id}")

    counted = slots(file_stream(spark, source_dir, schema, max_files_per_trigger=max_files_per_trigger), pause_minutes)
    query = (counted.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_visits(spark: SparkSession, slots_dir: str, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """The visits as known after the last batch, those still going on included."""
    saved_slots = spark.read.schema(SLOT_SCHEMA).parquet(slots_dir)
    latest = saved_slots.groupBy("user_id", "slot").agg(F.max(F.struct("batch", "first", "last", "events")).alias("now"))
    return visits(latest.select("user_id", "slot", "now.first", "now.last", "now.events"), pause_minutes)
