"""Applying a change feed to a table as a stream.

A micro-batch saves the latest change of each key in a folder named by its id, and nothing else: its cost follows its own
size, and a batch that runs again after a failure writes the same folder anew. The table is the starting snapshot with the
saved changes replayed onto it. The highest sequence number wins for each key, so the result depends neither on where
batches begin nor on the order in which files are picked up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.operators.lake import latest_changes, state_at
from quarry.streaming.ingest import file_stream


def save_changes(batch: DataFrame, batch_id: int, changes_dir: str, key: str) -> None:
    """Save what a batch changes last for each key."""
    latest_changes(batch, key).select(*batch.columns).write.mode("overwrite").parquet(f"{changes_dir}/batch={batch_id}")


def run_upsert_stream(spark: SparkSession, source_dir: str, schema: StructType, changes_dir: str, checkpoint_dir: str,
                      key: str, max_files_per_trigger: int | None = None) -> int | None:
    """Take in every change file that has arrived since the last run, then stop. Returns the id of the last batch this run
    saved (None if nothing new arrived)."""
    last: list[int] = []

    def save(batch: DataFrame, batch_id: int) -> None:
        save_changes(batch, batch_id, changes_dir, key)
        last.append(batch_id)

    stream = file_stream(spark, source_dir, schema, max_files_per_trigger=max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return last[-1] if last else None


def read_table(base: DataFrame, changes_dir: str, schema: StructType, key: str, values: Sequence[str]) -> DataFrame:
    """The table ``base`` with all saved changes applied."""
    changes = base.sparkSession.read.schema(schema).parquet(changes_dir)
    return state_at(base, changes, key, values)
