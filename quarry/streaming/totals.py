"""Running flight count and total delay per route over a stream of arrival files.

A line, identified by (file_name, line_no), counts once, also when a later batch delivers it again. Each batch
saves the lines that it counts, in folders by batch and arrival date, and leaves out those that an earlier batch
has saved; only the dates that the batch holds are compared. The running totals are a small table (one row per
route) kept as a new version folder per batch id: batch ``n`` reads version ``n - 1``, adds its partial totals
and writes version ``n``. Replaying a batch after a failure rewrites its own lines and version, so nothing is
counted twice or lost. The stream's own checkpoint records which files each batch took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.parsing import parse_int_text
from quarry.plans.arrivals import validated
from quarry.streaming.ingest import file_stream

TOTALS_SCHEMA = "origin STRING, destination STRING, flights BIGINT, total_delay BIGINT"
LINES_SCHEMA = ("file_name STRING, line_no INT, origin STRING, destination STRING, delay INT, "
                "batch BIGINT, day DATE")


def accepted_lines(arrivals: DataFrame) -> DataFrame:
    """Accepted arrival lines, copies removed, with their delay as a number and the day on which they arrived."""
    ok = validated(arrivals).where(F.col("status") == "accepted").dropDuplicates(["file_name", "line_no"])
    return ok.select("file_name", "line_no", "origin", "destination", parse_int_text("delay").alias("delay"),
                     F.to_date("arrived").alias("day"))


def line_totals(lines: DataFrame) -> DataFrame:
    """Lines per route with the sum of their delays."""
    return lines.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("delay").cast("bigint").alias("total_delay"))


def combine_totals(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's per-route totals to the running ones (a missing delay sum stays NULL)."""
    both = previous.unionByName(batch)
    return both.groupBy("origin", "destination").agg(
        F.sum("flights").cast("bigint").alias("flights"), F.sum("total_delay").cast("bigint").alias("total_delay"))


def version_path(root: str, batch_id: int) -> str:
    """Folder of the running totals written by batch ``batch_id``."""
    return f"{root}/version={batch_id:010d}"


def _save_new_lines(spark: SparkSession, batch: DataFrame, batch_id: int, lines_root: str) -> DataFrame:
    """The accepted lines of ``batch`` that no earlier batch has counted, saved and read back."""
    lines = accepted_lines(batch)
    if batch_id > 0:
        first, last = batch.agg(F.min(F.to_date("arrived")), F.max(F.to_date("arrived"))).first()
        counted = spark.read.schema(LINES_SCHEMA).parquet(lines_root).where(
            (F.col("batch") < batch_id) & F.col("day").between(F.lit(first), F.lit(last)))
        lines = lines.join(counted.select("day", "file_name", "line_no"), ["day", "file_name", "line_no"], "left_anti")
    own = f"{lines_root}/batch={batch_id:010d}"
    lines.write.mode("overwrite").partitionBy("day").parquet(own)
    return spark.read.schema(LINES_SCHEMA).option("basePath", lines_root).parquet(own)


def run_route_totals(spark: SparkSession, source_dir: str, schema: StructType | str, totals_root: str,
                     checkpoint_dir: str, max_files_per_trigger: int | None = None) -> int | None:
    """Process every arrived file not yet counted, then stop. The counted lines lie beside ``totals_root``.
    Returns the id of the last batch this run wrote (None if nothing new arrived)."""
    last: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        part = line_totals(_save_new_lines(spark, batch, batch_id, f"{totals_root}_lines"))
        if batch_id > 0:
            part = combine_totals(read_totals(spark, totals_root, batch_id - 1), part)
        part.write.mode("overwrite").parquet(version_path(totals_root, batch_id))
        last.append(batch_id)

    stream = file_stream(spark, source_dir, schema, max_files_per_trigger=max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return last[-1] if last else None


def read_totals(spark: SparkSession, totals_root: str, batch_id: int | None) -> DataFrame:
    """The running totals as of ``batch_id`` (empty when no batch has run)."""
    if batch_id is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(version_path(totals_root, batch_id))


def read_latest_totals(spark: SparkSession, totals_root: str) -> DataFrame:
    """The running totals of the most recent batch, for readers that don't know its id. Finding it reads the
    footers of all versions; the totals come from the newest folder only."""
    versions = spark.read.schema(f"{TOTALS_SCHEMA}, version BIGINT").parquet(totals_root)
    return read_totals(spark, totals_root, versions.agg(F.max("version")).first()[0])
