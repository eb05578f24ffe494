"""Appending newly arrived files to a table as a stream.

The Parquet file sink records every committed micro-batch in the table's ``_spark_metadata`` log together
with the source offsets in the checkpoint, so a restart after a stop or a lost executor neither skips nor
repeats a file, and readers of the table only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, source_dir: str, schema: StructType | str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files arriving in ``source_dir`` (oldest first), read under a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def ingest_files(spark: SparkSession, source_dir: str, schema: StructType | str, target_dir: str,
                 checkpoint_dir: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every file that has arrived and is not yet ingested to the Parquet table ``target_dir``, then
    stop. Progress lives in ``checkpoint_dir``; calling again with it picks up only newer files."""
    stream = file_stream(spark, source_dir, schema, fmt, max_files_per_trigger)
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_dir)
             .outputMode("append")
             .trigger(availableNow=True)
             .start(target_dir))
    query.awaitTermination()
    return query
