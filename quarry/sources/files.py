"""Readers and writers for files: CSV, delimited text, JSON Lines, Parquet, ORC, Avro, images and raw bytes.

All reads are lazy Spark scans; column selection and filters applied later reach the scan (Parquet and ORC
push them into the file reader). Declaring a schema is preferred: inference costs an extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.workspace import table_path

# Avro ships with Spark as an external module; some builds register only the class name, not "avro".
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

# How CSV files that keep nulls apart from empty text write a null.
CSV_NULL = r"\N"

# CSV writer options that keep text exactly as stored: no trimming of leading or trailing spaces.
_CSV_KEEP_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


class FormatUnavailable(RuntimeError):
    """The requested file or table format is not installed in this Spark."""


def load_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read the Parquet data set ``name`` from a folder of tables, optionally under a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    header: bool = True,
    infer: bool = False,
    sep: str = ",",
    mode: str = "PERMISSIVE",
    null_value: str | None = None,
    sampling_ratio: float | None = None,
    validate_all: bool = False,
) -> DataFrame:
    """Read delimited text.

    ``schema`` binds columns by position; without it, ``infer=True`` derives types (one extra pass, or a
    sample of ``sampling_ratio``), else every column is text. ``mode="FAILFAST"`` fails on a record that does
    not fit the schema. Spark converts only the fields a query uses, so a malformed field in a column nobody
    selects would pass unnoticed; ``validate_all=True`` converts every field of every record in one pass at
    read time, so the read itself fails (one extra scan). Leading and trailing spaces are kept.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("mode", mode)
    reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
        if sampling_ratio is not None:
            reader = reader.option("samplingRatio", sampling_ratio)
    df = reader.csv(path)
    if validate_all:
        df.agg(F.max(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))).collect()
    return df


def _resolved_format(fmt: str) -> list[str]:
    """Names to try for a format, short name first."""
    return ["avro", AVRO_CLASS] if fmt.lower() == "avro" else [fmt]


def _missing_source(err: Exception) -> bool:
    text = str(err)
    return "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source" in text


def read(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | str | None = None,
         **options: str) -> DataFrame:
    """Read a file or folder in any installed format; Avro is found by short name or class name."""
    last: Exception | None = None
    for name in _resolved_format(fmt):
        reader = spark.read.format(name).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.load(path)
        except Exception as err:
            if not _missing_source(err):
                raise
            last = err
    raise FormatUnavailable(f"format {fmt!r} is not installed in this Spark") from last


def format_available(spark: SparkSession, fmt: str) -> bool:
    """Whether Spark can resolve ``fmt`` as a data source."""
    for name in _resolved_format(fmt):
        try:
            spark.read.format(name).load("/nonexistent-quarry-probe")
        except Exception as err:  # a missing path means the source itself resolved
            if not _missing_source(err):
                return True
        else:
            return True
    return False


def write(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    *,
    mode: str = "errorifexists",
    compression: str | None = None,
    header: bool = True,
    partition_by: Iterable[str] | None = None,
    replace_partitions_only: bool = False,
    rebalance: bool = False,
    sources: Iterable[str] = (),
    **options: str,
) -> None:
    """Write ``df`` to ``path``.

    The default mode fails if the target exists. ``sources`` lists the input paths of ``df``: writing onto one
    of them (or into or above it) is refused, since the lazy read would see its own output. With
    ``partition_by`` the data is laid out in one folder per key value; ``replace_partitions_only`` makes an
    overwrite replace just the folders present in ``df``. With ``rebalance`` partitioned output is first
    shuffled on the partition columns: rows of one folder are gathered into few tasks, while adaptive
    execution splits an oversized folder over several tasks and merges small ones, so each folder gets a few
    files of reasonable size instead of one small file from every input task. It costs a shuffle, so it is
    meant for long-lived tables. CSV keeps a header line and text exactly as stored.
    """
    target = _norm(path)
    for src in sources:
        s = _norm(src)
        if target == s or target.startswith(s + "/") or s.startswith(target + "/"):
            raise ValueError(f"refusing to write {path!r}: it is an input of the data being written")
    partition_by = list(partition_by or [])
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).options(**options)
    if compression is not None:
        writer = writer.option("compression", compression)
    if fmt.lower() == "csv":
        writer = writer.option("header", header).options(**_CSV_KEEP_TEXT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    last: Exception | None = None
    for name in _resolved_format(fmt):
        try:
            writer.format(name).save(path)
            return
        except Exception as err:
            if not _missing_source(err):
                raise
            last = err
    raise FormatUnavailable(f"format {fmt!r} is not installed in this Spark") from last


def convert(spark: SparkSession, src: str, dst: str, fmt: str) -> DataFrame:
    """Copy a Parquet data set into ``fmt`` at ``dst`` (failing if it exists) and return it read back.

    An unavailable format raises ``FormatUnavailable``; the job never switches format on its own.
    """
    if not format_available(spark, fmt):
        raise FormatUnavailable(f"format {fmt!r} is not installed in this Spark")
    write(spark.read.parquet(src), dst, fmt, sources=[src])
    return read(spark, dst, fmt)


def read_images(spark: SparkSession, path: str, drop_invalid: bool = True) -> DataFrame:
    """Decode every image file in a folder to one row ``image STRUCT<origin, height, width, nChannels, mode,
    data>``; files that do not decode are dropped (or kept with -1 sizes when ``drop_invalid`` is false)."""
    return spark.read.format("image").option("dropInvalid", drop_invalid).load(path)


def read_binary(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files of a folder as rows ``path, modificationTime, length, content``; ``glob`` filters by file name."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def _norm(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("file://"):
        p = p[len("file://"):]
    elif p.startswith("file:"):
        p = p[len("file:"):]
    return p
