"""Readers, writers and catalog helpers: round trips, path guards, strict CSV, views, images."""

import os
import struct
import tempfile
import zlib

import pytest
from pyspark.errors import AnalysisException
from quarry.sources.files import FormatUnavailable, format_available, read, read_binary, write
from quarry.plans.images import image_dimensions, jpg_file_listing

# Made-up rows with awkward text: trailing spaces, a decomposed accent, a comma, quotes, an empty string.
AWKWARD = [("Curaçao ", "United States", 1), ("Curaçao", "United States", None),
           ("A, B", 'say "hi"', 3), ("", "X", 4), (None, "Y", 5)]


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_default_mode_fails_if_target_exists(spark):
    path = os.path.join(_tmp(), "t")
    df = spark.range(3)
    write(df, path)
    with pytest.raises(AnalysisException):
        write(df, path)


def test_refuses_to_write_over_an_input(spark):
    src = os.path.join(_tmp(), "src")
    write(spark.range(3), src)
    df = spark.read.parquet(src)
    for target in (src, src + "/", "file:" + src, os.path.dirname(src), src + "/inner"):
        with pytest.raises(ValueError):
            write(df, target, mode="overwrite", sources=[src])


def test_missing_format_fails_instead_of_switching(spark):
    assert format_available(spark, "parquet")
    assert format_available(spark, "avro")
    assert not format_available(spark, "no_such_format_xyz")
    with pytest.raises(FormatUnavailable):
        write(spark.range(1), os.path.join(_tmp(), "x"), "no_such_format_xyz")


def _png(width, height, color_type):
    channels = {0: 1, 2: 3, 6: 4}[color_type]
    raw = b"".join(b"\x00" + bytes((x * 7 + y) % 256 for x in range(width * channels)) for y in range(height))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_images_decode_and_listing(spark):
    folder = _tmp()
    # Made-up images; "cut.png" is deliberately truncated and "fake.jpg" is not an image at all.
    files = {"gray.png": _png(3, 2, 0), "rgb.png": _png(5, 4, 2), "rgba.png": _png(1, 7, 6),
             "cut.png": _png(8, 8, 2)[:40], "fake.jpg": b"not an image", "note.txt": b"made-up note"}
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    dims = {os.path.basename(r.origin): (r.height, r.width, r.nChannels, r.mode)
            for r in image_dimensions(spark, folder).collect()}
    assert dims == {"gray.png": (2, 3, 1, 0), "rgb.png": (4, 5, 3, 16), "rgba.png": (7, 1, 4, 24)}
    listing = jpg_file_listing(spark, folder).collect()
    assert [(os.path.basename(r.path), r.length, bytes(r.content)) for r in listing] == [
        ("fake.jpg", 12, b"not an image")]
    assert sorted(os.listdir(folder)) == sorted(files)
    assert read_binary(spark, folder).count() == len(files)


def test_lake_copy_refuses_a_missing_format(spark, odd):
    from quarry.plans.loans import lake_format, loans_to_lake_table

    if format_available(spark, "delta"):
        pytest.skip("a lake format is installed here")
    assert lake_format(spark) == "parquet"
    with pytest.raises(FormatUnavailable):
        loans_to_lake_table(spark, odd, fmt="delta")
    assert loans_to_lake_table(spark, odd).count() == spark.read.parquet(f"{odd}/loan_risks.parquet").count()
