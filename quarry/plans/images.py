"""Folders of image files: decoded dimensions and raw-byte listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.files import read_binary, read_images


def image_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Origin, height, width, channel count and pixel type of every file that decodes as an image; files
    that do not decode give no row. Only the struct fields are kept, not the pixel bytes."""
    images = read_images(spark, folder, drop_invalid=True)
    return images.select("image.origin", "image.height", "image.width", "image.nChannels", "image.mode")


def jpg_file_listing(spark: SparkSession, folder: str, glob: str = "*.jpg") -> DataFrame:
    """The files of a folder matching ``glob`` as path, modification time, length and bytes (read only)."""
    return read_binary(spark, folder, glob)
