"""A filter of fixed size that tells which rows of a large table a join can need, before that table is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the bitmap: half a megabyte, whatever the number of keys. With more than a few million keys it lets
#: most rows pass, which costs the shuffle that it would have saved and changes no result.
WORDS = 1 << 16


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(WORDS * 64))


def among(key: Column, keys: DataFrame) -> Column:
    """True where ``key`` (long) is in the one column of ``keys``, and for a few others; never null."""
    bit = _bit(F.col(keys.columns[0]))
    words = keys.select(F.floor(bit / 64).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
                        .alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    every = keys.sparkSession.range(WORDS).join(words, F.col("id") == F.col("word"), "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    bitmap = every.agg(ordered["bits"].alias("bitmap")).scalar()
    own = _bit(key)
    return F.getbit(F.get(bitmap, F.floor(own / 64).cast("int")), (own % 64).cast("int")) == 1
