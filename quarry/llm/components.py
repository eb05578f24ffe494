"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.workspace import fresh_dir


def _written(frame: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges written to the shared folder and read back, with a fingerprint of the set of edges."""
    path = fresh_dir(frame.sparkSession, "edges")
    frame.write.parquet(path)
    edges = frame.sparkSession.read.schema("a long, b long").parquet(path)
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return edges, tuple(edges.agg(F.count("*"), total).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (columns a and b, long) its component: the smallest node that it can reach.

    Alternates two steps until nothing changes. The first links every node to the least neighbour of its smaller neighbour,
    the second links a node's smaller neighbours to the least of them. A node may have very many larger neighbours, so
    minima over these are combined early; its smaller ones are few, since the first step merges them. Each round is
    written to the shared folder, which keeps plans short and lets lost executors read it again. Loops and null ends are
    ignored; a node without other neighbours isn't returned.
    """
    ends = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, seen = _written(ends)
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low")).withColumn("low", F.least("b", "low"))
        moved = stars.join(least, "b").select("a", F.col("low").alias("b"))
        ends = F.explode(F.array("a", "b")).alias("a")
        merged = moved.withColumn("low", F.min("b").over(Window.partitionBy("a"))).select(ends, F.col("low").alias("b"))
        stars, now = _written(merged.where("a <> b").distinct())
        if now == seen:
            break
        seen = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
