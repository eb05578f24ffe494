"""Weight of airports as hubs of the flight network, counting traffic that comes through other airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.flights import read_delays
from quarry.workspace import fresh_dir

# Steps planned together; what they give is written to the shared folder, which keeps plans short.
STEPS_PER_ROUND = 3


def _saved(df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hub_scores(flights: DataFrame, damping: float = 0.85, precision: float = 1e-5) -> DataFrame:
    """Columns airport and score; scores add up to 1, each within ``precision`` of its true value, relatively.

    An airport hands ``damping`` of its score on along its departures, by their share of all its flights; the rest,
    and all of the score of airports without departures, spreads evenly over all airports. What spreads evenly is
    the same for every airport, so weights that start from 1 each and are divided by their sum at the end give the
    same scores without tracking it. Flights are first counted per route; the steps work on routes only.
    """
    routes = flights.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("flights"))
    routes = _saved(routes, "routes")
    departures = routes.groupBy("origin").agg(F.sum("flights").alias("all"))
    shares = _saved(routes.join(departures, "origin").select(
        "origin", "destination", (F.col("flights") / F.col("all")).alias("share")), "route-shares")
    ends = routes.select(F.explode(F.array("origin", "destination")).alias("airport")).distinct()
    departing = departures.select(F.col("origin").alias("airport"), F.lit(True).alias("departs"))
    airports = _saved(ends.join(departing, "airport", "left").select(
        "airport", F.coalesce("departs", F.lit(False)).alias("departs")), "airports")

    def step(weights: DataFrame) -> DataFrame:
        arriving = (weights.join(shares, weights["airport"] == shares["origin"]).groupBy("destination")
                    .agg(F.sum(F.col("weight") * F.col("share")).alias("sum")))
        return airports.join(arriving, airports["airport"] == arriving["destination"], "left").select(
            "airport", "departs", (1 + damping * F.coalesce("sum", F.lit(0.0))).alias("weight"))

    weights = airports.withColumn("weight", F.lit(1.0))
    while True:
        # weights are exact only with the right sum; scaling them to it saves most of the steps
        n, total, handed_on = weights.agg(F.count(F.lit(1)), F.sum("weight"), F.sum(
            F.when(F.col("departs"), F.col("weight")).otherwise(0.0))).first()
        if not n:
            break
        weights = weights.withColumn("weight", F.col("weight") * (n / (total - damping * handed_on)))
        for _ in range(STEPS_PER_ROUND - 1):
            weights = step(weights)
        before = _saved(weights, "hub-weights")
        weights = _saved(step(before), "hub-weights")
        moved = weights.join(before.select("airport", F.col("weight").alias("before")), "airport").agg(
            F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0]
        if moved * damping / (1 - damping) <= precision / 2:  # all later steps together can't move more than this
            break
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("airport", (F.col("weight") / F.lit(total)).alias("score"))


def airport_hub_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport's weight as a hub, from all departures between airports."""
    return hub_scores(read_delays(spark, data_dir))
