"""Blog authors and their campaign channels: expressions, flags, keys, ordering and channel reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import load_table


def read_blogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blog rows with their campaign lists."""
    return load_table(spark, data_dir, "blogs")


BLOG_HITS_DOUBLED_SQL = "SELECT ID, CAST(Hits * 2 AS INTEGER) AS hits_doubled FROM blogs"


def blog_hits_doubled(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID and twice the hits, computed from SQL expression text."""
    return read_blogs(spark, data_dir).selectExpr("ID", "Hits * 2 AS hits_doubled")


BLOG_BIG_HITTERS_SQL = "SELECT *, Hits > 10000 AS big_hitters FROM blogs"


def blog_big_hitters(spark: SparkSession, data_dir: str, limit: int = 10000) -> DataFrame:
    """Every blog row with big_hitters = hits above ``limit`` (NULL hits give NULL)."""
    return read_blogs(spark, data_dir).withColumn("big_hitters", F.col("Hits") > limit)


BLOG_AUTHOR_IDS_SQL = "SELECT ID, First, Last, First || Last || CAST(ID AS VARCHAR) AS AuthorsId FROM blogs"


def blog_author_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author key: first name, last name and ID joined with no separator; NULL if any part is NULL."""
    blogs = read_blogs(spark, data_dir)
    return blogs.select("ID", "First", "Last",
                        F.concat(F.col("First"), F.col("Last"), F.col("ID").cast("string")).alias("AuthorsId"))


BLOGS_BY_ID_DESCENDING_SQL = "SELECT * FROM blogs ORDER BY ID DESC"


def blogs_by_id_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """All blog rows, highest ID first (range-partitioned sort; many copies of one blog are still split
    over several tasks by a row id)."""
    blogs = read_blogs(spark, data_dir)
    return blogs.orderBy(F.col("ID").desc(), F.monotonically_increasing_id())


BLOG_CAMPAIGN_COUNTS_SQL = """
SELECT campaign, COUNT(DISTINCT ID) AS blogs
FROM (SELECT ID, unnest(Campaigns) AS campaign FROM blogs)
WHERE campaign IS NOT NULL
GROUP BY campaign
"""


def blog_campaign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct blogs per campaign channel. The channel lists are expanded, (channel, ID) pairs are made
    distinct (spread over tasks by ID, so a popular channel is not one task's work), then counted."""
    blogs = read_blogs(spark, data_dir)
    pairs = (blogs.select(F.explode("Campaigns").alias("campaign"), "ID")
             .where(F.col("campaign").isNotNull())
             .distinct())
    return pairs.groupBy("campaign").agg(F.count(F.lit(1)).alias("blogs"))
