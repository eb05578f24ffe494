"""Jobs over orders, their lines and their customers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.sources.catalog import save_bucketed
from quarry.sources.files import load_table
from quarry.workspace import saved

ORDER_VALUE_BY_LEVEL_SQL = """
SELECT CAST(CASE GROUPING_ID(r_name, n_name, c_mktsegment) WHEN 7 THEN 0 WHEN 3 THEN 1 WHEN 1 THEN 2 ELSE 3 END AS INTEGER)
         AS level,
       r_name AS region, n_name AS nation, c_mktsegment AS segment, COUNT(*) AS orders, SUM(o_totalprice) AS order_value
FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
  LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY GROUPING SETS ((), (r_name), (r_name, n_name), (r_name, n_name, c_mktsegment))
"""


def order_value_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and value of orders in total (level 0), per region (1), nation (2) and market segment in a nation (3).

    Orders of unknown customers, nations or regions count in groups whose names are null; the level tells such a group
    from a total. Orders are added up per customer before anything is joined, and per segment before the levels are
    formed, so that the grouping sets multiply a few hundred rows only.
    """
    per_customer = load_table(spark, data_dir, "orders").groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("order_value"))
    customers = load_table(spark, data_dir, "customer").select("c_custkey", "c_nationkey", F.col("c_mktsegment").alias("segment"))
    nations = load_table(spark, data_dir, "nation").join(
        load_table(spark, data_dir, "region"), F.col("n_regionkey") == F.col("r_regionkey"), "left").select(
            "n_nationkey", F.col("r_name").alias("region"), F.col("n_name").alias("nation"))
    sums = [F.sum("orders").alias("orders"), F.sum("order_value").alias("order_value")]
    names = ["region", "nation", "segment"]
    segments = (per_customer.join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
                .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left").groupBy(*names).agg(*sums))
    levels = segments.groupingSets([names[:n] for n in range(4)], *names).agg(
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"), *sums)
    return levels.select("level", *names, "orders", "order_value")


OPEN_ORDERS_OVER_TIME_SQL = """
WITH spans AS (
  SELECT o_orderdate AS opened, MAX(l_shipdate) AS closed FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
  GROUP BY o_orderkey, o_orderdate),
moments AS (
  SELECT moment, SUM(o) AS opened, SUM(c) AS closed FROM (
    SELECT opened AS moment, 1 AS o, 0 AS c FROM spans WHERE closed IS NULL OR closed > opened
    UNION ALL SELECT closed, 0, 1 FROM spans WHERE closed > opened)
  WHERE moment IS NOT NULL GROUP BY moment),
running AS (SELECT *, SUM(opened - closed) OVER (ORDER BY moment) AS open_orders FROM moments)
SELECT moment, CAST(opened AS BIGINT) AS opened, CAST(closed AS BIGINT) AS closed, CAST(open_orders AS BIGINT) AS open_orders,
       open_orders = MAX(open_orders) OVER () AS is_peak
FROM running
"""


def open_over_time(spans: DataFrame) -> DataFrame:
    """How many of the ``spans`` (columns opened and closed; closed is null if they never end) are open after each moment
    at which one opens or closes, and whether that is the peak.

    Only the sums of each day pass through one task. Within a day the running total is a window of its own, which starts
    from the total of the days before.
    """
    ends = F.array(F.struct(F.col("opened").alias("moment"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                   F.struct(F.col("closed").alias("moment"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    moments = spans.select(F.inline(ends)).where("moment IS NOT NULL").groupBy("moment").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    moments = saved(moments.withColumn("day", F.to_date("moment")), "open-order-moments")
    change = F.col("opened") - F.col("closed")
    days = moments.groupBy("day").agg(F.sum(change).alias("change"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select("day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("day").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = saved(moments.join(starts, "day").select(
        "moment", "opened", "closed", (F.col("start") + F.sum(change).over(within)).alias("open_orders")), "open-orders")
    peak = running.agg(F.max("open_orders")).first()[0]
    return running.withColumn("is_peak", F.col("open_orders") == F.lit(peak).cast("long"))


def open_orders_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that are open after each moment at which one opens (its order date) or closes (its last shipment). Orders
    that nothing was shipped for stay open; those shipped before they were placed, or without a date, don't count."""
    shipped = load_table(spark, data_dir, "lineitem").groupBy("l_orderkey").agg(F.max("l_shipdate").alias("closed"))
    orders = load_table(spark, data_dir, "orders").select("o_orderkey", F.col("o_orderdate").alias("opened"))
    spans = orders.join(shipped, F.col("o_orderkey") == F.col("l_orderkey"), "left").where(
        "opened IS NOT NULL AND (closed IS NULL OR closed > opened)")
    return open_over_time(spans.select("opened", "closed"))


ORDER_PRICE_CHECK_SQL = """
SELECT o_orderkey, ANY_VALUE(o_totalprice) AS o_totalprice, COUNT(l_orderkey) AS lines,
       SUM(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS lines_total
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY o_orderkey
"""

#: Buckets of the stored tables. Tables with equal buckets join without a shuffle; a task reads one bucket of each.
ORDER_BUCKETS = 64


def store_orders(spark: SparkSession, data_dir: str, buckets: int = ORDER_BUCKETS) -> tuple[str, str]:
    """Save orders and their lines as tables bucketed and sorted by order key. Returns the names of the two."""
    run = uuid.uuid4().hex[:12]
    names = f"orders_by_key_{run}", f"lines_by_key_{run}"
    for name, table, key in zip(names, ("orders", "lineitem"), ("o_orderkey", "l_orderkey")):
        save_bucketed(load_table(spark, data_dir, table), name, key, buckets)
    return names


def compare_prices(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order's price beside number and total of its lines."""
    line_price = F.col("l_extendedprice") * (1 - F.col("l_discount")) * (1 + F.col("l_tax"))
    totals = lines.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("lines"), F.sum(line_price).alias("lines_total"))
    joined = orders.join(totals.hint("merge"), F.col("o_orderkey") == F.col("l_orderkey"), "left")
    return joined.select("o_orderkey", "o_totalprice", F.coalesce("lines", F.lit(0)).alias("lines"), "lines_total")


def order_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's price beside the total of its lines, read from stored tables that keep the rows of an order together:
    neither is shuffled, however often they are joined."""
    return compare_prices(*map(spark.table, store_orders(spark, data_dir)))
