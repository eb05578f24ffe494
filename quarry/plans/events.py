"""Jobs over the log of user events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.times import clock_micros
from quarry.sources.files import load_table
from quarry.workspace import saved


def property_profile(rows: DataFrame, column: str = "props") -> DataFrame:
    """Names, types and ranges of the properties in a column of free-form JSON objects: one row per name and type.

    ``events`` counts rows. Rows without a property count under a null name as missing (null text), empty (an object
    without properties) or malformed (no single object by the strict JSON grammar, or one that repeats a name).
    """
    # the parser stops after the first value; in a list that has to end with the text's own hash, nothing can follow it
    text, end = F.col(column), F.xxhash64(column)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]")))
    whole = F.try_variant_get("listed", "$[1]", "long") == end
    value = F.when(whole, F.variant_get("listed", "$[0]", "variant"))
    parsed = rows.select(column, listed.alias("listed")).select(F.col(column).isNull().alias("missing"), value.alias("value"))
    is_object = F.schema_of_variant("value").startswith("OBJECT")
    objects = parsed.select("missing", F.when(is_object, F.col("value")).alias("object"))
    pairs = objects.lateralJoin(objects.sparkSession.tvf.variant_explode_outer(F.col("object").outer()))

    name = F.schema_of_variant("value")
    kind = (F.when(F.col("missing"), "missing").when(F.col("object").isNull(), "malformed").when(F.col("key").isNull(), "empty")
            .when(name == "STRING", "string").when(name == "BOOLEAN", "boolean").when(name == "VOID", "null")
            .when(name.startswith("ARRAY"), "array").when(name.startswith("OBJECT"), "object").otherwise("number"))
    number = F.when(F.col("type") == "number", F.try_variant_get("value", "$", "double"))
    return pairs.select(F.col("key").alias("property"), kind.alias("type"), "value").withColumn("number", number).groupBy(
        "property", "type").agg(F.count(F.lit(1)).alias("events"), F.min("number").alias("min_value"),
                                F.max("number").alias("max_value"), F.avg("number").alias("mean_value"))


def event_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the events' free-form properties hold: names, types and value ranges, broken text included."""
    return property_profile(load_table(spark, data_dir, "events"))


PURCHASE_LAST_VIEW_SQL = """
SELECT p.event_id, p.user_id, p.ts, v.view_id, v.ts AS view_ts
FROM (SELECT * FROM events WHERE event_type = 'purchase') p ASOF LEFT JOIN (
  SELECT user_id, ts, MAX(event_id) AS view_id FROM events WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY user_id, ts) v ON p.user_id = v.user_id AND p.ts > v.ts
"""


def last_before(events: DataFrame, wanted: str, earlier: str, period: str = "hour") -> DataFrame:
    """Every ``wanted`` event with the same user's latest ``earlier`` event before it (columns last_id and last_ts).

    A user's events are divided by ``period``, so that a busy user spreads over many tasks. What was last at the end of a
    period is carried into the user's next one; only one row per period passes through the window that does so.
    """
    mark = F.struct("ts", "event_id")
    rows = events.where(F.col("event_type").isin(wanted, earlier)).select(
        "event_id", "user_id", "ts", (F.col("event_type") == wanted).alias("is_wanted"),
        F.date_trunc(period, "ts").alias("period"), F.when(F.col("event_type") == earlier, mark).alias("mark"))
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    timed = rows.where(known)
    before = Window.partitionBy("user_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = timed.groupBy("user_id", "period").agg(F.max("mark").alias("mark"), F.max("is_wanted").alias("needed")).select(
        "user_id", "period", "needed", F.max("mark").over(before).alias("mark")).where("needed AND mark IS NOT NULL")
    carried = carried.select(F.lit(None).cast("long").alias("event_id"), "user_id", F.col("mark.ts").alias("ts"),
                             F.lit(False).alias("is_wanted"), "period", "mark")
    earlier_times = Window.partitionBy("user_id", "period").orderBy(clock_micros("ts")).rangeBetween(
        Window.unboundedPreceding, -1)
    matched = timed.unionByName(carried).withColumn("last", F.max("mark").over(earlier_times)).where("is_wanted")
    unknown = rows.where(~known & F.col("is_wanted")).withColumn("last", F.lit(None).cast(matched.schema["last"].dataType))
    return matched.unionByName(unknown).select("event_id", "user_id", "ts", F.col("last.event_id").alias("last_id"),
                                               F.col("last.ts").alias("last_ts"))


def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with what the user viewed last before it, to credit the view that led to it."""
    return last_before(load_table(spark, data_dir, "events"), "purchase", "view").withColumnsRenamed(
        {"last_id": "view_id", "last_ts": "view_ts"})


#: Binary logarithm of the hashes that a sketch keeps: 65,536, for a standard error of 0.4 % and 512 KB at most.
SKETCH_SIZE = 16


def buyer_sketches(events: DataFrame) -> DataFrame:
    """One row per day with purchases: the day and a sketch of its buyers, of bounded size however many there are."""
    buys = events.where("event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL")
    return buys.groupBy(F.to_date("ts").alias("day")).agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("buyers"))


def buyer_trend(sketches: DataFrame) -> DataFrame:
    """Per day its buyers, those of the seven days ending with it, and those of its buyers who had bought in the seven days
    before it. Works from daily sketches alone: each is handed to the days that it matters for and united there."""
    offset = F.col("offset")
    handed = sketches.select(F.explode(F.sequence(F.lit(0), F.lit(7))).alias("offset"), "day", "buyers").select(
        "offset", F.date_add("day", offset).alias("day"), "buyers")

    def united(condition: Column) -> Column:
        return F.theta_union_agg(F.when(condition, F.col("buyers")), SKETCH_SIZE)

    days = handed.groupBy("day").agg(united(offset == 0).alias("own"), united(offset <= 6).alias("week"), united(offset >= 1)
                                     .alias("before"), F.min("offset").alias("first")).where("first = 0")
    return days.select("day", F.theta_sketch_estimate("own").alias("buyers"), F.theta_sketch_estimate("week").alias("week_buyers"),
                       F.theta_sketch_estimate(F.theta_intersection("own", "before")).alias("returning_buyers"))


def returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per day and week, and how many of a day's buyers had bought in the week before, from saved daily sketches."""
    return buyer_trend(saved(buyer_sketches(load_table(spark, data_dir, "events")), "buyers-by-day"))
