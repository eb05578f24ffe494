"""Mixing of sources to target weights by temperature, with DataFrame operations only.

A source's weight is its share of all tokens to the power of an exponent between 1 (as found) and 0 (all sources
alike), normalised. The exponent is found by repeated division of that interval: the largest one whose weights have the
wanted entropy, or else the smallest one that repeats no source more often than allowed.

Weights times the token budget give each source a quota. A source is dealt in blocks, by a hash that permutes its
documents. It gives all of its blocks as often as the quota holds them, then whole blocks up to the last that fits, and
of the next block the documents that still fit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.workspace import fresh_dir, table_path

#: Documents of a block, on average.
BLOCK_DOCS = 1000
REPETITION_LIMIT = 1.25
#: Exponents tried in one pass over the sources, and passes; the exponent is exact to 1 / 32**3.
TRIED, PASSES = 32, 3


#: Scripts written without spaces: a character is about a word, or a few characters are.
_SINGLE = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー"
_SHORT = r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"[{_SINGLE}]|[{_SHORT}]{{1,4}}|[^\s{_SINGLE}{_SHORT}]+"
#: Ranges that hold all of these scripts. Other texts are counted by white space alone, which is faster.
_MAYBE = r"[\x{E00}-\x{1DFF}\x{2E80}-\x{10FFFF}]"


def _word_count(text: str) -> Column:
    words = F.when(F.col(text).rlike(_MAYBE), F.regexp_count(text, F.lit(_WORD))).otherwise(
        F.regexp_count(text, F.lit(r"\S+")))
    return F.coalesce(words, F.lit(0)).cast("long")


def find_exponent(sources: DataFrame, budget: float, repetition_limit: float, target_entropy: float | None) -> float:
    """The exponent for ``sources`` (column tokens, positive), as described above. With a target entropy the
    repetition limit still holds."""
    largest, least = sources.agg(F.max("tokens"), F.min("tokens")).first()
    low, high = 0.0, 1.0
    share = F.col("tokens") / F.lit(float(largest))
    for _ in range(PASSES):
        tried = [low + (high - low) * i / TRIED for i in range(TRIED + 1)]
        sums = sources.agg(*(F.struct(F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.ln(share)))
                             for a in tried)).first()

        def fits(a: float, total: float, logs: float) -> bool:
            repeats = budget * (least / largest) ** a / total / least
            entropy = math.log(total) - a * logs / total
            return repeats <= repetition_limit * (1 + 1e-12) and (target_entropy is None or entropy <= target_entropy)

        # both measures fall as the exponent rises, so the exponents that fit are the last ones
        k = next((i for i, (a, (total, logs)) in enumerate(zip(tried, sums)) if fits(a, total, logs)), TRIED)
        if k == 0:
            return tried[0]
        low, high = tried[k - 1], tried[k]
    return high


def mix_sources(docs: DataFrame, repetition_limit: float = REPETITION_LIMIT, target_entropy: float | None = None,
                budget: int | None = None, seed: int = 0) -> DataFrame:
    """Rows of ``docs`` dealt to the target weights, with n_tokens (words) and epoch.

    White space parts words. In scripts without it, each Chinese or Japanese character counts as a word, and so do up to
    four characters of Thai, Lao, Khmer or Burmese.

    A row comes once for each time that its source is repeated, with epoch 0, 1 and so on. ``budget`` is the number of
    tokens to deal, by default all there are. No source deals more than its quota, so up to a document's length of each
    stays unused. Rows without a source form a source of their own. Texts that are null or blank have no tokens and
    come with every whole repetition of their source, the first of all included; so does a source of such texts only.
    Rows that share a doc_id are dealt together. Columns named n_tokens or epoch are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ("n_tokens", "epoch")]
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source")
    order = F.xxhash64(F.lit(seed), "doc_id").alias("_order")
    sized_path, plan_path = fresh_dir(spark, "source-documents"), fresh_dir(spark, "source-quotas")
    sized = docs.select(name, order, _word_count("text").alias("tokens"))
    sized.write.parquet(sized_path)
    sized = spark.read.schema(sized.schema).parquet(sized_path)

    sources = sized.groupBy("_source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs"))
    filled = sources.where("tokens > 0")
    total = filled.agg(F.sum("tokens")).first()[0] or 0
    budget = total if budget is None else budget
    exponent = find_exponent(filled, budget, repetition_limit, target_entropy) if total else 1.0
    weight = F.pow(F.col("tokens") / F.lit(float(max(total, 1))), F.lit(exponent))
    weights = filled.agg(F.sum(weight)).first()[0] or 1.0
    quota = F.floor(weight / F.lit(weights) * F.lit(float(budget)) + F.lit(1e-6))
    quotas = sources.select(
        "_source", "tokens", F.ceil(F.col("docs") / BLOCK_DOCS).alias("_blocks"),
        F.when(F.col("tokens") > 0, quota).otherwise(0).alias("quota"),
    ).withColumn("_whole", F.when(F.col("tokens") > 0, F.floor(F.col("quota") / F.col("tokens"))).otherwise(1)
                 ).withColumn("rest", F.greatest(F.col("quota") - F.col("_whole") * F.col("tokens"), F.lit(0)))

    # where the last, partial repetition ends: a block, and a place in the block's order
    block = F.pmod(F.shiftright("_order", 20), F.col("_blocks"))
    blocks = (sized.join(quotas, "_source").groupBy("_source", "rest", block.alias("_block"))
              .agg(F.sum(sized["tokens"]).alias("tokens")))
    before = F.sum("tokens").over(Window.partitionBy("_source").orderBy("_block")) - F.col("tokens")
    last = (blocks.withColumn("before", before).where("rest > 0 AND before <= rest AND before + tokens > rest")
            .select("_source", F.col("_block").alias("_last"), (F.col("rest") - F.col("before")).alias("left")))
    # documents of these blocks only, so that a window holds about one block
    dealt = sized.join(quotas.select("_source", "_blocks"), "_source").join(last, "_source").where(block == F.col("_last"))
    used = F.sum("tokens").over(Window.partitionBy("_source").orderBy("_order"))
    cut = dealt.withColumn("used", used).where("used <= left").groupBy("_source").agg(F.max("_order").alias("_cut"))
    plan = (quotas.select("_source", "_blocks", "_whole").join(last.select("_source", "_last"), "_source", "left")
            .join(cut, "_source", "left"))
    plan.write.parquet(plan_path)
    plan = spark.read.schema(plan.schema).parquet(plan_path)

    partly = F.coalesce((block < F.col("_last")) | ((block == F.col("_last")) & (F.col("_order") <= F.col("_cut"))),
                        F.lit(False))
    times = (F.col("_whole") + partly.cast("int")).cast("int")
    return (docs.select(*kept, name, order).join(plan, "_source").withColumn("_times", times).where("_times > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
            .select(*kept, _word_count("text").alias("n_tokens"), "epoch"))


def documents_mixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of a training run in which small sources weigh more, none repeated by more than a quarter."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return mix_sources(docs.select("doc_id", "source", "text")).drop("text")
