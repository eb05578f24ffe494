"""Spans of personal data, by fixed patterns and by weak supervision, with DataFrame operations only.

E-mail addresses, IP addresses, payment cards and telephone numbers with a country prefix follow fixed patterns and are
always reported. Other digit groups may be personal too: national telephone numbers, identity and account numbers. Nobody
has labelled them, so several labelers vote on each (for, against or nothing): patterns of the group itself, a gazetteer
of area codes, and the words before it. Expectation-maximisation over the counts of vote patterns in the corpus estimates
how far each labeler is right, and with it how likely each vote pattern is personal data. A final classifier learns from
these probabilities to decide by the span's own features as well, so that spans without any vote are decided too.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.workspace import fresh_dir, table_path

#: Kinds with fixed patterns, in the order in which spans with the same start are listed. Possessive quantifiers and the
#: checks of the character before keep the search linear; they find the same spans as the plain patterns would.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "number"]
#: A national telephone or identity number in its usual groups.
_GROUPED = (r"(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})"
            r"(?![0-9A-Za-z%€£]|[.-][0-9])")


def _digits(least: int, most: int) -> str:
    """Pattern of so many digits with single separators, up to a space before a number in its usual groups."""
    return rf"[0-9](?:(?: (?!{_GROUPED})|[.-])?[0-9]){{{least - 1},{most - 1}}}"


#: Digit groups that the labelers vote on: numbers in their usual groups, or else 6 to 20 digits, perhaps with a
#: bracketed area code. Where more groups follow after spaces, a candidate ends with the last group that fits. Amounts with
#: spaces between thousands are none.
CANDIDATE = (rf"(?<![0-9A-Za-z+.#$€£-])(?:{_GROUPED}|(?![0-9]{{1,3}}(?: [0-9]{{3}})++[%€£])(?:{_digits(6, 20)}|"
             + "|".join(rf"\([0-9]{{{n}}}\) ?{_digits(6 - n, 20 - n)}" for n in range(2, 6))
             + r")(?![0-9A-Za-z%€£]|[.-][0-9]))")
#: Characters before a candidate in which context labelers look for words.
CONTEXT_CHARS = 24
#: Matches whose places are summed up in one array.
SPAN_BLOCK = 256
#: Gazetteer: area codes of large North American cities.
AREA_CODES = ["202", "212", "213", "214", "215", "303", "305", "312", "313", "404", "412", "415", "416", "503", "504",
              "512", "514", "602", "604", "612", "617", "619", "702", "713", "716", "718", "801", "808", "816", "901"]
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

#: Votes of each labeler on a candidate ``text`` and the ``before`` it: for, against.
LABELERS = {
    "grouped_phone": (r"^(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}$", None),
    "grouped_identity": (r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$", None),
    "date_or_version": (None, r"^[0-9]{4}[.-][0-9]{1,2}[.-][0-9]{1,2}$|^[0-9]{1,2}[.-][0-9]{1,2}[.-][0-9]{2,4}$|^[0-9]+\.[0-9]+$"),
    "area_code": (r"^\(?(?:" + "|".join(AREA_CODES) + r")\b", None),
    "context": (r"(?i)\b(?:tel|phone|call|fax|mobile|cell|contact|ssn|passport|account|iban|id)\b[^0-9A-Za-z]*(?:no|number|is)?\W*$",
                r"(?i)\b(?:isbn|issn|page|pages|version|order|item|usd|eur|total|price|year)\b\W*$"),
}


def _spans(kind: str, pattern: str, keep: str) -> str:
    """SQL for the spans of one kind: start and end in characters, kind, matched text, and the characters before it.

    A pattern may look at the characters around a match, so the same text may stand earlier without matching. Each match
    is therefore taken with all that lies between it and the one before; the lengths of these add up to its end. ``keep``
    is a condition on the match ``m``. Spans come in arrays of up to ``SPAN_BLOCK`` matches each, since every step of a sum
    copies the array that it adds to.
    """
    reaching = rf"\G(?s:.*?)({pattern})"
    span = "array<struct<start:int, kind:int, stop:int, m:string, before:string>>"
    before = (f"substring(whole, greatest(length(whole) - length(m) - {CONTEXT_CHARS - 1}, 1), "
              f"least(length(whole) - length(m), {CONTEXT_CHARS}))")
    found = (f"zip_with(regexp_extract_all(text, r'{reaching}', 0), regexp_extract_all(text, r'{reaching}', 1), "
             f"(whole, m) -> struct(length(whole) AS n, m, {before} AS before, {keep} AS kept))")
    step = (f"struct(part.at + x.n AS at, IF(x.kept, concat(part.spans, array(struct(part.at + x.n - length(x.m) AS start, "
            f"{KINDS.index(kind)} AS kind, part.at + x.n AS stop, x.m AS m, x.before AS before))), part.spans) AS spans)")
    block = (f"aggregate(slice(f, i * {SPAN_BLOCK} + 1, {SPAN_BLOCK}), struct(acc.at AS at, CAST(array() AS {span}) AS spans), "
             f"(part, x) -> {step}, part -> struct(part.at AS at, concat(acc.blocks, array(part.spans)) AS blocks))")
    return (f"transform(array({found}), f -> aggregate(sequence(0, int(size(f) / {SPAN_BLOCK})), "
            f"struct(0 AS at, CAST(array() AS array<{span}>) AS blocks), (acc, i) -> {block}, acc -> acc.blocks))[0]")


_DIGITS = "regexp_replace(m, '[^0-9]', '')"
_LUHN = (f"aggregate(sequence(1, length({_DIGITS})), 0, (s, i) -> s + IF(i % 2 = 1, 1, 2) * "
         f"int(substring({_DIGITS}, -i, 1)) - IF(i % 2 = 0 AND int(substring({_DIGITS}, -i, 1)) > 4, 9, 0)) % 10 = 0")
_CHECKS = {
    "email": "true",
    "ip": f"m RLIKE r'^{_BYTE}(?:\\.{_BYTE}){{3}}$'",
    "card": f"IF(length({_DIGITS}) BETWEEN 14 AND 19, {_LUHN}, false)",
    "phone": f"length({_DIGITS}) BETWEEN 10 AND 15",
}
#: Character that every match of a kind has; texts without it are not searched.
_NEEDED = {"email": "@", "ip": ".", "phone": "+"}


def _marked(docs: DataFrame) -> DataFrame:
    """doc_id, the fixed-pattern spans, and the candidates outside them with their votes and features."""
    def found(kind: str, pattern: str) -> Column:
        spans = F.flatten(F.expr(_spans(kind, pattern, _CHECKS[kind])))
        return F.when(F.contains("text", F.lit(_NEEDED[kind])), spans).otherwise(
            F.expr("CAST(array() AS array<struct<start:int, kind:int, stop:int, m:string, before:string>>)")
        ) if kind in _NEEDED else spans

    def outside_base(block: Column) -> Column:
        """Spans of the block that overlap none of ``base``; only those within the block's reach are compared."""
        begin, end = F.get(block, F.lit(0))["start"], F.get(block, F.size(block) - 1)["stop"]
        near = F.filter("base", lambda b: (b["start"] < end) & (begin < b["stop"]))
        return F.get(F.transform(F.array(near), lambda some: F.filter(block, lambda c: ~F.exists(
            some, lambda b: (b["start"] < c["stop"]) & (c["start"] < b["stop"])))), F.lit(0))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    base = texts.withColumn("base", F.array_sort(F.concat(*(found(k, p) for k, p in PATTERNS.items()))))
    candidates = F.expr(_spans("number", CANDIDATE, "true"))
    others = base.withColumn("others", F.flatten(F.transform(candidates, outside_base)))

    def judged(c: Column) -> Column:
        votes = []
        for name, (pro, contra) in LABELERS.items():
            read = c["before"] if name == "context" else c["m"]
            vote = F.lit("0")
            if contra:
                vote = F.when(read.rlike(contra), "-").otherwise(vote)
            if pro:
                vote = F.when(read.rlike(pro), "+").otherwise(vote)
            votes.append(vote)
        digits = F.length(F.regexp_replace(c["m"], "[^0-9]", ""))
        features = F.concat_ws(",", F.concat(F.lit("digits="), digits), F.concat(
            F.lit("separators="), F.array_join(F.array_sort(F.array_distinct(F.split(F.regexp_replace(
                c["m"], "[0-9]", ""), ""))), "")), F.concat(F.lit("groups="), F.least(
                    F.size(F.split(c["m"], "[^0-9]+")), F.lit(6))))
        return F.struct(c["start"].alias("start"), c["stop"].alias("stop"), c["kind"].alias("kind"),
                        F.concat(*votes).alias("votes"), features.alias("features"))

    slim = F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["stop"].alias("stop"),
                                                  b["kind"].alias("kind")))
    return others.select("doc_id", slim.alias("base"), F.transform("others", judged).alias("others"))


def estimate_votes(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that a candidate with each vote pattern is personal data, by expectation-maximisation.

    A labeler has a chance of each vote for personal data and for other numbers; votes are independent given which it
    is. It starts with labelers that are right in most cases, and one pseudo-count per vote keeps chances above zero.
    """
    if not patterns:
        return {}
    width = len(next(iter(patterns)))
    right = {"+": (0.6, 0.1), "-": (0.1, 0.6), "0": (0.3, 0.3)}
    chances = [dict(right) for _ in range(width)]
    prior, known = 0.3, {}
    for _ in range(rounds):
        for votes in patterns:
            yes = math.log(prior) + sum(math.log(chances[i][v][0]) for i, v in enumerate(votes))
            no = math.log(1 - prior) + sum(math.log(chances[i][v][1]) for i, v in enumerate(votes))
            known[votes] = 1 / (1 + math.exp(min(700, no - yes)))
        total = sum(patterns.values())
        yes_total = sum(n * known[v] for v, n in patterns.items())
        prior = (yes_total + 1) / (total + 2)
        for i in range(width):
            for vote, (good, bad) in right.items():
                yes = sum(n * known[v] for v, n in patterns.items() if v[i] == vote)
                no = sum(n * (1 - known[v]) for v, n in patterns.items() if v[i] == vote)
                # the starting chances stay as ten observations, which keeps the two classes apart
                chances[i][vote] = ((yes + 10 * good) / (yes_total + 10), (no + 10 * bad) / (total - yes_total + 10))
    return known


def fit_weights(counts: dict[tuple[str, str], int], known: dict[str, float]) -> dict[str, float]:
    """Log-odds of every feature and vote, with an ``offset``: a naive Bayes classifier trained on the estimated
    probabilities. ``counts`` has the number of candidates by votes and features."""
    sums: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
    for (votes, features), n in counts.items():
        for name in ["offset", *features.split(","), *(f"vote{i}={v}" for i, v in enumerate(votes))]:
            sums[name][0] += n * known[votes]
            sums[name][1] += n * (1 - known[votes])
    offset = math.log(sums["offset"][0] / sums["offset"][1])
    return {k: math.log(a / b) - (0 if k == "offset" else offset) for k, (a, b) in sums.items()}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, base (spans by fixed patterns) and added (spans that the classifier accepts).

    A span has start and stop in characters (stop excluded) and kind. Spans are in order of start. Uses the columns
    doc_id and text. A null text counts as empty and has no spans, a null doc_id stays null, and repeated rows are
    searched each.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "candidate-spans")
    marked = _marked(docs)
    marked.write.parquet(path)
    marked = spark.read.schema(marked.schema).parquet(path)
    # one row per combination of votes and features, of which there are a few hundred at most
    seen = marked.select(F.explode("others").alias("c")).groupBy("c.votes", "c.features").count().collect()
    counts = {(r["votes"], r["features"]): r["count"] for r in seen}
    patterns: dict[str, int] = defaultdict(int)
    for (votes, _), n in counts.items():
        patterns[votes] += n
    known = estimate_votes(patterns)
    weights = fit_weights(counts, known)
    accepted = [f"{votes},{features}" for votes, features in counts
                if sum(weights[k] for k in ["offset", *features.split(","),
                                            *(f"vote{i}={v}" for i, v in enumerate(votes))]) > 0]
    chosen = F.filter("others", lambda c: F.concat_ws(",", c["votes"], c["features"]).isin(accepted))
    return marked.select("doc_id", "base", F.transform(chosen, lambda c: F.struct(
        c["start"].alias("start"), c["stop"].alias("stop"), c["kind"].alias("kind"))).alias("added")).withColumns(
            {c: F.transform(c, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.element_at(
                F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"))) for c in ("base", "added")})


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the fixed-pattern ones."""
    found = find_personal_data(spark.read.parquet(table_path(sf_dir, "documents")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    kinds = F.array(*map(F.lit, KINDS))
    every = F.array_sort(F.concat("base", "added"), lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(
            F.array_position(kinds, a["kind"]) - F.array_position(kinds, b["kind"])).cast("int"))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(every).alias("spans"))
