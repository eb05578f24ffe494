"""Personal data spans against Python's regular expressions. All numbers and addresses are made up for the test."""

import random
import re

from quarry.llm.personal_data import _marked, estimate_votes, find_personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text: str) -> list[tuple]:
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text) if valid(kind, m[0])]
    return [(kind, start, stop) for start, _, stop, kind in sorted(found)]


def test_fixed_patterns_equal_plain_search(spark):
    draw = random.Random(1)
    parts = ["a", "é", "\U0001f600", "@", ".", "_", "-", "+", " ", "(", ")", "1", "23", "4539578763621486", "a@b.co",
             "1.2.3.4", "+1 (415) 555-0100", "255", "0", "\n", "tel 212-555-0142 ", "%"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(800)]
    texts += ["a@b.c..d@e.f", "1.2.3.4.5.6.7.8", "9" * 5000 + "@", "a" * 50_000,
              "1.2.3.4 a@b.co +1 415 555 0100 4539578763621486x" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_personal_data(docs).collect():
        assert [(s["kind"], s["start"], s["stop"]) for s in r["base"]] == expected(texts[r["doc_id"]])
        assert not any(a["start"] < b["stop"] and b["start"] < a["stop"] for a in r["added"] for b in r["base"])


def test_context_and_form_decide_on_other_numbers(spark):
    rows = [(i, f"please call {200 + i % 700}-555-01{i % 90 + 10} today") for i in range(60)]
    rows += [(100 + i, f"version 10.{i}.{i % 7}001 of the text") for i in range(60)]
    found = {r["doc_id"]: len(r["added"]) for r in find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == 1 for i in range(60)) and not any(found[100 + i] for i in range(60))


def candidates(spark, texts: list[str]) -> list[list[str]]:
    """The digit groups outside fixed patterns, as they stand at the places given for them."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[texts[r["doc_id"]][c["start"]:c["stop"]] + f"@{c['start']}" for c in r["others"]]
            for r in _marked(docs).orderBy("doc_id").collect()]


def test_candidates_stand_where_they_match(spark):
    assert candidates(spark, ["+1-415-555-1234 or 415-555-1234", "\U0001f600 x555123 $555123\n555123, 555123", "none",
                              "a " * 100_000 + "555123" + " b" * 100_000]) == [
        ["415-555-1234@19"], ["555123@18", "555123@26"], [], ["555123@200000"]]


def test_numbers_side_by_side_are_candidates_each(spark):
    texts = {"Call 415-555-1234 24h a day": ["415-555-1234@5"],
             "415-555-1234 415-555-5678 415-555-9012": ["415-555-1234@0", "415-555-5678@13", "415-555-9012@26"],
             "415 555 1234 415 555 5678 415 555 9012": ["415 555 1234@0", "415 555 5678@13", "415 555 9012@26"],
             "room 12 (415) 555-1234 123-45-6780": ["(415) 555-1234@8", "123-45-6780@23"],
             "0301234567 0309876543 0305555555": ["0301234567 0309876543@0", "0305555555@22"],
             "(030) 123456 5%": ["(030) 123456@0"], "12 345 678€ 415-555-12ab 12345 " + "9" * 21: [],
             "7 " * 20_000 + "x": [" ".join("7" * 20) + f"@{i}" for i in range(0, 40_000, 40)]}
    assert candidates(spark, list(texts)) == list(texts.values())


def test_votes_against_the_majority_count_less():
    known = estimate_votes({"++": 50, "--": 200, "+-": 5, "00": 40})
    assert known["++"] > 0.9 > 0.1 > known["--"]


def test_odd_rows(odd_documents, no_documents):
    rows = find_personal_data(odd_documents).collect()
    assert len(rows) == 8 and not any(r["base"] or r["added"] for r in rows)
    assert find_personal_data(no_documents).count() == 0
