"""Line removal against a comparison of every two lines."""

import random
import re

import pytest

from quarry.llm import repeated_lines
from quarry.llm.repeated_lines import drop_repeated_lines


def within_one_edit(a: str, b: str) -> bool:
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a == b or a[i + 1:] == b[i + 1:] or a[i:] == b[i + 1:] or a[i + 1:] == b[i:]


def expected(rows: list[tuple], near: int) -> dict:
    earlier, out = [], {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        left = []
        for line in text.split("\n"):
            if not any(line == x or min(len(line), len(x)) >= near and within_one_edit(line, x) for x in earlier):
                left.append(line)
            earlier.append(line)
        out[doc_id] = "\n".join(left)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_comparing_all_lines(spark, seed):
    draw = random.Random(seed)
    base = ["abcabcaab", "é𝔘bbaacca", "aaaaaaaa"]

    def line() -> str:
        chars = list(draw.choice(base))
        for _ in range(draw.randint(0, 3)):
            i = draw.randrange(len(chars))
            chars[i:i + draw.randint(0, 1)] = draw.choice(["", "a", "b", "xy"])
        return "".join(chars)

    rows = [(i, "\n".join(line() for _ in range(draw.randint(1, 4)))) for i in draw.sample(range(-20, 500), 60)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 6)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected(rows, 6)


def test_short_lines_go_if_equal_and_blank_ones_stay(spark):
    draw = random.Random(3)
    rows = [(i, "\n".join("".join(draw.choices("abcdefgh", k=draw.choice([1, 2, 3, 5, 21]))) for _ in range(3)))
            for i in range(60)]
    rows += [(100, "Short line.\n\n \t\nOther"), (101, "Short line.\n\n \t\nA new one"), (102, "Short lime.\n\nOther"),
             (103, "}\nStep 1 \nYes"), (104, "{\nStep 2 \nYet\n}")]
    found = {r["doc_id"]: r["text"] for r in drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found.pop(i) for i in range(100, 105)] == [
        "Short line.\n\n \t\nOther", "\n \t\nA new one", "Short lime.\n", "}\nStep 1 \nYes", "{\nStep 2 \nYet"]
    assert found == expected(rows[:60], 20)


def test_clashing_columns_stay(spark):
    names = ["doc_id", "gone", "text", "lines", "others", "_"]
    docs = spark.createDataFrame([(1, 2, "a\nb", 3, 4, 5), (2, 2, "b\nc", 3, 4, 5)], ", ".join(
        f"{n} {'string' if n == 'text' else 'long'}" for n in names))
    found = drop_repeated_lines(docs)
    assert found.columns == [*names, "n_lines_removed"]
    assert sorted(map(tuple, found.collect())) == [(1, 2, "a\nb", 3, 4, 5, 0), (2, 2, "c", 3, 4, 5, 1)]


def test_odd_rows(spark):
    long_line = "word " * 5000
    rows = [(1, None, "a"), (None, long_line, "b"), (2, "", None), (3, long_line, "c"), (4, long_line + "\nkept", "d"),
            (3, long_line, "c")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines_removed string"))
    assert found.columns == ["doc_id", "text", "n_lines_removed"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, None, 0), (None, long_line, 0), (2, "", 0), (3, long_line, 0), (4, "kept", 1), (3, long_line, 0)], key=str)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("spare_copies", [False, True])
def test_no_table_that_grows_is_broadcast(spark, monkeypatch, capsys, spare_copies):
    steps, saved = [], repeated_lines.saved
    monkeypatch.setattr(repeated_lines, "saved", lambda frame, label: steps.append(frame) or saved(frame, label))
    rows = [(i, f"The same long line in each text.\nA long line with number {i % 10} in it.\nOnly {i}") for i in range(20)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), spare_copies=spare_copies)
    found.collect()
    for step in [*steps, found]:
        step.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans
    # the filter of fixed size is joined by its id
    assert set(re.findall(r"Broadcast\w*Join \[?(\w+)", plans)) <= {"id"}
