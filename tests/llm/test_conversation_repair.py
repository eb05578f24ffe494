"""Repair of conversations against a search over all edits. The conversations are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from quarry.llm import conversation_repair as cr

INITIALS = re.compile(r"(s?(ua)+)?")


def cheapest(messages):
    """Cost, audit and repaired messages of one conversation, by best-first search over whole edit scripts."""
    seen, faults = set(), []
    for role, text in messages:
        stripped = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else
                      "truncated" if stripped[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, made = heapq.heappop(queue)
        roles = "".join(role[:1] or "?" for role, _ in made)
        if at == len(messages) and INITIALS.fullmatch(roles):
            return cost, audit, made, faults
        if not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        state = (at, roles[-1:], cost, audit)
        if state in done:
            continue
        done.add(state)
        for role in ("user", "assistant"):
            if len(made) < 2 * len(messages) + 2:
                heapq.heappush(queue, (cost + 3, audit + "I", at, (*made, (role, ""))))
        if at < len(messages):
            role, text = messages[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, made))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*made, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + extra, audit + "R", at + 1, (*made, (other, text))))


def check(spark, conversations):
    rows = [(i, t, role, text) for i, messages in conversations.items() for t, (role, text) in enumerate(messages)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, repaired = cr.repair_conversations(frame)
    got = {r.conv_id: r for r in report.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in cr.conversation_digests(repaired).collect()}
    assert set(got) == set(conversations)
    for i, messages in conversations.items():
        cost, audit, made, faults = cheapest(messages)
        r = got[i]
        assert (r.cost, r.audit) == (cost, audit), messages
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        initials = [role[:1] for role, _ in messages]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        text = "\n".join(f"{role}:{text}" for role, text in made)
        assert digests.get(i, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("piece", [4096, 2])
def test_same_as_search(spark, monkeypatch, piece):
    monkeypatch.setattr(cr, "PIECE", piece)
    pick = random.Random(piece)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    texts = ["Yes.", "No!", "Why?  ", "cut off", "", " \n", "Fine. ", "é."]
    check(spark, {i: [(pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(1, 6))] for i in range(300)})


def test_long_conversation_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(cr, "PIECE", 16)
    turns = [("system", "Be brief.")] + [(("user", "assistant")[i % 2], f"Message {i}.") for i in range(500)]
    rows = [(1, t, role, text) for t, (role, text) in enumerate(turns) if t != 101]
    report, repaired = cr.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = report.first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 3)
    assert row.audit == "K" * 101 + "I" + "K" * 399
    assert repaired.count() == 501


def test_odd_rows(spark):
    rows = [(None, 1, "user", "Hi."), (1, None, None, "Hello."), (1, None, "user", None), (1, 5, "user", "Hi."), (1, 5, "user", "Hi."),
            (2, 1, "assistant", "x " * 50_000 + ".")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    report, repaired = cr.repair_conversations(frame)
    got = {r.conv_id: r for r in report.collect()}
    assert set(got) == {1, 2}
    assert (got[1].blank, got[1].duplicate, got[1].gaps) == (1, 1, 0)
    assert got[2].audit == "IK" and got[2].cost == 3
    empty = cr.repair_conversations(frame.where("false"))
    assert [x.count() for x in empty] == [0, 0]
