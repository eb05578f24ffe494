"""The cheapest edits that turn damaged conversations into an optional system message followed by user and assistant
messages in turn.

1. Messages are put in order once and saved. Each then is one symbol, made of its role and its first fault.
2. Symbol sequences go through a grammar: the pair that occurs most often in all conversations of a batch becomes a
   symbol of its own, again and again.
3. A symbol has a matrix: the least cost of edits, and these edits, for each state before and after it. A pair's matrix
   comes from those of its two symbols, so work on a repeated pattern is done once and shared by all conversations.
4. The edits are applied to the messages with joins.

States tell what a repaired conversation holds so far: nothing, a system message only, or a last message from the user or
the assistant. It may end in the first or the last of these.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.workspace import saved

REROLE, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3
#: Messages of a conversation that are handled together; a longer one is cut into pieces.
PIECE = 4096
#: A pair becomes a symbol if it occurs this often, as long as there are fewer than this many symbols.
LEAST_REPEATS, MOST_SYMBOLS = 4, 512

START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The state after a user or assistant message, whichever may follow each state.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = "sua"
FINE, CUT_OFF, BLANK, REPEATED = range(4)

# A rope is a piece of text or a pair of ropes. A matrix has (cost, rope) for each pair of states, or None.


def spelled(rope: str | tuple) -> str:
    """The text of a rope."""
    parts, open_ropes = [], [rope]
    while open_ropes:
        rope = open_ropes.pop()
        if isinstance(rope, str):
            parts.append(rope)
        else:
            open_ropes += (rope[1], rope[0])
    return "".join(parts)


def better(a: tuple | None, b: tuple | None) -> tuple | None:
    """The cheaper of two entries; of equally cheap ones, that whose edits come first in the alphabet."""
    if a is None or b is None:
        return b if a is None else a
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return a if spelled(a[1]) <= spelled(b[1]) else b


def followed(row: list[tuple | None], matrix: list[list[tuple | None]]) -> list[tuple | None]:
    """The best entry per state after the edits of ``row`` and then those of ``matrix``."""
    out: list[tuple | None] = [None] * 4
    for entry, onward in zip(row, matrix):
        if entry is not None:
            for state, more in enumerate(onward):
                if more is not None:
                    out[state] = better(out[state], (entry[0] + more[0], (entry[1], more[1])))
    return out


def insertions() -> list[list[tuple | None]]:
    """What inserting messages leads to from each state."""
    matrix: list[list[tuple | None]] = []
    for state in range(4):
        row: list[tuple | None] = [None] * 4
        row[state] = (0, "")
        for n in (1, 2):
            state = FOLLOWING[state]
            row[state] = row[state] or (n * INSERT, "I" * n)
        matrix.append(row)
    return matrix


def kept_state(state: int, role: int) -> int | None:
    """The state after a message that keeps its role, None where it may not stand."""
    if role == ROLES.index("s"):
        return SYSTEM if state == START else None
    following = FOLLOWING[state]
    return following if role == {USER: 1, ASSISTANT: 2}[following] else None


def message_matrix(symbol: int) -> list[list[tuple | None]]:
    """The edits of one message, with insertions before it."""
    role, fault = divmod(symbol, 4)
    matrix = []
    for state in range(4):
        row: list[tuple | None] = [None] * 4
        row[state] = (DELETE, "D")
        if fault in (FINE, CUT_OFF):
            extra = TRUNCATED if fault == CUT_OFF else 0
            row[FOLLOWING[state]] = better(row[FOLLOWING[state]], (REROLE + extra, "R"))
            kept = kept_state(state, role)
            if kept is not None:
                row[kept] = better(row[kept], (extra, "K"))
        matrix.append(row)
    return [followed(row, matrix) for row in insertions()]


def shared_pairs(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """``symbols`` (sequences with -1 between them) with frequent pairs replaced, and these pairs in order of their new
    symbols, which follow the 16 of single messages."""
    pairs: list[tuple[int, int]] = []
    while len(symbols) > 1 and 16 + len(pairs) < MOST_SYMBOLS:
        left, right = symbols[:-1], symbols[1:]
        codes = np.where((left >= 0) & (right >= 0), left * MOST_SYMBOLS + right, MOST_SYMBOLS * MOST_SYMBOLS)
        counts = np.bincount(codes)[:MOST_SYMBOLS * MOST_SYMBOLS]
        if not len(counts) or counts.max() < LEAST_REPEATS:
            break
        pair = int(counts.argmax())
        places = np.flatnonzero(codes == pair)
        if pair // MOST_SYMBOLS == pair % MOST_SYMBOLS:  # in a run of one symbol, every other place starts a pair
            fresh = np.diff(places, prepend=-2) != 1
            begins = places[fresh][np.cumsum(fresh) - 1]
            places = places[(places - begins) % 2 == 0]
        symbols = symbols.copy()
        symbols[places] = 16 + len(pairs)
        symbols = np.delete(symbols, places + 1)
        pairs.append(divmod(pair, MOST_SYMBOLS))
    return symbols, pairs


def sequence_matrices(sequences: list[np.ndarray]) -> Iterator[list[list[list[tuple | None]]]]:
    """Per sequence of message symbols the matrices whose product is that of the sequence."""
    gap = np.array([-1])
    joined, pairs = shared_pairs(np.concatenate([x for s in sequences for x in (s, gap)]))
    matrices = [message_matrix(symbol) for symbol in range(16)]
    for left, right in pairs:
        matrices.append([followed(row, matrices[right]) for row in matrices[left]])
    begin = 0
    for end in np.flatnonzero(joined < 0):
        yield [matrices[symbol] for symbol in joined[begin:end]]
        begin = end + 1


class Repair:
    """The cheapest edits of one conversation, found as its pieces arrive."""

    def __init__(self) -> None:
        self.pieces: list[tuple[int, np.ndarray]] = []
        self.settled: list[str] = []
        self.row: list[tuple | None] = [(0, ""), None, None, None]

    def add(self, piece: int, symbols: np.ndarray, matrices: list[list[list[tuple | None]]]) -> None:
        self.pieces.append((piece, symbols))
        for i, matrix in enumerate(matrices):
            self.row = followed(self.row, matrix)
            if i % 16 == 15:
                self._settle()
        self._settle()

    def _settle(self) -> None:
        """Put aside the edits that are the same in all states, so that ties are told by few letters."""
        texts = {state: spelled(entry[1]) for state, entry in enumerate(self.row) if entry is not None}
        common = os.path.commonprefix(list(texts.values()))
        self.settled.append(common)
        self.row = [entry and (entry[0], texts[state][len(common):]) for state, entry in enumerate(self.row)]

    def edits(self) -> Iterator[tuple[int, int, str, list[str]]]:
        """Per piece its number, the cost of the conversation (with the first piece, else 0), the edits' initials, and
        per message a text: u and a are inserted messages, K keeps it, D deletes it, U and A give it a new role."""
        last = followed(self.row, insertions())
        cost, rest = better(*(last[state] for state in ENDS))
        audit = "".join(self.settled) + spelled(rest)
        at, state = 0, START
        for n, (piece, symbols) in enumerate(self.pieces):
            begin, edits = at, []
            for i, symbol in enumerate(symbols):
                edit = ""
                at_end = n == len(self.pieces) - 1 and i == len(symbols) - 1
                while at < len(audit) and (not edit or edit[-1] in "ua" or at_end):
                    letter = audit[at]
                    at += 1
                    if letter == "K":
                        state = kept_state(state, int(symbol) // 4)
                    elif letter != "D":
                        state = FOLLOWING[state]
                        letter = "u" if state == USER else "a"
                        letter = letter.upper() if audit[at - 1] == "R" else letter
                    edit += letter
                edits.append(edit)
            yield piece, cost if n == 0 else 0, audit[begin:at], edits


def _illegal(symbols: np.ndarray) -> int:
    """Neighbours whose roles may not follow each other."""
    roles = symbols // 4
    pairs = list(zip(roles[:-1].tolist(), roles[1:].tolist()))
    return sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in pairs)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "piece", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"]
    types = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.string())]

    def rows(conv_id: int, repair: Repair) -> Iterator[tuple]:
        before = np.zeros(0, np.int64)
        for (piece, cost, audit, edits), (_, symbols) in zip(repair.edits(), repair.pieces):
            faults = np.bincount(symbols % 4, minlength=4).tolist()
            illegal = _illegal(np.concatenate([before, symbols]))
            before = symbols[-1:]
            yield conv_id, piece, faults[BLANK], faults[REPEATED], faults[CUT_OFF], illegal, cost, audit, edits

    def made(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    current, repair = None, Repair()
    for batch in batches:
        found: list[tuple] = []
        sequences = [np.array([int(x, 16) for x in s]) for s in batch.column("symbols").to_pylist()]
        if not sequences:
            continue
        ids, pieces = batch.column("conv_id").to_pylist(), batch.column("piece").to_pylist()
        for conv_id, piece, symbols, matrices in zip(ids, pieces, sequences, sequence_matrices(sequences)):
            if conv_id != current:
                found += rows(current, repair)
                current, repair = conv_id, Repair()
            repair.add(piece, symbols, matrices)
        if found:
            yield made(found)
    if repair.pieces:
        yield made(list(rows(current, repair)))


def _symbol(role: Column, text: Column, repeated: Column) -> Column:
    """A hexadecimal digit for a message's role and first fault."""
    initial = F.instr(F.lit(ROLES), F.substring(role, 1, 1))
    role_number = F.when((initial == 0) | (role == ""), 3).otherwise(initial - 1)
    ink = r"[^\x20\x09-\x0D]"
    fault = (F.when(~text.rlike(ink), BLANK).when(repeated, REPEATED)
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT_OFF).otherwise(FINE))
    return F.lower(F.hex(role_number * 4 + fault))


def ordered_messages(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with ``place``, a number that rises in each conversation. Messages lie in order of
    turn (nulls first), then role and text; a long conversation spreads over several tasks. The result is saved."""
    texts = rows.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    dealt = texts.repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, 32))
    in_order = dealt.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return saved(in_order.withColumn("place", F.monotonically_increasing_id()), "messages")


def find_repairs(messages: DataFrame) -> DataFrame:
    """Per conversation and piece of it (``place`` divided by ``PIECE``) the counts of faults, cost, audit and edits."""
    short = messages.select("conv_id", "place", "role", F.sha2("text", 256).alias("digest"))
    firsts = short.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    repeats = short.join(firsts.where("n > 1"), ["conv_id", "role", "digest"]).where("place > first")
    marked = messages.select("conv_id", "place", _symbol(F.col("role"), F.col("text"), F.lit(False)).alias("own"),
                             _symbol(F.col("role"), F.col("text"), F.lit(True)).alias("as_repeat"))
    marked = marked.join(repeats.select("conv_id", "place", F.lit(True).alias("repeated")), ["conv_id", "place"], "left")
    symbol = F.when(F.col("repeated"), F.col("as_repeat")).otherwise(F.col("own"))
    pieces = marked.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("place", symbol.alias("symbol")))).alias("messages"))
    sequences = pieces.select("conv_id", "piece", F.array_join("messages.symbol", "").alias("symbols"))
    return sequences.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(
        _repairs, "conv_id long, piece long, blank long, duplicate long, truncated long, illegal long, cost long, "
                  "audit string, edits array<string>")


def apply_repairs(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place, part, role and text, in order of place and part."""
    edits = repairs.select("conv_id", F.posexplode("edits").alias("at", "edit"), "piece")
    starts = messages.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(F.min("place").alias("start"))
    placed = edits.join(starts, ["conv_id", "piece"]).select("conv_id", (F.col("start") + F.col("at")).alias("place"), "edit")
    letters = F.split("edit", "")
    parts = messages.join(placed, ["conv_id", "place"]).select(
        "conv_id", "place", F.posexplode(letters).alias("part", "letter"), "role", "text").where("letter NOT IN ('D', '')")
    given = F.lower("letter")
    role = F.when(given == "u", "user").when(given == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("letter").isin("u", "a"), "").otherwise(F.col("text"))
    return parts.select("conv_id", "place", "part", role.alias("role"), text.alias("text"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, of all ``role:text`` with a line feed between them. Messages stream through the hash,
    so a conversation may be longer than memory."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hashed = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if conv_id == current:
                    hashed.update(b"\n")
                else:
                    if hashed:
                        done.append((current, hashed.hexdigest()))
                    current, hashed = conv_id, hashlib.sha256()
                hashed.update(line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "repaired_sha256"])
        if hashed:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([hashed.hexdigest()])],
                                             ["conv_id", "repaired_sha256"])

    lines = repaired.select("conv_id", "place", "part", F.concat_ws(":", "role", "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line")
            .mapInArrow(digest, "conv_id long, repaired_sha256 string"))


def conversation_report(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """Per conversation the turns missing between its first and last, its faults, and the cost and audit of its repair."""
    gaps = messages.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    audits = F.sort_array(F.collect_list(F.struct("piece", "audit")))
    sums = repairs.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in counts), F.array_join(audits["audit"], "").alias("audit"))
    return gaps.join(sums, "conv_id")


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the repaired conversations with one row per message.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. Messages count in order of turn, those without
    one first, and by role and text within a turn. The first fault of a message counts: blank, duplicate (role and text
    as in an earlier message) or truncated (doesn't end in ``.``, ``!`` or ``?``). Keeping a message is free, a new role
    costs 3, inserting an empty message 3 and deleting one 4; truncated messages that stay add 3. Blank and duplicate ones
    have to go. Of equally cheap repairs the one whose audit comes first in the alphabet is taken.

    Null roles and texts count as empty. Rows without conv_id belong to no conversation and are left out.
    """
    messages = ordered_messages(rows)
    repairs = saved(find_repairs(messages), "conversation-repairs")
    return conversation_report(messages, repairs), apply_repairs(messages, repairs)
