"""Repair the structure of conversations with as few edits as possible.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Turns get lost, repeated, emptied, cut off or given the
wrong role on the way into a corpus. The cheapest way back is a shortest path:
each turn is kept, given another role or deleted, and empty turns may be
inserted.

What a turn costs depends on its role and fault only, so equal turns in a row
are one run, and a run of any length is one step: the min-plus power of its
transition, put together from cached squares. The same halving then tells the
edit of every single turn.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import slices
from ledgerlake.plans.workspace import new_run_dir

DELETE_COST, RENAME_COST, INSERT_COST, CUT_OFF_COST = 3, 2, 2, 1

# What the repaired conversation ends with so far.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after the turn that has to come next, system turns aside.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = ("", "system", "user", "assistant")
#: Where a turn may stay as it is, by the initial of its role.
KEEPS = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
#: Cost of the inserts that complete the last pair.
FINISH = (0, 2 * INSERT_COST, INSERT_COST, 0)

# A turn is written as two letters: the initial of its role (o for any other
# role) and its fault.
BLANK, DUPLICATE, CUT_OFF, SOUND = "bdt-"
_MUST_GO = "xx"

_BLOCK_BITS = 12  # turns of a conversation travel in blocks of up to 4096


def _row_edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn as (letter, cost, state after it)."""
    yield "D", DELETE_COST, state
    if turn != _MUST_GO:
        extra = CUT_OFF_COST * (turn[1] == CUT_OFF)
        if state in KEEPS.get(turn[0], ()):
            yield "K", extra, KEEPS[turn[0]][state]
        yield "R", RENAME_COST + extra, NEXT[state]


@lru_cache(None)
def _transition(turn: str, doubled: int) -> tuple[tuple[float, ...], ...]:
    """Least cost from state to state over 2 ** doubled turns of this kind."""
    if doubled:
        half = _transition(turn, doubled - 1)
        return tuple(tuple(min(a + half[m][to] for m, a in enumerate(row)) for to in range(4)) for row in half)
    table = [[float("inf")] * 4 for _ in range(4)]
    for state in range(4):
        at, paid = state, 0
        for _ in range(3):  # no, one or two inserts first
            for _, cost, to in _row_edits(turn, at):
                table[state][to] = min(table[state][to], paid + cost)
            at, paid = NEXT[at], paid + INSERT_COST
    return tuple(map(tuple, table))


@lru_cache(1 << 16)
def costs_before(turn: str, length: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Cost to the end from each state before a run, given those after it; the
    least is taken off and returned beside."""
    doubled = 0
    while length:
        if length & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in _transition(turn, doubled))
        length, doubled = length >> 1, doubled + 1
    least = min(after)
    return tuple(c - least for c in after), least


@lru_cache(1 << 12)
def run_edits(turn: str, length: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The ASCII-least of the cheapest edits of a run, and the state it leads to."""
    if length > 1:
        half = 1 << (length - 1).bit_length() - 1
        first, state = run_edits(turn, length - half, costs_before(turn, half, after)[0], state)
        last, state = run_edits(turn, half, after, state)
        return first + last, state
    costs, least = costs_before(turn, 1, after)
    edits = ""
    while True:
        options = [(letter, cost + after[to], to) for letter, cost, to in _row_edits(turn, state)]
        options.append(("I", INSERT_COST + least + costs[NEXT[state]], NEXT[state]))
        letter, _, to = min(o for o in options if o[1] == least + costs[state])
        edits, state = edits + letter, to
        if letter != "I":
            return edits, state


def _runs(block: str) -> list[tuple[str, int]]:
    turns = (_MUST_GO if fault in (BLANK, DUPLICATE) else role + fault for role, fault in zip(block[::2], block[1::2]))
    return [(turn, sum(1 for _ in run)) for turn, run in groupby(turns)]


def cheapest_edits(blocks: list[str]) -> tuple[int, list[str]]:
    """Cost and edits (K keep, R other role, D delete, I insert) of a conversation.

    Turns come as two letters each, in blocks, and so do the edits: only one
    block at a time is ever spread out.
    """
    after, total, ends = FINISH, 0, []
    for block in reversed(blocks):
        ends.append(after)
        for turn, length in reversed(_runs(block)):
            after, least = costs_before(turn, length, after)
            total += least
    total, state, edits = total + after[START], START, []
    for block in blocks:
        runs, afters, parts = _runs(block), [ends.pop()], []
        for turn, length in reversed(runs[1:]):
            afters.append(costs_before(turn, length, afters[-1])[0])
        for turn, length in runs:
            found, state = run_edits(turn, length, afters.pop(), state)
            parts.append(found)
        edits.append("".join(parts))
    if edits:
        edits[-1] += "I" * (FINISH[state] // INSERT_COST)
    return int(total), edits


def repaired_turns(blocks: list[str], edits: list[str], texts: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits; ``texts`` gives those of the turns that aren't blank."""
    state = START
    for block, part in zip(blocks, edits):
        turns = zip(block[::2], block[1::2])
        for letter in part:
            if letter == "I":
                state = NEXT[state]
                yield NAMES[state], ""
                continue
            initial, fault = next(turns)
            role, text = ("", "") if fault == BLANK else next(texts)
            if letter == "K":
                state = KEEPS[initial][state]
                yield role, text
            elif letter == "R":
                state = NEXT[state]
                yield NAMES[state], text


class _Conversation:
    """One conversation of a sorted stream: first the blocks of turn letters, then the texts."""

    def __init__(self, conv_id: int | None, rows: Iterator[tuple]):
        self.conv_id, blocks, first, last, held = conv_id, [], None, None, None
        distinct = 0
        for row in rows:
            if row[1] is None:
                held = row
                break
            blocks.append(row[1])
            if row[2]:
                distinct += row[2] - (row[3] == last)
                first, last = row[3] if first is None else first, row[4]
        faults = Counter(letter for b in blocks for letter in b[1::2])
        ends = [a[-2] + b[0] for a, b in zip(blocks, blocks[1:])]
        steps = Counter(ends) + sum((Counter(map("".join, zip(b[::2], b[2::2]))) for b in blocks), Counter())
        cost, self.edits = cheapest_edits(blocks)
        self.counts = [
            last - first + 1 - distinct if distinct else 0, faults[BLANK], faults[DUPLICATE], faults[CUT_OFF],
            steps.total() - steps["su"] - steps["ua"] - steps["au"], cost,
        ]
        texts = (row[5:7] for part in ([held] if held else [], rows) for row in part)
        self.turns = repaired_turns(blocks, self.edits, texts)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
    rows = (row for batch in slices(batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv_id, group in groupby(rows, itemgetter(0)):
        yield _Conversation(conv_id, group)


def _in_order(turns: DataFrame) -> DataFrame:
    """Per conversation its turn letters in blocks, then its texts, both in order of turns.

    Sorting splits a conversation of any length over many tasks; only letters
    and texts to be read once, one after another, come together in one.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "conversations")
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.substring(text, 1, 64).alias("head"), F.md5(text).alias("digest"),
        F.monotonically_increasing_id().alias("row"),  # lets copies of one turn part
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), "role", "head", "digest", "row"]
    last = F.substring(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "turn", "role", "text", "digest", fault.alias("fault"), F.monotonically_increasing_id().alias("place")
    ).write.parquet(folder)
    placed = spark.read.parquet(folder)

    told = placed.filter(F.col("fault") != BLANK)
    first = told.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    initial = F.substring("role", 1, 1)
    letters = F.concat(
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o"),
        F.when((F.col("fault") == BLANK) | F.col("new"), F.col("fault")).otherwise(DUPLICATE),
    )
    blocks = (
        placed.select("conv_id", "turn", "role", "fault", "place").join(first, "place", "left")
        .groupBy("conv_id", F.shiftright("place", _BLOCK_BITS).alias("block"))
        .agg(
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", letters.alias("t")))), lambda x: x["t"]), "").alias("letters"),
            F.size(F.collect_set("turn")).alias("turns"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.min("place").alias("place"),
        )
        .drop("block")
    )
    both = blocks.unionByName(told.select("conv_id", "place", "role", "text"), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("letters").isNull(), "place").select(
        "conv_id", "letters", "turns", "low", "high", "role", "text"
    )


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
_AUDITS = pa.schema([(c, pa.int64()) for c in ("conv_id", *_COUNTS)] + [("audit", pa.string()), ("repaired_sha256", pa.string())])


def _packed(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; the last two columns hold the text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-1]) + len(row[-2])
        if size > 4_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after the cheapest repair: conv_id, position, role, text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    are taken in order of ``turn``, nulls first, and equal ones by role and text.
    A null role or text counts as one space. Blank turns and those whose role and
    text stood earlier in the conversation are deleted; an empty turn that was
    inserted has the text ''. Rows without conv_id form one conversation. One of
    which nothing can be kept has no rows, and an empty table gives none.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _packed(
            (
                (conversation.conv_id, position, role, text)
                for conversation in _conversations(batches)
                for position, (role, text) in enumerate(conversation.turns)
            ),
            _TURNS,
        )

    return _in_order(turns).mapInArrow(repair, "conv_id long, position long, role string, text string")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair with a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the first fault of each turn, and
    ``illegal`` neighbours that may not follow each other. ``audit`` has a letter
    per edit (Keep, Rename, Delete, Insert), the ASCII-least of the cheapest
    repairs. ``repaired_sha256`` is the hash of what :func:`repair_conversations`
    returns, as lines of role:text; it is taken while the turns stream by.
    """

    def digest(conversation: _Conversation) -> str:
        found, between = hashlib.sha256(), ""
        for role, text in conversation.turns:
            found.update(f"{between}{role}:{text}".encode())
            between = "\n"
        return found.hexdigest()

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _packed(((c.conv_id, *c.counts, "".join(c.edits), digest(c)) for c in _conversations(batches)), _AUDITS)

    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return _in_order(turns).mapInArrow(audit, f"conv_id long, {counts}, audit string, repaired_sha256 string")
