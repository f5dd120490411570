"""Conversation repair against every possible sequence of edits. All turns are made up."""

import hashlib
import random
import re

from ledgerlake.llm.conversation_repair import audit_conversations, cheapest_edits, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, row string"


def all_edits(turns):
    """(cost, edits, roles and texts) of the best repair, by trying all of them."""
    best, most = None, 3 * len(turns)
    todo = [(0, "", 0, ())]
    while todo:
        cost, edits, at, kept = todo.pop()
        if cost > most:
            continue
        roles = "".join((r[:1] or "-") for r, _ in kept)
        if not re.match(r"s?(ua)*u?\Z", roles):
            continue
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles) and (best is None or (cost, edits) < best[:2]):
            best = cost, edits, kept
        for role in ("user", "assistant"):
            todo.append((cost + 2, edits + "I", at, (*kept, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            todo.append((cost + 3, edits + "D", at + 1, kept))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                todo.append((cost + extra, edits + "K", at + 1, (*kept, (role, text))))
                todo += [(cost + 2 + extra, edits + "R", at + 1, (*kept, (r, text))) for r in ("user", "assistant")]
    return best


def expected(rows):
    """The audit of one conversation by the plain rules."""
    rows = sorted(((t is not None, t or 0, r or " ", x if x is not None else " ") for t, r, x in rows))
    turns, seen = [], set()
    for _, _, role, text in rows:
        told = text.strip(" \t\n\v\f\r")
        fault = "blank" if not told else "duplicate" if (role, text) in seen else "" if told[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for known, t, _, _ in rows if known}
    cost, edits, kept = all_edits(turns)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    count = lambda fault: sum(t[2] == fault for t in turns)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, count("blank"), count("duplicate"), count("truncated"),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest(),
    ), kept


def test_repairs_match_a_search_of_all_edits(spark):
    pick = random.Random(5)
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? ", "Ünïcode", "one more."]
    made = {None: [(1, "user", "Hi."), (0, None, "Who?")]}
    for conv in range(120):
        made[conv] = [
            (pick.choice([None, *range(5)]), pick.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]), pick.choice(texts))
            for _ in range(pick.randrange(1, 5))
        ]
    rows = [(conv, *turn, "a clashing column") for conv, turns in made.items() for turn in turns]
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: tuple(r)[1:] for r in audit_conversations(frame).collect()}
    wanted = {conv: expected(turns) for conv, turns in made.items()}
    assert found == {conv: audit for conv, (audit, _) in wanted.items()}
    repaired = {}
    for r in sorted(repair_conversations(frame).collect(), key=lambda r: r.position):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired == {conv: list(kept) for conv, (_, kept) in wanted.items() if kept}


def test_long_runs_equal_turn_by_turn_steps():
    block = "u-" * 5000 + "at" * 3000 + "ob" * 700 + "s-" * 41
    cost, edits = cheapest_edits([block])
    split = [block[i : i + 98] for i in range(0, len(block), 98)]
    assert cheapest_edits(split) == (cost, [*cheapest_edits(split)[1]]) and "".join(cheapest_edits(split)[1]) == edits[0]
    letters = edits[0]
    assert len(letters) - letters.count("I") == len(block) // 2
    assert cost >= 3 * 700


def test_one_conversation_of_many_turns_and_none(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i}.", "") for i in range(9000)] + [(1, 7, "assistant", "turn 7.", "")] * 3000
    found = audit_conversations(spark.createDataFrame(rows, TURNS)).collect()
    assert [(r.gaps, r.duplicate, r.illegal, r.cost) for r in found] == [(0, 3000, 3000, 9000)]
    assert found[0].audit.count("K") == 9000
    assert audit_conversations(spark.createDataFrame([], TURNS)).count() == 0
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
