"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

from daylake.llm import dialogues

#: Which role may follow each, and what costs an edit.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """The cheapest repair by searching all edits; `turns` are (role, text, fault)."""
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, kept = heapq.heappop(waiting)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, audit, "\n".join(kept)
        wanted = {"user", "assistant"} & {{"u": "user", "a": "assistant", "s": ""}[r] for r in FOLLOWS[state]}
        steps = [(3, "I", i, role[0], f"{role}:") for role in wanted]
        if i < len(turns):
            role, text, fault = turns[i]
            steps.append((4, "D", i + 1, state, None))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                if role[:1] and role[:1] in FOLLOWS[state]:
                    steps.append((more, "K", i + 1, role[:1], f"{role}:{text}"))
                steps += [(3 + more, "R", i + 1, new[0], f"{new}:{text}") for new in wanted]
        for more, edit, at, then, line in steps:
            heapq.heappush(waiting, (cost + more, audit + edit, at, then, kept if line is None else (*kept, line)))


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, turns = set(), []
    for _, role, text in rows:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        turns.append((role, text, "blank" if not ink else "duplicate" if (role, text) in seen else None if ink[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, audit, repaired = cheapest(turns)
    count = lambda fault: sum(t[2] == fault for t in turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, count("blank"), count("duplicate"), count("truncated"),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, audit, hashlib.sha256(repaired.encode()).hexdigest())


@pytest.mark.parametrize("stretch", [1, 3, 12])
def test_edits_are_the_cheapest_and_their_audit_sorts_first(monkeypatch, stretch):
    monkeypatch.setattr(dialogues, "STRETCH", stretch)
    faults = {"d": "blank", "S": "truncated", "U": "truncated", "A": "truncated", "X": "truncated"}
    rng = random.Random(stretch)
    for _ in range(600):
        codes = "".join(rng.choices("suaUAxdXS", (2, 8, 8, 1, 1, 1, 2, 1, 1), k=rng.randint(0, 14)))
        assert dialogues.best_repair(codes) == cheapest([(c.lower(), "", faults.get(c)) for c in codes])[:2]


def test_reports_and_repaired_text_match_plain_python(spark):
    """Made-up turns with every fault, nulls in all columns, shared and missing numbers, and repeated rows."""
    rng = random.Random(7)
    texts = ["Hello there.", "Why?", "cut of", "", " \n", None, "naïve ok! ", "... ", "Fine.\t", "x" * 9000 + "."]
    rows = [(c if c else None, rng.choice([None, *range(-2, 9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", "User", None]), rng.choice(texts))
            for c in range(60) for _ in range(rng.randint(1, 9))]
    rows += [(99, t, "user" if t % 2 else "assistant", f"Turn {t % 37}.") for t in range(700)] + rows[:9]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id int, turn int, role string, text string, audit string, cost int")
    found = {r[0]: tuple(r)[1:] for r in dialogues.repaired_conversations(table).collect()}
    assert found == {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_repaired_turns_have_a_sound_order(spark, sf01):
    turns = spark.read.parquet(f"{sf01}/conversations.parquet")
    repaired = dialogues.repaired_turns(turns, dialogues.repair_report(turns))
    orders = repaired.selectExpr("conv_id", "struct(place, role) turn").groupBy("conv_id").agg({"turn": "collect_list"}).collect()
    assert orders and all(re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role in sorted(turns))) for _, turns in orders)


def test_an_empty_table_gives_no_rows(spark):
    assert dialogues.repaired_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
