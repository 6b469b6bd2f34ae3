"""Repair conversations whose turns are out of order, doubled, blank or cut off.

A sound conversation has an optional system turn, then user and assistant turns by turns, the
assistant last. The repair aligns a conversation's turns with each such sequence of roles whose
length can still be best (Wagner and Fischer's table, narrowed to Ukkonen's band by the cheapest
repair found so far) and keeps the cheapest edits; of equally cheap ones, those whose audit sorts first.

An audit has a letter per edit: K keeps a turn, R gives it another role, D deletes it and I inserts
an empty one. Long conversations are aligned in stretches for each role that may stand at a
stretch's end, which finds the same edits with memory that doesn't grow with the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Turns aligned at once.
STRETCH = 12

_NEVER = 1 << 40
_NEXT = {"": "ua", "s": "ua", "u": "au", "a": "ua"}
#: What completes a conversation that ends after each role.
_REST = {"": "", "s": "II", "u": "I", "a": ""}
_ROLES = {"u": "user", "a": "assistant"}
#: Cost of turning a turn into one of a role. Capitals are cut-off turns, x has another role, d must go.
_CHANGE = {(turn, role): (0 if turn.lower() == role else REROLE if role in _ROLES else _NEVER) + (CUT_OFF if turn.isupper() else 0)
           for turn in "suaxSUAX" for role in "sua"} | {("d", role): _NEVER for role in "sua"}


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits from turns to exactly the target roles, the last of them on a turn; None above `limit`."""
    n, size = len(turns), len(target)
    # More insertions or deletions than the limit pays for lie outside the band of `j - i`.
    low = max(-(limit // DELETE), size - n - limit // INSERT)
    high = min(limit // INSERT, size - n + limit // DELETE)
    left = [[_NEVER] * (size + 2) for _ in range(n + 1)]
    left[n][size] = 0
    for i in range(n - 1, -1, -1):
        here, after = left[i], left[i + 1]
        for j in range(min(size, i + high), max(0, i + low) - 1, -1):
            here[j] = after[j] + DELETE
            if j < size:
                insert = INSERT if target[j] in _ROLES else _NEVER
                here[j] = min(here[j], after[j + 1] + _CHANGE[turns[i], target[j]], here[j + 1] + insert)
    if left[0][0] > limit:
        return None
    audit, i, j = [], 0, 0
    while i < n:
        togo = left[i][j]
        if left[i + 1][j] + DELETE == togo:
            audit.append("D")
            i += 1
        elif j < size and target[j] in _ROLES and left[i][j + 1] + INSERT == togo:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return left[0][0], "".join(audit)


@lru_cache(maxsize=1 << 16)
def repairs(turns: str, before: str) -> dict[str, tuple[int, str]]:
    """The cheapest edits (cost, audit) of some turns after the role `before`, by the role that ends them."""
    best: dict[str, tuple[int, str]] = {}
    gone = turns.count("d")
    stay = len(turns) - gone
    for size in sorted(range(2 * len(turns) + 3), key=lambda size: abs(size - stay)):
        least = DELETE * (gone + max(0, stay - size)) + INSERT * max(0, size - stay)
        pair = _NEXT[before]
        targets = [(pair * (size // 2 + 1))[:size]]
        if not before and size:
            targets.append("s" + targets[0][:-1])
        for target in targets:
            end = target[-1:] or before
            limit = best[end][0] if end in best else DELETE * len(turns) + (INSERT + CUT_OFF) * (size + len(turns))
            found = align(turns, target, limit) if least <= limit else None
            if found and (end not in best or found < best[end]):
                best[end] = found
    return best


def best_repair(turns: Iterable[str]) -> tuple[int, str]:
    """The cheapest edits of a whole conversation: their cost and audit.

    For each role that may end the turns so far, the cheapest audit is kept, in the audits' order.
    Each holds one letter for every turn so far, so none begins another, and their order lasts.
    """
    turns = iter(turns)
    ways: list[tuple[int, tuple, str]] = [(0, (), "")]
    while stretch := "".join(islice(turns, STRETCH)):
        found: dict[str, tuple[int, int, str]] = {}
        for place, (cost, _, before) in enumerate(ways):
            for end, (more, audit) in repairs(stretch, before).items():
                way = (cost + more, place, audit)
                if end not in found or way < found[end]:
                    found[end] = way
        ways = [(cost, (ways[place][1], audit), end)
                for end, (cost, place, audit) in sorted(found.items(), key=lambda item: item[1][1:])]
    _, _, cost, parts, end = min((cost + INSERT * len(_REST[end]), place, cost, parts, end) for place, (cost, parts, end) in enumerate(ways))
    audit = [_REST[end]]
    while parts:
        parts, last = parts
        audit.append(last)
    return cost + INSERT * len(_REST[end]), "".join(reversed(audit))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per conversation; its turns come together and in order."""
    found = []
    kinds = [pa.int64()] * 7 + [pa.string()]
    names = [field.split()[0] for field in _REPORT.split(", ")]

    def out():
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)], names=names)

    for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        first = last = None
        distinct = illegal = 0
        before = None

        def codes():
            nonlocal first, last, distinct, illegal, before
            for _, turn, initial, fault in rows:
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if fault:
                    faults[fault] += 1
                code = initial if initial in ("s", "u", "a") else "x"
                yield "d" if fault in ("blank", "duplicate") else code.upper() if fault else code

        cost, audit = best_repair(codes())
        gaps = last - first + 1 - distinct if distinct else 0
        found.append((conversation, gaps, *faults.values(), illegal, cost, audit))
        if len(found) == 4096:
            yield out()
            found = []
    if found:
        yield out()


_BLANKS = r"\x20\x09-\x0D"

def _in_order() -> list:
    return [F.asc_nulls_first("turn"), "role", "text"]


def _by_conversation(turns: DataFrame) -> DataFrame:
    filled = [F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")]
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled).repartition("conv_id")


def repair_report(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and the cheapest edits that mend it.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. A null role or text
    counts as one blank. Turns without a number come first; turns of one number go by role, then
    text. Null ids make one conversation. An empty table gives no rows.

    Returns `gaps` (turn numbers missing between the first and last), the turns that are `blank`,
    a `duplicate` of an earlier turn's role and text, or `truncated` (no sentence mark at the end), each turn
    counted for its first fault; `illegal` neighbours by role; and the edits' `cost` and `audit`.
    """
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(~F.col("text").rlike(f"[^{_BLANKS}]"), "blank")
             .when(F.row_number().over(seen) > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{_BLANKS}]*\z"), "truncated"))
    rows = _by_conversation(turns).withColumn("fault", fault).sortWithinPartitions(F.asc_nulls_first("conv_id"), *_in_order())
    return rows.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault").mapInArrow(_report, _REPORT)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out each conversation's audit, which comes before its turns."""
    out, size = [], 0

    def batch():
        ids, places, roles, texts = zip(*out)
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(places, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                               names=["conv_id", "place", "role", "text"])

    for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
        place, role = 0, ""
        for edit in next(rows)[1]:
            text = ""
            if edit != "I":
                _, _, kept, text = next(rows)
            if edit == "D":
                continue
            role = kept if edit == "K" else _ROLES[_NEXT[role[:1]][0]]
            out.append((conversation, place, role, text))
            place, size = place + 1, size + len(text)
            if len(out) == 4096 or size > 1 << 24:
                yield batch()
                out, size = [], 0
    if out:
        yield batch()


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns after the edits of `repair_report`: `conv_id`, `place` (from 0), `role` and `text`.

    A conversation stays in one task and in order, and passes through it turn by turn.
    """
    rows = _by_conversation(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text")
    audits = report.select("conv_id", "audit", *[F.lit(None).cast(kind).alias(name) for name, kind in (("turn", "long"), ("role", "string"), ("text", "string"))])
    return (audits.unionByName(rows).repartition("conv_id")
            .sortWithinPartitions(F.asc_nulls_first("conv_id"), F.asc_nulls_last("audit"), *_in_order())
            .select("conv_id", "audit", "role", "text").mapInArrow(_apply, "conv_id long, place long, role string, text string"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests():
        for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, place, role, text in rows:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conversation, digest.hexdigest()

    found = digests()
    while some := list(islice(found, 4096)):
        ids, hashes = zip(*some)
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(hashes)], names=["conv_id", "repaired_sha256"])


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The report of each conversation, with a digest of the repaired one as lines of `role:text`."""
    report = repair_report(turns)
    digests = repaired_turns(turns, report).mapInArrow(_digest, "conv_id long, repaired_sha256 string").withColumnRenamed("conv_id", "id")
    return (report.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
