"""Personal data in whole texts: fixed patterns, and a semi-Markov conditional random field.

Patterns find well-formed e-mail addresses, IP addresses, card and phone numbers. The random
field adds what they miss, such as phone numbers without a country code, two card numbers in
a row or addresses with letters beyond ASCII. It scores whole candidate spans (digits, grouping, checksum, what stands around them) and a
dynamic programme over bounded spans chooses boundaries and kinds together. It is trained when
first used, from the small table of made-up sentences below.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.blocks import read_table

KINDS = ("email", "ip", "card", "phone")
#: Tokens in a candidate span at most, and characters looked at around digits.
LONGEST, AROUND = 15, 24

_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can only begin where no digit precedes it, so long digit runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Text without blanks around a sign that a name could stand before.
_ADDRESS = re.compile(r"(?<![^\s@])[^\s@]++@[^\s@]+")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.S)

#: Made-up sentences; {kind:...} marks a span to find.
EXAMPLES = """
call {phone:(555) 010-4477} now
Telefon {phone:030 5550 1234} abends
phone: {phone:555-010-2299}, ask for Ann
tel {phone:555.010.8841} or write
reach us at {phone:+1 (555) 010-7788} today
my number is {phone:(212) 555-0142}.
fax {phone:0049 30 555 0199} please
the two {phone:(555) 010-1111} {phone:(555) 010-2222} both work
paid with {card:4111 1111 1111 1111} yesterday
card {card:5500-0000-0000-0004} expired
{card:4111111111111111} {card:5500000000000004} were leaked
cards {card:4012888888881881}, {card:4111111111111111}
the number {card:378282246310005} is a test card
write to {email:ann.lee@mail.test} soon
{email:info@shop.example.test}, or visit
schreib an {email:käthe@bücher.test} bald
frag sie ({email:jörg@wäsche.test}), oder ruf an
{email:zoë.ruiz@correo.ejemplo.test} ou {email:rené@café.test}
mail {email:bob_77@host9.example.test} and {email:c-d@x.test}
server {ip:192.0.2.17} is down
from {ip:198.51.100.4} to {ip:203.0.113.250} in
open 2024-03-01 to 2024-04-15 daily
invoice 20240301 was 1,250,000 won
version 4.0.12 of 2023 came out
release 2.0. follows release 1.9.
checksum 00112233445566778899aabbccddeeff ends
build 1234567f of 7654321a passed
order 1234567890123456 shipped
at 10:30 on 12.05.2021 we met
pages 101-120 and 200-255 of 1998
call it 7 times, 42 in all
id 5551234 of 77 rows
the price is 199.99 or 249.50 each
ISBN 978-3-16-148410-0 in print
between 1914 1918 1939 1945 and later
values 12 15 19 22 31 44 in a row
reference 8800 1234 5678 9012 4 closed
built 2019/11/30 with 300 parts
user@home and a@b are no addresses
@everyone look, and thanks @ann
buy 3 @ 4.50 each
""".strip().splitlines()


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Well-formed personal data by pattern, leftmost first within each kind: (start, end, kind)."""
    found, after = [], 0
    at = text.find("@")
    while at >= 0:
        start = at - len(_trailing_local(text, after, at))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end(), "email"))
            after = domain.end()
        at = text.find("@", max(at + 1, after))
    if _DIGIT.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=_order)


def _is_byte(number: str) -> bool:
    """Whether ASCII digits, of any number, are at most 255."""
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) < 256


def _order(span: tuple[int, int, str]) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def _trailing_local(text: str, start: int, end: int) -> str:
    """The characters before `end` that a mailbox name may hold, back to `start` at most."""
    size = 64
    while True:
        low = max(start, end - size)
        run = _LOCAL_END.search(text, low, end)[0] if low < end else ""
        if len(run) < end - low or low == start:
            return run
        size *= 4


def _features(text: str, start: int, end: int) -> list[str]:
    """What a whole span looks like, whatever its kind."""
    span = text[start:end]
    digits = re.sub("[^0-9]+", "", span)
    before, after = text[start - 1 : start], text[end : end + 1]
    word = re.findall(r"[^\W\d_]+", text[max(0, start - AROUND) : start].lower())[-1:]
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    out = ["span", f"before:{_shape(before)}", f"after:{_shape(after)}",
           f"digits:{min(len(digits), 20) if '@' not in span else 'any'}",
           f"groups:{min(len(groups), 5)}", f"marks:{''.join(sorted(set(re.sub('[A-Za-z0-9]', '', span))))[:4]}"]
    if word and word[0] in ("call", "tel", "telefon", "phone", "fax", "number", "mobile", "card", "cards", "order", "isbn", "token"):
        out.append(f"word:{word[0]}")
    if 14 <= len(digits) <= 19 and luhn(digits):
        out.append("checksum")
    if len(groups) == 4 and span.count(".") == 3 and all(map(_is_byte, re.findall("[0-9]+", span))):
        out.append("four numbers")
    if 9 < len(digits) < 16 and groups[-1] == 4 and "@" not in span:
        out.append("ends in four")
    if span[0] == "(" and ")" in span:
        out.append("area code")
    if re.fullmatch(r"[^@\s]+@[\w-]+(\.[\w-]+)+", span):
        out.append("address")
    return out


def _shape(character: str) -> str:
    return "edge" if not character or character.isspace() else "letter" if character.isalnum() else character


def candidates(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Token boundaries of a stretch of text, and the spans (as pairs of boundary numbers) worth scoring."""
    cuts = [start, *(m.end() for m in _TOKEN.finditer(text, start, end))]
    spans = []
    for i in range(len(cuts) - 1):
        first = text[cuts[i]]
        if not (first.isalnum() or first in "(+"):
            continue
        digits, at = 0, False
        for j in range(i + 1, min(len(cuts), i + LONGEST + 1)):
            token = text[cuts[j - 1] : cuts[j]]
            if at and (token == "@" or token.isspace()) or "\n" in token or (not at and first not in "(+" and not first.isdigit() and token.isspace()):
                break
            digits += len(token) if token[0].isdigit() else 0
            at = at or token == "@"
            if token[-1].isalnum() and (at or digits >= 7 and not any(c.isalpha() for c in text[cuts[i] : cuts[j]])):
                spans.append((i, j))
    return cuts, spans


class SpanField:
    """A semi-Markov conditional random field over candidate spans; everything else is plain text."""

    def __init__(self, names: dict[str, int], weights: np.ndarray):
        self.names, self.weights = names, weights

    def scores(self, text: str, cuts: list[int], spans: list[tuple[int, int]]) -> np.ndarray:
        """A score for each span and kind, against plain text at 0."""
        known = [[self.names[f] for f in _features(text, cuts[i], cuts[j]) if f in self.names] for i, j in spans]
        return np.array([self.weights[:, k].sum(axis=1) for k in known]).reshape(len(spans), len(KINDS))

    def decode(self, text: str, start: int, end: int) -> list[tuple[int, int, str]]:
        """The best segmentation of a stretch of text."""
        cuts, spans = candidates(text, start, end)
        if not spans:
            return []
        scores = self.scores(text, cuts, spans)
        ending: dict[int, list[int]] = {}
        for s, (_, j) in enumerate(spans):
            ending.setdefault(j, []).append(s)
        best, back = [0.0], [None]
        for j in range(1, len(cuts)):
            best.append(best[-1])
            back.append(None)
            for s in ending.get(j, ()):
                score = best[spans[s][0]] + scores[s].max()
                if score > best[j]:
                    best[j], back[j] = score, s
        found, j = [], len(cuts) - 1
        while j > 0:
            if back[j] is None:
                j -= 1
            else:
                i, _ = spans[back[j]]
                found.append((cuts[i], cuts[j], KINDS[int(scores[back[j]].argmax())]))
                j = i
        return found[::-1]


def train(examples: list[str], rounds: int = 150, rate: float = 0.5, penalty: float = 0.01) -> SpanField:
    """Maximum likelihood by gradient steps, with the spans' probabilities from the forward and backward sums."""
    prepared, names = [], {}
    for example in examples:
        text, truth, at = "", set(), 0
        for m in re.finditer(r"\{(\w+):([^}]*)\}", example):
            text += example[at : m.start()]
            truth.add((len(text), len(text) + len(m[2]), KINDS.index(m[1])))
            text, at = text + m[2], m.end()
        text += example[at:]
        cuts, spans = candidates(text, 0, len(text))
        used = [[names.setdefault(f, len(names)) for f in _features(text, cuts[i], cuts[j])] for i, j in spans]
        right = np.array([[(cuts[i], cuts[j], k) in truth for k in range(len(KINDS))] for i, j in spans], float)
        if spans:
            prepared.append((len(cuts), spans, used, right))
    field = SpanField(names, np.zeros((len(KINDS), len(names))))
    design = []
    for _, spans, used, _ in prepared:
        rows = np.zeros((len(spans), len(names)))
        for row, features in zip(rows, used):
            row[features] = 1
        design.append(rows)
    for _ in range(rounds):
        slope = -penalty * field.weights
        for (size, spans, _, right), rows in zip(prepared, design):
            scores = rows @ field.weights.T
            total = np.logaddexp.reduce(scores, axis=1)
            forward, backward = np.full(size, -np.inf), np.full(size, -np.inf)
            forward[0] = backward[-1] = 0
            by_end, by_start = sorted(range(len(spans)), key=lambda s: spans[s][1]), sorted(range(len(spans)), key=lambda s: -spans[s][0])
            _sweep(forward, [(spans[s][0], spans[s][1], total[s]) for s in by_end], range(1, size), -1)
            _sweep(backward, [(spans[s][1], spans[s][0], total[s]) for s in by_start], range(size - 2, -1, -1), 1)
            ends = np.array(spans)
            chance = np.exp(scores + (forward[ends[:, 0]] + backward[ends[:, 1]] - forward[-1])[:, None])
            slope += (right - chance).T @ rows
        field.weights += rate * slope / np.sqrt(len(prepared))
    return field


def _sweep(sums: np.ndarray, steps: list[tuple[int, int, float]], order: range, near: int) -> None:
    """Log-sums over all segmentations up to each boundary, in the given order."""
    at = 0
    for here in order:
        ways = [sums[here + near]]
        while at < len(steps) and steps[at][1] == here:
            ways.append(sums[steps[at][0]] + steps[at][2])
            at += 1
        sums[here] = np.logaddexp.reduce(ways)


@lru_cache(maxsize=1)
def default_field() -> SpanField:
    return train(EXAMPLES)


def _stretches(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Where personal data may stand that isn't known yet: around digits that stand close together, and signs of an address."""
    found = []
    for start, end in _numbers(text):
        if not any(a <= start and b >= end for a, b, _ in known):
            found.append((max(0, start - 2), min(len(text), end + 1)))
    if "@" in text:
        found += [m.span() for m in _ADDRESS.finditer(text) if not any(a < m.end() and m.start() < b for a, b, _ in known)]
    joined: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _numbers(text: str) -> Iterator[tuple[int, int]]:
    """Runs of at least seven digits with small gaps."""
    start = end = digits = None
    for m in re.finditer(r"[0-9]+", text):
        if end is not None and m.start() - end <= 4:
            end, digits = m.end(), digits + len(m[0])
            continue
        if end is not None and digits >= 7:
            yield start, end
        start, end, digits = m.start(), m.end(), len(m[0])
    if end is not None and digits >= 7:
        yield start, end


def find_personal_data(text: str, field: SpanField) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) in code points: the pattern ones, and those the field adds beside them."""
    spans = base_spans(text)
    added = []
    for start, end in _stretches(text, spans):
        added += [s for s in field.decode(text, start, end) if not any(s[0] < b and a < s[1] for a, b, _ in spans)]
    return sorted(spans + added, key=_order)


_SPANS = "array<struct<start:int,end:int,kind:string>>"


def personal_data(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text`, and the `base` and `spans` of personal data in each document.

    `docs` has `doc_id` and `text`; other columns are ignored and repeated rows are kept. Null text
    counts as empty. `base` holds what the patterns find, `spans` that and what the field adds.
    """
    field = docs.sparkSession.sparkContext.broadcast(default_field())
    kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda spans: [dict(zip(("start", "end", "kind"), s)) for s in spans]
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            base = [as_rows(base_spans(t)) for t in texts]
            spans = [as_rows(find_personal_data(t, field.value)) for t in texts]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(base, kind), pa.array(spans, kind)],
                                  names=["doc_id", "text", "base", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, text string, base {_SPANS}, spans {_SPANS}")


def _masked(text: str, field: SpanField) -> str:
    out, at = [], 0
    for start, end, kind in find_personal_data(text, field):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with each piece of personal data in `text` replaced by its kind, like `<email>`; null stays null."""
    field = docs.sparkSession.sparkContext.broadcast(default_field())

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else _masked(t, field.value) for t in texts], dtype=object)

    return docs.withColumn("text", masked("text"))


def _joined(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data(read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
