"""Ranked search against a plain scoring of every pair."""

import math
import random
import re
from collections import Counter

import pytest

from daylake.llm import lexical

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    docs = [(i, Counter(terms(t))) for i, t in docs]
    holding = Counter(t for _, c in docs for t in c)
    size, total = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    out = Counter()
    for item, text in items:
        scores = []
        for doc, c in docs:
            m = 75 + 25 * c.total() * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc is None, doc))
        out.update((item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1))
    return out


@pytest.mark.parametrize("seed, leaf, cells, block", [(1, 32, 1 << 22, 1024), (2, 2, 3000, 3), (3, 5, 1, 1)])
def test_ranks_match_plain_scores(spark, monkeypatch, seed, leaf, cells, block):
    """Made-up texts with ties, repeated rows and ids, nulls, blanks and one very long text."""
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", block)
    monkeypatch.setattr(lexical, "LEAF", leaf)
    monkeypatch.setattr(lexical, "CELLS", cells)
    rng = random.Random(seed)
    words = [rng.choice(["Ab", "é", "x1", "Q"]) + str(i % 23) for i in range(60)] + ["İx", "K", "ñandú"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-", "\x7f"]) for _ in range(n))
    docs = [(rng.choice([None, i, i]), text(rng.randint(1, 30))) for i in range(150)] + [(900, None), (901, ""), (902, " ._"), (903, text(20_000))]
    docs += docs[:20] + [(i, "same words here Ab1") for i in range(1000, 1040)]
    items = [(i % 6, text(rng.randint(1, 12))) for i in range(8)] + [(7, None), (8, "..."), (9, "unknown"), (None, "AB1 ab1 words")]
    table = lambda rows, name: spark.createDataFrame([(*r, 1, "x") for r in rows], f"{name} long, text string, score int, terms string")
    found = lexical.rank_documents(table(docs, "doc_id"), table(items, "item_id"), 7)
    assert Counter(map(tuple, found.collect())) == expected(docs, items, 7)


def test_empty_tables_give_no_rows(spark):
    docs, items = (spark.createDataFrame([(1, "a word")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert lexical.rank_documents(docs.limit(0), items).count() == 0
    assert lexical.rank_documents(docs, items.limit(0)).count() == 0
