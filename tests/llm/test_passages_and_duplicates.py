"""Repeated passages and near duplicates against brute force over small tables."""

import random
import uuid
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from daylake.llm import repeats
from daylake.llm.components import components
from daylake.llm.repeats import SPAN, _anchors, remove_repeats
from daylake.llm.simhash import BUCKET, covering_masks, fingerprint, near_duplicates


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéß\n") for _ in range(rng.randint(1, 9))) for _ in range(count))


def corpus() -> list[tuple]:
    """Made-up texts: copies, copies with edits, shared passages, repeats inside a text, and odd rows."""
    texts = [words(i, 120) for i in range(12)]
    texts += [texts[0], texts[0], texts[1][:300] + "X" + texts[1][301:], texts[2][:150] + texts[3][100:420] + texts[4][-200:]]
    texts += [words(90 + i, 30) + texts[5][50:400] + words(70 + i, 30) for i in range(9)]
    texts += [words(40, 60) * 2, "ab" * 400, "x" * 199, "x" * 200, "y" * 201, "", None, " \n ", "é" * 150]
    return [(i, t, "extra", i) for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, spans string, gram int"


def expected(rows: list[tuple]) -> dict:
    data = {r[0]: (r[1] or "").encode() for r in rows}
    count = Counter(d[i : i + SPAN] for d in data.values() for i in range(len(d) - SPAN + 1))
    out = {}
    for doc, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - SPAN + 1):
            if count[d[i : i + SPAN]] > 1:
                gone[i : i + SPAN] = True
        out[doc] = (len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                    bytes(np.frombuffer(d, np.uint8)[~gone[:-1]]))
    return out


@pytest.mark.parametrize("parts, cells_per_task", [(1, 20_000), (7, 20_000), (7, 5)])
def test_repeated_passages_go_and_nothing_else(spark, monkeypatch, parts, cells_per_task):
    monkeypatch.setattr(repeats, "CELLS_PER_TASK", cells_per_task)
    rows = corpus()
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(parts, F.col("doc_id") % parts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected(rows)


def test_a_passage_of_many_documents_is_spread_over_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(repeats, "CELLS_PER_TASK", 50)
    compare = repeats._compare

    def counted(batches, packets):
        batches = list(batches)
        (tmp_path / str(uuid.uuid4())).write_text(str(sum(b.num_rows for b in batches)))
        return compare(batches, packets)

    monkeypatch.setattr(repeats, "_compare", counted)
    rows = [(i, words(1000 + i, 30) + words(1, 80) + words(2000 + i, 30), "", 0) for i in range(400)]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected(rows)
    cells = [int(f.read_text()) for f in tmp_path.iterdir()]
    assert sum(cells) >= 400 and max(cells) <= 150


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(none).collect() == []
    assert near_duplicates(none).collect() == []


def test_masks_cover_every_choice_of_bits():
    masks, rng = covering_masks(4), random.Random(5)
    assert len(masks) == 31
    for _ in range(20_000):
        bits = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not m & bits for m in masks)


def test_fingerprint_counts_every_shingle():
    text = "One two\tTHREE four four four four five É"
    parts = text.replace("O", "o").replace("THREE", "three").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i : i + 4]), 42) for i in range(len(parts) - 3)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(" \n") == 0 and fingerprint("Aa b") == xxhash.xxh64_intdigest("aa b", 42)


@pytest.mark.parametrize("bucket", [BUCKET, 7])
def test_near_duplicates_match_brute_force(spark, bucket):
    base = words(7, 400).split()
    rng, rows = random.Random(3), [(i, t) for i, t, *_ in corpus()]
    for i in range(60):  # near copies of one text
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = "edited"
        rows.append((1000 - i, " ".join(copy)))
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), bucket=bucket).collect()}
    prints = {i: fingerprint(t or "") for i, t in rows}
    label = {i: i for i in prints}
    while True:
        new = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == label:
            break
        label = new
    assert found == label and len(set(label.values())) < len(label) - 30


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(200)] + [(500 + i, 499 + i) for i in range(50)] + [(900, 900)]
    frame = spark.createDataFrame(random.Random(1).sample(links, len(links)), "a long, b long").repartition(6)
    found = {r.node: r.least for r in components(frame).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {i: 499 for i in range(500, 550)}


def test_anchors_of_a_long_text_do_not_depend_on_where_it_is_parted():
    grams = np.random.default_rng(1).integers(0, 40, 5000, np.uint64) << np.uint64(40)
    whole = _anchors(grams)
    assert whole.tolist() == _anchors(grams, 300).tolist() == [i + int(grams[i : i + 137].argmin()) for i in range(len(grams) - 136)]
