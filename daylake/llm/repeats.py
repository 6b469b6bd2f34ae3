"""Remove passages that occur more than once in a corpus, with a distributed sparse suffix array.

A byte goes if some 200-byte string that covers it also starts anywhere else, in the same or
another document. Sorting a suffix for every byte would multiply the corpus, so only suffixes
at content-chosen anchors are kept: the 64-byte gram with the smallest hash in each 200-byte
string. Equal strings choose the same anchor, so nothing is lost. Consecutive strings with one
anchor form a *cell* (about 70 strings), described by two hashes.

1. Cells whose anchor gram occurs once in the corpus are unique and leave the work.
2. Equal cells are repeated as a whole.
3. The other cells that share an anchor gram are compared string by string: Spark samples
   splitters and range-partitions them by the bytes from the anchor on, then by document, so a
   passage of very many documents is spread over tasks. Each task sorts its strings locally by
   multikey quicksort (eight bytes a key), and strings of a gram that may go on in another task
   are compared across tasks.

Passages in very many documents shrink before they are shuffled: a task settles equal cells among
its own documents and sends one of them. Joins on a hot gram can be split by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.llm.blocks import Block, SpanHash, read_table, stored, text_blocks

#: Length in bytes of the strings that count as repeated passages.
SPAN = 200
#: Length of the anchor gram; a string holds SPAN - GRAM + 1 of them.
GRAM = 64
#: Cells that one task compares string by string (about 70 strings and 270 bytes each).
CELLS_PER_TASK = 10_000

_POSITION_BITS = np.uint64(28)
_CELLS = "doc_id long, first long, strings int, anchor int, gram long, cell long, copies int"
#: Cells that a task compares among themselves before any are shuffled.
_TOGETHER = 1 << 18


def _least_of_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` consecutive values, by doubling."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :])


def _anchors(grams: np.ndarray, reach: int = 1 << 27) -> np.ndarray:
    """Where the least gram of each string stands, the first of equal ones; positions count from every `reach` strings on."""
    width, found = SPAN - GRAM + 1, []
    for at in range(0, len(grams) - width + 1, reach):
        part = grams[at : at + reach + width - 1]
        ranked = ((part >> _POSITION_BITS) << _POSITION_BITS) | np.arange(len(part), dtype=np.uint64)
        found.append((_least_of_windows(ranked, width) & np.uint64((1 << 28) - 1)).astype(np.int64) + at)
    return np.concatenate(found)


def block_cells(block: Block) -> tuple[np.ndarray, ...]:
    """Document index, first string, number of strings, anchor offset, gram hash and cell hash."""
    none = np.zeros(0, np.int64)
    if len(block.data) < SPAN:
        return (none,) * 6
    hashes = SpanHash(block.data)
    grams = hashes.grams(GRAM)
    anchors = _anchors(grams)
    begins = np.zeros(len(anchors) + 1, bool)
    begins[1:-1] = anchors[1:] != anchors[:-1]
    begins[block.bounds[block.bounds < len(anchors)]] = True
    first = np.flatnonzero(begins[:-1])
    doc = block.documents_of(first)
    last = block.bounds[doc + 1] - SPAN + 1
    end = np.minimum(np.append(first[1:], len(anchors)), last)
    keep = first < end
    first, end, doc = first[keep], end[keep], doc[keep]
    anchor = anchors[first]
    return doc, first - block.bounds[doc], end - first, anchor - first, grams[anchor], hashes.of(first, end + SPAN - 1)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of all documents. Of equal cells in one task, the first counts them all and the others count 0."""
    held, size = [], 0

    def out():
        doc, first, strings, anchor, gram, cell = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((cell, gram))
        new = np.ones(len(order), bool)
        new[1:] = (gram[order[1:]] != gram[order[:-1]]) | (cell[order[1:]] != cell[order[:-1]])
        at, copies = np.flatnonzero(new), np.zeros(len(order), np.int32)
        copies[order[at]] = np.diff(np.append(at, len(order)))
        return pa.record_batch([doc, first, strings.astype(np.int32), anchor.astype(np.int32), gram.view(np.int64), cell.view(np.int64), copies],
                               names=["doc_id", "first", "strings", "anchor", "gram", "cell", "copies"])

    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column(1)):
            doc, *cells = block_cells(block)
            if len(doc):
                held.append((ids[block.first + doc], *cells))
                size += len(doc)
            if size >= _TOGETHER:
                yield out()
                held, size = [], 0
    if held:
        yield out()


def _cut_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the bytes of the wanted cells out of their documents."""
    for batch in batches:
        rows = [(doc, w["gram"], w["first"], w["anchor"], w["strings"], data[w["first"] : w["first"] + w["strings"] + SPAN - 1])
                for doc, data, wanted in zip(batch.column(0).to_pylist(), (x.as_py().encode() for x in batch.column(1)), batch.column(2).to_pylist())
                for w in wanted]
        kinds = [pa.int64()] * 3 + [pa.int32()] * 2 + [pa.binary()]
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                              names=["doc_id", "gram", "first", "anchor", "strings", "bytes"])


def repeated_strings(pool: np.ndarray, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which of the SPAN-byte strings at `starts` equal another of the same group.

    Multikey quicksort in rounds: sort by the next eight bytes inside each set of strings that
    are still equal, split the sets, and drop strings that stand alone.
    """
    symbols = np.ndarray((len(pool) - 7,), ">u8", pool, 0, (1,))
    alive = np.arange(len(starts))
    for depth in range(0, SPAN, 8):
        if not len(alive):
            break
        key = symbols[starts[alive] + depth].astype(np.uint64)
        order = np.lexsort((key, groups))
        alive, key, groups = alive[order], key[order], groups[order]
        new = np.ones(len(alive) + 1, bool)
        new[1:-1] = (key[1:] != key[:-1]) | (groups[1:] != groups[:-1])
        groups = np.cumsum(new[:-1])
        shared = ~(new[:-1] & new[1:])
        alive, groups = alive[shared], groups[shared]
    found = np.zeros(len(starts), bool)
    found[alive] = True
    return found


def _runs(marks: np.ndarray, owner: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first and end of each run of marked consecutive strings of one cell."""
    at = np.flatnonzero(marks)
    if not len(at):
        return at, at, at
    begins = np.ones(len(at), bool)
    begins[1:] = (at[1:] != at[:-1] + 1) | (owner[at[1:]] != owner[at[:-1]])
    ends = np.append(np.flatnonzero(begins)[1:], len(at)) - 1
    return owner[at[begins]], offset[at[begins]], offset[at[ends]] + 1


def _compare(batches: Iterator[pa.RecordBatch], packets: int) -> Iterator[pa.RecordBatch]:
    """Sort and compare the strings of one range of suffixes; hand on what lies next to its boundaries.

    What is handed on goes in packets by hash, so equal strings of all tasks meet in one packet.
    """
    table = pa.Table.from_batches(list(batches)).combine_chunks() if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    doc, gram, origin, anchor, strings = (table.column(i).to_numpy() for i in range(5))
    data = table.column(5).combine_chunks().cast(pa.large_binary())
    bounds = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    pool = np.append(np.frombuffer(data.buffers()[2], np.uint8), np.zeros(8, np.uint8))
    owner = np.repeat(np.arange(len(gram)), strings)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    starts = bounds[owner] + offset
    # Equal strings have equal anchors, so only strings with one gram and one distance to it are compared.
    _, sets = np.unique(gram, return_inverse=True)
    found = repeated_strings(pool, starts, sets[owner] * (SPAN + 1) + (anchor[owner] - offset))
    # The range is sorted by the bytes from the anchor on, so only its first and last gram can go on next door.
    leads = [bytes(pool[b + a : b + a + GRAM]) for b, a in zip(bounds[:-1], anchor)]
    edge = np.flatnonzero(np.isin(gram, [gram[leads.index(min(leads))], gram[leads.index(max(leads))]])[owner])
    who, frm, to = _runs(found, owner, offset)
    yield pa.record_batch([doc[who], origin[who] + frm, origin[who] + to + SPAN - 1, pa.nulls(len(who), pa.int64()),
                           pa.nulls(len(who), pa.binary())], names=_COMPARED_NAMES)
    # One of each kind is enough to look for next door, and only those without an equal here need the answer.
    strings = np.zeros(len(edge), _STRING)
    strings["one"], strings["two"] = _string_hashes(pool, starts[edge])
    strings["doc"], strings["frm"], strings["alone"] = doc[owner[edge]], (origin[owner] + offset)[edge], ~found[edge]
    strings = strings[np.unique(strings[["one", "two"]], return_index=True)[1]]
    packet = strings["one"] % packets
    strings, packet = strings[np.argsort(packet, kind="stable")], np.sort(packet)
    cuts = np.append(np.flatnonzero(np.diff(packet, prepend=-1)), len(packet))
    packed = [strings[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    none = pa.nulls(len(packed), pa.int64())
    yield pa.record_batch([none, none, none, pa.array(packet[cuts[:-1]]), pa.array(packed, pa.binary())], names=_COMPARED_NAMES)


_STRING = np.dtype([("one", "<i8"), ("two", "<i8"), ("doc", "<i8"), ("frm", "<i8"), ("alone", "?")])
_COMPARED = "doc_id long, frm long, to long, packet long, strings binary"
_COMPARED_NAMES = [field.split()[0] for field in _COMPARED.split(", ")]


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that no other of their own task equals, but one of another task. Packets arrive in order."""
    held, packet = [], None

    def out():
        strings = np.frombuffer(b"".join(held), _STRING)
        _, kind, count = np.unique(strings[["one", "two"]], return_inverse=True, return_counts=True)
        hit = strings[(count[kind] > 1) & strings["alone"]]
        return pa.record_batch({"doc_id": hit["doc"].copy(), "frm": hit["frm"].copy(), "to": hit["frm"] + SPAN})

    for batch in batches:
        for number, strings in zip(*(c.to_pylist() for c in batch.columns)):
            if number != packet and held:
                yield out()
                held = []
            held.append(strings)
            packet = number
    if held:
        yield out()


def _string_hashes(pool: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each string, of its whole and of its first half, to compare it elsewhere."""
    hashes = SpanHash(pool)
    return hashes.of(starts, starts + SPAN).view(np.int64), hashes.of(starts, starts + SPAN // 2).view(np.int64)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans (`doc_id`, `frm`, `to`) that repeated passages cover; they may overlap.

    `docs` has a unique long `doc_id` and a `text`; other columns are ignored. Null and short
    texts have no spans.
    """
    docs = docs.select("doc_id", "text")
    cells = stored(docs.mapInArrow(_cells, _CELLS), "cells")
    whole = [F.col("first").alias("frm"), (F.col("first") + F.col("strings") + (SPAN - 1)).alias("to")]
    known = cells.where("copies != 1").select("doc_id", *whole)

    sent = cells.where("copies > 0")
    seen = stored(sent.groupBy("gram").agg(F.sum("copies").alias("n"), F.min("cell").alias("a"), F.max("cell").alias("b"))
                  .where("n > 1").select("gram", (F.col("a") != F.col("b")).alias("mixed")), "repeated-grams")
    shared = stored(sent.join(seen, "gram"), "shared-cells")
    equal = shared.where("not mixed and copies = 1").select("doc_id", *whole)

    mixed = shared.where("mixed")
    kinds = stored(mixed.groupBy("gram", "cell").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("doc_id", "first", "strings", "anchor")).alias("at")), "cell-kinds")
    again = mixed.where("copies = 1").join(kinds.where("copies > 1"), ["gram", "cell"], "left_semi").select("doc_id", *whole)

    wanted = kinds.groupBy("at.doc_id").agg(F.collect_list(F.struct("gram", "at.first", "at.strings", "at.anchor")).alias("wanted"))
    cut = stored(docs.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        _cut_cells, "doc_id long, gram long, first long, anchor int, strings int, bytes binary"), "cell-bytes")
    tasks = max(1, -(-cut.count() // CELLS_PER_TASK))
    suffix = F.expr("substring(bytes, anchor + 1)")
    compared = stored(cut.repartitionByRange(tasks, suffix, "doc_id", "first").mapInArrow(partial(_compare, packets=tasks), _COMPARED), "compared")
    across = (compared.where("packet is not null").select("packet", "strings").repartition("packet").sortWithinPartitions("packet")
              .mapInArrow(_across, "doc_id long, frm long, to long"))
    partly = compared.where("packet is null").select("doc_id", "frm", "to")
    return known.unionByName(equal).unionByName(again).unionByName(partly).unionByName(across)


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for frm, to in sorted((s["frm"], s["to"]) for s in spans or ()):
        if out and frm <= out[-1][1]:
            out[-1] = (out[-1][0], max(to, out[-1][1]))
        else:
            out.append((frm, to))
    return out


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans (third column) out of the texts (second); further columns are passed on."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = (text.as_py() or "").encode()
            gone = _merged(spans.as_py())
            kept, at = [], 0
            for frm, to in gone:
                kept.append(data[at:frm])
                at = to
            kept.append(data[at:])
            rows.append((len(data), sum(b - a for a, b in gone), len(gone), b"".join(kept)))
        size, removed, spans, kept = zip(*rows) if rows else ((), (), (), ())
        yield pa.record_batch([batch.column(0), pa.array(size, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(spans, pa.int64()), pa.array(kept, pa.binary()), *batch.columns[3:]],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *batch.schema.names[3:]])


def remove_repeats(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Each document's bytes without repeated passages, and the `carried` columns as they are.

    Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans` (maximal removed runs) and the remaining
    bytes `kept`. Ids have to be unique. Null text counts as empty; an empty table gives no rows. Every occurrence of a
    repeated passage goes, the first included.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("frm", "to")).alias("spans"))
    kept = [T.StructField(name, T.LongType()) for name in ("doc_id", "n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())]
    return (docs.select("doc_id", "text", *carried).join(spans, "doc_id", "left").select("doc_id", "text", "spans", *carried)
            .mapInArrow(_strip, T.StructType([*kept, *docs.select(*carried).schema])))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes removed from every document as repeated passages, with a digest of what remains."""
    return (remove_repeats(read_table(spark, sf_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
