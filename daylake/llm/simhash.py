"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

A fingerprint has 64 bits. For links of at most r differing bits there are 2**(r+1) - 1 bit
masks, built so that any r bit positions are all absent from at least one mask: two fingerprints
within the radius agree on that mask's bits and meet in its table. Nothing is missed, and every
meeting is checked on the full fingerprints.

Documents with equal fingerprints are first reduced to one row, so a text copied a million
times costs as much as one copied twice. A table's bucket then holds different fingerprints that
agree on half of their bits; what leaves it is a tree of links, never all pairs. A large bucket is
cut into parts, and each two parts meet in a group of their own, so no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.blocks import read_table, stored
from daylake.llm.components import components

SHINGLE, RADIUS = 4, 4
#: Fingerprint pairs compared at once.
COMPARED = 1 << 22
#: Fingerprints in a bucket, or in each part of a larger one.
BUCKET = 1 << 14


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """Bits set in more than half of the shingles' hashes, repeats included; 0 without words."""
    words = text.encode().lower().split()  # bytes: only A-Z and ASCII blanks count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1])
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), (ends[-count:] - 1).tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        some = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8).reshape(len(some), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """`doc_id` and its fingerprint `bits` as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py() or "", shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "bits": bits.view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """Masks such that any `radius` of the 64 bits are all outside one of them.

    Bit i has a non-zero code of radius + 1 bits, and mask v holds the bits whose code shares an
    odd number of ones with v. A few codes always leave some v that is even with all of them.
    """
    codes = [i % ((1 << (radius + 1)) - 1) + 1 for i in range(64)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in range(1, 1 << (radius + 1))]


def link_bucket(bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the connected fingerprints of a bucket, one less than there are of them.

    Grows one component at a time; what it has reached is not compared again.
    """
    rest, members, heads = bits, [], []
    while len(rest) > 1:
        head, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            step = max(1, COMPARED // len(rest))
            for at in range(0, len(front), step):
                near |= (np.bitwise_count(front[at : at + step, None] ^ rest[None, :]) <= radius).any(axis=0)
            front, rest = rest[near], rest[~near]
            members.append(front)
            heads.append(np.full(len(front), head))
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *members]), np.concatenate([none, *heads])


def _link_buckets(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buckets arrive one after another, sorted; the last of a batch may go on in the next."""
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                *bucket, bits = (c.to_numpy() for c in batch.columns)
                now = (*bucket, bits.view(np.uint64))
                held = now if held is None else tuple(map(np.concatenate, zip(held, now)))
                cuts = np.flatnonzero(np.any([x[1:] != x[:-1] for x in held[:-1]], axis=0)) + 1
                if not len(cuts):
                    continue
                done, held = tuple(x[: cuts[-1]] for x in held), tuple(x[cuts[-1] :] for x in held)
                edges = np.concatenate([[0], cuts])
            elif held is not None:
                done, edges = held, np.array([0, len(held[0])])
            else:
                return
            many = np.flatnonzero(np.diff(edges) > 1)
            found = [link_bucket(done[-1][a:b], radius) for a, b in zip(edges[many].tolist(), edges[many + 1].tolist())]
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.record_batch({"a": a, "b": b})

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def bucket_entries(kinds: DataFrame, radius: int, bucket: int) -> DataFrame:
    """Every table's buckets of different fingerprints: `table`, `key`, `parts` and `bits`.

    A bucket of more than `bucket` fingerprints is cut into parts by a hash. `parts` then numbers two of
    them, and a fingerprint has a row for each other part, so any two still meet.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
                       for i, m in enumerate(masks)])
    entries = kinds.select("bits", F.explode(tables).alias("t")).select("t.table", "t.key", "bits")
    large = stored(entries.groupBy("table", "key").agg(F.count("*").alias("n")).where(F.col("n") > bucket)
                   .select("table", "key", F.ceil(F.col("n") / bucket).alias("cuts")), "large-buckets")
    own = F.pmod(F.xxhash64("bits"), F.col("cuts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1), lambda other: other != own)
    parts = F.transform(others, lambda other: F.least(own, other) * F.col("cuts") + F.greatest(own, other))
    return entries.join(large, ["table", "key"], "left").select(
        "table", "key", F.explode(F.coalesce(parts, F.array(F.lit(0).cast("long")))).alias("parts"), "bits")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """Each document's fingerprint and component: `doc_id`, `bits`, `component_id`.

    Documents link when their fingerprints differ in at most `radius` bits; `component_id` is the
    smallest `doc_id` that links lead to, its own included. `docs` has a long `doc_id` and a `text`;
    other columns are ignored. Null and blank texts have fingerprint 0 and link like any other.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    kinds = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint-kinds")
    links = (bucket_entries(kinds, radius, bucket)
             .repartition("table", "key", "parts").sortWithinPartitions("table", "key", "parts")
             .mapInArrow(_link_buckets(radius), "a long, b long").distinct())
    node = lambda side: kinds.select(F.col("bits").alias(side), F.col("node").alias(f"node_{side}"))
    numbered = links.join(node("a"), "a").join(node("b"), "b").select("node_a", "node_b")
    least = components(numbered)
    named = (kinds.join(least, "node", "left").select("bits", F.coalesce("least", "node").alias("component_id")))
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
