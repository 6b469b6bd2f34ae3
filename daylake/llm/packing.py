"""Pack examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (examples in it) and loss-bearing tokens.
The dot-product heuristic fills one sequence at a time: it adds the example whose demands have
the largest dot product with what the sequence has left, so large examples go in early and
those that fit what remains end it. Plain text may be cut, so an example that is too long for
the rest fills it and carries on in a later sequence; instruction examples stay whole.

Each task packs its own documents in a bounded pool; nothing is shuffled. Only the end of a
task's data can leave a sequence short. It is cut into sequences whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.blocks import read_table
from daylake.llm.subwords import SubwordEncoder

#: Examples that wait together for a place.
POOL = 2048
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("limits must be positive")

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], float)


class Pool:
    """Examples waiting for a place, each with its demands: tokens, one segment, loss-bearing tokens."""

    def __init__(self):
        self.demands = np.zeros((POOL, 3))
        self.names: list[object] = []

    def __len__(self) -> int:
        return len(self.names)

    @property
    def tokens(self) -> int:
        return int(self.demands[: len(self), 0].sum())

    def add(self, name: object, tokens: int, loss_tokens: int) -> None:
        if len(self) == len(self.demands):
            self.demands = np.vstack([self.demands, np.zeros_like(self.demands)])
        self.demands[len(self)] = tokens, 1, loss_tokens
        self.names.append(name)

    def _take(self, at: int) -> object:
        last = len(self) - 1
        self.demands[at] = self.demands[last]
        self.names[at], self.names[last] = self.names[last], self.names[at]
        return self.names.pop()

    def fill(self, limits: np.ndarray, cut: bool) -> list[tuple[object, int]]:
        """Take out the examples of one sequence, as (name, tokens); only a cut one has fewer than it asked for."""
        left, chosen = limits.copy(), []
        while len(self) and left.min() >= 1:
            demands = self.demands[: len(self)]
            score = demands @ (left / limits**2)
            score[(demands > left).any(axis=1)] = -1
            best = int(score.argmax())
            if score[best] >= 0:
                left -= demands[best]
                tokens = int(demands[best, 0])
                chosen.append((self._take(best), tokens))
            elif cut:
                room = int(min(left[0], left[2]))
                best = int(demands[:, 0].argmax())
                self.demands[best, [0, 2]] -= room
                chosen.append((self.names[best], room))
                break
            else:
                break
        return chosen


def pack(examples: Iterator[tuple[object, int, int]], limits: Limits) -> Iterator[list[tuple[object, int]]]:
    """Sequences of whole examples, given as (name, tokens, loss-bearing tokens).

    An example over a limit by itself can't be placed and raises ValueError.
    """
    pool, bounds = Pool(), limits.vector()
    for name, tokens, loss in examples:
        if tokens > limits.tokens or loss > limits.loss_tokens:
            raise ValueError(f"example {name!r} exceeds the limits of a sequence")
        pool.add(name, tokens, loss)
        if len(pool) >= POOL:
            yield pool.fill(bounds, cut=False)
    while len(pool):
        yield pool.fill(bounds, cut=False)


def _sequences(documents: Iterator[tuple[int, np.ndarray]], limits: Limits) -> Iterator[list[tuple]]:
    """Sequences of pieces (document, start, ids, the document's number of ids) of texts that may be cut anywhere."""
    pool, bounds, placed = Pool(), limits.vector(), {}
    room = min(limits.tokens, limits.loss_tokens)

    def taken(chosen):
        for key, tokens in chosen:
            doc, total, ids = placed.pop(key)
            if tokens < len(ids):
                placed[key] = doc, total, ids[tokens:]
            yield doc, total - len(ids), ids[:tokens], total

    for key, (doc, ids) in enumerate(documents):
        total = len(ids)
        start = total // room * room  # whole sequences of a long text stand alone
        for at in range(0, start, room):
            yield [(doc, at, ids[at : at + room], total)]
        if start < total:
            placed[key] = doc, total, ids[start:].copy()  # only what waits is kept
            pool.add(key, total - start, total - start)
        if len(pool) >= POOL:
            yield list(taken(pool.fill(bounds, cut=True)))
    while pool.tokens >= room:
        yield list(taken(pool.fill(bounds, cut=True)))
    while left := pool.tokens:
        size = 1 << (left.bit_length() - 1)
        yield list(taken(pool.fill(np.array([size, limits.segments, size], float), cut=True)))


def pack_documents(docs: DataFrame, tokenizer_file: str, limits: Limits = Limits(), end_id: int = 2) -> DataFrame:
    """Encode each document, end it with `end_id`, and pack the ids into sequences.

    `docs` has a long `doc_id` and a `text`; other columns are ignored. Null text is empty and
    becomes the end id alone; repeated rows are packed once each. One row per piece: where its
    ids lie in the document and in its sequence, their checksum, and the ids themselves as
    little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder.of(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 32

        def documents():
            for batch in batches:
                for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                    yield doc, np.append(ids, np.uint32(end_id))

        rows = []
        for pieces in _sequences(documents(), limits):
            offset = 0
            for doc, start, ids, total in pieces:
                own = ids.tobytes()
                rows.append((doc, start, len(ids), zlib.crc32(own), total, sequence, offset, own))
                offset += len(ids)
            sequence += 1
            if len(rows) >= 2000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack whole instruction examples by their own numbers of `tokens` and `loss_tokens`.

    `examples` has a long `example_id` too; other columns are ignored, repeated rows are packed once each and null
    numbers count as 0. Returns `example_id`, `sequence_id` and `segment` (its place there, from 0). An example over a limit by itself fails the job.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for number, chosen in enumerate(pack(rows, limits), TaskContext.get().partitionId() << 32):
            names = [name for name, _ in chosen]
            yield pa.record_batch([pa.array(names, pa.int64()), pa.array([number] * len(names), pa.int64()), pa.array(range(len(names)), pa.int64())],
                                  names=["example_id", "sequence_id", "segment"])

    counts = [F.coalesce(F.col(name).cast("long"), F.lit(0)) for name in ("tokens", "loss_tokens")]
    return examples.select("example_id", *counts).mapInArrow(run, "example_id long, sequence_id long, segment long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 7 + [pa.binary()]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                           names=[field.split()[0] for field in PIECES.split(", ")])


def word_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece."""
    return pack_documents(read_table(spark, sf_dir, "documents"), word_tokenizer_file()).drop("ids")
