"""Whole texts as flat byte arrays, so work per byte or word runs in numpy over many documents at once.

Spark splits the documents into tasks and Arrow batches; a task cuts each batch into blocks of
about a megabyte of UTF-8, which bounds its memory whatever the batch holds. A text is never
cut: a document larger than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daylake.workspace import run_root

#: Bytes of text, and documents, handled at once.
BLOCK_BYTES, BLOCK_DOCUMENTS = 1 << 20, 4096
#: Blank characters that part words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


@dataclass(frozen=True)
class Block:
    """Documents `first` and on of a batch: their bytes end to end, and where each begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value per byte over each document."""
        return interval_sums(values, self.bounds[:-1], self.bounds[1:])

    def documents_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def interval_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[ends] - total[starts]


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a column, in order; null counts as the empty text."""
    flat = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(flat):
        return
    _, offsets, data = flat.buffers()
    bounds = np.frombuffer(offsets, np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(flat):
        to = max(at + 1, min(at + BLOCK_DOCUMENTS, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1))
        yield Block(at, data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


def word_spans(block: Block, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Where each word (a run without blanks, inside one document) begins and ends; `blank` marks bytes."""
    solid = ~blank[block.data]
    cut = np.zeros(len(solid) + 1, bool)
    cut[block.bounds] = True
    before, after = np.ones(len(solid), bool), np.ones(len(solid), bool)
    before[1:], after[:-1] = ~solid[:-1], ~solid[1:]
    return np.flatnonzero(solid & (before | cut[:-1])), np.flatnonzero(solid & (after | cut[1:])) + 1


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, count: int) -> np.ndarray:
    """base**0 to base**(count-1), modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        steps = np.full(max(count, 2 * BLOCK_BYTES), base)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if count <= 2 * BLOCK_BYTES:
            _powers[int(base)] = known
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class SpanHash:
    """64-bit hashes of any byte spans of a block, each in constant time from running sums."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _power_table(_INVERSE, len(self._sums))
        return mix((self._sums[ends] - self._sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    def grams(self, length: int) -> np.ndarray:
        """The hash of the `length` bytes from each position on."""
        count = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:count]) * _power_table(_INVERSE, count) + np.uint64(length))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh folder under the session's checkpoint folder and read it back.

    Later steps start from the files, so they neither repeat the work nor depend on executors
    that may be lost.
    """
    path = run_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")
