"""Token ids of a corpus in Arrow stream files of equal-length sequences.

Each file holds a run of documents in ascending `doc_id`: their ids end to end, cut into rows of
fixed-size lists, with a mask that is false on the padding after the last id. Fixed-size lists lie
in one flat buffer, so a memory-mapped file gives any sequence or mask without copying. A second
file beside it lists the documents and their lengths.

A task writes under a name of its own and moves the finished file into place, so a task that is
run again after a lost executor leaves the same files.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.blocks import read_table, stored
from daylake.llm.subwords import SubwordEncoder
from daylake.workspace import run_root

#: Tokens in a sequence and sequences in a record batch.
LENGTH, BATCH = 2048, 256


class TokenWriter:
    """Writes ids to one stream file as sequences and masks."""

    def __init__(self, sink, length: int, kind: pa.DataType):
        self.length, self.kind, self._rest = length, kind, np.zeros(0, kind.to_pandas_dtype())
        self.schema = pa.schema({"tokens": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length)})
        self._writer = pa.ipc.new_stream(sink, self.schema)
        self._waiting, self._size = [], 0

    def append(self, ids: np.ndarray) -> None:
        self._waiting.append(ids.astype(self._rest.dtype))
        self._size += len(ids)
        if self._size >= self.length * BATCH:
            self._flush(self._size // self.length * self.length)

    def _flush(self, count: int) -> None:
        ids = np.concatenate([self._rest[:0], *self._waiting])
        rows = -(-count // self.length) * self.length
        tokens = np.zeros(rows, ids.dtype)
        tokens[:count] = ids[:count]
        lists = (pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (tokens, np.arange(rows) < count))
        self._writer.write_batch(pa.record_batch(list(lists), schema=self.schema))
        self._waiting, self._size = [ids[count:]], len(ids) - count

    def close(self) -> None:
        if self._size:
            self._flush(self._size)
        self._writer.close()


class TokenFile:
    """Random access to the sequences of one file; local files are memory-mapped and not copied."""

    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.table = pa.ipc.open_stream(source).read_all()
        self._batches = [self._flat(c) for c in self.table.column("tokens").chunks]
        self.length = self.table.schema.field("tokens").type.list_size
        self._starts = np.cumsum([0, *map(len, self._batches)])

    @staticmethod
    def _flat(chunk: pa.FixedSizeListArray) -> np.ndarray:
        return chunk.flatten().to_numpy(zero_copy_only=True)

    def __len__(self) -> int:
        return len(self.table)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.tokens(row * self.length, (row + 1) * self.length)

    def mask(self, row: int) -> np.ndarray:
        return self.table.column("mask")[row].values.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Ids by their place in the file; a view unless they span record batches."""
        first = int(np.searchsorted(self._starts, start, "right")) - 1
        parts = []
        while start < end:
            base = self._starts[first]
            parts.append(self._batches[first][start - base : end - base])
            start, first = int(self._starts[first + 1]), first + 1
        return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint32), *parts])


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, length: int = LENGTH) -> DataFrame:
    """Encode every document, end it with `end_id`, and write the ids in ascending `doc_id`.

    `docs` has a long `doc_id` and a `text`; other columns are ignored, null text is empty. Returns
    one row per file: its name, first document, and numbers of documents and tokens. An empty table
    writes no file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder.of(tokenizer_file)
        kind = pa.uint16() if encoder.vocabulary <= 1 << 16 else pa.uint32()
        writer, docs, sizes = None, [], []
        store, path = fs.FileSystem.from_uri(folder)
        name = f"tokens-{TaskContext.get().partitionId():06d}.arrow"
        own = f"{path}/.{name}.{uuid.uuid4().hex}"
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                if writer is None:
                    store.create_dir(path, recursive=True)
                    sink = store.open_output_stream(own)
                    writer = TokenWriter(sink, length, kind)
                writer.append(np.append(ids, np.uint32(end_id)))
                docs.append(doc)
                sizes.append(len(ids) + 1)
        if writer is None:
            return
        writer.close()
        sink.close()
        listing = pa.table({"doc_id": pa.array(docs, pa.int64()), "n_tokens": pa.array(sizes, pa.int64())})
        with store.open_output_stream(f"{own}.docs") as out, pa.ipc.new_stream(out, listing.schema) as lines:
            lines.write_table(listing)
        store.move(f"{own}.docs", f"{path}/{name}.docs")
        store.move(own, f"{path}/{name}")
        yield pa.record_batch({"file": [name], "first_doc": [docs[0]], "documents": [len(docs)], "tokens": [sum(sizes)]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, "file string, first_doc long, documents long, tokens long"), "token-listing")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents in the files: `doc_id`, `start` (ids before it in all files), `n_tokens` and `ids`."""
    rows = sorted(files.select("first_doc", "file", "tokens").collect())  # one row per file
    before = np.cumsum([0, *(r.tokens for r in rows)]).tolist()
    spark = files.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = TokenFile(f"{folder}/{name}")
                store, path = fs.FileSystem.from_uri(f"{folder}/{name}.docs")
                listing = pa.ipc.open_stream(store.open_input_stream(path)).read_all()
                ends = np.cumsum(listing["n_tokens"].to_numpy())
                begins = ends - listing["n_tokens"].to_numpy()
                for at in range(0, len(ends), 1000):
                    some = slice(at, at + 1000)
                    ids = [tokens.tokens(a, b).astype("<u4").tobytes() for a, b in zip(begins[some], ends[some])]
                    yield pa.record_batch({"doc_id": listing["doc_id"].to_numpy()[some], "start": start + begins[some],
                                           "n_tokens": (ends - begins)[some], "ids": pa.array(ids, pa.binary())})

    places = spark.createDataFrame([(r.file, start) for r, start in zip(rows, before)], "file string, start long")
    return (places.repartition(max(1, len(rows)), "file")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))


def byte_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents to token files and list the documents found in them."""
    folder = run_root(spark, "token-files").rstrip("/")
    folder = folder if ":/" in folder else f"file://{folder}"
    files = write_token_files(read_table(spark, sf_dir, "documents"), byte_tokenizer_file(), folder)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
