"""Rank all documents for each of a set of query texts by the words they share, with two trees.

Documents and queries are vectors with a number per query word. Both are sorted into trees whose
nodes hold the largest number of each word below them. The product of two nodes' maxima bounds the
score of every pair below, so a pair of nodes whose bound is under the weakest kth score of its
queries is dropped with all its documents, and no result is lost.

The documents' words are counted once and stored as word numbers. Queries go in blocks of bounded
size, each a pass over these; a task searches its own documents and hands on k per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.llm.blocks import Block, read_table, stored, text_blocks, word_spans

#: Documents per leaf, and numbers in one matrix of a task at most (rows times words).
LEAF, CELLS = 32, 1 << 22
#: Query texts in one block, and their bytes in total, at most (one longer text is a block of its own).
BLOCK_ITEMS, BLOCK_BYTES = 1024, 1 << 20

_PARTING = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])
_LOWER = np.array([byte + 32 if 0x41 <= byte <= 0x5A else byte for byte in range(256)], np.uint8)


def _terms(block: Block) -> tuple[pa.Array, np.ndarray]:
    """The lower-case terms of a block in order, and the document of each."""
    starts, ends = word_spans(block, _PARTING)
    inside = ~_PARTING[block.data]
    bounds = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    data = np.ascontiguousarray(_LOWER[block.data[inside]])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)), block.documents_of(starts)


@dataclass(frozen=True)
class Queries:
    """A block of query texts: their distinct terms, and how often each text holds each term."""

    numbers: list[int]
    vocabulary: pa.Array
    times: np.ndarray

    @classmethod
    def of(cls, numbers: list[int], texts: list[str | None]) -> "Queries":
        found = [(terms, documents + block.first) for block in text_blocks(pa.array(texts, pa.large_string())) for terms, documents in [_terms(block)]]
        terms = pa.chunked_array([t for t, _ in found], pa.large_string()).combine_chunks()
        vocabulary = pc.unique(terms)
        times = np.zeros((len(numbers), len(vocabulary)), np.int64)
        np.add.at(times, (np.concatenate([d for _, d in found]), pc.index_in(terms, vocabulary).to_numpy()), 1)
        return cls(numbers, vocabulary, times)


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """The query texts (`item`, `text`) in blocks; only one block is held at a time."""
    numbers, texts, size = [], [], 0
    for item, text in items.toLocalIterator():
        more = len((text or "").encode())
        if numbers and (len(numbers) == BLOCK_ITEMS or size + more > BLOCK_BYTES):
            yield Queries.of(numbers, texts)
            numbers, texts, size = [], [], 0
        numbers.append(item)
        texts.append(text)
        size += more
    if numbers:
        yield Queries.of(numbers, texts)


def _counted(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Each document's number of terms (`n`), and how often (`times`) it holds which query `terms`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                terms, documents = _terms(block)
                known = pc.index_in(terms, vocabulary)
                kept = known.is_valid().to_numpy(zero_copy_only=False)
                pairs, times = np.unique(documents[kept] * len(vocabulary) + known.drop_null().to_numpy().astype(np.int64), return_counts=True)
                size = max(1, len(vocabulary))
                bounds = pa.array(np.searchsorted(pairs, np.arange(len(block) + 1) * size), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(values.astype(np.int32))) for values in (pairs % size, times)]
                yield pa.record_batch([batch.column(0).slice(block.first, len(block)), pa.array(np.bincount(documents, minlength=len(block)), pa.int64()), *lists],
                                      names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


class Tree:
    """Rows sorted by likeness, with the largest number of each word in every node.

    Level 0 is one node; each level halves the nodes of the one before, down to leaves of `leaf` rows.
    """

    def __init__(self, rows: np.ndarray, leaf: int):
        self.order = np.arange(len(rows))
        cuts = [np.array([0, len(rows)])]
        while np.diff(cuts[-1]).max() > leaf:
            middles = []
            for a, b in zip(cuts[-1][:-1], cuts[-1][1:]):
                here = rows[self.order[a:b]]
                # Part the rows between one of the heaviest and the one least like it.
                one = here[here.sum(axis=1).argmax()]
                near = here @ one
                lean = near - here @ here[near.argmin()]
                self.order[a:b] = self.order[a:b][np.argsort(lean, kind="stable")]
                middles.append((a + b) // 2)
            cuts.append(np.sort(np.concatenate([cuts[-1], middles])))
        self.cuts = cuts
        self.maxima = [np.maximum.reduceat(rows[self.order], cuts[-1][:-1], axis=0)]
        for _ in cuts[1:]:
            self.maxima.insert(0, np.maximum(self.maxima[0][::2], self.maxima[0][1::2]))

    def level(self, depth: int) -> int:
        return min(depth, len(self.cuts) - 1)


class Search:
    """The best `k` documents so far of each query, and the search that betters them."""

    def __init__(self, weights: np.ndarray, k: int):
        # Whole numbers are exact in doubles below 2**53, which only enormous queries pass.
        self.kind = np.float64 if weights.sum(axis=1).max(initial=0) < 2**53 // 10**6 else np.int64
        self.weights, self.k = weights.astype(self.kind), k
        self.tree = Tree(weights.astype(np.float64), 4)
        self.weakest = np.ones(len(weights))
        self.best = tuple(np.zeros(0, np.int64) for _ in range(4))

    def add(self, ids: np.ndarray, missing: np.ndarray, parts: np.ndarray) -> None:
        """Search more documents: their ids, whether these are null, and their number for each word."""
        docs, items = Tree(parts, LEAF), self.tree
        live = np.ones((1, 1), bool)
        for depth in range(max(len(docs.cuts), len(items.cuts))):
            i, d = items.level(depth), docs.level(depth)
            if depth:
                live = np.repeat(live, 2 if i == depth else 1, axis=0)
                live = np.repeat(live, 2 if d == depth else 1, axis=1)
            bar = np.minimum.reduceat(self.weakest[items.order], items.cuts[i][:-1])
            # The margin covers the rounding of sums beyond 2**53.
            live = live & (items.maxima[i] @ docs.maxima[d].T * (1 + 1e-9) >= bar[:, None])
        found = []
        for leaf in np.flatnonzero(live.any(axis=0)):
            rows = docs.order[docs.cuts[-1][leaf] : docs.cuts[-1][leaf + 1]]
            asked = items.order[np.repeat(live[:, leaf], np.diff(items.cuts[-1]))]
            scores = self.weights[asked] @ parts[rows].astype(self.kind).T
            q, r = np.nonzero(scores >= self.weakest[asked][:, None])
            found.append((asked[q], scores[q, r].astype(np.int64), ids[rows[r]], missing[rows[r]]))
        if found:
            query, score, doc, null = (np.concatenate(x) for x in zip(self.best, *found))
            order = np.lexsort((doc, null, -score, query))
            query = query[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            kept = order[place < self.k]
            self.best = tuple(np.concatenate(x)[kept] for x in zip(self.best, *found))
            full = query[place == self.k - 1]
            self.weakest[full] = score[order][place == self.k - 1]


def _search(counted: DataFrame, queries: Queries, weights: np.ndarray, documents: int, terms: int, k: int) -> DataFrame:
    numbers = np.array(queries.numbers, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, size = Search(weights, k), weights.shape[1]
        step = max(1, CELLS // size)
        for batch in batches:
            ids = batch.column(0)
            missing, ids = ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64), pc.fill_null(ids, 0).to_numpy()
            damping = 75 + 25 * batch.column(1).to_numpy() * documents // terms
            for at in range(0, len(ids), step):
                part = batch.slice(at, step)
                held, times = part.column(2), part.column(3).flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(part)), pc.list_value_length(held).to_numpy())
                parts = np.zeros((len(part), size))
                parts[row, held.flatten().to_numpy()] = 10**9 * times // (1000 * times + 12 * damping[at + row])
                search.add(ids[at : at + step], missing[at : at + step], parts)
        query, score, doc, null = search.best
        yield pa.record_batch([numbers[query], pa.array(doc, mask=null.astype(bool)), score], names=["item", "doc_id", "score"])

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The `k` documents with the highest scores above 0 for each query text.

    `docs` has `doc_id` and `text`, `items` has `item_id` and `text`; other columns are ignored. Terms
    are runs of ASCII letters and digits and of all other characters beyond ASCII; null texts have
    none. Repeated rows count and are ranked each. Equal scores go by `doc_id`, null last. Queries
    without a match, and empty tables, give no rows.

    Returns `item_id`, `rank` (from 1), `doc_id` and `score`. A term weighs more the fewer documents hold it;
    its occurrences count less and less, and less in long documents.
    """
    items = stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"), "queries")
    found = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    for queries in query_blocks(items.select("item", "text")):
        counted = stored(_counted(docs, queries.vocabulary), "counted-terms")
        documents, terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not len(queries.vocabulary) or not terms:
            continue
        holding = np.zeros(len(queries.vocabulary), np.int64)
        for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        rarity = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        found = found.unionByName(_search(counted, queries, queries.times * rarity, documents, terms, k))
    best = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return (found.withColumn("rank", best).where(F.col("rank") <= k).join(items.select("item", "item_id"), "item")
            .select("item_id", "rank", "doc_id", "score"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
