"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

The trees are fitted on a bounded sample: each split parts a node at the median of its sample
along the line between two of its vectors. Every row is then indexed: it falls into one leaf of
each tree. A query walks all trees through one priority queue, nearest cell first, until the
leaves it has opened cover the wanted share of the sample. Rows and queries meet by leaf, in
blocks of bounded size, where exact cosines are computed and the best few of each query go on.

Vectors that occur many times are indexed only as often as a query can return them. The sample is
drawn from what is indexed, so a frequent vector doesn't pass for a large share of the rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.llm.blocks import read_table, stored

#: Vectors the trees are fitted on, trees, and halvings from root to leaf.
SAMPLE, TREES, DEPTH = 20_000, 10, 6
#: Share of the rows that a query compares, and how many at least. Vectors without clusters need a large share.
SHARE, LEAST = 0.6, 2000
#: Rows of a leaf that are compared in one block.
BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class Forest:
    """Complete binary trees: split normals and offsets by node, and the sample's leaves as bit sets."""

    normals: np.ndarray
    offsets: np.ndarray
    members: np.ndarray
    sample: int

    @classmethod
    def fit(cls, vectors: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 7) -> Forest:
        rng = np.random.default_rng(seed)
        count, size = (1 << depth) - 1, vectors.shape[1]
        normals, offsets = np.zeros((trees, count, size)), np.zeros((trees, count))
        for tree in range(trees):
            held = {0: np.arange(len(vectors))}
            for node in range(count):
                rows = held.pop(node)
                if len(rows) > 1:
                    one, two = vectors[rng.choice(rows, 2, replace=False)]
                    normal = one - two if (one != two).any() else rng.normal(size=size)
                    normals[tree, node] = normal / np.linalg.norm(normal)
                    side = vectors[rows] @ normals[tree, node]
                    offsets[tree, node] = np.median(side)
                    right = side > offsets[tree, node]
                else:
                    right = np.zeros(len(rows), bool)
                held[2 * node + 1], held[2 * node + 2] = rows[~right], rows[right]
        forest = cls(normals, offsets, np.zeros(0), len(vectors))
        leaves = forest.leaves(vectors)
        members = np.stack([np.packbits(leaves[:, tree] == leaf) for tree in range(trees) for leaf in range(count + 1)])
        return cls(normals, offsets, members.reshape(trees, count + 1, -1), len(vectors))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        trees, count, _ = self.normals.shape
        out = np.zeros((len(vectors), trees), np.int64)
        for tree in range(trees):
            side = vectors @ self.normals[tree].T > self.offsets[tree]
            node, rows = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
            for _ in range(count.bit_length()):
                node = 2 * node + 1 + side[rows, node]
            out[:, tree] = node - count
        return out

    def search(self, vector: np.ndarray, share: float) -> list[tuple[int, int]]:
        """The leaves (tree, leaf) to open for a query, by the distance to their cells."""
        trees, count, _ = self.normals.shape
        margins = self.normals @ vector - self.offsets
        queue = [(0.0, tree, 0) for tree in range(trees)]
        seen, opened = np.zeros(self.members.shape[2], np.uint8), []
        while queue and np.bitwise_count(seen).sum() < share * self.sample:
            far, tree, node = heapq.heappop(queue)
            while node < count:
                margin = margins[tree, node]
                right = bool(margin > 0)
                heapq.heappush(queue, (far + margin * margin, tree, 2 * node + 2 - right))
                node = 2 * node + 1 + right
            seen |= self.members[tree, node - count]
            opened.append((tree, node - count))
        return opened


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a non-zero vector of finite components; others can't be compared."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0)))


def _best(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows of a block arrive before the queries that opened it."""
    block, ids, parts, ready = None, None, [], None
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(4)])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            some, where = batch.slice(a, b - a), tuple(keys[:3, a])
            names, vectors = some.column(4).to_numpy(), _unit(_matrix(some.column(5)))
            if where != block:
                block, parts, ready = where, [], None
            if not keys[3, a]:
                parts.append((names, vectors))
                continue
            if ready is None and parts:
                ready = tuple(map(np.concatenate, zip(*parts)))
            if ready is None:
                continue
            ids, rows = ready
            for at in range(0, len(names), 256):
                cosines = vectors[at : at + 256] @ rows.T
                cosines[names[at : at + 256, None] == ids[None, :]] = -np.inf
                last = np.partition(cosines, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(cosines), -2.0)
                query, row = np.nonzero((cosines >= last[:, None]) & np.isfinite(cosines))
                yield pa.record_batch({"query_id": names[at : at + 256][query], "vec_id": ids[row], "score": cosines[query, row]})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = SHARE, sample: int = SAMPLE) -> DataFrame:
    """The `k` nearest rows found for each query: `query_id`, `rank`, `vec_id`, `score`.

    Both frames have a long `vec_id` and an `embedding` (array of numbers); other columns are
    ignored. A query doesn't find the row with its own id; ties go to the smaller id. Vectors that
    are null, zero, not finite, or of another length than most take no part. Each query compares at
    least `LEAST` rows, so results are exact on tables up to that size and say nothing of larger ones.
    """
    usable = usable_vectors(vectors)
    size = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("embedding") == size["n"])
    queries = usable_vectors(queries).where(F.size("embedding") == size["n"])
    # A vector can be returned k times at most, and once more for the query's own row.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    rows = stored(rows, "vectors")
    count = rows.count()
    fitted = rows.orderBy(F.xxhash64("vec_id")).limit(sample).toArrow()
    forest = vectors.sparkSession.sparkContext.broadcast(Forest.fit(_unit(_matrix(fitted["embedding"].combine_chunks()))))
    share = max(share, min(1.0, LEAST / count))
    chunks = max(1, -(-count // (BLOCK_ROWS << DEPTH)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.value.leaves(_unit(_matrix(batch.column(1))))
                for tree in range(leaves.shape[1]):
                    ids = batch.column(0)
                    yield _rows(np.full(len(ids), tree), leaves[:, tree], ids.to_numpy() % chunks, 0, ids, batch.column(1))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                some = batch.slice(at, 64)
                opened = [(i, *leaf) for i, v in enumerate(_unit(_matrix(some.column(1)))) for leaf in forest.value.search(v, share)]
                who, tree, leaf = np.array(opened, np.int64).T
                for chunk in range(chunks):
                    yield _rows(tree, leaf, np.full(len(who), chunk), 1, some.column(0).take(pa.array(who)),
                                some.column(1).take(pa.array(who)))

    kind = dict(usable.dtypes)["embedding"]
    placed = f"tree long, leaf long, chunk long, asks long, id long, embedding {kind}"
    met = (rows.mapInArrow(place, placed).unionByName(queries.mapInArrow(ask, placed))
           .repartition("tree", "leaf", "chunk").sortWithinPartitions("tree", "leaf", "chunk", "asks"))
    found = met.mapInArrow(lambda batches: _best(batches, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _rows(tree, leaf, chunk, asks: int, ids, vectors) -> pa.RecordBatch:
    return pa.record_batch([pa.array(tree), pa.array(leaf), pa.array(chunk), pa.array(np.full(len(leaf), asks)), ids, vectors],
                           names=["tree", "leaf", "chunk", "asks", "id", "embedding"])


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by id, among all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
