"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.blocks import stored

#: Links that one task contracts in memory before they are shuffled.
CONTRACTED = 1 << 20


def contract(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each node to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0

    def out():
        a, b = contract(*(np.concatenate(x) for x in zip(*waiting)))
        return pa.record_batch({"node": a, "least": b})

    for batch in batches:
        waiting.append(tuple(c.to_numpy() for c in batch.columns))
        size += batch.num_rows
        if size >= CONTRACTED:
            yield out()
            waiting, size = [], 0
    if size:
        yield out()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: `node`, `least` (other than itself).

    `links` holds two long columns. Tasks first contract their own links; then rounds of two steps
    hang every node under the smallest node next to it (first its larger, then its smaller
    neighbours) until each component is a star. Each round starts from the files of the last.
    """
    links = stored(links.mapInArrow(_contracted, "node long, least long").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        both = links.unionByName(links.select(F.col("least").alias("node"), F.col("node").alias("least")))
        low = both.groupBy("node").agg(F.least(F.min("least"), F.first("node")).alias("low"))
        large = (both.join(low, "node").where("least > node")
                 .select(F.col("least").alias("node"), F.col("low").alias("least")).distinct())
        low = large.groupBy("node").agg(F.min("least").alias("low"))
        small = (large.join(low, "node").where("least > low").select(F.col("least").alias("node"), F.col("low").alias("least"))
                 .unionByName(low.withColumnRenamed("low", "least")))
        links = stored(small.mapInArrow(_contracted, "node long, least long").distinct(), "links")
