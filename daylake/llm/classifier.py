"""Text quality by the votes of the nearest labelled documents in a latent-semantic space.

A document's terms are its pairs of neighbouring character classes and its immediately repeated
words. Weighted term shares of a bounded sample of labelled documents are reduced by a singular
value decomposition. Every document is projected into the same space, compared with all sampled
documents by cosine, block by block, and takes the mean label of the nearest ones, weighted by
similarity. Language, source and id are no terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.blocks import Block, SpanHash, read_table, text_blocks, word_spans
from daylake.llm.perplexity import CHARACTER_CLASS

#: Labelled documents that vote, at most: 4 MB of features to gather, half a megabyte to broadcast.
SAMPLE = 4000
DIMENSIONS, NEIGHBOURS, SHARPNESS = 32, 9, 4
ACCEPT = 0.7
_PAIRS = 1024


def term_shares(block: Block) -> np.ndarray:
    """Each document's share of every pair of character classes, and of words equal to the one before."""
    count, symbols = len(block), CHARACTER_CLASS[block.data]
    owner = np.repeat(np.arange(count), np.diff(block.bounds))
    inside = owner[1:] == owner[:-1]
    pairs = owner[:-1] * _PAIRS + (symbols[:-1] * 32 + symbols[1:])
    shares = np.bincount(pairs[inside], minlength=count * _PAIRS).reshape(count, _PAIRS).astype(np.float32)
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1)
    starts, ends = word_spans(block)
    words, of = SpanHash(block.data).of(starts, ends), block.documents_of(starts)
    again = np.bincount(of[1:][(words[1:] == words[:-1]) & (of[1:] == of[:-1])], minlength=count)
    return np.column_stack([shares, again / np.maximum(np.bincount(of, minlength=count), 1)]).astype(np.float32)


@dataclass(frozen=True)
class VotingModel:
    """Term weights, the projection, and the labelled documents' unit vectors and labels."""

    weights: np.ndarray
    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, shares: np.ndarray, labels: np.ndarray) -> VotingModel:
        weights = np.log((1 + len(shares)) / (1 + (shares > 0).sum(axis=0))).astype(np.float32) + 1
        terms = np.sqrt(shares) * weights
        mean = terms.mean(axis=0)
        _, _, axes = np.linalg.svd(terms - mean, full_matrices=False)
        model = cls(weights, mean, axes[:DIMENSIONS].T, np.zeros(0), labels.astype(np.float32))
        return cls(weights, mean, model.axes, model.project(shares), model.labels)

    def project(self, shares: np.ndarray) -> np.ndarray:
        vectors = (np.sqrt(shares) * self.weights - self.mean) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, shares: np.ndarray) -> np.ndarray:
        """The similarity-weighted mean label of the nearest labelled documents."""
        out, nearest = [], min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(shares), 512):
            cosines = self.project(shares[at : at + 512]) @ self.vectors.T
            who = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
            weight = np.maximum(np.take_along_axis(cosines, who, 1), 1e-3).astype(float) ** SHARPNESS
            out.append((weight * self.labels[who]).sum(axis=1) / weight.sum(axis=1))
        return np.concatenate(out)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            shares = [row.tobytes() for row in term_shares(block)]
            yield pa.record_batch([batch.column(0).slice(block.first, len(block)), pa.array(shares, pa.binary())],
                                  names=["quality", "shares"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> VotingModel | None:
    """Fit on at most `sample` labelled documents, chosen by a hash of their id.

    `labels` has `doc_id` and `quality` (0 or 1); rows without either are ignored. None without any.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(_sampled, "quality int, shares binary").toArrow())
    if not len(rows):
        return None
    shares = np.frombuffer(b"".join(rows["shares"].to_pylist()), np.float32).reshape(len(rows), -1)
    order = np.lexsort((*shares.T[:3], rows["quality"].to_numpy()))  # the same model however the rows arrive
    return VotingModel.fit(shares[order], rows["quality"].to_numpy()[order])


def quality_score(spark: SparkSession, model: VotingModel | None) -> Column:
    """The likelihood from 0 to 1 that the `text` of a row is of good quality.

    Null text counts as empty and is scored like any other. Without a model nothing speaks against a
    document, and every score is 1.
    """
    if model is None:
        return F.lit(1.0)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = text_blocks(pa.array(texts, pa.string(), from_pandas=True))
        return pd.Series(np.concatenate([np.zeros(0), *(shared.value.scores(term_shares(b)) for b in blocks)]))

    return score("text")


def held_out() -> Column:
    """A quarter of the documents, chosen by id, whose labels are kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(spark, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int"))
