"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept. Its result is written as Parquet and read
again, so a stage starts from files and never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.blocks import read_table, stored
from daylake.llm.classifier import ACCEPT, fit_quality, held_out, quality_score
from daylake.llm.packing import pack_documents, word_tokenizer_file
from daylake.llm.personal import mask_personal_data
from daylake.llm.repeats import remove_repeats
from daylake.llm.simhash import near_duplicates


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(quality_score(spark, model) >= ACCEPT)


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document as `row`, with a number of its own as `doc_id`. Stored, since the numbers differ when made again."""
    return stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")), "numbered")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: one with the smallest id, or without an id if none has any."""
    rows = _numbered(docs)
    groups = near_duplicates(rows.select("doc_id", "row.text"))
    least = F.min(F.struct(F.col("id").isNull().alias("without"), "id", "doc_id")).alias("least")
    chosen = (groups.join(rows.select("doc_id", F.col("row.doc_id").alias("id")), "doc_id")
              .groupBy("component_id").agg(least).select("least.doc_id"))
    return rows.join(chosen, "doc_id", "left_semi").select("row.*")


def own_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once. Where one goes, characters cut in part go
    whole, as do replacement characters (U+FFFD)."""
    rows = _numbered(docs)
    others = F.struct(F.lit(0).alias("text"), *[F.col(f"row.`{name}`").alias(name) for name in docs.columns if name != "text"])
    found = remove_repeats(rows.select("doc_id", "row.text", others.alias("row")), ("row",))
    kept = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") == 0, kept).otherwise(F.replace(kept, F.lit("\ufffd"), F.lit("")))
    return _measured(found.select([text.alias("text") if name == "text" else F.col(f"row.`{name}`").alias(name) for name in docs.columns]))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked by its kind."""
    return _measured(mask_personal_data(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, packed into training sequences."""
    return pack_documents(docs, word_tokenizer_file())


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", own_passages),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
