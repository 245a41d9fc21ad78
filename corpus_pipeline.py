"""From raw documents to packed training sequences.

Five stages, each reading what the one before wrote: texts of poor quality go, repeated
lines go, one document of each group of near duplicates stays, sources are mixed to their
target weights, and the result is packed into sequences of 2,048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.llm.jobs import learn_document_quality
from capflow.llm.line_dedup import deduplicate_lines
from capflow.llm.mixing import mixed_documents
from capflow.llm.packing import pack_documents
from capflow.llm.quality import quality_score
from capflow.llm.simhash import near_duplicates
from capflow.llm.storage import written

LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones, doesn't reject."""
    return docs.where(quality_score(spark, docs["text"], learn_document_quality(spark, data_dir)) >= LEAST_QUALITY)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without lines that an earlier document has; a text of such lines alone goes."""
    left = deduplicate_lines(docs).where(r"removed_lines = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return left.withColumn("n_chars", length).select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    others = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("other"))
    return docs.join(written(others, "near-duplicates"), docs["doc_id"] == F.col("other"), "left_anti")


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("mix", mix_to_targets),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
