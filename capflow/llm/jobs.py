"""The corpus jobs, each over a whole landed table: ``(spark, data_dir)`` gives a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.llm.collocations import mine_collocations
from capflow.llm.divergence import source_divergence
from capflow.llm.exact_dedup import exact_duplicates
from capflow.llm.language import fit_languages, identify_languages
from capflow.llm.line_dedup import deduplicate_lines
from capflow.llm.mixing import mix_sources
from capflow.llm.packing import pack_documents as pack
from capflow.llm.pseudonyms import pseudonymize
from capflow.llm.quality import QualityModel, fit_quality, quality_score
from capflow.llm.quality_rules import judge_quality
from capflow.llm.simhash import near_duplicates
from capflow.llm.warc import read_archives, write_archives


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudonymize_documents(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced; pass a secret ``key`` for release."""
    return pseudonymize(read_table(spark, data_dir, "documents"), key)


def _is_held_out(parts: int, part: int) -> Column:
    """A fixed share of the documents, by checksum of the id, that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the languages given for two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~_is_held_out(3, 1)))
    found = identify_languages(docs, model)
    return found.select("doc_id", _is_held_out(3, 1).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return what the archives hold for each page."""
    records = read_archives(write_archives(read_table(spark, data_dir, "pages")), with_payload=False)
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, and its normalised text's digest."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, up to one edited word."""
    return deduplicate_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of 2,048."""
    return pack(read_table(spark, data_dir, "documents"))


def learn_document_quality(spark: SparkSession, data_dir: str) -> QualityModel:
    """A quality model from the labels of four fifths of the labelled documents."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out(5, 0)).select("doc_id", "quality")
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def score_document_quality(spark: SparkSession, data_dir: str, least_score: float = 0.3) -> DataFrame:
    """Every document's probability of good quality, and 1 if it reaches ``least_score``."""
    score = quality_score(spark, F.col("text"), learn_document_quality(spark, data_dir))
    scored = read_table(spark, data_dir, "documents").select("doc_id", score.alias("score"))
    return scored.select("doc_id", _is_held_out(5, 0).alias("held_out"), "score", (F.col("score") >= least_score).cast("int").alias("predicted"))


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's vocabulary is from the others of its language, and the terms that stand out."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, and whether it stays by the quality rules' weighed votes."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge_quality(read_table(spark, data_dir, "documents")).select("doc_id", *measures, "base_failed", "kept", "quality")


def mine_document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
