"""The corpus pipeline over the small generated documents, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from capflow.llm.simhash import near_duplicates
from capflow.llm.storage import written


def test_each_stage_works_on_what_the_one_before_kept(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, kept = docs.columns, {"": {r.doc_id for r in docs.select("doc_id").collect()}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = kept[list(kept)[-1]]
        docs = written(stage(spark, docs, small_dir), "stage")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and kept[name] <= before and len(kept[name]) > len(before) / 3
        if name == "near duplicates":
            assert near_duplicates(docs).where("doc_id <> component_id").count() == 0
    copies = {r.doc_id: r["count"] for r in docs.groupBy("doc_id").count().collect()}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    firsts = {r.doc_id: r["count"] for r in pieces.where("piece = 0").groupBy("doc_id").count().collect()}
    assert firsts == copies and max(copies.values()) <= 2
    held = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert held.where("tokens <> end or end > 2048").count() == 0
