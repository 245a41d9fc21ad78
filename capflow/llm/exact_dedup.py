"""Exact duplicates by progressive refinement.

Documents are grouped by length, those that share a length by a hash of their beginning,
and only those that still share a group have their full content read and hashed.  Between
the steps only narrow rows move; no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.llm.storage import written


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _sharing(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose key also stands on another row."""
    shared = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)
    return rows.join(shared, keys, "left_semi")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", head_chars: int = 256) -> DataFrame:
    """The decision for each row: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they agree after removal of ASCII white space; null counts as
    empty, and empty texts equal each other.  Of equal texts the longest original stays,
    then the smallest id.  Every row gives one row, also where ids repeat or are null: each
    is judged by its own text, and only rows that agree in id and length share a decision.
    ``text_sha256`` is the digest of the text without white space.  An empty table gives an
    empty result.
    """
    ids = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    body = without_space(F.col("text"))
    sizes = written(ids.select("id", F.length(body).alias("body_chars"), F.xxhash64(F.substring(body, 1, head_chars)).alias("head")), "text-sizes")
    candidates = _sharing(_sharing(sizes, ["body_chars"]), ["body_chars", "head"])
    candidates = written(candidates.select(F.col("id").alias("candidate"), F.lit(True).alias("again")).distinct(), "duplicate-candidates")
    is_candidate = F.col("id").eqNullSafe(F.col("candidate"))
    content = F.sha2(body, 256).alias("content")
    hashed = written(ids.join(candidates, is_candidate, "left_semi").select("id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), content), "content-hashes")
    groups = hashed.groupBy("content").agg(F.min(F.struct((-F.col("chars")).alias("shorter"), "id")).alias("best"), F.count(F.lit(1)).alias("size"))
    decided = hashed.join(groups, "content").select(
        "id",
        F.col("best.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("id").eqNullSafe(F.col("best.id")) & (F.col("chars") == -F.col("best.shorter"))).alias("kept"),
        "content",
    )
    # An outer join moves the digests, where an anti join would move the texts.
    others = ids.select("id", content).join(candidates, is_candidate, "left").where("again is null")
    others = others.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "content")
    return decided.unionByName(others).withColumnsRenamed({"id": id_column, "content": "text_sha256"})
