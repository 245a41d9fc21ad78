"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label: str, most: int, seed: int) -> DataFrame:
    """About ``most`` rows of each label, or all it has; the same ones on every run.

    Adds ``order``, a hash of doc_id by which the sample is drawn and can be sorted, and
    ``stands_for``, how many rows each sampled row stands for.  ``label`` must have few
    distinct values.
    """
    shares = {value: min(1.0, most / n) for value, n in rows.groupBy(label).count().collect() if value is not None}
    share = F.lit(0.0)
    for value, kept in shares.items():
        share = F.when(F.col(label) == value, kept).otherwise(share)
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11)
    return rows.withColumn("order", order).where(F.col("order") * F.lit(2.0**-53) < share).withColumn("stands_for", 1 / share)
