"""Rank and running total over a global order, without one task holding all rows.

A window without ``partitionBy`` moves every row into a single task.  Instead the rows are
range-partitioned on the full ordering key (unique, so ties cannot pile up in one range),
each range computes its local rank and running sum, the per-range totals (one row per
range, so their size is bounded by the range count) are turned into offsets, and the
offsets are added back.

The ranged rows are written once and read twice.  Range boundaries are sampled anew each
time Spark plans the partitioning, so totals computed from a second partitioning would
belong to other ranges than the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capflow.session import materialize


def global_rank_and_running_sum(
    frame: DataFrame,
    order: Sequence[Column],
    value: str,
    ranges: int | None = None,
    rank_name: str = "rank",
    sum_name: str = "running_sum",
) -> DataFrame:
    """Add ``rank`` (1-based) and the running sum of ``value`` in ``order``.

    ``order`` must be a total order (end it with a unique key).  ``value`` should be an
    exact type such as a decimal, so totals do not depend on how rows are split.
    """
    spark = frame.sparkSession
    count = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = materialize(frame.repartitionByRange(count, *order).withColumn("_range", F.spark_partition_id()))
    in_range = Window.partitionBy("_range").orderBy(*order)
    local = ranged.select(
        "*",
        F.row_number().over(in_range).alias("_local_rank"),
        F.sum(value).over(in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local_sum"),
    )
    # One row per range: a window over it is bounded by the range count.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_total"))
        .select(
            "_range",
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rank_offset"),
            F.sum("_total").over(before).alias("_sum_offset"),
        )
    )
    zero = F.lit(0).cast(frame.schema[value].dataType)
    return (
        local.join(F.broadcast(offsets), "_range")
        .select(
            *frame.columns,
            (F.col("_local_rank") + F.col("_rank_offset")).alias(rank_name),
            (F.col("_local_sum") + F.coalesce(F.col("_sum_offset"), zero)).alias(sum_name),
        )
    )
