"""Review tables for people: labelled, sorted, limited, with ratios shown as text.

Ratios keep full precision in the result tables; only these display tables format them
(``1:2.0000`` for split ratios, ``12.3%`` for shares).  Sorting uses a full tie-break so
the display order is stable, and limits are the point of a top-k report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capflow.operators.prefix import global_rank_and_running_sum

DISPLAY_COLUMNS = ["report", "position", "code", "label", "day", "value_text"]


def split_ratio_text(ratio) -> F.Column:
    """A split ratio as new shares per old share, ``1:2.0000``."""
    return F.format_string("1:%.4f", ratio)


def percent_text(share, digits: int = 1) -> F.Column:
    return F.format_string(f"%.{digits}f%%", share * 100)


def split_review(splits: DataFrame) -> DataFrame:
    """Parsed splits, newest first, with the ratio shown as ``1:x``.

    Positions come from the range-partitioned rank, so the table is never gathered into
    one task however many splits accumulate.
    """
    order = [F.col("split_date").desc(), F.col("fund_code").asc(), F.col("split_type").asc(), F.col("split_ratio").asc()]
    ranked = global_rank_and_running_sum(splits.withColumn("_one", F.lit(1).cast("long")), order, "_one", rank_name="_position")
    return ranked.select(
        F.lit("split_review").alias("report"),
        F.col("_position").cast("long").alias("position"),
        F.col("fund_code").alias("code"),
        F.col("split_type").alias("label"),
        F.col("split_date").alias("day"),
        split_ratio_text(F.col("split_ratio")).alias("value_text"),
    )


def latest_day_top_purchases(margin: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` margin purchases of the latest trade date, with their share of that day.

    The day slice is filtered first; ordering it is a global top-k that Spark runs as a
    per-partition limit followed by one bounded merge.
    """
    latest = margin.agg(F.max("trade_date")).scalar()
    day = margin.where(F.col("trade_date") == latest)
    total = day.agg(F.sum("financing_buy_amount")).scalar()
    order = [F.col("financing_buy_amount").desc_nulls_last(), F.col("exchange").asc(), F.col("security_code").asc()]
    best = day.orderBy(*order).limit(top)
    ranked = Window.orderBy(*order)
    return best.select(
        F.lit("margin_top").alias("report"),
        F.row_number().over(ranked).cast("long").alias("position"),
        F.concat_ws(".", "exchange", "security_code").alias("code"),
        F.col("security_name").alias("label"),
        F.col("trade_date").alias("day"),
        percent_text(F.try_divide(F.col("financing_buy_amount"), total)).alias("value_text"),
    )


def ordered_report(splits: DataFrame, margin: DataFrame, top: int = 20) -> DataFrame:
    """Both display tables in one frame, ordered by report and position."""
    return split_review(splits).unionByName(latest_day_top_purchases(margin, top)).orderBy("report", "position")


def summary_display(summary: DataFrame) -> DataFrame:
    """The index summary with both profitable-capital ratios as percent text (``—`` when none)."""
    return summary.select(
        "index_code",
        "index_name",
        "index_order",
        "subscription_amount",
        *[
            F.coalesce(percent_text(F.col(f"profitable_capital_ratio_{period}")), F.lit("—")).alias(f"profitable_capital_ratio_{period}")
            for period in ("60_trade_days", "to_date")
        ],
        "subscription_batches",
        "completed_60_trade_day_batches",
    ).orderBy("index_order")
