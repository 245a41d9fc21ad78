"""Landed feed tables: their required columns and a checked Parquet scan.

Each feed is one Parquet dataset named after the table under a data folder.  A scan checks
the file's own columns against the columns the table requires before selecting them, so a
missing column fails loudly instead of silently turning into NULLs, and only the named
columns reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Required columns of each landed feed, in output order.
FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "trading_days": ("trade_date",),
    "fund_index_map": ("index_code", "index_name", "index_order", "fund_code", "fund_name", "tracking_target"),
    "etf_share_feed": ("ingest_seq", "exchange", "fund_code", "fund_name", "etf_type", "stat_date", "total_shares"),
    "etf_nav_feed": ("ingest_seq", "fund_code", "trade_date", "unit_nav", "accum_nav", "daily_return_pct", "fetched_at"),
    "etf_split_feed": ("ingest_seq", "fund_code", "split_date", "split_type", "split_ratio_text"),
    "etf_dividend_feed": (
        "ingest_seq",
        "fund_code",
        "record_date",
        "ex_date",
        "cash_dividend_per_share",
        "payment_date",
    ),
    "fund_overview_feed": ("ingest_seq", "requested_code", "fund_code", "fund_name", "tracking_target", "fetched_at"),
    "security_list": ("bs_code", "code_name", "ipo_date", "out_date", "type", "status"),
    "margin_feed": (
        "ingest_seq",
        "trade_date",
        "exchange",
        "security_code",
        "security_name",
        "financing_buy_amount",
        "financing_balance",
    ),
    "daily_bars": ("bs_code", "trade_date", "adjust_flag", "close", "volume", "amount"),
}


class MissingColumnsError(ValueError):
    """A scanned table lacks columns it is required to have."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def scan_parquet(spark: SparkSession, path: str, required: tuple[str, ...] | list[str]) -> DataFrame:
    """Read a Parquet dataset, require ``required`` columns and project onto them."""
    frame = spark.read.parquet(path)
    missing = sorted(set(required) - set(frame.columns))
    if missing:
        raise MissingColumnsError(f"{path} is missing columns: {', '.join(missing)}")
    return frame.select(*required)


def read_feed(spark: SparkSession, data_dir: str, name: str, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Scan one landed feed by name, keeping its required columns (or a subset)."""
    required = tuple(columns) if columns is not None else FEED_COLUMNS[name]
    return scan_parquet(spark, table_path(data_dir, name), required)


class Feeds:
    """Lazy access to the feeds of one data folder, each scanned at most once per plan.

    ``frames`` may supply some feeds as DataFrames from any other source (a stream's
    micro-batch, another catalog, rows built in a test); the rest are read from
    ``data_dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.data_dir is None:
                raise KeyError(f"feed {name} was not given and there is no data folder")
            self._frames[name] = read_feed(self.spark, self.data_dir, name)
        return self._frames[name]
