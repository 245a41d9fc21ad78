"""Small made-up feed tables for ETF study tests, in the landed feed layouts."""

from __future__ import annotations

import datetime as dt

UNIVERSE_SCHEMA = "index_code string, index_name string, index_order int, fund_code string, fund_name string, tracking_target string"
SHARE_SCHEMA = "ingest_seq long, exchange string, fund_code string, fund_name string, etf_type string, stat_date date, total_shares double"
NAV_SCHEMA = "ingest_seq long, fund_code string, trade_date date, unit_nav double, accum_nav double, daily_return_pct double, fetched_at timestamp"
SPLIT_SCHEMA = "ingest_seq long, fund_code string, split_date date, split_type string, split_ratio_text string"
DIVIDEND_SCHEMA = "ingest_seq long, fund_code string, record_date date, ex_date date, cash_dividend_per_share double, payment_date date"

FETCHED = dt.datetime(2026, 2, 1)


def days(count: int, start: dt.date = dt.date(2026, 1, 5)) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range(count)]


def feeds(spark, universe, shares, navs, splits=(), dividends=()):
    """Feed frames from plain tuples: shares (fund, day, shares), navs (fund, day, nav),
    splits (fund, day, text), dividends (fund, record, ex, cash, payment)."""
    from capflow.sources.tables import Feeds

    share_rows = [(i, "SSE", code, f"fund {code}", "单市场", d, float(v)) for i, (code, d, v) in enumerate(shares)]
    nav_rows = [(i, code, d, float(v), float(v), None, FETCHED) for i, (code, d, v) in enumerate(navs)]
    split_rows = [(i, code, d, "份额拆分", text) for i, (code, d, text) in enumerate(splits)]
    dividend_rows = [(i, *row) for i, row in enumerate(dividends)]
    return Feeds(
        spark,
        frames={
            "fund_index_map": spark.createDataFrame(universe, UNIVERSE_SCHEMA),
            "etf_share_feed": spark.createDataFrame(share_rows, SHARE_SCHEMA),
            "etf_nav_feed": spark.createDataFrame(nav_rows, NAV_SCHEMA),
            "etf_split_feed": spark.createDataFrame(split_rows, SPLIT_SCHEMA),
            "etf_dividend_feed": spark.createDataFrame(dividend_rows, DIVIDEND_SCHEMA),
        },
    )
