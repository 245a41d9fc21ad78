"""Feed cleaning: latest delivery wins, value rules quarantine, events and profiles."""

from __future__ import annotations

import datetime as dt

from capflow.plans import standardize as std

from etf_rows import DIVIDEND_SCHEMA, FETCHED, NAV_SCHEMA, SHARE_SCHEMA, SPLIT_SCHEMA

D = [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(4)]


def test_shares_latest_delivery_and_quarantine(spark):
    rows = [
        (5, "SSE", "510100", "a", "单市场", D[0], 100.0),
        (1, "SSE", "510100.0", "a", "单市场", D[0], 90.0),
        (2, "SSE", " 510100", "a", "单市场", D[1], 0.0),
        (3, "SSE", "510100", "a", "单市场", D[2], -1.0),
        (4, "SZSE", "159633", "b", "单市场", D[0], None),
        (6, "SZSE", "159633", "b", "单市场", None, 5.0),
        (7, "SZSE", "159633", "b", "单市场", D[1], 200.0),
        (8, "SZSE", "159633", "b", "单市场", D[1], 200.0),
    ]
    cleaned = std.standardize_shares(spark.createDataFrame(rows, SHARE_SCHEMA))
    assert sorted((r.fund_code, r.date, r.total_shares) for r in cleaned.rows.collect()) == [
        ("159633", D[1], 200.0),
        ("510100", D[0], 100.0),
    ]
    reasons = sorted((r.reason, r.key) for r in cleaned.quarantine.collect())
    assert reasons == [("negative_shares", "510100/2026-01-07"), ("null_shares", "159633/2026-01-05")]


def test_navs_null_correction_keeps_value(spark):
    rows = [
        (1, "510100", D[0], 1.0, 1.0, None, FETCHED),
        (2, "510100", D[0], None, None, None, FETCHED),
        (3, "510100", D[1], 1.1, 1.1, 10.0, FETCHED),
        (4, "510100", D[1], 1.12, 1.12, 12.0, FETCHED),
        (5, "510100", D[2], 0.0, 0.0, None, FETCHED),
        (6, "510100", D[3], float("nan"), None, None, FETCHED),
    ]
    cleaned = std.standardize_navs(spark.createDataFrame(rows, NAV_SCHEMA))
    assert sorted((r.trade_date, r.unit_nav) for r in cleaned.rows.collect()) == [(D[0], 1.0), (D[1], 1.12)]
    assert [r.reason for r in cleaned.quarantine.collect()] == ["non_positive_nav"]


def test_splits_parse_and_quarantine(spark):
    rows = [(1, "510100", D[0], "份额拆分", "1:2.0000"), (2, "510100", D[0], "份额拆分", "1:2.0000"), (3, "510100", D[0], "份额折算", "1 : 3.0"), (4, "510300", D[1], "份额拆分", "2:1")]
    cleaned = std.standardize_splits(spark.createDataFrame(rows, SPLIT_SCHEMA))
    assert sorted((r.split_type, r.split_ratio) for r in cleaned.rows.collect()) == sorted([("份额拆分", 2.0), ("份额折算", 3.0)])
    assert [(r.reason, r.detail) for r in cleaned.quarantine.collect()] == [("invalid_ratio", "2:1")]


def test_dividends_filter_dedupe_and_conflicts(spark):
    rows = [
        (1, "510100.0", D[0], D[1], 0.01, D[3]),
        (2, "510100", D[0], D[1], 0.01, D[3]),
        (3, "999999.0", D[0], D[1], 0.02, D[3]),
        (4, "510300", D[0], D[1], 0.05, None),
        (5, "510300", D[0], D[1], 0.06, None),
        (6, "510500", None, D[1], 0.05, D[3]),
        (7, "510500", D[1], D[2], 0.0, D[3]),
    ]
    codes = spark.createDataFrame([("510100",), ("510300 ",), ("510500",)], "fund_code string")
    cleaned = std.standardize_dividends(spark.createDataFrame(rows, DIVIDEND_SCHEMA), codes)
    assert [(r.fund_code, r.cash_dividend_per_share) for r in cleaned.rows.collect()] == [("510100", 0.01)]
    assert sorted(r.reason for r in cleaned.quarantine.collect()) == ["conflicting_amounts", "conflicting_amounts", "invalid_event", "invalid_event"]


def test_overviews_latest_response_and_checks(spark):
    rows = [
        (1, "510050", "510050", "old", "t1", dt.datetime(2026, 1, 1)),
        (2, "510050", "510050.0", " 上证50ETF ", " 上证50指数 ", dt.datetime(2026, 2, 1)),
        (3, "512480", "512480", "nan", "t", dt.datetime(2026, 2, 1)),
        (4, "159915", "159916", "x", "t", dt.datetime(2026, 2, 1)),
    ]
    feed = spark.createDataFrame(rows, "ingest_seq long, requested_code string, fund_code string, fund_name string, tracking_target string, fetched_at timestamp")
    cleaned = std.standardize_overviews(feed)
    assert [(r.fund_code, r.fund_name, r.tracking_target) for r in cleaned.rows.collect()] == [("510050", "上证50ETF", "上证50指数")]
    assert sorted(r.reason for r in cleaned.quarantine.collect()) == ["blank_name", "code_mismatch"]


def test_margin_latest_and_padding(spark):
    feed = spark.createDataFrame(
        [(1, D[0], "SSE", "600000", "a", 10.0, 1.0), (2, D[0], "SSE", "600000", "a", 11.0, 1.0), (3, D[0], "SZSE", "1", "b", 20.0, 1.0)],
        "ingest_seq long, trade_date date, exchange string, security_code string, security_name string, financing_buy_amount double, financing_balance double",
    )
    rows = sorted((r.exchange, r.security_code, r.financing_buy_amount) for r in std.standardize_margin(feed).rows.collect())
    assert rows == [("SSE", "600000", 11.0), ("SZSE", "000001", 20.0)]


def test_security_master_duplicates(spark):
    feed = spark.createDataFrame(
        [("sh.600000", "a", "2004-08-07", "", "1", "1"), ("sh.600000 ", "a2", "bad", "", "9", "1"), ("bj.830001", "c", "", "", "1", "1")],
        "bs_code string, code_name string, ipo_date string, out_date string, type string, status string",
    )
    master = {r.bs_code: r for r in std.security_master(feed).collect()}
    assert master["bj.830001"].exchange is None and master["sh.600000 "].ipo_date is None
    assert master["sh.600000"].ipo_date == dt.date(2004, 8, 7) and master["sh.600000 "].security_type == "unknown"
