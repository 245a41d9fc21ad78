"""Warnings and reports: share jumps, calendar gaps, NAV-return mismatches, margin checks."""

from __future__ import annotations

import datetime as dt

from capflow.plans import ingest

D = [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(5)]


def _shares(spark, rows):
    return spark.createDataFrame(rows, "fund_code string, date date, total_shares double")


def test_margin_report_rules(spark):
    calendar = spark.createDataFrame([(d,) for d in D[:3]], "trade_date date")
    feed = spark.createDataFrame(
        [
            (1, D[0], "SSE", "600000", "a", 10.0, 0.0),
            (2, D[0], "SSE", "600000", "a", 12.0, 0.0),
            (3, D[0], "SZSE", "000001", "b", -1.0, 0.0),
            (4, D[1], "SSE", "600000", "a", 1.0, 0.0),
            (5, D[3], "SSE", "600000", "a", 1.0, 0.0),
        ],
        "ingest_seq long, trade_date date, exchange string, security_code string, security_name string, financing_buy_amount double, financing_balance double",
    )
    report = {r.rule: r["count"] for r in ingest.load_margin(feed, calendar, D[0], D[3]).report.collect()}
    assert report == {"duplicate_key": 1, "negative_amount": 1, "off_calendar": 1, "missing_exchange_day": 3}


def test_completeness_units(spark):
    calendar = spark.createDataFrame([(d,) for d in D[:3]], "trade_date date")
    feed = spark.createDataFrame(
        [
            (1, "SSE", "510100", "a", "t", D[0], 1.0),
            (2, "SZSE", "159001", "b", "t", D[0], 1.0),
            (3, "SSE", "510100", "a", "t", D[1], -5.0),
            (4, "SZSE", "159001", "b", "t", D[1], 2.0),
            (5, "SZSE", "159001", "b", "t", D[2], 2.0),
        ],
        "ingest_seq long, exchange string, fund_code string, fund_name string, etf_type string, stat_date date, total_shares double",
    )
    units = {(r.exchange, r.trade_date): (r.status, r.rows) for r in ingest.completeness_units(feed, calendar, D[0], D[2]).collect()}
    assert units[("SSE", D[0])] == ("successful", 1)
    assert units[("SSE", D[1])] == ("failed", 1)
    assert units[("SSE", D[2])] == ("empty", 0)
    assert units[("SZSE", D[2])] == ("successful", 1)
