"""Bitmaps of funds per day answer as the feeds themselves do, and loads count their rules while writing."""

from __future__ import annotations

import datetime as dt

import pytest

from capflow import jobs
from capflow.plans import ingest
from capflow.sources.publish import NothingPublishedError, read_published

DAYS = [dt.date(2026, 1, d) for d in (5, 6, 7)]


def test_bitmaps_agree_with_the_feeds(spark, small_dir, scratch):
    for job in (jobs.common_as_of_date, jobs.missing_funds):
        assert sorted(map(tuple, job(spark, small_dir, days_dir=scratch).collect())) == sorted(map(tuple, job(spark, small_dir).collect()))
    cap = "2024-03-15"
    assert jobs.common_as_of_date(spark, small_dir, cap, scratch).collect() == jobs.common_as_of_date(spark, small_dir, cap).collect()


@pytest.mark.parametrize("fault", ["none", "negative", "off_calendar", "empty", "missing"])
def test_margin_rules_are_counted_while_writing(spark, scratch, fault):
    rows = [(d, e, "1", "n", 5.0) for d in DAYS for e in ("SSE", "SZSE")]
    rows += {"negative": [(DAYS[0], "SSE", "2", "n", -1.0)], "off_calendar": [(dt.date(2026, 1, 4), "SSE", "1", "n", 1.0)]}.get(fault, [])
    rows = {"empty": [], "missing": rows[1:]}.get(fault, rows)
    schema = "ingest_seq long, trade_date date, exchange string, security_code string, security_name string, financing_buy_amount double"
    feed = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], schema)
    calendar = spark.createDataFrame([(d,) for d in DAYS], "trade_date date")
    load = ingest.load_margin(feed, calendar, dt.date(2026, 1, 4), DAYS[-1])
    assert (load.publish(f"{scratch}/margin", f"{scratch}/report") is not None) == (fault == "none")
    assert (load.report.count() == 0) == (fault == "none")
    assert read_published(spark, f"{scratch}/report", "missing_margin_days").count() == {"missing": 1, "empty": 6}.get(fault, 0)
    if fault == "none":
        assert read_published(spark, f"{scratch}/margin", "margin").count() == 6
    else:
        with pytest.raises(NothingPublishedError):
            read_published(spark, f"{scratch}/margin", "margin")
