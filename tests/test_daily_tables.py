"""Tables kept by day: corrections rewrite single days, and all tables change together."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from etf_rows import days, feeds

from capflow import jobs
from capflow.plans.standardize import standardize_navs, standardize_shares
from capflow.sources.daily import DailyTable, published_days, read_daily, republish_daily
from capflow.sources.publish import NothingPublishedError, published_runs

D = days(4)


def _inputs(spark, shares, navs):
    return feeds(spark, [], shares, navs)


def _state(spark, target):
    return [sorted(map(tuple, read_daily(spark, target, n, d).select("fund_code", d, v).collect())) for n, d, v in (("shares", "date", "total_shares"), ("navs", "trade_date", "unit_nav"))]


def test_a_correction_writes_one_day(spark, scratch):
    target = f"{scratch}/inputs"
    shares = [(code, day, 100.0 + i) for i, day in enumerate(D) for code in ("510050", "159915")]
    navs = [(code, day, 1.0) for day in D for code in ("510050", "159915")]
    first = jobs.republish_inputs(_inputs(spark, shares, navs), target)
    assert {tuple(r) for r in first.collect()} == {(t, d, 2, 0, 0) for t in ("shares", "navs") for d in D}
    assert jobs.republish_inputs(_inputs(spark, shares, navs), target).count() == 0
    assert published_runs(spark, target).count() == 1

    corrected = _inputs(spark, [*shares, ("510050", D[2], 7.0), ("512000", D[2], 5.0)], navs[:-2])
    found = jobs.republish_inputs(corrected, target)
    assert {tuple(r) for r in found.collect()} == {("shares", D[2], 1, 1, 0), ("navs", D[3], 0, 0, 2)}
    newest = max(os.listdir(f"{target}/shares"))
    assert [f for f in os.listdir(f"{target}/shares/{newest}") if f.startswith("date=")] == [f"date={D[2]}"]
    assert len(os.listdir(f"{target}/navs")) == 1  # a day that lost all its rows writes nothing
    whole = [standardize_shares(corrected["etf_share_feed"]).rows, standardize_navs(corrected["etf_nav_feed"]).rows]
    assert _state(spark, target) == [sorted(map(tuple, w.select("fund_code", d, v).collect())) for w, d, v in zip(whole, ("date", "trade_date"), ("total_shares", "unit_nav"))]


def test_a_failed_run_leaves_all_tables_alone(spark, scratch):
    rows = lambda value: spark.createDataFrame([("a", D[0], value), ("b", D[1], 1)], "k string, day date, v int")
    tables = lambda value, other: {"one": DailyTable(rows(value), "day", ("k",)), "two": DailyTable(other, "day", ("k",))}
    with pytest.raises(NothingPublishedError):
        read_daily(spark, scratch, "one", "day")
    republish_daily(spark, scratch, tables(1, rows(1)))
    broken = rows(2).selectExpr("k", "day", "if(v = 2, raise_error('made to fail'), v) as v")
    with pytest.raises(Exception, match="made to fail"):
        republish_daily(spark, scratch, tables(2, broken))
    assert {r.v for r in read_daily(spark, scratch, "one", "day").collect()} == {1}
    republish_daily(spark, scratch, {"one": DailyTable(rows(3), "day", ("k",))})
    assert {r.v for r in read_daily(spark, scratch, "one", "day").collect()} == {3, 1}
    assert {r.v for r in read_daily(spark, scratch, "two", "day").collect()} == {1}
    assert published_days(spark, scratch).count() == 4


def test_nulls_count_as_values_and_days_are_pruned(spark, scratch):
    schema = "k string, day date, v int, w int"
    table = lambda *row: {"t": DailyTable(spark.createDataFrame([("a", D[0], *row), ("b", D[1], 1, 1)], schema), "day", ("k",))}
    republish_daily(spark, scratch, table(5, None))
    assert [tuple(r) for r in republish_daily(spark, scratch, table(None, 5)).collect()] == [("t", D[0], 0, 1, 0)]
    plan = read_daily(spark, scratch, "t", "day").where(f"day = '{D[1]}'")._jdf.queryExecution().executedPlan().toString()
    assert "isnotnull(day" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert isinstance(read_daily(spark, scratch, "t", "day").first()["day"], dt.date)
