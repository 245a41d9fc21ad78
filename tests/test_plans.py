"""Plan shape: no row-at-a-time Python, no Cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import datetime as dt

import pytest

from capflow import jobs
from capflow.plans.etf_study import EtfStudy
from capflow.plans.margin import pair_price_bars
from capflow.plans.standardize import funds_without_navs
from capflow.plans.subscriptions import misaligned_split_days
from capflow.sources.tables import Feeds


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["etf_batches", "index_summary", "sample_coverage", "net_subscriptions", "calendar_gaps"])
def test_no_python_or_cartesian(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scans_are_pruned(spark, small_dir):
    # The NAV feed is read once, when the mapped clean NAVs are written, and without the
    # columns the study never uses; the batches then read the written rows.
    nav_plan = _plan(jobs.load_navs(spark, small_dir))
    nav_scans = [line for line in nav_plan.splitlines() if "etf_nav_feed" in line]
    assert nav_scans and all("accum_nav" not in line and "fetched_at" not in line for line in nav_scans)
    batches_plan = _plan(jobs.etf_batches(spark, small_dir))
    assert not [line for line in batches_plan.splitlines() if "etf_nav_feed" in line]


def test_as_of_cut_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.net_subscriptions(spark, small_dir))
    share_scans = [line for line in plan.splitlines() if "etf_share_feed" in line and "PushedFilters" in line]
    assert share_scans and any("LessThanOrEqual(stat_date" in line for line in share_scans)


def test_profit_curve_groups_by_security(spark, small_dir):
    plan = _plan(jobs.margin_profit_curve(spark, small_dir))
    assert "FlatMapGroupsInPandas" in plan
    assert "CartesianProduct" not in plan


def test_published_study_reads_the_share_feed_once(spark, small_dir):
    study = EtfStudy(Feeds(spark, small_dir))
    study.write_shares_once()
    for frame in (*study.results().values(), study.quarantine):
        assert "etf_share_feed" not in _plan(frame)


def test_price_range_reaches_the_scan(spark, small_dir):
    bars = Feeds(spark, small_dir)["daily_bars"]
    plan = _plan(pair_price_bars(bars, None, dt.date(2026, 2, 3), dt.date(2026, 3, 4)))
    assert "GreaterThanOrEqual(trade_date,2026)" in plan and "LessThan(trade_date,2027)" in plan


def test_daily_rows_are_reduced_before_they_are_dealt_by_fund(spark):
    # Made-up rows: two funds with four days each, and one split day per fund.
    code, day = "cast(id % 2 as string) as fund_code", "date_add(date'2026-01-05', cast(id / 2 as int))"
    daily = spark.range(8).selectExpr(code, f"{day} as date")
    split_days = spark.range(2, 4).selectExpr(code, f"{day} as split_date")
    # The split days may be sent out whole; the NAVs are reduced whatever join is chosen.
    for frame, exchange in ((misaligned_split_days(daily, split_days), "Exchange hashpartitioning(fund_code"), (funds_without_navs(split_days, daily), "Exchange ")):
        lines = _plan(frame).splitlines()
        dealt = [below for line, below in zip(lines, lines[1:]) if exchange in line]
        assert dealt and all("Aggregate(" in below for below in dealt)
