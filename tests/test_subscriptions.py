"""The ETF subscription study on hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from capflow.plans import subscriptions as sub
from capflow.plans.etf_study import EtfStudy

from etf_rows import days, feeds

D = days(5)
UNIVERSE = [
    ("X", "Index X", 1, "000001", "fund one", "target x"),
    ("X", "Index X", 1, "000002", "fund two", "target x"),
    ("Y", "Index Y", 2, "000003", "fund three", "target y"),
]


def _worked_case(spark, shares_drop=(), navs_drop=(), split_day=2):
    shares = {
        "000001": [1000, 1100, 2300, 2300],
        "000002": [500, 420, 720, 720],
        "000003": [100, 100, 100, 100],
    }
    navs = {"000001": [2, 2, 1, 1.25, 1.3], "000002": [1, 1, 1, 0.875], "000003": [1, 1, 1, 1]}
    share_rows = [(code, D[i], v) for code, values in shares.items() for i, v in enumerate(values) if (code, i) not in shares_drop]
    # A stale earlier delivery of one row, and a code that arrives as a float: both made up.
    share_rows = [("000001", D[1], 999999.0)] + share_rows + [("2.0", D[3], 720.0)]
    nav_rows = [(code, D[i], v) for code, values in navs.items() for i, v in enumerate(values) if (code, i) not in navs_drop]
    return EtfStudy(
        feeds(
            spark,
            UNIVERSE,
            share_rows,
            nav_rows,
            splits=[("000001", D[split_day], "1:2.0000")],
            dividends=[("000002", D[3], D[3], 0.125, D[3])],
        )
    )


def test_as_of_is_latest_common_nav_day(spark):
    study = _worked_case(spark)
    assert study.as_of_date == D[3]


def test_batches_and_returns(spark):
    batches = {
        (r.fund_code, r.subscription_date): r
        for r in _worked_case(spark).batches.collect()
    }
    assert set(batches) == {("000001", D[1]), ("000001", D[2]), ("000002", D[2])}
    first = batches[("000001", D[1])]
    assert first.estimated_subscription_amount == pytest.approx(200.0)
    # Splits adjust shares, not NAVs: the batch held through the 1:2 split shows a loss.
    assert first.return_to_date == pytest.approx(-0.375)
    assert batches[("000001", D[2])].estimated_subscription_amount == pytest.approx(100.0)
    assert batches[("000001", D[2])].return_to_date == pytest.approx(0.25)
    with_dividend = batches[("000002", D[2])]
    assert with_dividend.cash_dividend_per_share_to_date == pytest.approx(0.125)
    assert with_dividend.return_to_date == pytest.approx(0.0)
    assert with_dividend.profitable_to_date is False
    assert all(not b.completed_60_trade_days for b in batches.values())
    assert all(b.return_60_trade_days == b.return_to_date for b in batches.values())


def test_index_rollups(spark):
    study = _worked_case(spark)
    summary = {r.index_code: r for r in study.index_summary.collect()}
    assert set(summary) == {"X", "Y", "ALL"}
    for code in ("X", "ALL"):
        assert summary[code].subscription_amount == pytest.approx(600.0)
        assert summary[code].profitable_amount_to_date == pytest.approx(100.0)
        assert summary[code].profitable_capital_ratio_to_date == pytest.approx(1 / 6)
        assert summary[code].subscription_batches == 2
        assert summary[code].completed_60_trade_day_batches == 0
    assert summary["ALL"].index_name == "总体" and summary["ALL"].index_order == 99
    assert summary["Y"].subscription_amount == 0.0 and summary["Y"].profitable_capital_ratio_to_date is None
    daily = {r.subscription_date: r for r in study.index_daily_batches.collect()}
    assert daily[D[1]].return_to_date == pytest.approx(-0.375)
    assert daily[D[2]].estimated_subscription_amount == pytest.approx(400.0)
    assert daily[D[2]].weighted_return_to_date == pytest.approx(25.0)
    assert daily[D[2]].return_to_date == pytest.approx(0.0625)
    assert daily[D[2]].profitable_to_date is True
    ratios = {r.subscription_date: r.profitable_capital_ratio_to_date for r in study.index_daily_ratios.collect()}
    assert ratios[D[1]] == pytest.approx(0.0) and ratios[D[2]] == pytest.approx(1 / 6)
    assert sum(ratios.values()) == pytest.approx(summary["X"].profitable_capital_ratio_to_date)


def test_split_audit(spark):
    rows = _worked_case(spark).flows.split_adjustments.collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row.fund_code, row.split_date, row.split_ratio) == ("000001", D[2], 2.0)
    assert row.unadjusted_share_change == 1200.0 and row.net_subscription_shares == 100.0


def test_split_on_first_row_is_misaligned(spark):
    study = _worked_case(spark, split_day=0)
    problems = [(r.fund_code, r.problem) for r in study.flows.misaligned_splits.collect()]
    assert problems == [("000001", "first_row")]
    assert study.flows.split_adjustments.count() == 0


def test_split_without_share_row_is_misaligned(spark):
    study = _worked_case(spark, shares_drop={("000001", 2)})
    problems = [(r.fund_code, r.split_date, r.problem) for r in study.flows.misaligned_splits.collect()]
    assert problems == [("000001", D[2], "no_share_row")]


def test_misaligned_splits_of_several_funds(spark):
    # Made-up funds: "a" has shares on days 1, 2 and 4, "b" on day 2 alone, "c" never.
    shares = spark.createDataFrame([("a", D[1]), ("a", D[2]), ("a", D[4]), ("b", D[2])], "fund_code string, date date")
    split_days = [("a", d) for d in D] + [("b", D[1]), ("b", D[2]), ("b", D[3]), ("c", D[2]), ("a", None)]
    found = sub.misaligned_split_days(shares, spark.createDataFrame(split_days, "fund_code string, split_date date"))
    assert sorted(map(tuple, found.collect())) == [("a", D[1], "first_row"), ("a", D[3], "no_share_row"), ("b", D[2], "first_row")]


def test_batch_without_entry_nav_is_quarantined(spark):
    study = _worked_case(spark, navs_drop={("000001", 1)})
    keys = {(r.fund_code, r.subscription_date) for r in study.batches.collect()}
    assert ("000001", D[1]) not in keys
    reasons = [r.reason for r in study.valued.quarantine.collect()]
    assert reasons == ["no_entry_nav"]


def test_horizon_boundary(spark):
    """With NAV positions 0..61 and the as-of at 61, an entry at 1 completes, at 2 does not."""
    nav_days = days(62)
    universe = [("X", "Index X", 1, "000001", "fund one", "target")]
    shares = [("000001", d, 100.0 + (10 if i >= 1 else 0) + (10 if i >= 2 else 0)) for i, d in enumerate(nav_days)]
    navs = [("000001", d, 1.0 + i / 100) for i, d in enumerate(nav_days)]
    study = EtfStudy(feeds(spark, universe, shares, navs))
    batches = {r.subscription_date: r for r in study.batches.collect()}
    assert batches[nav_days[1]].completed_60_trade_days is True
    assert batches[nav_days[2]].completed_60_trade_days is False
    assert batches[nav_days[1]].return_60_date == nav_days[61] == batches[nav_days[2]].return_60_date


def test_dividend_needs_purchase_before_ex_date_and_payment_by_the_end(spark):
    """Every combination of purchase day and end day against one paid and one unpaid dividend."""
    day = lambda n: dt.date(2025, 6, n)
    bought, ends = (2, 3, 4, 9), (10, 12, 20)
    batches = spark.createDataFrame([("560030", day(b), day(e)) for b in bought for e in ends], "fund_code string, subscription_date date, as_of_date date")
    dividends = spark.createDataFrame(
        [("560030", day(3), day(4), 0.25, day(12)), ("560030", day(3), day(4), 9.0, None), ("560031", day(3), day(4), 7.0, day(5))],
        "fund_code string, record_date date, ex_date date, cash_dividend_per_share double, payment_date date",
    )
    credited = sub.eligible_dividend_events(batches, dividends).collect()
    # A batch counts for shares held on the record date, so the purchase comes before it.
    held = {r.subscription_date.day for r in credited}
    assert held == {2}
    assert {(r.as_of_date.day, r.cash_dividend_per_share) for r in credited} == {(12, 0.25), (20, 0.25)}


def test_index_day_sums_money_not_funds(spark):
    """Three batches on one day and one on the next: returns weigh by amount, profit counts each batch alone."""
    columns = (
        "index_code string, index_name string, index_order int, subscription_date date, estimated_subscription_amount double, "
        "weighted_return_60_trade_days double, weighted_return_to_date double, profitable_amount_60_trade_days double, "
        "profitable_amount_to_date double, a double, b double, completed_60_trade_days boolean"
    )
    batch = lambda n, amount, gain: ("I", "i", 1, dt.date(2025, 6, n), amount, amount * gain, amount * gain, amount * (gain > 0), amount * (gain > 0), 0.0, 0.0, True)
    totals = sub.index_day_totals(spark.createDataFrame([batch(2, 50.0, 0.5), batch(2, 20.0, -0.25), batch(2, 30.0, 0.0), batch(3, 100.0, 0.1)], columns))
    daily = {r.subscription_date.day: (r.weighted_return_to_date, r.return_to_date) for r in sub.index_daily_batches(totals).collect()}
    assert daily == {2: pytest.approx((20.0, 0.2)), 3: pytest.approx((10.0, 0.1))}
    ratios = {r.subscription_date.day: r.profitable_capital_ratio_to_date for r in sub.index_daily_ratios(totals).collect()}
    assert ratios == {2: pytest.approx(0.25), 3: pytest.approx(0.5)}


def test_common_as_of_with_cap_and_missing_fund(spark):
    navs = spark.createDataFrame(
        [("000001", d, 1.0) for d in days(4)] + [("000002", d, 1.0) for d in days(3)],
        "fund_code string, trade_date date, unit_nav double",
    )
    universe = spark.createDataFrame([("000001",), ("000002",)], "fund_code string")
    assert sub.common_as_of_date(navs, universe).first().as_of_date == days(3)[-1]
    assert sub.common_as_of_date(navs, universe, cap=days(2)[-1]).first().as_of_date == days(2)[-1]
    universe3 = spark.createDataFrame([("000001",), ("000002",), ("000009",)], "fund_code string")
    assert sub.common_as_of_date(navs, universe3).count() == 0


def test_component_review_orders_names_by_code(spark):
    universe = spark.createDataFrame(
        [("X", "Index X", 1, "000002", "b", "t"), ("X", "Index X", 1, "000001", "a", "t")],
        "index_code string, index_name string, index_order int, fund_code string, fund_name string, tracking_target string",
    )
    row = sub.component_review(universe).first()
    assert (row.fund_count, row.fund_names) == (2, "a、b")


def test_net_subscription_row_order_independent(spark):
    study = _worked_case(spark)
    shuffled = study.flows.net_subscriptions.repartition(7, F.rand(seed=3))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, study.flows.net_subscriptions.collect()))


def test_split_after_last_share_row_is_out_of_range(spark):
    # Shares end on day 3, so a split on day 4 lies outside the fund's range and is ignored.
    study = _worked_case(spark, split_day=4)
    assert study.flows.misaligned_splits.count() == 0
    assert study.flows.split_adjustments.count() == 0
