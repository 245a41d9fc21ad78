"""Reviews and comparisons: sample drift, map changes, split correction, entry-date profit."""

from __future__ import annotations

import pytest

from capflow import jobs
from capflow.operators.quality import QualityGateError
from capflow.plans import ingest, margin, standardize, subscriptions
from capflow.plans.etf_study import EtfStudy
from capflow.plans.universe import load_universe, read_universe_csv, universe_changes
from conftest import day
from etf_rows import DIVIDEND_SCHEMA, NAV_SCHEMA, SHARE_SCHEMA, SPLIT_SCHEMA, UNIVERSE_SCHEMA, days, feeds

MARGIN_SCHEMA = "trade_date date, exchange string, security_code string, financing_buy_amount double"
PRICE_SCHEMA = "trade_date date, exchange string, security_code string, close double"


def test_sample_drift_compares_each_day_with_the_fixed_sample(spark):
    rows = [
        ("2026-01-05", "SSE", "600001", 70.0), ("2026-01-05", "SSE", "600002", 20.0), ("2026-01-05", "SZSE", "600001", 10.0),
        ("2026-01-06", "SSE", "600001", 30.0), ("2026-01-06", "SZSE", "600001", 60.0), ("2026-01-06", "SSE", "600002", 10.0),
        ("2026-01-07", "SZSE", "600001", 5.0), ("2026-01-08", "SSE", "600001", 0.0), ("2026-01-08", "SSE", "600002", None),
    ]
    table = spark.createDataFrame([(day(d), *rest) for d, *rest in rows], MARGIN_SCHEMA)
    fixed = spark.createDataFrame([("SSE", "600001"), ("SSE", "600002")], "exchange string, security_code string")
    found = {r["trade_date"]: tuple(r)[1:] for r in margin.sample_drift(table, fixed).collect()}
    assert found == {day("2026-01-05"): (2, 2, 1.0, 1.0), day("2026-01-06"): (2, 1, 0.5, 30 / 90), day("2026-01-07"): (1, 0, 0.0, 0.0)}


def test_margin_profit_by_entry_date_uses_the_latest_valued_day(spark):
    entries = spark.createDataFrame(
        [(day("2026-01-05"), "SSE", "600001", 10.0, 2.0), (day("2026-01-05"), "SSE", "600002", 30.0, 5.0), (day("2026-01-06"), "SSE", "600003", 7.0, 1.0)],
        MARGIN_SCHEMA + ", entry_price double",
    )
    prices = [("2026-01-06", "600001", 1.0), ("2026-01-07", "600001", 3.0), ("2026-01-07", "600002", 4.0), ("2026-01-06", "600003", 9.0), ("2026-01-08", "600009", 1.0)]
    prices = spark.createDataFrame([(day(d), "SSE", code, close) for d, code, close in prices], PRICE_SCHEMA)
    rows = [tuple(r) for r in margin.entry_date_profit(entries, prices).collect()]
    assert rows == [("margin", day("2026-01-05"), day("2026-01-07"), 40.0, 10.0, 0.25, 1, 2)]


def test_universe_changes_names_each_kind_of_change(spark):
    power, chips = ("industry_power", "电力", 10), ("industry_semiconductor", "半导体", 8)
    old = [
        ("A", "Index A", 1, "100001", "same", "target one"), ("A", "Index A", 1, "100002", "new target", "target two"), ("A", "Index A", 1, "100003", "unknown", "target three"),
        (*power, "100004", "gone", "电力指数"), (*power, "100005", "other group", "电力指数"),
    ]
    profiles = [("100001", "renamed", "target one"), ("100002", "x", "another"), ("100005", "x", "半导体指数"), ("100006", "x", "电力指数")]
    profiles = spark.createDataFrame(profiles, "fund_code string, fund_name string, tracking_target string")
    changes = universe_changes(load_universe(spark.createDataFrame(old, UNIVERSE_SCHEMA)), profiles)
    assert sorted(tuple(r) for r in changes.collect()) == [
        ("100002", "retargeted", "A", "A", "target two", "another"),
        ("100003", "no_profile", "A", None, "target three", None),
        ("100004", "removed", power[0], None, "电力指数", None),
        ("100005", "moved", power[0], chips[0], "电力指数", "半导体指数"),
        ("100006", "added", None, power[0], None, "电力指数"),
    ]
    rejected = load_universe(spark.createDataFrame([*old, old[0]], UNIVERSE_SCHEMA))
    assert universe_changes(rejected, profiles).count() == 0


def test_split_correction_scales_the_nav_and_dividends_paid_after_the_split(spark):
    bought, end = day("2026-01-05"), day("2026-03-01")
    batches = spark.createDataFrame(
        [("100001", bought, end, 2.0, 0.9, 50.0, False, "A"), ("100001", end, end, 0.9, 0.9, 5.0, False, "A"), ("100002", bought, end, 1.0, 1.5, 7.0, True, "B")],
        "fund_code string, subscription_date date, as_of_date date, entry_unit_nav double, as_of_unit_nav double,"
        "estimated_subscription_amount double, profitable_to_date boolean, index_code string",
    )
    splits = [("100001", day("2026-01-20"), "split", 2.0), ("100001", bought, "split", 10.0), ("100001", day("2026-03-02"), "split", 10.0)]
    splits = spark.createDataFrame(splits, "fund_code string, split_date date, split_type string, split_ratio double")

    def corrected(cash_before, cash_after):
        paid = [("100001", day("2026-01-10"), day("2026-01-10"), cash_before, day("2026-01-12")), ("100001", day("2026-02-10"), day("2026-02-10"), cash_after, day("2026-02-12"))]
        dividends = spark.createDataFrame(paid, DIVIDEND_SCHEMA.removeprefix("ingest_seq long, "))
        return [(r["subscription_date"], r["corrected"]) for r in subscriptions.split_corrected_batches(batches, splits, dividends).collect()]

    assert corrected(0.15, 0.01) == [(bought, False)]  # 1.8 + 0.15 + 0.02 is below 2
    assert corrected(0.01, 0.15) == [(bought, True)]  # 1.8 + 0.01 + 0.30 is above 2


def test_map_from_csv_keeps_text_and_refuses_another_header(spark, scratch):
    good, bad = f"{scratch}/good.csv", f"{scratch}/bad.csv"
    with open(good, "w", encoding="utf-8") as out:
        out.write('index_code,index_name,index_order,fund_code,fund_name,tracking_target\n000016,"Big, ""old""",1,000300,"two\nlines",\n')
    with open(bad, "w", encoding="utf-8") as out:
        out.write("index_name,index_code,index_order,fund_code,fund_name,tracking_target\na,b,1,000300,c,d\n")
    assert [tuple(r) for r in read_universe_csv(spark, good).collect()] == [("000016", 'Big, "old"', "1", "000300", "two\nlines", None)]
    with pytest.raises(ValueError, match="index_code, index_name, index_order"):
        read_universe_csv(spark, bad)


def test_funds_left_without_navs_are_quarantined(spark):
    rows = [(1, "100001", day("2026-01-05"), None), (2, "100002", day("2026-01-05"), 1.0), (3, "100003", day("2026-01-05"), -1.0)]
    feed = spark.createDataFrame([(i, code, d, nav, nav, None, None) for i, code, d, nav in rows], NAV_SCHEMA)
    found = sorted((r["reason"], r["key"]) for r in standardize.standardize_navs(feed).quarantine.collect())
    assert found == [("no_nav_rows", "100001"), ("no_nav_rows", "100003"), ("non_positive_nav", "100003/2026-01-05")]


def test_value_rules_look_at_cleaned_rows(spark):
    shares = spark.createDataFrame([(1, "SSE", "100001", "x", "y", day("2026-01-05"), -5.0)], SHARE_SCHEMA)
    splits = spark.createDataFrame([(1, "100001", day("2026-01-05"), "x", "2:1")], SPLIT_SCHEMA)
    margins = spark.createDataFrame([(1, day("2026-01-05"), "SSE", "600001", "x", -1.0)], "ingest_seq long, trade_date date, exchange string, security_code string, security_name string, financing_buy_amount double")
    bars = spark.createDataFrame([], "bs_code string, trade_date string, adjust_flag string, close string, volume string, amount string")
    report = ingest.value_range_report(
        shares, spark.createDataFrame([], NAV_SCHEMA), splits, spark.createDataFrame([], DIVIDEND_SCHEMA), margins, bars, spark.createDataFrame([], UNIVERSE_SCHEMA)
    )
    assert [tuple(r) for r in report.collect()] == [("margin", "financing_buy_amount_negative", 1)]


def test_repeated_security_keys_are_an_error_without_publishing_too(spark, scratch):
    columns = "bs_code string, code_name string, type string, ipo_date string, out_date string, status string"
    spark.createDataFrame([("sh.600001", "a", "1", "", "", "1"), ("sh.0600001", "b", "1", "", "", "1"), ("sh.600001", "c", "1", "", "", "1")], columns).write.parquet(f"{scratch}/security_list.parquet")
    with pytest.raises(QualityGateError, match="repeated security keys"):
        jobs.ingest_security_master(spark, scratch)


def test_etf_profit_curve_pays_dividends_from_their_payment_day(spark):
    d = days(5)
    study = EtfStudy(feeds(
        spark,
        universe=[("A", "Index A", 1, "100001", "one", "t"), ("B", "Index B", 2, "100002", "two", "t")],
        shares=[("100001", d[0], 100), ("100001", d[1], 110), ("100001", d[2], 130), ("100002", d[0], 10), ("100002", d[1], 15)],
        navs=[("100001", day, nav) for day, nav in zip(d, (1.0, 1.0, 1.2, 0.9, 0.95))] + [("100002", d[i], nav) for i, nav in ((0, 2.0), (1, 2.0), (3, 2.5), (4, 2.0))],
        dividends=[("100001", d[2], d[2], 0.1, d[4])],
    ))
    found = {(r.index_code, d.index(r.evaluation_date)): (round(r.cumulative_entry_amount, 6), r.profitable_amount, r.profitable_batch_count, r.total_batch_count) for r in study.profit_curve.collect()}
    assert found == {
        ("A", 1): (10.0, 0.0, 0, 1), ("A", 2): (34.0, 10.0, 1, 2), ("A", 3): (34.0, 0.0, 0, 2), ("A", 4): (34.0, 10.0, 1, 2),
        ("B", 1): (10.0, 0.0, 0, 1), ("B", 3): (10.0, 10.0, 1, 1), ("B", 4): (10.0, 0.0, 0, 1),
        ("ALL", 1): (20.0, 0.0, 0, 2), ("ALL", 2): (34.0, 10.0, 1, 2), ("ALL", 3): (44.0, 10.0, 1, 3), ("ALL", 4): (44.0, 10.0, 1, 3),
    }
