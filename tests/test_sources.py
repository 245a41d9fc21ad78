"""Publishing groups of tables, CSV export and checked feed scans."""

from __future__ import annotations

import os

import pytest

from capflow import jobs
from capflow.sources.export import BYTE_ORDER_MARK, export_csv, read_exported_csv
from capflow.sources.publish import NothingPublishedError, latest_run, publish_tables, read_published
from capflow.sources.tables import MissingColumnsError, scan_parquet


def test_publish_is_all_or_nothing(spark, scratch):
    target = os.path.join(scratch, "published")
    first = spark.createDataFrame([(1, "a")], "id int, v string")
    second = spark.createDataFrame([(2, "b")], "id int, v string")
    with pytest.raises(NothingPublishedError):
        read_published(spark, target, "t1")
    run = publish_tables({"t1": first, "t2": second}, target)
    assert latest_run(spark, target) == run
    # A group whose second table fails to compute leaves the first group published.
    broken = spark.createDataFrame([("x",)], "v string").selectExpr("assert_true(v = 'y') as id")
    with pytest.raises(Exception):
        publish_tables({"t1": second, "t2": broken}, target)
    assert [tuple(r) for r in read_published(spark, target, "t1").collect()] == [(1, "a")]
    rerun = publish_tables({"t1": first, "t2": second}, target)
    assert rerun != run
    assert [tuple(r) for r in read_published(spark, target, "t1").collect()] == [(1, "a")]


def test_csv_export_round_trip(spark, scratch):
    frame = spark.createDataFrame([("510050", "上证50", 0.5), ("000001", "平安", 0.25)], "code string, name string, ratio double")
    path = os.path.join(scratch, "report")
    export_csv(frame, path, order_by=["code"])
    files = [name for name in os.listdir(path) if name.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as handle:
        text = handle.read()
    assert text.startswith(BYTE_ORDER_MARK + "code,name,ratio")
    assert text.splitlines()[1].startswith("000001")
    back = read_exported_csv(spark, path)
    assert back.columns == ["code", "name", "ratio"]
    assert sorted(tuple(r) for r in back.collect()) == [("000001", "平安", "0.25"), ("510050", "上证50", "0.5")]


def test_scan_requires_columns(spark, small_dir):
    with pytest.raises(MissingColumnsError):
        scan_parquet(spark, os.path.join(small_dir, "trading_days.parquet"), ("trade_date", "not_there"))


def test_share_load_publishes_only_when_complete(spark, scratch):
    import datetime as dt

    from capflow.plans import ingest

    days = [dt.date(2026, 1, 5), dt.date(2026, 1, 6)]
    calendar = spark.createDataFrame([(d,) for d in days], "trade_date date")
    universe = spark.createDataFrame([("510100",), ("159633",)], "fund_code string")
    schema = "ingest_seq long, exchange string, fund_code string, fund_name string, etf_type string, stat_date date, total_shares double"
    complete = [(i, exchange, code, "n", "t", d, 100.0 + i) for i, (d, (exchange, code)) in enumerate(
        (d, pair) for d in days for pair in (("SSE", "510100"), ("SZSE", "159633")))]
    target = os.path.join(scratch, "shares")
    load = ingest.load_shares(spark.createDataFrame(complete, schema), calendar, universe, days[0], days[1])
    assert load.publish(target) is not None
    published = sorted(tuple(r) for r in read_published(spark, target, "shares").collect())
    # The second day has no Shenzhen rows, so this load must not replace the first one.
    partial = [row for row in complete if not (row[1] == "SZSE" and row[5] == days[1])]
    load = ingest.load_shares(spark.createDataFrame(partial, schema), calendar, universe, days[0], days[1])
    assert {r.reason for r in load.blocking().collect()} == {"empty"}
    assert load.publish(target) is None
    assert sorted(tuple(r) for r in read_published(spark, target, "shares").collect()) == published


def test_nav_bundle_reports_failures(spark, data_root, scratch):
    out, report = os.path.join(scratch, "navs"), os.path.join(scratch, "report")
    outcomes = jobs.ingest_nav_bundle(spark, str(data_root / "sf0.01"), output_dir=out, report_dir=report)
    failed = outcomes.where("error is not null").count()
    published = read_published(spark, report, "nav_failures").count()
    assert published == failed
    if failed:
        with pytest.raises(NothingPublishedError):
            read_published(spark, out, "navs")
    else:
        assert read_published(spark, out, "navs").count() == outcomes.agg({"nav_rows": "sum"}).first()[0]


def test_study_publish_groups(spark, small_dir, scratch):
    etf_dir, margin_dir, review_dir = (os.path.join(scratch, name) for name in ("etf", "margin", "review"))
    summary = jobs.etf_profitability(spark, small_dir, output_dir=etf_dir, review_dir=review_dir)
    published = read_published(spark, etf_dir, "summary")
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, summary.collect()))
    for name in ("split_adjustments", "batches", "dividend_events", "index_daily_batches", "index_daily_ratios", "quarantine"):
        read_published(spark, etf_dir, name).count()
    assert read_exported_csv(spark, os.path.join(review_dir, "component_review")).count() > 0
    curve = jobs.margin_profitability(spark, small_dir, output_dir=margin_dir)
    assert read_published(spark, margin_dir, "profit_ratio").count() == curve.count()
    assert read_published(spark, margin_dir, "sample").count() == jobs.first_day_sample(spark, small_dir).count()
