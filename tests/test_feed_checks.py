"""Checks of landed feeds on small made-up rows, each with a case that breaks the rule."""

from __future__ import annotations

import datetime as dt

import pytest

from capflow import jobs
from capflow.operators.quality import QualityGateError, raise_if_any
from capflow.plans import universe

DAY = dt.date(2026, 1, 5)


def test_every_feed_is_checked_for_repeated_keys(spark, small_dir):
    report = {r.table_name: r for r in jobs.check_unique_keys(spark, small_dir).collect()}
    assert len(report) == 10
    bars = spark.read.parquet(f"{small_dir}/daily_bars.parquet").toPandas()
    assert report["daily_bars"].repeated_keys == (bars.groupby(["bs_code", "trade_date", "adjust_flag"]).size() > 1).sum()
    splits = spark.read.parquet(f"{small_dir}/etf_split_feed.parquet").toPandas()
    splits["fund_code"] = splits["fund_code"].str.replace(".0", "").str.strip().str.zfill(6)
    per_key = splits.groupby(["fund_code", "split_date", "split_type"])["split_ratio_text"]
    assert (report["etf_split_feed"].repeated_keys, report["etf_split_feed"].conflicting_keys) == ((per_key.size() > 1).sum(), (per_key.nunique() > 1).sum())


def test_candidates_keep_codes_as_they_are(spark):
    rows = [("SSE", "1234567", DAY), ("SSE", "510050", DAY), ("SSE", "510060", DAY - dt.timedelta(1)), ("SZSE", "159001", DAY - dt.timedelta(2))]
    shares = spark.createDataFrame([(*row, 1.0) for row in rows], "exchange string, fund_code string, date date, total_shares double")
    found = universe.candidate_codes(shares)
    assert sorted(r.fund_code for r in found.collect()) == ["1234567", "159001", "510050"]


def test_request_ranges_cover_every_year_touched(spark, scratch):
    rows = [(1, "SSE", "510050", "f", "t", dt.date(2023, 12, 29), 1.0), (2, "SSE", "510050", "f", "t", dt.date(2025, 8, 31), 1.0)]
    schema = "ingest_seq long, exchange string, fund_code string, fund_name string, etf_type string, stat_date date, total_shares double"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/etf_share_feed.parquet")
    found = sorted(jobs.calendar_ranges(spark, scratch).collect(), key=lambda r: r.year)
    assert [r.year for r in found] == [2023, 2024, 2025]
    assert {(r.first_key, r.last_key, r.six_months_before_last) for r in found} == {("20231229", "20250831", dt.date(2025, 2, 28))}


def test_a_closed_gate_writes_every_violation(spark):
    raise_if_any(spark.range(0), "none")
    with pytest.raises(QualityGateError, match="broken: id=") as error:
        raise_if_any(spark.range(50), "broken")
    folder = str(error.value).split("all rows: ")[1].rstrip(")")
    assert spark.read.parquet(folder).count() == 50
