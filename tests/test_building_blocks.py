"""Single steps of the studies run as jobs: each is checked against a brute-force version
in pandas over the small generated tables, or against the whole study it belongs to."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from capflow import jobs
from capflow.plans import subscriptions as sub

from test_subscriptions import _worked_case


def _frame(spark, small_dir, table):
    return spark.read.parquet(f"{small_dir}/{table}.parquet").toPandas()


def test_valuation_steps_compose_to_the_batches(spark):
    study = _worked_case(spark)
    # The per-batch cash from listing each credited event must equal the single-join credit.
    cash = sub.batch_cash_dividends(sub.eligible_dividend_events(study.priced, study.dividends.rows))
    stepped = sub.batch_returns(sub.with_cash_dividends(study.priced, cash))
    credited = {(r.fund_code, r.subscription_date): r for r in sub.credit_dividends(study.priced, study.dividends.rows).collect()}
    for row in stepped.collect():
        other = credited.pop((row.fund_code, row.subscription_date))
        assert other.cash_dividend_per_share_60_trade_days == pytest.approx(row.cash_dividend_per_share_60_trade_days)
        assert other.cash_dividend_per_share_to_date == pytest.approx(row.cash_dividend_per_share_to_date)
    assert not credited
    by_key = {(r.fund_code, r.subscription_date): r for r in stepped.collect()}
    for batch in study.batches.collect():
        step = by_key.pop((batch.fund_code, batch.subscription_date))
        assert step.return_to_date == pytest.approx(batch.return_to_date)
        assert step.profitable_amount_60_trade_days == pytest.approx(batch.profitable_amount_60_trade_days)
        assert step.cash_dividend_per_share_to_date == pytest.approx(batch.cash_dividend_per_share_to_date)
    assert not by_key


def test_entry_rows_keep_unpriced_candidates(spark):
    # Fund two has no NAV on day 2, so its batch of that day has no entry NAV.
    study = _worked_case(spark, navs_drop={("000002", 2)})
    entries = {(r.fund_code, r.subscription_date): r for r in study.entries.collect()}
    candidates = {(r.fund_code, r.subscription_date) for r in study.candidates.collect()}
    assert set(entries) == candidates
    unpriced = {key for key, row in entries.items() if row.entry_unit_nav is None}
    assert unpriced == {("000002", study.candidates.where(F.col("fund_code") == "000002").first().subscription_date)}
    assert {(r.fund_code, r.subscription_date) for r in study.priced.collect()} == candidates - unpriced


def test_batch_nav_check_lists_exactly_the_unpriced_batches(spark, small_dir):
    missing = jobs.check_batch_navs(spark, small_dir).toPandas()
    candidates = jobs.subscription_batches(spark, small_dir).count()
    priced = jobs.etf_batches(spark, small_dir).count()
    assert (missing["missing_nav"] == "entry_unit_nav").sum() == candidates - priced
    assert set(missing["missing_nav"]) <= {"entry_unit_nav"}


def test_overall_and_index_rows_make_the_summary(spark, small_dir):
    summary = jobs.index_summary(spark, small_dir).toPandas()
    overall = jobs.overall_summary(spark, small_dir).toPandas()
    totals = jobs.index_totals(spark, small_dir).toPandas()
    assert len(overall) == 1 and len(totals) + 1 == len(summary)
    assert overall["subscription_amount"].iloc[0] == pytest.approx(totals["subscription_amount"].sum())


def test_load_navs_matches_pandas_keep_last(spark, small_dir):
    feed = _frame(spark, small_dir, "etf_nav_feed")
    mapped = set(jobs.load_universe_job(spark, small_dir).toPandas()["fund_code"])
    feed["fund_code"] = feed["fund_code"].str.strip().str.replace(r"\.0$", "", regex=True).str.zfill(6)
    feed = feed[feed["unit_nav"].notna() & feed["fund_code"].isin(mapped)]
    latest = feed.sort_values("ingest_seq").drop_duplicates(["fund_code", "trade_date"], keep="last")
    expected = latest[latest["unit_nav"] > 0]
    got = jobs.load_navs(spark, small_dir).toPandas()
    assert len(got) == len(expected)
    merged = got.merge(expected, left_on=["fund_code", "date"], right_on=["fund_code", "trade_date"])
    assert len(merged) == len(expected)
    assert (merged["unit_nav_x"] - merged["unit_nav_y"]).abs().max() == pytest.approx(0.0)


def test_price_pairing_matches_pandas(spark, small_dir):
    bars = _frame(spark, small_dir, "daily_bars")
    bars = bars[bars["bs_code"].str.match(r"^(sh|sz)\.")]

    def numbers(frame):
        return frame.assign(**{c: pd.to_numeric(frame[c].replace("", None), errors="coerce") for c in ("close", "volume", "amount")})

    raw = numbers(bars[bars["adjust_flag"] == "3"]).groupby(["bs_code", "trade_date"]).max(numeric_only=True)
    adjusted = numbers(bars[bars["adjust_flag"] == "1"]).groupby(["bs_code", "trade_date"])[["close"]].max()
    expected = raw.join(adjusted, rsuffix="_adjusted", how="inner")
    got = jobs.merge_price_series(spark, small_dir).toPandas()
    assert len(got) == len(expected)
    assert got["close"].sum() == pytest.approx(expected["close_adjusted"].sum())
    assert got["close_unadjusted"].sum() == pytest.approx(expected["close"].sum())


def test_union_and_membership_keep_every_row(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/etf_share_feed.parquet")
    assert jobs.union_feeds(spark, small_dir).count() == feed.where(F.col("exchange").isin("SSE", "SZSE")).count()
    flags = jobs.universe_filter(spark, small_dir).toPandas()
    codes = jobs.standardize_shares(spark, small_dir).select("fund_code").distinct().count()
    mapped = set(jobs.load_universe_job(spark, small_dir).toPandas()["fund_code"])
    assert len(flags) == codes and flags["fund_code"].is_unique
    assert set(flags.loc[flags["mapped"], "fund_code"]) <= mapped
    assert not set(flags.loc[~flags["mapped"], "fund_code"]) & mapped


def test_type_ranks_restart_within_each_type(spark, small_dir):
    typed = jobs.first_day_types(spark, small_dir).toPandas()
    for _, group in typed.groupby("security_type"):
        ordered = group.sort_values(["financing_buy_amount", "rank"], ascending=[False, True])
        assert list(ordered["type_rank"]) == list(range(1, len(group) + 1))
    sample = jobs.coverage_sample(spark, small_dir).toPandas()
    assert sorted(sample["rank"]) == list(range(1, len(sample) + 1))


def test_latest_snapshot_matches_pandas(spark, small_dir):
    clean = jobs.standardize_shares(spark, small_dir).toPandas()
    latest = clean.groupby("exchange")["date"].transform("max")
    expected = clean[clean["date"] == latest]
    got = jobs.latest_snapshot(spark, small_dir).toPandas()
    key = ["exchange", "fund_code", "date"]
    assert sorted(map(tuple, got[key].astype(str).values)) == sorted(map(tuple, expected[key].astype(str).values))
