"""Loads leave the published tables alone when their inputs don't hold."""

from __future__ import annotations

import datetime as dt

import pytest

from capflow.functions.parsing import split_ratio
from capflow.plans import ingest
from capflow.plans.etf_study import EtfStudy
from capflow.session import checkpoint_root
from capflow.sources.publish import read_published
from capflow.sources.tables import Feeds

DAYS = [dt.date(2025, 6, d) for d in (2, 3, 4)]


@pytest.fixture
def calendar(spark):
    return spark.createDataFrame([(d,) for d in DAYS], "trade_date date")


def _margin(spark, rows):
    schema = "ingest_seq long, trade_date date, exchange string, security_code string, security_name string, financing_buy_amount double, financing_balance double"
    return spark.createDataFrame([(i, *r, 1.0) for i, r in enumerate(rows)], schema)


def test_corrected_margin_delivery_is_published_and_missing_day_refused(spark, calendar, scratch):
    rows = [(d, e, "1", "n", 5.0) for d in DAYS for e in ("SSE", "SZSE")]
    load = ingest.load_margin(_margin(spark, [*rows, (DAYS[0], "SSE", "1", "n", 7.0)]), calendar, DAYS[0], DAYS[-1])
    assert load.publish(f"{scratch}/margin")
    stored = read_published(spark, f"{scratch}/margin", "margin").where(f"trade_date = '{DAYS[0]}' and exchange = 'SSE'")
    assert [r.financing_buy_amount for r in stored.collect()] == [7.0]
    gap = ingest.load_margin(_margin(spark, rows[:-1]), calendar, DAYS[0], DAYS[-1])
    assert gap.publish(f"{scratch}/margin", f"{scratch}/report") is None
    assert [tuple(r) for r in read_published(spark, f"{scratch}/report", "missing_margin_days").collect()] == [(DAYS[-1], "SZSE")]
    assert read_published(spark, f"{scratch}/margin", "margin").count() == 6


def test_rejected_fund_map_publishes_nothing(spark, small_dir, scratch):
    good = Feeds(spark, small_dir)
    rejected = Feeds(spark, small_dir, frames={"fund_index_map": good["fund_index_map"].limit(0)})
    EtfStudy(good).publish(f"{scratch}/etf")
    before = read_published(spark, f"{scratch}/etf", "batches").count()
    with pytest.raises(ValueError, match="fund map"):
        EtfStudy(rejected).publish(f"{scratch}/etf")
    assert read_published(spark, f"{scratch}/etf", "batches").count() == before > 0
    nobody = good["fund_index_map"].limit(0)
    bundle = ingest.load_nav_bundle(good["etf_nav_feed"], good["etf_split_feed"], good["etf_dividend_feed"], nobody)
    assert not bundle.publish(f"{scratch}/navs", f"{scratch}/failures")
    shares = ingest.load_shares(good["etf_share_feed"], good["trading_days"], nobody, DAYS[0], DAYS[-1])
    assert "no_valid_fund_map" in {r.reason for r in shares.blocking().collect()}


def test_cluster_needs_a_shared_checkpoint_folder():
    class Session:
        conf = type("Conf", (), {"get": staticmethod(lambda key, default: default)})
        sparkContext = type("Context", (), {"master": "yarn"})

    with pytest.raises(ValueError, match="share"):
        checkpoint_root(Session)


def test_split_ratio_forms(spark):
    texts = {"1:2.5": 2.5, " 1 : 3 ": 3.0, "2:1": None, "1:0": None, "1:-2": None, "1:2:3": None, "1:.5": None, "1:5.": None, "1:": None, "1:1e3": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", split_ratio("t").alias("r")).collect()
    assert {r.t: r.r for r in rows} == texts
