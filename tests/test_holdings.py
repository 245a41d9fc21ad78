"""Money still held after redemptions and profit by length of holding, against step-by-step versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from etf_rows import days, feeds

from capflow.operators import marking
from capflow.plans import subscriptions as sub
from capflow.plans.etf_study import EtfStudy
from capflow.sources.export import read_exported_csv
from capflow.sources.tables import Feeds
from capflow import jobs


def _queue(rows):
    """Shares left of each subscription when redemptions take the oldest first, one row at a time."""
    lots, kept = [["opening", rows[0][1]]], {}
    for day, total, split in rows[1:]:
        held = sum(left for _, left in lots)
        lots = [[at, left * split] for at, left in lots]
        kept = {at: left * split for at, left in kept.items()}
        moved = total - held * split
        if moved > 0:
            lots.append([day, moved])
            kept[day] = moved
        while moved < -1e-9 and lots:
            taken = min(-moved, lots[0][1])
            lots[0][1] -= taken
            moved += taken
            if lots[0][1] <= 1e-9:
                lots.pop(0)
    left = dict(lots)
    return {day: left.get(day, 0.0) / whole for day, whole in kept.items()}, sum(left.values())


def test_redemptions_take_the_oldest_shares_first(spark):
    rng, rows, expected = random.Random(4), [], {}
    for fund in range(12):
        total, history = 1000.0, [(days(1)[0], 1000.0, 1.0)]
        for day in days(40)[1:]:
            split = rng.choice([1.0] * 12 + [2.0, 0.5])
            before, total = total, float(max(10, round(total * split * rng.choice((0.3, 0.8, 1.0, 1.1, 2.0)))))
            history.append((day, total, split))
            rows.append((str(fund), day, total, before, None if split == 1 else split, total - before * split))
        rows.append((str(fund), days(1)[0], 1000.0, None, None, None))
        kept, left = _queue(history)
        assert left == pytest.approx(total)
        expected |= {(str(fund), day): part for day, part in kept.items()}
    net = spark.createDataFrame(rows, "fund_code string, date date, total_shares double, previous_total_shares double, split_ratio double, net_subscription_shares double")
    found = {(r.fund_code, r.subscription_date): r.held_part for r in sub.held_parts(net).collect()}
    assert found == pytest.approx(expected, abs=0.01)


def test_holding_totals_equal_pairs(spark, monkeypatch):
    monkeypatch.setattr(marking, "DAYS_AT_ONCE", 7)
    rng, span = random.Random(2), days(60)
    prices = [(code, day, rng.choice((1.0, 2.0, 3.0))) for code in "ab" for day in span if rng.random() < 0.8]
    positions = [(code, day, rng.uniform(1, 9), rng.choice((1.0, 2.0, 3.0))) for code in "abc" for day in span if rng.random() < 0.5]
    expected = defaultdict(lambda: [0.0, 0.0, 0, 0])
    for code, day, amount, entry in positions:
        for held, close in enumerate(close for of, at, close in prices if of == code and at >= day):
            won = close > entry
            for i, value in enumerate((amount, amount * won, won, 1)):
                expected[held][i] += value
    frames = spark.createDataFrame(positions, "code string, day date, amount double, entry_price double"), spark.createDataFrame(prices, "code string, day date, close double")
    found = {r[0]: list(r[1:]) for r in marking.holding_totals(*frames, ["code"]).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_reports_agree_with_the_study(spark, small_dir):
    summary = {r.index_code: r for r in jobs.index_summary(spark, small_dir).collect()}
    held = jobs.held_capital_summary(spark, small_dir).collect()
    assert {r.index_code: r.subscription_amount for r in held} == pytest.approx({code: r.subscription_amount for code, r in summary.items()})
    assert all(0 <= r.profitable_held_amount <= r.held_amount <= r.subscription_amount for r in held)
    by_source = defaultdict(dict)
    for r in jobs.holding_period_profit(spark, small_dir).collect():
        by_source[r.source][r.holding_days] = r
    for rows in by_source.values():
        amounts = [rows[k].entry_amount for k in range(len(rows))]
        assert all(later <= earlier * (1 + 1e-12) for earlier, later in zip(amounts, amounts[1:]))
    completed = jobs.etf_batches(spark, small_dir).where("completed_60_trade_days").count()
    assert set(by_source) == {"etf", "margin"} and by_source["etf"][60].entry_count == completed


def test_study_refuses_other_indexes_and_exports_reviews_alone(spark, small_dir, scratch):
    own = [tuple(r) for r in jobs.index_reference(spark, small_dir).select("index_code", "index_name", "index_order").collect()]
    assert jobs.expected_indexes(spark, small_dir, own).count() == 0
    assert {tuple(r)[:4] for r in jobs.expected_indexes(spark, small_dir, [*own[1:], ("x", "y", 1)]).collect()} == {(*own[0], "unexpected"), ("x", "y", 1, "missing")}
    assert EtfStudy(Feeds(spark, small_dir), expected_indexes=own).as_of_date is not None
    refused = EtfStudy(Feeds(spark, small_dir), expected_indexes=own[1:])
    assert refused.as_of_date is None and {r.rule for r in refused.universe.quarantine.collect()} == {"unexpected_index_set"}
    with pytest.raises(ValueError, match="fund map"):
        refused.publish(f"{scratch}/etf")
    jobs.etf_profitability(spark, small_dir, review_dir=f"{scratch}/reviews")
    assert read_exported_csv(spark, f"{scratch}/reviews/component_review").count() == len(own)
