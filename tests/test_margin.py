"""The margin study: sample cut-off, type annotation, positions and the profit curve."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from capflow.operators.marking import security_day_totals
from capflow.plans import margin

MARGIN_SCHEMA = "trade_date date, exchange string, security_code string, security_name string, financing_buy_amount double"
PRICE_SCHEMA = "trade_date date, exchange string, security_code string, close double, close_unadjusted double, volume double, amount double"
D = [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(5)]


def _first_day(spark, amounts, later=()):
    rows = [(D[0], "SSE" if i % 2 else "SZSE", f"{i:06d}", f"s{i}", a) for i, a in enumerate(amounts)]
    rows += [(D[1], "SSE", "000001", "s1", 5.0)] + list(later)
    return spark.createDataFrame(rows, MARGIN_SCHEMA)


@pytest.mark.parametrize("threshold, size", [(0.8, 2), (0.81, 3), (1.0, 4)])
def test_sample_cut_off(spark, threshold, size):
    table = _first_day(spark, [50.0, 30.0, 10.0, 10.0, 0.0])
    ranked = margin.rank_first_day(table, margin.first_day(table))
    sample = margin.select_sample(ranked, threshold).orderBy("rank").collect()
    assert len(sample) == size
    assert [r.financing_buy_amount for r in sample] == [50.0, 30.0, 10.0, 10.0][:size]
    if size >= 3:
        # The tie at 10 goes to the lower exchange, then code: SSE 000003 before SZSE 000002.
        assert (sample[2].exchange, sample[2].security_code) == ("SSE", "000003")
    assert sample[-1].cumulative_ratio >= threshold


@pytest.mark.parametrize("threshold", [0.0, 1.1])
def test_threshold_bounds(threshold):
    with pytest.raises(ValueError):
        margin.check_threshold(threshold)


def test_ranking_spans_many_ranges(spark):
    """Running totals stay exact when the day slice is split over several ranges."""
    amounts = [float(a) for a in random.Random(7).choices(range(1, 50), k=200)]
    table = _first_day(spark, amounts)
    ranked = margin.rank_first_day(table, margin.first_day(table)).orderBy("rank").collect()
    expected = sorted(enumerate(amounts), key=lambda item: (-item[1], "SSE" if item[0] % 2 else "SZSE", f"{item[0]:06d}"))
    running = 0.0
    for row, (index, amount) in zip(ranked, expected):
        running += amount
        assert row.security_code == f"{index:06d}"
        assert row.cumulative_amount == pytest.approx(running)
    assert [r.rank for r in ranked] == list(range(1, 201))


def test_first_day_ignores_positive_filter(spark):
    """The first day is the earliest date even when it has no positive purchase."""
    table = spark.createDataFrame([(D[0], "SSE", "000001", "a", 0.0), (D[1], "SSE", "000001", "a", 5.0)], MARGIN_SCHEMA)
    assert margin.first_day(table) == D[0]
    assert margin.rank_first_day(table, D[0]).count() == 0


def test_rank_restarts_within_each_type(spark):
    """Ten securities dealt over four types, one of them missing from the master."""
    kinds = ["stock", "etf", "index", None]
    table = _first_day(spark, [float(100 - i) for i in range(10)])
    keys = [("SSE" if i % 2 else "SZSE", f"{i:06d}", kinds[i % 4]) for i in range(10)]
    master = spark.createDataFrame([k for k in keys if k[2]], "exchange string, security_code string, security_type string")
    typed = margin.annotate_types(margin.rank_first_day(table, D[0]), master)
    ranks = {int(r.security_code): (r.security_type, r.type_rank) for r in typed.collect()}
    assert ranks == {i: (kinds[i % 4] or "unknown", i // 4 + 1) for i in range(10)}
    rollup = {r.security_type: (r.security_count, r.financing_buy_amount) for r in margin.security_type_rollup(typed, D[0]).collect()}
    assert rollup == {"total": (10, 955.0), "stock": (3, 288.0), "etf": (3, 285.0), "index": (2, 192.0), "unknown": (2, 190.0)}


def test_rank_within_type_continues_over_stretches(spark):
    ranked = spark.range(1, 25_001).selectExpr(
        "date'2026-01-05' trade_date", "'SSE' exchange", "lpad(id, 6, '0') security_code", "'' security_name",
        "30000.0D - id financing_buy_amount", "id rank", "0.0D cumulative_amount", "0.0D cumulative_ratio",
    )
    master = ranked.where("rank % 5 = 0").selectExpr("exchange", "security_code", "'etf' security_type")
    wrong = margin.annotate_types(ranked, master).where("type_rank <> if(security_type = 'etf', rank div 5, rank - rank div 5)")
    assert wrong.count() == 0


def test_ranking_of_many_rows_equals_one_plain_window(spark, scratch):
    """Read from files with every column kept, 60,000 purchases rank as in a single sorted list."""
    rows = spark.range(60_000).selectExpr(
        "date'2026-01-05' trade_date", "if(id % 2 = 0, 'SSE', 'SZSE') exchange", "lpad(id, 6, '0') security_code", "concat('s', id) security_name",
        "cast(pmod(xxhash64(id), 9000) + 1 as double) financing_buy_amount",
    )
    rows.write.parquet(f"{scratch}/margin")
    ranked = margin.rank_first_day(spark.read.parquet(f"{scratch}/margin"), D[0])
    found = ranked.select("rank", "cumulative_amount", "financing_buy_amount", "exchange", "security_code").toPandas().sort_values("rank")
    plain = rows.toPandas().sort_values(["financing_buy_amount", "exchange", "security_code"], ascending=[False, True, True])
    assert found["rank"].tolist() == list(range(1, 60_001))
    assert found["security_code"].tolist() == plain["security_code"].tolist()
    assert found["cumulative_amount"].tolist() == plain["financing_buy_amount"].cumsum().tolist()
    total = plain["financing_buy_amount"].sum()
    assert margin.select_sample(ranked, 0.8).count() == int((plain["financing_buy_amount"].cumsum() < 0.8 * total).sum()) + 1


def _curve_inputs(spark):
    table = spark.createDataFrame(
        [(D[0], "SSE", "00000A", "A", 100.0), (D[1], "SSE", "00000A", "A", 200.0), (D[0], "SSE", "00000B", "B", 300.0)],
        MARGIN_SCHEMA,
    )
    prices = spark.createDataFrame(
        [
            (D[0], "SSE", "00000A", 20.0, 10.0, 100.0, 900.0),
            (D[1], "SSE", "00000A", 16.0, 8.0, 100.0, 800.0),
            (D[2], "SSE", "00000A", 17.0, 8.5, 100.0, 850.0),
            (D[0], "SSE", "00000B", 5.0, 5.0, 100.0, 500.0),
            (D[2], "SSE", "00000B", 6.0, 6.0, 0.0, 0.0),
        ],
        PRICE_SCHEMA,
    )
    sample = table.select("exchange", "security_code").distinct()
    return table, sample, prices


def test_entry_prices_and_curve(spark):
    table, sample, prices = _curve_inputs(spark)
    entries = margin.entry_prices(table, sample, prices)
    assert sorted(round(r.entry_price, 9) for r in entries.collect()) == [5.0, 16.0, 18.0]
    curve = {r.evaluation_date: r for r in margin.profit_curve(entries, prices).collect()}
    assert (curve[D[0]].cumulative_entry_amount, curve[D[0]].profitable_amount, curve[D[0]].profit_ratio) == (400.0, 100.0, 0.25)
    assert (curve[D[0]].profitable_batch_count, curve[D[0]].total_batch_count) == (1, 2)
    assert (curve[D[1]].cumulative_entry_amount, curve[D[1]].profitable_amount) == (300.0, 0.0)
    assert curve[D[2]].cumulative_entry_amount == 600.0 and curve[D[2]].profit_ratio == pytest.approx(5 / 6)
    assert (curve[D[2]].profitable_batch_count, curve[D[2]].total_batch_count) == (2, 3)


def _pairs_curve(entries, prices):
    """The curve by brute force: every entry against every later price of its security."""
    totals = {}
    for e in entries:
        for p in prices:
            if p["key"] == e["key"] and p["day"] >= e["day"]:
                close, entry = p["close"], e["entry_price"]
                if entry is None or close is None:
                    won = False
                elif entry == 0:
                    won = close > 0
                else:
                    won = close / entry - 1 > 0
                t = totals.setdefault(p["day"], [0.0, 0.0, 0, 0])
                t[0] += e["amount"]
                t[1] += e["amount"] if won else 0.0
                t[2] += int(won)
                t[3] += 1
    return totals


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_curve_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    keys = [("SSE", f"{i:06d}") for i in range(4)]
    entry_rows, price_rows = [], []
    for exchange, code in keys:
        for d in range(30):
            day = dt.date(2026, 1, 1) + dt.timedelta(days=d)
            if rng.random() < 0.8:
                close = rng.choice([None, 0.0, 1.0, 1.5, 2.0, 2.0000000000000004, rng.uniform(0.5, 3)])
                price_rows.append({"key": (exchange, code), "day": day, "close": close})
            if rng.random() < 0.5:
                entry_price = rng.choice([None, 0.0, 1.0, 2.0, 1.9999999999999998, rng.uniform(0.5, 3)])
                entry_rows.append({"key": (exchange, code), "day": day, "amount": float(rng.randint(1, 9)), "entry_price": entry_price})
    entries = spark.createDataFrame(
        [(r["day"], *r["key"], r["amount"], r["entry_price"]) for r in entry_rows],
        "trade_date date, exchange string, security_code string, financing_buy_amount double, entry_price double",
    )
    prices = spark.createDataFrame(
        [(r["day"], *r["key"], r["close"]) for r in price_rows], "trade_date date, exchange string, security_code string, close double"
    )
    got = {r.evaluation_date: r for r in margin.profit_curve(entries, prices).collect()}
    expected = _pairs_curve(entry_rows, price_rows)
    assert set(got) == set(expected)
    for day, (total, won, won_count, count) in expected.items():
        row = got[day]
        assert row.cumulative_entry_amount == pytest.approx(total)
        assert row.profitable_amount == pytest.approx(won)
        assert (row.profitable_batch_count, row.total_batch_count) == (won_count, count)
    marked = margin.mark_to_market(entries, prices.select("trade_date", "exchange", "security_code", "close"))
    assert marked.count() == sum(t[3] for t in expected.values())


def test_security_day_totals_empty_group():
    import pandas as pd

    empty = pd.DataFrame({"kind": ["price"], "day": [D[0]], "amount": [None], "entry_price": [None], "close": [1.0]})
    assert security_day_totals(empty).empty


def test_coverage_zero_fills_and_counts_codes(spark):
    table = spark.createDataFrame(
        [(D[0], "SSE", "000001", "a", 10.0), (D[0], "SZSE", "000001", "b", 0.0), (D[1], "SSE", "000009", "c", 4.0), (D[2], "SSE", "000009", "c", 0.0)],
        MARGIN_SCHEMA,
    )
    sample = spark.createDataFrame([("SSE", "000001"), ("SZSE", "000001")], "exchange string, security_code string")
    coverage = {r.trade_date: r for r in margin.sample_coverage(table, sample).collect()}
    assert coverage[D[0]].sample_active_count == 1 and coverage[D[0]].sample_coverage == 1.0
    assert coverage[D[1]].sample_margin_purchase == 0.0 and coverage[D[1]].sample_active_count == 0
    assert coverage[D[2]].sample_coverage is None


def test_price_pairing_drops_unpaired_days(spark):
    bars = spark.createDataFrame(
        [
            ("sh.600000", "2026-01-05", "3", "10.0", "100", "1000"),
            ("sh.600000", "2026-01-05", "1", "20.0", "", ""),
            ("sh.600000", "2026-01-06", "3", "11.0", "100", "1100"),
            ("sh.600000", "2026-01-05", "3", "10.0", "100", "1000"),
        ],
        "bs_code string, trade_date string, adjust_flag string, close string, volume string, amount string",
    )
    keys = spark.createDataFrame([("SSE", "600000")], "exchange string, security_code string")
    rows = margin.pair_price_bars(bars, keys).collect()
    assert [(r.trade_date, r.close, r.close_unadjusted, r.volume, r.amount) for r in rows] == [(D[0], 20.0, 10.0, 100.0, 1000.0)]
