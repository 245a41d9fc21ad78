"""Column functions: code cleaning, ratio parsing, symbols, type labels, calendar windows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from capflow.functions.calendar import date_windows, trading_dates
from capflow.functions.codes import normalize_code
from capflow.functions.parsing import (
    decode_security_type,
    lenient_date,
    security_type_label,
    security_type_order,
    split_ratio,
    symbol_code,
    symbol_exchange,
    vendor_symbol,
)


def _one_column(spark, values, expression, type_name="string"):
    frame = spark.createDataFrame([(value,) for value in values], f"v {type_name}")
    return [row[0] for row in frame.select(expression(F.col("v"))).collect()]


def test_code_modes(spark):
    raw = ["510100.0", " 510100", "1234567", "16", "\t000016　", None, "abc"]
    assert _one_column(spark, raw, lambda c: normalize_code(c, "pad")) == ["510100.0", " 510100", "1234567", "000016", "\t000016　", None, "000abc"]
    assert _one_column(spark, raw, lambda c: normalize_code(c, "float")) == ["510100", " 510100", "1234567", "000016", "\t000016　", None, "000abc"]
    assert _one_column(spark, raw, lambda c: normalize_code(c, "float_trim")) == ["510100", "510100", "1234567", "000016", "000016", None, "000abc"]
    assert _one_column(spark, raw, lambda c: normalize_code(c, "strict")) == [None, "510100", None, "000016", "000016", None, None]
    assert _one_column(spark, ["代码510050.SH", "x12345", "1234567"], lambda c: normalize_code(c, "extract")) == ["510050", None, "123456"]


def test_split_ratios(spark):
    texts = ["1:2.0000", "1:10.0000", "1:0.4998", " 1 : 3.0 ", "2:1", "1:0", "1:", "1:abc", None, "1:2.5:3"]
    assert _one_column(spark, texts, split_ratio) == [2.0, 10.0, 0.4998, 3.0, None, None, None, None, None, None]


def test_vendor_symbols(spark):
    symbols = ["sh.600000", "sz.000001", "bj.830001", "SZ.1"]
    assert _one_column(spark, symbols, symbol_exchange) == ["SSE", "SZSE", None, None]
    assert _one_column(spark, symbols, symbol_code) == ["600000", "000001", "830001", "000001"]
    frame = spark.createDataFrame([("SSE", "600000"), ("SZSE", "000001"), (None, "830001")], "e string, c string")
    assert [r[0] for r in frame.select(vendor_symbol("e", "c")).collect()] == ["sh.600000", "sz.000001", "sz.830001"]


def test_security_types(spark):
    codes = ["1", "2", "3", "4", "5", "7", None]
    names = _one_column(spark, codes, decode_security_type)
    assert names == ["stock", "index", "other", "convertible_bond", "etf", "unknown", "unknown"]
    labels = _one_column(spark, names, security_type_label)
    orders = _one_column(spark, names, security_type_order)
    assert labels == ["股票", "指数", "other", "可转债", "ETF", "未匹配", "未匹配"]
    assert orders == [0, 3, 5, 2, 1, 4, 4]


def test_lenient_dates(spark):
    values = ["2026-01-05", "20260105", "2026-01-05 09:30:00", "", "not a day", None]
    assert _one_column(spark, values, lenient_date) == [dt.date(2026, 1, 5)] * 3 + [None] * 3


def _calendar(spark, days):
    return spark.createDataFrame([(d,) for d in days], "trade_date date")


def test_date_windows_example(spark):
    calendar = _calendar(spark, [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(0, 200)])
    windows = sorted(tuple(r) for r in date_windows(calendar, "2026-01-01", "2026-07-16").collect())
    assert windows == [(dt.date(2026, 1, 1), dt.date(2026, 6, 29)), (dt.date(2026, 6, 30), dt.date(2026, 7, 16))]


def test_date_windows_skip_empty(spark):
    calendar = _calendar(spark, [dt.date(2026, 1, 5), dt.date(2026, 3, 2)])
    windows = sorted(tuple(r) for r in date_windows(calendar, "2026-01-01", "2026-03-31", max_days=30).collect())
    assert windows == [(dt.date(2026, 1, 1), dt.date(2026, 1, 30)), (dt.date(2026, 3, 2), dt.date(2026, 3, 31))]


def test_trading_dates_range_and_reversal(spark):
    calendar = _calendar(spark, [dt.date(2026, 1, d) for d in (5, 6, 8, 9)])
    assert sorted(r[0] for r in trading_dates(calendar, "2026-01-06", "2026-01-08").collect()) == [dt.date(2026, 1, 6), dt.date(2026, 1, 8)]
    with pytest.raises(ValueError):
        trading_dates(calendar, "2026-01-09", "2026-01-05")
