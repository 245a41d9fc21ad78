"""Trading-calendar ranges, load windows and year spans.

All three work on DataFrames: the calendar is one row per trading day, and the derived
windows and years come from arithmetic on those rows, not from Python loops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value: dt.date | str | None) -> dt.date | None:
    """Accept a date or an ISO ``yyyy-MM-dd`` string."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def check_range(start: dt.date | str, end: dt.date | str) -> tuple[dt.date, dt.date]:
    start_day, end_day = as_date(start), as_date(end)
    if start_day is None or end_day is None:
        raise ValueError("a date range needs both ends")
    if start_day > end_day:
        raise ValueError(f"reversed date range: {start_day} > {end_day}")
    return start_day, end_day


def trading_dates(calendar: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Trading days with ``start <= trade_date <= end``; a reversed range is an error.

    The range filter is pushed down to the calendar scan.
    """
    start_day, end_day = check_range(start, end)
    return (
        calendar.select("trade_date")
        .where(F.col("trade_date").between(F.lit(start_day), F.lit(end_day)))
        .distinct()
    )


def date_windows(calendar: DataFrame, start: dt.date | str, end: dt.date | str, max_days: int = 180) -> DataFrame:
    """Consecutive inclusive windows of at most ``max_days`` days from ``start`` to ``end``.

    Windows without a trading day are left out.  Each trading day in the range is mapped
    to the index of its window, so no join between windows and days is needed.
    """
    if max_days <= 0:
        raise ValueError("max_days must be positive")
    start_day, end_day = check_range(start, end)
    window_index = F.floor(F.datediff(F.col("trade_date"), F.lit(start_day)) / F.lit(max_days)).cast("int")
    window_start = F.date_add(F.lit(start_day), F.col("window_index") * F.lit(max_days))
    window_end = F.least(F.date_add(window_start, F.lit(max_days - 1)), F.lit(end_day))
    return (
        trading_dates(calendar, start_day, end_day)
        .select(window_index.alias("window_index"))
        .distinct()
        .select(window_start.alias("window_start"), window_end.alias("window_end"))
    )


def years_touched(start: Column, end: Column) -> Column:
    """Array of the calendar years a ``[start, end]`` range touches (NULL if reversed)."""
    return F.when(start <= end, F.sequence(F.year(start), F.year(end)))


def six_months_before(day: Column) -> Column:
    """Six calendar months earlier, clamped to the end of a shorter month."""
    return F.add_months(day, -6)


def compact_day(day: Column) -> Column:
    """``yyyyMMdd`` text of a day, the key format of exchange requests."""
    return F.date_format(day, "yyyyMMdd")
