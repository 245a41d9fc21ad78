"""Daily mark-to-market totals of open positions, without a table of position-day pairs.

A position entered on one day is valued on every later price day of its security.  A day's
totals need the sum and count of the positions entered by then and of those in profit.
Joined pairs of positions and days would grow with the square of the history, so rows are
grouped by security instead, and inside a group all positions are compared with a block of
days at a time.  A security has at most one position and one price per trading day, so a
group is bounded by the calendar however much of the market it carries, and only one row
per security and day leaves it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the task, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAYS_AT_ONCE = 256
TOTALS = {
    "cumulative_entry_amount": "double",
    "profitable_amount": "double",
    "profitable_batch_count": "long",
    "total_batch_count": "long",
}

Rule = Callable[[np.ndarray, np.ndarray], np.ndarray]


def return_above_zero(value: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """``value / entry - 1 > 0``; a missing price and 0/0 are no profit."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return value / entry - 1.0 > 0


def gain_above(least: float) -> Rule:
    """``value - entry > least``."""
    return lambda value, entry: value - entry > least


def _marked_blocks(group: pd.DataFrame, profitable: Rule) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(days, amounts, entered, won) for a block of days at a time, from rows of ``kind``
    'position', 'price' and 'payout'; the last two have a row per day and a column per position."""
    positions, prices, payouts = (group[group["kind"] == kind] for kind in ("position", "price", "payout"))
    numbers = lambda rows, column: rows[column].to_numpy("float64", na_value=np.nan)
    entry_days, entry = numbers(positions, "day"), numbers(positions, "entry_price")
    amounts = np.nan_to_num(numbers(positions, "amount"))
    prices = prices.sort_values("day")
    credited = None
    if len(payouts):
        credited = (entry_days < numbers(payouts, "record_day")[:, None]) * numbers(payouts, "amount")[:, None]
    for start in range(0, len(prices) if len(positions) else 0, DAYS_AT_ONCE):
        block = prices.iloc[start : start + DAYS_AT_ONCE]
        days = numbers(block, "day")[:, None]
        value = numbers(block, "close")[:, None]
        if credited is not None:
            value = value + (numbers(payouts, "day") <= days).astype("float64") @ credited
        entered = entry_days <= days
        yield block["day"].to_numpy(), amounts, entered, entered & profitable(value, entry)


def security_day_totals(group: pd.DataFrame, profitable: Rule = return_above_zero) -> pd.DataFrame:
    """Totals of one security's positions for each day with a price."""
    parts = [pd.DataFrame(columns=["evaluation_day", *TOTALS])]
    for days, amounts, entered, won in _marked_blocks(group, profitable):
        sums = (entered @ amounts, won @ amounts, won.sum(axis=1), entered.sum(axis=1))
        parts.append(pd.DataFrame({"evaluation_day": days, **dict(zip(TOTALS, sums))}))
    totals = pd.concat(parts[1:] or parts)
    return totals[totals["total_batch_count"] > 0]


def security_holding_totals(group: pd.DataFrame, profitable: Rule = return_above_zero) -> pd.DataFrame:
    """Totals of one security's positions after each number of priced days since their entry."""
    sums, before = np.zeros((len(TOTALS), len(group))), 0
    for days, amounts, entered, won in _marked_blocks(group, profitable):
        # A position's first day is 0; days before this block are carried over in ``before``.
        held = before + np.cumsum(entered, axis=0) - 1
        amounts = np.broadcast_to(amounts, entered.shape)
        for i, (which, weights) in enumerate(((entered, amounts), (won, amounts), (won, None), (entered, None))):
            sums[i] += np.bincount(held[which], None if weights is None else weights[which], len(group))
        before = held[-1] + 1
    totals = pd.DataFrame({"holding_days": np.arange(len(group)), **dict(zip(TOTALS, sums))})
    return totals[totals["total_batch_count"] > 0]


def _by_security(positions: DataFrame, prices: DataFrame, keys: list[str], payouts: DataFrame | None, totals: Callable[[pd.DataFrame], pd.DataFrame], column: str) -> DataFrame:
    empty = lambda name: F.lit(None).cast("double").alias(name)
    day = F.unix_date("day").alias("day")
    tagged = positions.select(*keys, F.lit("position").alias("kind"), day, "amount", "entry_price", empty("close"), empty("record_day"))
    tagged = tagged.unionByName(prices.select(*keys, F.lit("price").alias("kind"), day, empty("amount"), empty("entry_price"), "close", empty("record_day")))
    if payouts is not None:
        record_day = F.unix_date("record_date").cast("double").alias("record_day")
        tagged = tagged.unionByName(payouts.select(*keys, F.lit("payout").alias("kind"), day, "amount", empty("entry_price"), empty("close"), record_day))
    schema = ", ".join([f"{column} int", *(f"{name} {kind}" for name, kind in TOTALS.items()), *(f"{name} string" for name in keys)])
    return tagged.groupBy(*keys).applyInPandas(lambda key, group: totals(group).assign(**dict(zip(keys, key))), schema)


def position_totals(positions: DataFrame, prices: DataFrame, keys: list[str], profitable: Rule = return_above_zero, payouts: DataFrame | None = None) -> DataFrame:
    """Per security and evaluation day: entered and profitable amounts and counts.

    ``keys`` are the text columns that name a security.  ``positions`` has them with (day,
    amount, entry_price), at most one per security and day; ``prices`` with (day, close),
    one per security and day.  ``payouts`` (record_date, day, amount) add cash to the value
    from ``day`` on, for positions entered before the record date.  A security without a
    price on a day has no row for it.
    """
    found = _by_security(positions, prices, keys, payouts, lambda group: security_day_totals(group, profitable), "evaluation_day")
    return found.select(*keys, F.date_from_unix_date("evaluation_day").alias("evaluation_date"), *TOTALS)


def holding_totals(positions: DataFrame, prices: DataFrame, keys: list[str], profitable: Rule = return_above_zero, payouts: DataFrame | None = None) -> DataFrame:
    """Per ``holding_days``: amounts and counts of the positions that reached it, and of those in profit then.

    Takes the tables of :func:`position_totals`.  A position's first priced day from its
    entry on is 0, its next one 1.
    """
    found = _by_security(positions, prices, keys, payouts, lambda group: security_holding_totals(group, profitable), "holding_days")
    return found.groupBy("holding_days").agg(*[F.sum(name).alias(name) for name in TOTALS])
