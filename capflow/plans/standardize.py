"""Cleaning of landed feeds into canonical tables.

Every function takes raw feed DataFrames and returns a :class:`Cleaned` pair: the clean
rows and a quarantine of rejected rows with a reason.  Nothing here triggers an action;
the quarantine shares its scan with the clean rows.

Repeated deliveries are resolved by arrival order (``ingest_seq``), through the
map-side-combining aggregate of :func:`capflow.operators.dedup.keep_last`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.functions.codes import normalize_code, pad_code, trim_ws
from capflow.functions.parsing import (
    decode_security_type,
    nan_to_null,
    split_ratio,
    symbol_code,
    symbol_exchange,
)
from capflow.operators.dedup import keep_last

QUARANTINE_COLUMNS = ("table_name", "reason", "key", "detail")


class Cleaned:
    """Clean rows of a table and the rows set aside, with a reason for each.

    The quarantine may be given as a function building it, so jobs that only read the
    clean rows never pay for planning the rejects.
    """

    def __init__(self, rows: DataFrame, quarantine: DataFrame | Callable[[], DataFrame]):
        self.rows = rows
        self._quarantine = quarantine

    @property
    def quarantine(self) -> DataFrame:
        if callable(self._quarantine):
            self._quarantine = self._quarantine()
        return self._quarantine


def quarantine_rows(frame: DataFrame, table_name: str, reason, key_columns: list[str], detail=None) -> DataFrame:
    """Shape rejected rows as (table_name, reason, key, detail) text columns."""
    reason_column = reason if not isinstance(reason, str) else F.lit(reason)
    detail_column = F.lit(None).cast("string") if detail is None else detail.cast("string")
    return frame.select(
        F.lit(table_name).alias("table_name"),
        reason_column.alias("reason"),
        F.concat_ws("/", *[F.coalesce(F.col(name).cast("string"), F.lit("NULL")) for name in key_columns]).alias("key"),
        detail_column.alias("detail"),
    )


def latest_shares(feed: DataFrame, described: bool = True) -> DataFrame:
    """The latest delivery per cleaned (fund, day), before value rules.

    Rows without a date or with exactly zero shares are dropped first.  Studies that need
    counts alone leave out the exchange and fund name (``described`` False), so that only
    numbers are shuffled.
    """
    rows = feed.select(
        "ingest_seq",
        normalize_code("fund_code").alias("fund_code"),
        *["exchange", "fund_name"] * described,
        F.col("stat_date").alias("date"),
        nan_to_null("total_shares").alias("total_shares"),
    ).where(F.col("date").isNotNull() & ~F.col("total_shares").eqNullSafe(F.lit(0.0)))
    return keep_last(rows, ["fund_code", "date"])


def standardize_shares(feed: DataFrame) -> Cleaned:
    """One share count per cleaned fund code and day.

    Rows without a date or with exactly zero shares are dropped; the latest delivery per
    (fund, day) wins, so late corrections replace earlier values whatever the row order.
    A winning value that is NULL or not above zero is quarantined.  Days off the trading
    calendar are kept (they are reported by the calendar-gap warning).
    """
    return check_shares(latest_shares(feed))


def check_shares(latest: DataFrame) -> Cleaned:
    """The value rules of :func:`standardize_shares` over the latest deliveries."""
    columns = [name for name in ("fund_code", "exchange", "fund_name", "date", "total_shares") if name in latest.columns]
    clean = latest.where(F.col("total_shares") > 0).select(*columns)
    bad = latest.where(~F.coalesce(F.col("total_shares") > 0, F.lit(False)))
    reason = F.when(F.col("total_shares").isNull(), "null_shares").otherwise("negative_shares")
    return Cleaned(clean, lambda: quarantine_rows(bad, "shares", reason, ["fund_code", "date"], F.col("total_shares")))


def latest_navs(feed: DataFrame) -> DataFrame:
    """The latest non-NULL NAV delivery per cleaned (fund, day), before value rules."""
    rows = feed.select(
        "ingest_seq",
        normalize_code("fund_code").alias("fund_code"),
        "trade_date",
        nan_to_null("unit_nav").alias("unit_nav"),
        nan_to_null("daily_return_pct").alias("daily_return_pct"),
    ).where(F.col("unit_nav").isNotNull() & F.col("trade_date").isNotNull())
    return keep_last(rows, ["fund_code", "trade_date"])


def standardize_navs(feed: DataFrame) -> Cleaned:
    """One unit NAV per cleaned fund code and trading day.

    NULL NAVs are dropped before picking the latest delivery, so a NULL correction never
    erases a valid value.  A winning NAV not above zero is quarantined, as is every fund
    of the feed that is left without a row.
    """
    latest = latest_navs(feed)
    clean = latest.where(F.col("unit_nav") > 0).select("fund_code", "trade_date", "unit_nav", "daily_return_pct")
    bad = latest.where(F.col("unit_nav") <= 0)

    def quarantine() -> DataFrame:
        rejected = quarantine_rows(bad, "navs", "non_positive_nav", ["fund_code", "trade_date"], F.col("unit_nav"))
        return rejected.unionByName(funds_without_navs(delivered_nav_funds(feed), clean))

    return Cleaned(clean, quarantine)


def delivered_nav_funds(feed: DataFrame) -> DataFrame:
    """The cleaned fund codes of the NAV feed, with or without values."""
    return feed.select(normalize_code("fund_code").alias("fund_code")).distinct()


def funds_without_navs(fund_codes: DataFrame, navs: DataFrame) -> DataFrame:
    """Funds of ``fund_codes`` that ``navs`` has no row of, as quarantine rows.

    The NAVs are reduced to their funds before the join, so it neither shuffles nor sorts
    a row per day.
    """
    missing = fund_codes.select("fund_code").distinct().join(navs.select("fund_code").distinct(), "fund_code", "left_anti")
    return quarantine_rows(missing, "navs", "no_nav_rows", ["fund_code"])


def parsed_splits(feed: DataFrame) -> DataFrame:
    """Split rows with cleaned codes and the parsed ratio (NULL when the text does not parse)."""
    return feed.select(
        normalize_code("fund_code").alias("fund_code"),
        "split_date",
        "split_type",
        "split_ratio_text",
        split_ratio("split_ratio_text").alias("split_ratio"),
    )


def standardize_splits(feed: DataFrame) -> Cleaned:
    """Split events with numeric ratios (new shares per old share).

    ``1:x`` with optional spaces parses to x; anything else (such as ``2:1``) is
    quarantined with its text.  Exact repeats on the four output fields collapse; several
    different splits on one day are all kept.
    """
    rows = parsed_splits(feed)
    clean = rows.where(F.col("split_ratio").isNotNull()).select("fund_code", "split_date", "split_type", "split_ratio").distinct()
    bad = rows.where(F.col("split_ratio").isNull())
    return Cleaned(clean, lambda: quarantine_rows(bad, "splits", "invalid_ratio", ["fund_code", "split_date"], F.col("split_ratio_text")))


DIVIDEND_EVENT_KEY = ["fund_code", "record_date", "ex_date", "payment_date"]


def _fund_dividend_rows(feed: DataFrame, fund_codes: DataFrame) -> DataFrame:
    codes = fund_codes.select(trim_ws("fund_code").alias("fund_code")).distinct()
    return feed.select(
        normalize_code("fund_code").alias("fund_code"),
        "record_date",
        "ex_date",
        nan_to_null("cash_dividend_per_share").alias("cash_dividend_per_share"),
        "payment_date",
    ).join(codes, "fund_code", "left_semi")


def dividend_rows(feed: DataFrame, fund_codes: DataFrame) -> DataFrame:
    """Distinct distribution rows of the given funds, codes cleaned, before value rules."""
    return _fund_dividend_rows(feed, fund_codes).distinct()


def _invalid_dividend() -> Column:
    return (
        F.col("record_date").isNull()
        | F.col("ex_date").isNull()
        | F.col("cash_dividend_per_share").isNull()
        | ~F.coalesce(F.col("cash_dividend_per_share") > 0, F.lit(False))
    )


def dividend_event_amounts(feed: DataFrame, fund_codes: DataFrame) -> DataFrame:
    """Per valid event (fund, record, ex, payment): its least and greatest cash amount.

    One aggregate, combined map-side so repeats collapse before the shuffle; an event has
    one amount when the two agree.  Grouping treats NULL payment dates as equal.
    """
    cash = F.col("cash_dividend_per_share")
    return (
        _fund_dividend_rows(feed, fund_codes)
        .where(~_invalid_dividend())
        .groupBy(*DIVIDEND_EVENT_KEY)
        .agg(F.min(cash).alias("_low"), F.max(cash).alias("_high"))
    )


def standardize_dividends(feed: DataFrame, fund_codes: DataFrame) -> Cleaned:
    """Unique cash-distribution events of the given funds.

    Funds outside ``fund_codes`` are dropped before any rule.  Exact repeats collapse.
    Rows without a record or ex date, or without a positive cash amount, are quarantined;
    an event (fund, record, ex, payment; payment may be NULL) with two different amounts
    is quarantined whole.
    """
    events = dividend_event_amounts(feed, fund_codes)
    clean = events.where(F.col("_low") == F.col("_high")).select(
        "fund_code", "record_date", "ex_date", F.col("_low").alias("cash_dividend_per_share"), "payment_date"
    )

    def quarantine() -> DataFrame:
        return quarantine_rows(rejected_dividends(feed, fund_codes), "dividends", F.col("reason"), DIVIDEND_EVENT_KEY, F.col("cash_dividend_per_share"))

    return Cleaned(clean, quarantine)


def rejected_dividends(feed: DataFrame, fund_codes: DataFrame) -> DataFrame:
    """The distribution rows that :func:`standardize_dividends` sets aside, with the reason."""
    rows, invalid_rule = dividend_rows(feed, fund_codes), _invalid_dividend()
    valid = rows.where(~invalid_rule)
    conflicts = dividend_event_amounts(feed, fund_codes).where(F.col("_low") != F.col("_high")).select(*DIVIDEND_EVENT_KEY)
    event_match = [valid[name].eqNullSafe(conflicts[name]) for name in DIVIDEND_EVENT_KEY]
    conflicting = valid.join(conflicts, event_match, "left_semi").withColumn("reason", F.lit("conflicting_amounts"))
    return rows.where(invalid_rule).withColumn("reason", F.lit("invalid_event")).unionByName(conflicting)


def standardize_margin(feed: DataFrame) -> Cleaned:
    """One margin-detail row per (trade_date, exchange, security_code).

    Codes are left-padded to six; exact repeats collapse and, for one key, the latest
    delivery wins.  Negative purchase amounts are kept and reported by the margin check.
    """
    rows = feed.select(
        "ingest_seq",
        "trade_date",
        "exchange",
        pad_code("security_code").alias("security_code"),
        "security_name",
        nan_to_null("financing_buy_amount").alias("financing_buy_amount"),
    )
    latest = keep_last(rows, ["trade_date", "exchange", "security_code"])
    clean = latest.select("trade_date", "exchange", "security_code", "security_name", "financing_buy_amount")
    bad = clean.where(F.col("financing_buy_amount") < 0)
    return Cleaned(
        clean,
        lambda: quarantine_rows(bad, "margin", "negative_amount", ["trade_date", "exchange", "security_code"], F.col("financing_buy_amount")),
    )


def security_master(feed: DataFrame) -> DataFrame:
    """The vendor list in master form, one row per symbol (see :func:`standardize_security_list`)."""
    return feed.select(
        symbol_code("bs_code").alias("security_code"),
        symbol_exchange("bs_code").alias("exchange"),
        "bs_code",
        F.col("code_name").alias("security_name"),
        decode_security_type("type").alias("security_type"),
        F.try_to_date(F.col("ipo_date"), "yyyy-MM-dd").alias("ipo_date"),
        F.try_to_date(F.col("out_date"), "yyyy-MM-dd").alias("out_date"),
        F.col("status").alias("listing_status"),
    )


def standardize_security_list(feed: DataFrame) -> Cleaned:
    """The vendor security list as a master keyed by symbol.

    ``sh``/``sz`` prefixes give SSE/SZSE, any other prefix a NULL exchange; the code is
    the part after the dot, padded to six.  Type codes decode to names (unknown codes to
    ``unknown``); listing dates parse leniently.  A repeated (exchange, code) among known
    exchanges is quarantined.
    """
    master = security_master(feed)
    repeated = (
        master.where(F.col("exchange").isNotNull())
        .groupBy("exchange", "security_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
    clean = master.join(repeated, ["exchange", "security_code"], "left_anti").select(
        "security_code", "exchange", "bs_code", "security_name", "security_type", "ipo_date", "out_date", "listing_status"
    )
    bad = master.join(repeated.select("exchange", "security_code"), ["exchange", "security_code"], "left_semi")
    return Cleaned(clean, lambda: quarantine_rows(bad, "security_master", "duplicate_key", ["exchange", "security_code"], F.col("bs_code")))


def standardize_overviews(feed: DataFrame) -> Cleaned:
    """One validated fund profile per requested code.

    The latest response per requested code (by ``fetched_at``, then ``ingest_seq``) is
    taken.  Its returned code must equal the request, and the trimmed name and tracking
    target must be non-empty and not ``nan``; otherwise the request is reported and
    yields no profile.  Profiles keep ``fetched_at`` so a store can tell newer ones.
    """
    latest = keep_last(
        feed.select("requested_code", "fund_code", "fund_name", "tracking_target", "fetched_at", "ingest_seq"),
        ["requested_code"],
        ["fetched_at", "ingest_seq"],
    )
    checked = latest.select(
        F.col("requested_code"),
        normalize_code("fund_code").alias("returned_code"),
        trim_ws("fund_name").alias("fund_name"),
        trim_ws("tracking_target").alias("tracking_target"),
        "fetched_at",
    )

    def blank(name: str):
        return F.col(name).isNull() | (F.col(name) == "") | (F.col(name) == "nan")

    reason = (
        F.when(F.col("returned_code").isNull() | (F.col("returned_code") != F.col("requested_code")), "code_mismatch")
        .when(blank("fund_name"), "blank_name")
        .when(blank("tracking_target"), "blank_target")
    )
    checked = checked.withColumn("reason", reason)
    clean = checked.where(F.col("reason").isNull()).select(
        F.col("requested_code").alias("fund_code"), "fund_name", "tracking_target", "fetched_at"
    )
    bad = checked.where(F.col("reason").isNotNull())
    return Cleaned(clean, lambda: quarantine_rows(bad, "overviews", F.col("reason"), ["requested_code"], F.col("returned_code")))
