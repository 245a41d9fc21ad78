"""Loads of landed feeds into published tables, with completeness gates.

Each load builds its tables and reports lazily, runs its gate as one action over the
reports, and publishes the whole group only when the gate passes
(:mod:`capflow.sources.publish`), so an incomplete load leaves the previous tables in
place and a rerun after a stop publishes the same content.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from capflow.functions.calendar import date_windows, years_touched
from capflow.functions.codes import normalize_code, pad_code
from capflow.operators.quality import rule_counts
from capflow.plans import standardize as std
from capflow.plans import validation
from capflow.plans.margin import pair_price_bars
from capflow.session import materialize
from capflow.sources.publish import RunWriter, publish_tables

SHARE_KEY = ["fund_code", "date"]


def date_span(frame: DataFrame, column: str) -> tuple[dt.date | None, dt.date | None]:
    """(min, max) of a date column, one small action."""
    row = frame.agg(F.min(column).alias("low"), F.max(column).alias("high")).first()
    return row["low"], row["high"]


def in_range(frame: DataFrame, column: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is not None:
        frame = frame.where(F.col(column) >= F.lit(start))
    if end is not None:
        frame = frame.where(F.col(column) <= F.lit(end))
    return frame


# ---------------------------------------------------------------------------
# Shares


def completeness_units(feed: DataFrame, calendar: DataFrame, start: dt.date, end: dt.date, latest: DataFrame | None = None) -> DataFrame:
    """Class each (exchange, trading day) of the range as successful, empty or failed.

    ``rows`` counts the landed rows of the unit.  A unit is successful with at least one
    valid row (after the latest delivery per fund and day is picked, shares above 0),
    empty without rows, failed when every row is invalid.  ``latest`` may hold the range's
    latest deliveries if they have been picked already.
    """
    landed = (
        feed.where(F.col("stat_date").between(F.lit(start), F.lit(end)))
        .groupBy("exchange", F.col("stat_date").alias("trade_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    if latest is None:
        latest = in_range(std.latest_shares(feed), "date", start, end)
    valid = (
        latest.where(F.col("total_shares") > 0)
        .groupBy("exchange", F.col("date").alias("trade_date"))
        .agg(F.count(F.lit(1)).alias("valid"))
    )
    units = validation.exchange_days(calendar, start, end)
    counted = units.join(landed, ["trade_date", "exchange"], "left").join(valid, ["trade_date", "exchange"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    status = (
        F.when(rows == 0, F.lit("empty"))
        .when(F.coalesce(F.col("valid"), F.lit(0)) > 0, F.lit("successful"))
        .otherwise(F.lit("failed"))
    )
    return counted.select("exchange", "trade_date", status.alias("status"), rows.cast("long").alias("rows"))


def feed_completeness(shares: DataFrame, navs: DataFrame, dividends: DataFrame, calendar: DataFrame, universe: DataFrame, start: dt.date, end: dt.date, max_days: int = 180) -> DataFrame:
    """Class every unit that a full load requests as successful, empty or failed.

    Shenzhen shares are requested by date window, NAVs by mapped fund and dividends by
    calendar year.  A day or row belongs to its unit by arithmetic on its date, so units and
    deliveries meet by key.  ``rows`` counts deliveries.  A window or fund fails when no
    row of it survives cleaning, a year when cleaning sets any row aside.  Failed units
    block publishing, and so do empty ones, except years: not every year has a dividend.
    """
    count = F.count(F.lit(1))
    window = lambda day: F.floor(F.datediff(F.col(day), F.lit(start)) / F.lit(max_days)).cast("string")
    shenzhen = lambda rows, day: in_range(rows.where("exchange = 'SZSE'"), day, start, end).groupBy(window(day).alias("key"))
    ends = F.concat_ws("/", "window_start", "window_end")
    windows = date_windows(calendar, start, end, max_days).select(F.lit("share_window").alias("kind"), window("window_start").alias("key"), ends.alias("unit"))
    share_units = windows.join(shenzhen(shares, "stat_date").agg(count.alias("rows")), "key", "left").join(
        shenzhen(std.standardize_shares(shares).rows, "date").agg(count.alias("good")), "key", "left"
    )

    code = normalize_code("fund_code").alias("key")
    funds = universe.select(F.lit("nav_fund").alias("kind"), F.col("fund_code").alias("key"), F.col("fund_code").alias("unit"))
    nav_units = funds.join(navs.groupBy(code).agg(count.alias("rows")), "key", "left").join(
        std.standardize_navs(navs).rows.groupBy(F.col("fund_code").alias("key")).agg(count.alias("good")), "key", "left"
    )

    year = F.year("record_date").cast("string").alias("key")
    touched = universe.limit(1).select(F.explode(years_touched(F.lit(start), F.lit(end))).alias("key")).select(F.col("key").cast("string"))
    delivered = dividends.withColumn("fund_code", normalize_code("fund_code")).join(universe.select("fund_code"), "fund_code", "left_semi")
    rejected = std.rejected_dividends(dividends, universe).groupBy(year).agg(count.alias("bad"))
    years = touched.select(F.lit("dividend_year").alias("kind"), "key", F.col("key").alias("unit"))
    year_units = years.join(delivered.groupBy(year).agg(count.alias("rows")), "key", "left").join(rejected, "key", "left")
    year_units = year_units.withColumn("good", F.when(F.col("bad").isNull(), F.col("rows"))).drop("bad")

    units = share_units.unionByName(nav_units).unionByName(year_units)
    units = units.join(universe.limit(1).select(F.lit(True).alias("_mapped")), F.lit(True), "left_semi")
    status = F.when(F.col("rows").isNull(), "empty").when(F.col("good").isNull(), "failed").otherwise("successful")
    blocks = (F.col("status") == "failed") | ((F.col("status") == "empty") & (F.col("kind") != "dividend_year"))
    return units.select("kind", "unit", F.coalesce("rows", F.lit(0)).alias("rows"), status.alias("status")).withColumn("blocks_publishing", blocks)


def no_funds(funds: DataFrame) -> DataFrame:
    """One row if ``funds`` is empty, as after a rejected fund map; a load must not pass then."""
    return funds.agg(F.count(F.lit(1)).alias("funds")).where("funds = 0")


@dataclass
class ShareLoad:
    """One share load over a date range: tables, warnings and its completeness gate."""

    shares: DataFrame
    raw_by_exchange: dict[str, DataFrame]
    units: DataFrame
    missing_funds: DataFrame
    jumps: DataFrame
    gaps: DataFrame
    funds: DataFrame

    def blocking(self) -> DataFrame:
        """Reasons the load is incomplete, as (reason, key); empty when complete."""
        bad_units = self.units.where(F.col("status") != "successful").select(
            F.col("status").alias("reason"), F.concat_ws("/", "exchange", F.col("trade_date").cast("string")).alias("key")
        )
        absent = self.missing_funds.select(F.lit("missing_fund").alias("reason"), F.col("fund_code").alias("key"))
        return bad_units.unionByName(absent).unionByName(no_funds(self.funds).select(F.lit("no_valid_fund_map").alias("reason"), F.lit("fund_index_map").alias("key")))

    def publish(self, output_dir: str) -> str | None:
        """Publish raw, clean and warning tables together if complete; None otherwise."""
        if self.blocking().limit(1).count() > 0:
            return None
        tables = {
            **{f"raw_{name.lower()}_shares": frame for name, frame in self.raw_by_exchange.items()},
            "shares": self.shares,
            "share_jumps": self.jumps,
            "calendar_gaps": self.gaps,
        }
        return publish_tables(tables, output_dir, sort_within={"shares": SHARE_KEY})


def load_shares(feed: DataFrame, calendar: DataFrame, universe: DataFrame, start: dt.date, end: dt.date, publishing: bool = False) -> ShareLoad:
    """Clean shares of mapped funds in ``[start, end]``, with warnings and completeness.

    Complete when every (trading day, exchange) of the range is successful and every
    mapped fund appears.  A load made for ``publishing`` cleans the feed once and writes the
    rows, since the gate, the table and each warning read them.
    """
    latest = in_range(std.latest_shares(feed), "date", start, end)
    if publishing:
        latest = materialize(latest)
    mapped = std.check_shares(latest).rows.join(universe.select("fund_code"), "fund_code", "left_semi")
    raw = feed.where(F.col("stat_date").between(F.lit(start), F.lit(end)))
    raw_by_exchange = validation.by_exchange(raw)
    absent = universe.select("fund_code").distinct().join(mapped.select("fund_code"), "fund_code", "left_anti")
    return ShareLoad(
        shares=mapped.select("fund_code", "exchange", "fund_name", "date", "total_shares"),
        raw_by_exchange=raw_by_exchange,
        units=completeness_units(feed, calendar, start, end, latest),
        missing_funds=absent,
        jumps=validation.share_jumps(mapped),
        gaps=validation.calendar_gaps(mapped, calendar),
        funds=universe.select("fund_code"),
    )


# ---------------------------------------------------------------------------
# NAV, split and dividend bundle


@dataclass
class NavBundle:
    navs: DataFrame
    splits: DataFrame
    dividends: DataFrame
    outcomes: DataFrame

    def failures(self) -> DataFrame:
        """Failed funds; without any mapped fund, one row that says so."""
        unmapped = no_funds(self.outcomes).select(F.lit(None).cast("string").alias("fund_code"), F.lit("no valid fund map").alias("error"))
        return self.outcomes.where(F.col("error").isNotNull()).select("fund_code", "error").unionByName(unmapped)

    def publish(self, output_dir: str, report_dir: str) -> bool:
        """All three tables together if every fund passed, and an empty failure report;
        otherwise only the (fund_code, error) report.  Returns whether the tables were
        published."""
        failures = self.failures()
        if failures.limit(1).count() > 0:
            publish_tables({"nav_failures": failures}, report_dir)
            return False
        publish_tables(
            {"navs": self.navs, "splits": self.splits, "dividends": self.dividends},
            output_dir,
            sort_within={"navs": ["fund_code", "trade_date"]},
        )
        publish_tables({"nav_failures": failures}, report_dir)
        return True


def load_nav_bundle(nav_feed: DataFrame, split_feed: DataFrame, dividend_feed: DataFrame, universe: DataFrame) -> NavBundle:
    """NAV, split and dividend tables of mapped funds, with one outcome row per fund.

    A fund fails when it has no clean NAV row, a non-positive NAV, an unparseable split
    ratio or a conflicting dividend; its error lists every failing reason.
    """
    codes = universe.select("fund_code").distinct()
    navs = std.standardize_navs(nav_feed)
    splits = std.standardize_splits(split_feed)
    dividends = std.standardize_dividends(dividend_feed, universe)
    mapped_navs = navs.rows.join(codes, "fund_code", "left_semi")
    mapped_splits = splits.rows.join(codes, "fund_code", "left_semi")

    # Each feed is read once: one aggregate per fund gives both its clean row count and
    # its failure flag.
    nav_counts = (
        std.latest_navs(nav_feed).join(codes, "fund_code", "left_semi").groupBy("fund_code")
        .agg(F.count_if(F.col("unit_nav") > 0).alias("nav_rows"), F.bool_or(F.col("unit_nav") <= 0).alias("_bad_nav"))
    )
    split_counts = (
        std.parsed_splits(split_feed).join(codes, "fund_code", "left_semi")
        .groupBy("fund_code", "split_date", "split_type", "split_ratio").agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("fund_code")
        .agg(F.count_if(F.col("split_ratio").isNotNull()).alias("split_rows"), F.bool_or(F.col("split_ratio").isNull()).alias("_bad_split"))
    )
    dividend_counts = (
        std.dividend_event_amounts(dividend_feed, universe).groupBy("fund_code")
        .agg(F.count_if(F.col("_low") == F.col("_high")).alias("dividend_rows"), F.bool_or(F.col("_low") != F.col("_high")).alias("_conflict"))
    )
    outcomes = (
        codes.join(nav_counts, "fund_code", "left")
        .join(split_counts, "fund_code", "left")
        .join(dividend_counts, "fund_code", "left")
    )
    nav_rows = F.coalesce(F.col("nav_rows"), F.lit(0))
    error = F.concat_ws(
        "; ",
        F.when(nav_rows == 0, F.lit("no clean NAV rows")),
        F.when(F.col("_bad_nav"), F.lit("non-positive NAV")),
        F.when(F.col("_bad_split"), F.lit("unparseable split ratio")),
        F.when(F.col("_conflict"), F.lit("conflicting dividend")),
    )
    outcomes = outcomes.select(
        "fund_code",
        nav_rows.cast("long").alias("nav_rows"),
        F.coalesce(F.col("split_rows"), F.lit(0)).cast("long").alias("split_rows"),
        F.coalesce(F.col("dividend_rows"), F.lit(0)).cast("long").alias("dividend_rows"),
        F.when(error != "", error).alias("error"),
    )
    return NavBundle(mapped_navs, mapped_splits, dividends.rows, outcomes)


# ---------------------------------------------------------------------------
# Margin details, security master and prices


@dataclass
class MarginLoad:
    """A margin load: the loaded table now, its per-day checks only when read."""

    def __init__(self, margin: DataFrame, keyed: DataFrame, calendar: DataFrame, start: dt.date | None, end: dt.date | None):
        self.margin = margin
        self._keyed = keyed
        self._calendar = calendar
        self._start = start
        self._end = end

    @cached_property
    def days(self) -> DataFrame:
        """Per (day, exchange) key counts, written once: every rule reads this small table,
        so the landed rows are read once for the whole report."""
        return materialize(validation.margin_days(self._keyed))

    @cached_property
    def report(self) -> DataFrame:
        return validation.margin_report(self.days, self._calendar, self._start, self._end)

    @cached_property
    def missing_days(self) -> DataFrame:
        if self._start is None or self._end is None:
            return self.margin.limit(0).select("trade_date", "exchange")
        return validation.missing_exchange_days(self.days, self._calendar, self._start, self._end)

    def publish(self, output_dir: str, report_dir: str | None = None) -> str | None:
        """Publish the margin table sorted by exchange then code within a day, if valid.

        The rules are counted while the table is written, so the landed rows are read once
        and the written ones not again; a table that breaks one stays out of the manifest.
        A key delivered again with another value is a correction, not a fault.  The days an
        exchange missed are written to ``report_dir`` either way, if it is given.
        """
        spark = self.margin.sparkSession
        trading = F.broadcast(self._calendar.select("trade_date").distinct().withColumn("_trading", F.lit(True)))
        seen = Observation("margin rules")
        rows = self.margin.join(trading, "trade_date", "left").observe(
            seen,
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("financing_buy_amount") < 0).alias("negative"),
            F.count_if(F.col("_trading").isNull()).alias("off_calendar"),
            # At most one per calendar day and exchange.
            F.collect_set(F.when(F.col("_trading"), F.struct("trade_date", "exchange"))).alias("days"),
        )
        writer = RunWriter(spark, output_dir)
        writer.stage("margin", rows.select(*self.margin.columns), ["trade_date", "exchange", "security_code"])
        found = seen.get
        if found["rows"] == 0:
            missing = self.margin.limit(0).select("trade_date", "exchange") if self._start is None else validation.exchange_days(self._calendar, self._start, self._end)
        else:
            days = spark.createDataFrame([tuple(day) for day in found["days"]], "trade_date date, exchange string")
            missing = validation.missing_exchange_days(days, self._calendar, self._start, self._end)
        if report_dir:
            publish_tables({"missing_margin_days": missing}, report_dir)
        if found["rows"] == 0 or found["negative"] or found["off_calendar"] or not missing.isEmpty():
            return None
        return writer.commit()


def load_margin(feed: DataFrame, calendar: DataFrame, start: dt.date | None, end: dt.date | None) -> MarginLoad:
    """Margin details of both exchanges in ``[start, end]``, latest delivery per key.

    Invalid when empty, with a negative amount, a date off the calendar, or a trading day
    without rows from either exchange.
    """
    landed = in_range(feed, "trade_date", start, end)
    margin = std.standardize_margin(landed).rows
    keyed = landed.select(
        "ingest_seq", "trade_date", "exchange", pad_code("security_code").alias("security_code"), "security_name",
        std.nan_to_null("financing_buy_amount").alias("financing_buy_amount"),
    )
    if start is None or end is None:
        low, high = date_span(landed, "trade_date")
        start, end = start or low, end or high
    return MarginLoad(margin, keyed, calendar, start, end)


def master_violations(master: DataFrame) -> DataFrame:
    """(exchange, security_code) keys repeated among known exchanges."""
    return (
        master.where(F.col("exchange").isNotNull())
        .groupBy("exchange", "security_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


# ---------------------------------------------------------------------------
# Value rules over every cleaned input


def value_range_report(
    share_feed: DataFrame,
    nav_feed: DataFrame,
    split_feed: DataFrame,
    dividend_feed: DataFrame,
    margin_feed: DataFrame,
    bars: DataFrame,
    universe: DataFrame,
) -> DataFrame:
    """Rows breaking value rules per table, after each table's own cleaning.

    Shares, NAV, split ratio and dividend cash must be above 0; purchase, close, volume
    and amount at least 0; keys and required dates present.  One (table, rule, count) row
    per rule with a breach.
    """
    shares = std.standardize_shares(share_feed).rows
    navs = std.standardize_navs(nav_feed).rows
    splits = std.standardize_splits(split_feed).rows
    dividends = std.standardize_dividends(dividend_feed, universe).rows
    margin = std.standardize_margin(margin_feed).rows
    everything = pair_price_bars(bars, None)
    reports = [
        rule_counts(
            shares,
            {
                "total_shares_null": F.col("total_shares").isNull(),
                "total_shares_not_positive": F.col("total_shares") <= 0,
                "key_null": F.col("fund_code").isNull() | F.col("date").isNull(),
            },
            "shares",
        ),
        rule_counts(
            navs,
            {"unit_nav_not_positive": F.col("unit_nav") <= 0, "key_null": F.col("fund_code").isNull() | F.col("trade_date").isNull()},
            "navs",
        ),
        rule_counts(
            splits,
            {"split_ratio_invalid": F.col("split_ratio").isNull(), "key_null": F.col("fund_code").isNull() | F.col("split_date").isNull()},
            "splits",
        ),
        rule_counts(
            dividends,
            {
                "record_date_null": F.col("record_date").isNull(),
                "ex_date_null": F.col("ex_date").isNull(),
                "cash_null": F.col("cash_dividend_per_share").isNull(),
                "cash_not_positive": F.col("cash_dividend_per_share") <= 0,
                "key_null": F.col("fund_code").isNull(),
            },
            "dividends",
        ),
        rule_counts(
            margin,
            {
                "financing_buy_amount_negative": F.col("financing_buy_amount") < 0,
                "key_null": F.col("trade_date").isNull() | F.col("exchange").isNull() | F.col("security_code").isNull(),
            },
            "margin",
        ),
        rule_counts(
            everything,
            {
                "close_negative": (F.col("close") < 0) | (F.col("close_unadjusted") < 0),
                "volume_negative": F.col("volume") < 0,
                "amount_negative": F.col("amount") < 0,
                "key_null": F.col("trade_date").isNull() | F.col("exchange").isNull() | F.col("security_code").isNull(),
            },
            "prices",
        ),
    ]
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result.select("table_name", "rule", F.col("count").cast("long").alias("count"))
