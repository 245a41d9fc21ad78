"""Named jobs over a folder of landed feeds.

Each job takes ``(spark, data_dir)`` plus keyword parameters with defaults, reads the
feeds it needs from ``data_dir`` (one ``<table>.parquet`` dataset per feed) and returns
a lazy DataFrame.  Jobs that publish tables take an ``output_dir``; without one they
only return their rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.functions.calendar import as_date
from capflow.functions.codes import normalize_code
from capflow.functions.parsing import (
    decode_security_type,
    lenient_date,
    lenient_number,
    security_type_label,
    security_type_order,
    split_ratio,
    strict_violation,
    symbol_code,
    symbol_exchange,
    vendor_symbol,
)
from capflow.operators.quality import raise_if_any
from capflow.functions import calendar as calendar_plan
from capflow.plans import fund_days as by_day
from capflow.plans import ingest, margin, reports, validation
from capflow.plans import universe as universe_plan
from capflow.plans import standardize as std
from capflow.plans import subscriptions as sub
from capflow.plans.etf_study import EtfStudy
from capflow.plans.universe import load_universe
from capflow.sources.export import export_csv, read_exported_csv
from capflow.sources.publish import NothingPublishedError, latest_run, publish_tables, read_published
from capflow.session import materialize, shared_folder
from capflow.sources.daily import DailyTable, republish_daily
from capflow.sources.tables import Feeds

# ---------------------------------------------------------------------------
# Feed cleaning


def standardize_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """One share count per fund and day from the landed share feed."""
    return std.standardize_shares(Feeds(spark, data_dir)["etf_share_feed"]).rows


def standardize_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unit NAV per fund and trading day from the NAV feed."""
    return std.standardize_navs(Feeds(spark, data_dir)["etf_nav_feed"]).rows


def standardize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split events with parsed ratios."""
    return std.standardize_splits(Feeds(spark, data_dir)["etf_split_feed"]).rows


def standardize_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique cash-distribution events of mapped funds."""
    feeds = Feeds(spark, data_dir)
    return std.standardize_dividends(feeds["etf_dividend_feed"], feeds["fund_index_map"]).rows


def load_universe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated fund-to-index map (no rows when any rule is broken)."""
    return load_universe(Feeds(spark, data_dir)["fund_index_map"]).rows


# ---------------------------------------------------------------------------
# ETF subscription study


def _study(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None) -> EtfStudy:
    return EtfStudy(Feeds(spark, data_dir), cap=cap)


def common_as_of_date(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None, days_dir: str | None = None) -> DataFrame:
    """The latest day on which every mapped fund has a clean NAV, optionally capped.

    With ``days_dir`` the answer comes from the published :func:`fund_days`, not from the NAVs.
    """
    if days_dir:
        return by_day.common_day(fund_days(spark, data_dir, days_dir), load_universe(Feeds(spark, data_dir)["fund_index_map"]).rows, as_date(cap))
    return _study(spark, data_dir, cap).as_of_frame


def net_subscriptions(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None) -> DataFrame:
    """Split-adjusted day-over-day share changes of mapped funds up to the as-of date."""
    return _study(spark, data_dir, cap).flows.net_subscriptions


def split_adjustments(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None) -> DataFrame:
    """Audit of split days matched to share rows, with adjusted flows."""
    return _study(spark, data_dir, cap).flows.split_adjustments


def check_split_alignment(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None) -> DataFrame:
    """In-range splits on no share row, or on a fund's first row."""
    return _study(spark, data_dir, cap).flows.misaligned_splits


def etf_batches(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None, output_dir: str | None = None) -> DataFrame:
    """Every subscription batch valued at the horizon and at the as-of date.

    With ``output_dir`` the whole result group is published first.
    """
    study = _study(spark, data_dir, cap)
    if output_dir:
        study.publish(output_dir)
    return study.batches


def published_etf_batches(spark: SparkSession, data_dir: str, inputs_dir: str | None = None, cap: dt.date | str | None = None) -> DataFrame:
    """:func:`etf_batches` from clean shares and NAVs that are published once, bucketed by fund.

    Publishes them first if ``inputs_dir`` has none yet; without it, into a new folder under
    the session's shared checkpoint root.
    """
    study, inputs_dir = _study(spark, data_dir, cap), inputs_dir or shared_folder(spark, "fund-inputs")
    try:
        latest_run(spark, inputs_dir, "navs")
    except NothingPublishedError:
        study.publish_inputs(inputs_dir)
        study = _study(spark, data_dir, cap)
    study.read_inputs(inputs_dir)
    return study.batches


def dividend_events(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None) -> DataFrame:
    """Each dividend credited to each batch up to the as-of date."""
    return _study(spark, data_dir, cap).dividend_events


def index_daily_batches(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None) -> DataFrame:
    """Per index and subscription day: amount, weighted returns and flags."""
    return _study(spark, data_dir, cap).index_daily_batches


def index_summary(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None) -> DataFrame:
    """Per index plus ``ALL``: share of subscribed capital in profit."""
    return _study(spark, data_dir, cap).index_summary


def index_daily_ratios(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None) -> DataFrame:
    """Each index-day's profitable amount over the index's whole-period subscriptions."""
    return _study(spark, data_dir, cap).index_daily_ratios


def dividend_review(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None) -> DataFrame:
    """Per credited dividend event, the number of batches credited, with the fund name."""
    return _study(spark, data_dir, cap).dividend_review


def component_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index, the number of funds and their names in fund-code order."""
    return sub.component_review(load_universe(Feeds(spark, data_dir)["fund_index_map"]).rows)


def etf_profitability(
    spark: SparkSession,
    data_dir: str,
    cap: dt.date | str | None = None,
    output_dir: str | None = None,
    review_dir: str | None = None,
    expected_indexes: Iterable[tuple[str, str, int]] | None = None,
) -> DataFrame:
    """The whole ETF study; returns the index summary.

    With ``output_dir`` all six result tables and the quarantine are published together;
    with ``review_dir`` the review tables are exported as CSV, published or not.  With
    ``expected_indexes`` (:data:`capflow.plans.universe.STUDY_INDEXES`, for example) a fund
    map with any other set of indexes is refused.
    """
    study = EtfStudy(Feeds(spark, data_dir), cap=cap, expected_indexes=expected_indexes)
    if output_dir:
        study.publish(output_dir, review_dir)
    elif review_dir:
        study.export_reviews(review_dir)
    return study.index_summary


def expected_indexes(spark: SparkSession, data_dir: str, expected: Iterable[tuple[str, str, int]] = universe_plan.STUDY_INDEXES) -> DataFrame:
    """Index definitions only in the fund map, or only in the expected set; none if they agree."""
    return universe_plan.index_set_differences(universe_plan.trim_universe(Feeds(spark, data_dir)["fund_index_map"]), expected)


def held_capital_summary(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None) -> DataFrame:
    """Per index, the subscribed money still invested after redemptions, and its profitable share."""
    return _study(spark, data_dir, cap).held_capital_summary


def holding_period_profit(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """For each length of holding, the share of ETF and of margin money that was in profit after it."""
    sources = {"etf": _study(spark, data_dir, cap).holding_period_profit, "margin": _margin_study(spark, data_dir, threshold).holding_period_profit}
    ratio = F.try_divide("profitable_amount", "cumulative_entry_amount").alias("profit_ratio")
    columns = ["holding_days", F.col("cumulative_entry_amount").alias("entry_amount"), "profitable_amount", ratio, F.col("total_batch_count").alias("entry_count")]
    return reduce(DataFrame.unionByName, [rows.select(F.lit(source).alias("source"), *columns) for source, rows in sources.items()])


def split_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded splits checked against shares and NAVs, and splits that the feed lacks."""
    feeds = Feeds(spark, data_dir)
    shares, navs = std.standardize_shares(feeds["etf_share_feed"]).rows, std.standardize_navs(feeds["etf_nav_feed"]).rows
    return validation.split_reconciliation(shares, navs, std.standardize_splits(feeds["etf_split_feed"]).rows)


def etf_profit_curve(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None) -> DataFrame:
    """For each index and day, the share of the ETF money entered so far that is in profit."""
    return _study(spark, data_dir, cap).profit_curve


def split_corrected_summary(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None) -> DataFrame:
    """Per index, the capital in profit with and without correcting returns for share splits.

    A split lowers the NAV of each share while its holder gets more shares, so the plain
    return of a batch held over one is too low.
    """
    study = _study(spark, data_dir, cap)
    batches = materialize(study.batches)
    summary = sub.index_summary(sub.index_day_totals(batches), study.universe.rows)
    return sub.split_corrected_summary(summary, sub.split_corrected_batches(batches, study.splits.rows, study.dividends.rows))


def entry_date_profit(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """For each date on which money entered, the share of ETF and of margin money now in profit."""
    return sub.entry_date_profit(_study(spark, data_dir, cap).batches).unionByName(_margin_study(spark, data_dir, threshold).entry_date_profit)


def quarantine(spark: SparkSession, data_dir: str, cap: dt.date | str | None = None) -> DataFrame:
    """Every input row or batch the ETF study set aside, with its reason."""
    return _study(spark, data_dir, cap).quarantine


# ---------------------------------------------------------------------------
# Margin-financing study


def _margin_study(spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD, price_start=None, price_end=None) -> margin.MarginStudy:
    feeds = Feeds(spark, data_dir)
    return margin.MarginStudy(
        std.standardize_margin(feeds["margin_feed"]).rows,
        std.standardize_security_list(feeds["security_list"]).rows,
        feeds["daily_bars"],
        threshold,
        as_date(price_start),
        as_date(price_end),
        # Deduplication keeps every (day, exchange, code) key, so the landed feed has the
        # cleaned table's dates: its minimum needs one column and no shuffle.
        margin.first_day(feeds["margin_feed"]),
    )


def first_day_sample(
    spark: SparkSession,
    data_dir: str,
    threshold: float = margin.DEFAULT_THRESHOLD,
    output_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """The fixed sample: smallest ranked set reaching ``threshold`` of first-day purchases.

    With ``output_dir`` the sample table is published; with ``report_dir`` the sample,
    its summary and the type summary are exported as CSV with a byte-order mark.
    """
    study = _margin_study(spark, data_dir, threshold)
    if output_dir:
        publish_tables({"sample": study.sample}, output_dir, sort_within={"sample": ["rank"]})
    if report_dir:
        export_csv(study.sample, f"{report_dir}/sample_by_type", order_by=["security_type_order", "type_rank"])
        export_csv(study.summary, f"{report_dir}/sample_summary")
        export_csv(margin.security_type_summary(study.sample), f"{report_dir}/sample_type_summary", order_by=["security_type_order"])
    return study.sample


def sample_summary(spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """Size, amount and first-day market share of the sample."""
    return _margin_study(spark, data_dir, threshold).summary


def security_type_rollup(spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """Per security type: count and amount of the sample, with a leading total row."""
    return _margin_study(spark, data_dir, threshold).type_rollup


def sample_review(spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """The first-day sample as a readable list, grouped by security type."""
    sample = _margin_study(spark, data_dir, threshold).sample.orderBy("security_type_order", "security_type", "type_rank")
    return sample.select(
        "security_type_name", "type_rank", "rank", "security_code", "security_name", "exchange", "financing_buy_amount", "cumulative_ratio"
    )


def sample_drift(spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """Per trading day, how well the fixed sample still matches the one that day would give."""
    study = _margin_study(spark, data_dir, threshold)
    return margin.sample_drift(study.margin, study.selected, threshold)


def sample_coverage(spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """Per trading day, the sample's share of all margin purchases."""
    return _margin_study(spark, data_dir, threshold).coverage


def ingest_prices(
    spark: SparkSession, data_dir: str, start=None, end=None, threshold: float = margin.DEFAULT_THRESHOLD, output_dir: str | None = None
) -> DataFrame:
    """Paired adjusted and unadjusted daily prices of the sample securities over a range.

    A negative close, volume or amount is an error.
    """
    study = _margin_study(spark, data_dir, threshold, start, end)
    prices = study.staged_prices
    if study.negative_prices:
        raise_if_any(margin.price_violations(prices), "negative prices")
    if output_dir:
        publish_tables({"prices": prices}, output_dir, sort_within={"prices": ["exchange", "security_code", "trade_date"]})
    return prices


def margin_entry_prices(spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """Sample margin purchases with a same-day entry price."""
    return _margin_study(spark, data_dir, threshold).entries


def mark_to_market(spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """Each sample purchase valued at every later price day of its security."""
    return _margin_study(spark, data_dir, threshold).marked


def margin_profit_curve(spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD, output_dir: str | None = None) -> DataFrame:
    """Per evaluation day, the share of margin money entered so far that is in profit."""
    curve = _margin_study(spark, data_dir, threshold).curve
    if output_dir:
        publish_tables({"profit_ratio": curve}, output_dir)
    return curve


def missing_prices(spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """Sample securities with no price at all, with the sample's priced and unpriced counts."""
    return _margin_study(spark, data_dir, threshold).missing


def check_result_invariants(spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """Broken laws of the margin results; empty when all hold."""
    return _margin_study(spark, data_dir, threshold).law_breaches


def margin_profitability(
    spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD, output_dir: str | None = None
) -> DataFrame:
    """The whole margin study; returns the profit curve.

    With ``output_dir`` the sample, coverage, type roll-up, missing prices and curve are
    published together, only if coverage and profit ratios lie in [0, 1] and the sample
    keeps its laws (otherwise the broken laws are raised and nothing is published).
    """
    study = _margin_study(spark, data_dir, threshold)
    if output_dir and study.publish(output_dir) is None:
        raise_if_any(study.law_breaches, "margin result laws broken")
    return study.curve


# ---------------------------------------------------------------------------
# Warnings and checks


def share_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds whose shares move by more than 100% between consecutive rows."""
    return validation.share_jumps(std.standardize_shares(Feeds(spark, data_dir)["etf_share_feed"]).rows)


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive share rows that skip trading days or lie off the calendar."""
    feeds = Feeds(spark, data_dir)
    return validation.calendar_gaps(std.standardize_shares(feeds["etf_share_feed"]).rows, feeds["trading_days"])


def nav_return_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds whose NAV-implied daily return disagrees with the reported one."""
    return validation.nav_return_mismatches(std.standardize_navs(Feeds(spark, data_dir)["etf_nav_feed"]).rows)


def fund_days(spark: SparkSession, data_dir: str, days_dir: str, renew: bool = False) -> DataFrame:
    """Per table and day, a bitmap of the funds with clean rows; published to ``days_dir`` once, or again to ``renew`` it."""
    try:
        if not renew:
            return read_published(spark, days_dir, "fund_days")
    except NothingPublishedError:
        pass
    feeds = Feeds(spark, data_dir)
    shares, navs = std.standardize_shares(feeds["etf_share_feed"]).rows, std.standardize_navs(feeds["etf_nav_feed"]).rows
    publish_tables({"fund_days": by_day.fund_days(shares, navs)}, days_dir)
    return read_published(spark, days_dir, "fund_days")


def fund_day_coverage(spark: SparkSession, data_dir: str, days_dir: str | None = None) -> DataFrame:
    """For each day, how many mapped funds have shares and NAVs and how many lack them.

    Shows which days hold the as-of date back.  Without ``days_dir`` the bitmaps of
    :func:`fund_days` are written to a new folder under the session's shared checkpoint root.
    """
    universe = load_universe(Feeds(spark, data_dir)["fund_index_map"]).rows
    return by_day.day_coverage(fund_days(spark, data_dir, days_dir or shared_folder(spark, "fund-days")), universe)


def missing_funds(spark: SparkSession, data_dir: str, days_dir: str | None = None) -> DataFrame:
    """Mapped funds absent from the clean share or NAV table.

    With ``days_dir`` the answer comes from the published :func:`fund_days`, not from the feeds.
    """
    feeds = Feeds(spark, data_dir)
    universe = load_universe(feeds["fund_index_map"]).rows
    if days_dir:
        return by_day.absent_funds(fund_days(spark, data_dir, days_dir), universe)
    return validation.missing_funds(
        universe, std.standardize_shares(feeds["etf_share_feed"]).rows, std.standardize_navs(feeds["etf_nav_feed"]).rows
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking value rules in each cleaned input, per table and rule."""
    feeds = Feeds(spark, data_dir)
    return ingest.value_range_report(
        feeds["etf_share_feed"],
        feeds["etf_nav_feed"],
        feeds["etf_split_feed"],
        feeds["etf_dividend_feed"],
        feeds["margin_feed"],
        feeds["daily_bars"],
        feeds["fund_index_map"],
    )


def check_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of the whole margin table as (rule, count)."""
    feeds = Feeds(spark, data_dir)
    return ingest.load_margin(feeds["margin_feed"], feeds["trading_days"], None, None).report


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean share rows on each exchange's own latest date."""
    return universe_plan.latest_snapshot(std.standardize_shares(Feeds(spark, data_dir)["etf_share_feed"]).rows)


# ---------------------------------------------------------------------------
# Calendar


def trading_dates(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Trading days in ``[start, end]`` (default: the whole calendar)."""
    calendar = Feeds(spark, data_dir)["trading_days"]
    if start is None or end is None:
        low, high = ingest.date_span(calendar, "trade_date")
        start, end = start or low, end or high
    return calendar_plan.trading_dates(calendar, start, end)


def date_windows(spark: SparkSession, data_dir: str, start=None, end=None, max_days: int = 180) -> DataFrame:
    """Windows of at most ``max_days`` days over ``[start, end]`` that hold a trading day."""
    calendar = Feeds(spark, data_dir)["trading_days"]
    if start is None or end is None:
        low, high = ingest.date_span(calendar, "trade_date")
        start, end = start or low, end or high
    return calendar_plan.date_windows(calendar, start, end, max_days)


# ---------------------------------------------------------------------------
# Ingestion


def _share_span(feeds: Feeds, start, end):
    if start is None or end is None:
        low, high = ingest.date_span(feeds["etf_share_feed"], "stat_date")
        start, end = as_date(start) or low, as_date(end) or high
    return as_date(start), as_date(end)


def ingest_completeness(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Each (exchange, trading day) of the range classed successful, empty or failed."""
    feeds = Feeds(spark, data_dir)
    start, end = _share_span(feeds, start, end)
    return ingest.completeness_units(feeds["etf_share_feed"], feeds["trading_days"], start, end)


def feed_completeness(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Each date window, fund and year of a full load classed successful, empty or failed."""
    feeds = Feeds(spark, data_dir)
    low, high = ingest.date_span(feeds["trading_days"], "trade_date")
    universe = materialize(load_universe(feeds["fund_index_map"]).rows)
    tables = [feeds[name] for name in ("etf_share_feed", "etf_nav_feed", "etf_dividend_feed", "trading_days")]
    return ingest.feed_completeness(*tables, universe, as_date(start) or low, as_date(end) or high)


def ingest_shares(spark: SparkSession, data_dir: str, start=None, end=None, output_dir: str | None = None) -> DataFrame:
    """Clean shares of mapped funds over a range; publishes only a complete load.

    With ``output_dir`` the raw per-exchange tables, the clean table and the warnings are
    published together when the load is complete, and nothing is written otherwise.
    """
    feeds = Feeds(spark, data_dir)
    start, end = _share_span(feeds, start, end)
    universe = load_universe(feeds["fund_index_map"]).rows
    load = ingest.load_shares(feeds["etf_share_feed"], feeds["trading_days"], universe, start, end, publishing=bool(output_dir))
    if output_dir:
        load.publish(output_dir)
    return load.shares


def ingest_nav_bundle(spark: SparkSession, data_dir: str, output_dir: str | None = None, report_dir: str | None = None) -> DataFrame:
    """Per mapped fund: clean NAV, split and dividend rows, and the error if it failed.

    With ``output_dir`` and ``report_dir`` the three tables are published together only if
    every fund passed; otherwise a failure report is published and the tables stay as
    they were.
    """
    feeds = Feeds(spark, data_dir)
    universe = load_universe(feeds["fund_index_map"]).rows
    bundle = ingest.load_nav_bundle(feeds["etf_nav_feed"], feeds["etf_split_feed"], feeds["etf_dividend_feed"], universe)
    if output_dir and report_dir:
        bundle.publish(output_dir, report_dir)
    return bundle.outcomes


def ingest_margin(spark: SparkSession, data_dir: str, start=None, end=None, output_dir: str | None = None, report_dir: str | None = None) -> DataFrame:
    """Margin details of both exchanges over a range; published only when valid.

    With ``report_dir`` the days that an exchange missed are written there.
    """
    feeds = Feeds(spark, data_dir)
    load = ingest.load_margin(feeds["margin_feed"], feeds["trading_days"], as_date(start), as_date(end))
    if output_dir:
        load.publish(output_dir, report_dir)
    return load.margin


def missing_margin_days(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Trading days on which an exchange delivered no margin details at all."""
    feeds = Feeds(spark, data_dir)
    return ingest.load_margin(feeds["margin_feed"], feeds["trading_days"], as_date(start), as_date(end)).missing_days


def funds_without_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds of the NAV feed, mapped or not, that never had a NAV, with their delivered rows."""
    navs = Feeds(spark, data_dir)["etf_nav_feed"].select(normalize_code("fund_code").alias("fund_code"), std.nan_to_null("unit_nav").alias("unit_nav"))
    counts = navs.groupBy("fund_code").agg(F.count(F.lit(1)).alias("feed_rows"), F.count("unit_nav").alias("_navs"))
    return counts.where("_navs = 0").drop("_navs")


def ambiguous_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate funds whose tracking target matches several industries, for a decision by hand."""
    feeds = Feeds(spark, data_dir)
    profiles = _profiles(feeds).rows.join(_candidates(feeds), "fund_code", "left_semi")
    return universe_plan.ambiguous_targets(profiles)


def ingest_security_master(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The vendor security list as a master keyed by symbol.

    A key (exchange, code) that repeats among known exchanges is an error.
    """
    master = std.security_master(Feeds(spark, data_dir)["security_list"])
    raise_if_any(ingest.master_violations(master), "repeated security keys")
    if output_dir:
        publish_tables({"security_master": master}, output_dir)
    return master


# ---------------------------------------------------------------------------
# Universe refresh


def _profiles(feeds: Feeds) -> std.Cleaned:
    return std.standardize_overviews(feeds["fund_overview_feed"])


def _candidates(feeds: Feeds) -> DataFrame:
    return universe_plan.candidate_codes(std.standardize_shares(feeds["etf_share_feed"]).rows)


def standardize_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated profile per requested fund code."""
    return _profiles(Feeds(spark, data_dir)).rows.select("fund_code", "fund_name", "tracking_target")


def candidate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund codes listed on either exchange's own latest share date."""
    return _candidates(Feeds(spark, data_dir))


def _upserted(spark: SparkSession, feeds: Feeds, store_dir: str | None, candidates: DataFrame | None = None) -> DataFrame:
    store = None
    if store_dir:
        try:
            store = read_published(spark, store_dir, "overviews")
        except NothingPublishedError:
            store = None
    return universe_plan.upsert_overviews(store, _profiles(feeds).rows, _candidates(feeds) if candidates is None else candidates)


def upsert_overviews(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The overview store after merging new valid profiles of candidate codes.

    With ``store_dir`` the stored table is read first and the merged store is published
    back as a new complete run, so a rerun with the same inputs gives the same store.
    """
    feeds = Feeds(spark, data_dir)
    merged = _upserted(spark, feeds, store_dir)
    if store_dir:
        publish_tables({"overviews": merged}, store_dir)
    return merged.select("fund_code", "fund_name", "tracking_target")


def universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a refresh would change in the fund map, fund by fund, to review before it replaces the old one."""
    feeds = Feeds(spark, data_dir)
    profiles = materialize(_profiles(feeds).rows.join(_candidates(feeds), "fund_code", "left_semi"))
    return universe_plan.universe_changes(load_universe(feeds["fund_index_map"]), profiles)


def industry_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regenerated industry groups as a readable list of funds and tracking targets."""
    classified = classify_industries(spark, data_dir).orderBy("index_order", "fund_code")
    return classified.select(F.col("index_name").alias("industry"), "fund_name", "tracking_target")


def classify_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry groups of candidate funds by keyword in their tracking target."""
    feeds = Feeds(spark, data_dir)
    profiles = _profiles(feeds).rows.select("fund_code", "fund_name", "tracking_target").join(
        _candidates(feeds), "fund_code", "left_semi"
    )
    curated = universe_plan.curated_base(universe_plan.trim_universe(feeds["fund_index_map"]))
    return universe_plan.classify_industries(profiles, curated).rows


def refresh_universe(spark: SparkSession, data_dir: str, store_dir: str | None = None, output_dir: str | None = None) -> DataFrame:
    """The rebuilt fund map: curated funds with stored targets plus regenerated industry groups.

    Overviews are upserted first; the map is written (as a new published run) only when
    every curated fund has a stored overview and no fund code repeats.  The candidate
    codes and the merged store (one row per fund each) are written once and read from
    there, so the share and overview feeds are not cleaned again for every use.
    """
    feeds = Feeds(spark, data_dir)
    candidates = materialize(_candidates(feeds))
    store = _upserted(spark, feeds, store_dir, candidates)
    if store_dir:
        publish_tables({"overviews": store}, store_dir)
        store = read_published(spark, store_dir, "overviews")
    else:
        store = materialize(store)
    current = universe_plan.trim_universe(feeds["fund_index_map"])
    profiles = store.select("fund_code", "fund_name", "tracking_target").join(candidates, "fund_code", "left_semi")
    classified = universe_plan.classify_industries(profiles, universe_plan.curated_base(current)).rows
    rebuilt = universe_plan.rebuild_universe(current, store, classified)
    if output_dir:
        raise_if_any(rebuilt.quarantine, "universe refresh failed")
        publish_tables({"universe": rebuilt.rows}, output_dir)
    return rebuilt.rows


# ---------------------------------------------------------------------------
# Reports, exports and publishing


def ordered_report(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Display tables: parsed splits with ``1:x`` ratios, and the latest day's top purchases."""
    feeds = Feeds(spark, data_dir)
    return reports.ordered_report(
        std.standardize_splits(feeds["etf_split_feed"]).rows, std.standardize_margin(feeds["margin_feed"]).rows, top
    )


def export_reports(spark: SparkSession, data_dir: str, report_dir: str | None = None, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """Export the sample, its summary and the type summary as CSV with a byte-order mark.

    Returns the exported sample read back.  Without ``report_dir`` a new folder under
    the session's shared checkpoint root is used.
    """
    report_dir = report_dir or shared_folder(spark, "reports")
    first_day_sample(spark, data_dir, threshold, report_dir=report_dir)
    return read_exported_csv(spark, f"{report_dir}/sample_by_type")


def publish_share_group(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish the clean shares with their raw per-exchange tables as one group; returns the
    published clean table as readers see it.  Without ``target_dir`` a new folder under the
    session's shared checkpoint root is used."""
    target_dir = target_dir or shared_folder(spark, "published")
    feeds = Feeds(spark, data_dir)
    clean = std.standardize_shares(feeds["etf_share_feed"]).rows
    raw = feeds["etf_share_feed"]
    publish_tables(
        {"shares": clean, **{f"raw_{name.lower()}_shares": rows for name, rows in validation.by_exchange(raw).items()}},
        target_dir,
        sort_within={"shares": ["fund_code", "date"]},
    )
    return read_published(spark, target_dir, "shares")


def republish_inputs(feeds: Feeds, target_dir: str) -> DataFrame:
    """Bring the published ``shares`` and ``navs`` up to the feeds, rewriting only changed days.

    Returns the added, changed and removed rows per table and day.  Readers
    (:func:`capflow.sources.daily.read_daily`) see both tables change together.
    """
    shares, navs = std.standardize_shares(feeds["etf_share_feed"]).rows, std.standardize_navs(feeds["etf_nav_feed"]).rows
    tables = {"shares": DailyTable(shares, "date", ("fund_code",)), "navs": DailyTable(navs, "trade_date", ("fund_code",))}
    return republish_daily(feeds.spark, target_dir, tables)


# ---------------------------------------------------------------------------
# Building blocks as jobs: each runs one step of the studies over the whole feeds


def scan_feed(spark: SparkSession, data_dir: str, table: str = "etf_share_feed") -> DataFrame:
    """One landed feed with its required columns checked and projected."""
    return Feeds(spark, data_dir)[table]


def load_base_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated part of the map (industry groups removed), five columns, trimmed."""
    base = universe_plan.curated_base(universe_plan.trim_universe(Feeds(spark, data_dir)["fund_index_map"]))
    return base.select("index_code", "index_name", "index_order", "fund_code", "fund_name")


def combine_splits(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """Per fund and day within the fund's share range: multiplied ratios and joined split types."""
    return _study(spark, data_dir, cap).flows.combined_splits


def subscription_batches(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """Fund-days with a positive split-adjusted net subscription (before valuation)."""
    return _study(spark, data_dir, cap).candidates


def nav_timeline(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """Mapped NAVs up to the as-of date, numbered per fund, with horizon and as-of values."""
    study = _study(spark, data_dir, cap)
    return sub.nav_timeline(study.navs.rows, study.universe.rows, study.as_of, study.horizon)


def first_day_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive margin purchases of the earliest trade date."""
    feed = Feeds(spark, data_dir)["margin_feed"]
    day = margin.first_day(feed)
    return std.standardize_margin(feed).rows.where((F.col("trade_date") == F.lit(day)) & (F.col("financing_buy_amount") > 0))


def cumulative_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every positive first-day purchase ranked by amount with running amount and share."""
    study = _margin_study(spark, data_dir)
    return study.ranked.drop("_before", "_day_total")


def security_type_summary(spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """Per security type of the sample: count, amount and share of the sample total."""
    return margin.security_type_summary(_margin_study(spark, data_dir, threshold).sample)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed feed: keys delivered more than once, and keys whose deliveries disagree.

    Codes are cleaned first, and the arrival number and time are no part of a delivery's values.
    """
    feeds = Feeds(spark, data_dir)
    code = normalize_code("fund_code").alias("fund_code")
    keyed = {
        "trading_days": (feeds["trading_days"], ["trade_date"]),
        "etf_share_feed": (feeds["etf_share_feed"].select(code, F.col("stat_date").alias("date"), "total_shares", "exchange", "fund_name"), ["fund_code", "date"]),
        "etf_nav_feed": (feeds["etf_nav_feed"].select(code, "trade_date", "unit_nav", "daily_return_pct"), ["fund_code", "trade_date"]),
        "etf_split_feed": (feeds["etf_split_feed"].select(code, "split_date", "split_type", "split_ratio_text"), ["fund_code", "split_date", "split_type"]),
        "etf_dividend_feed": (
            feeds["etf_dividend_feed"].select(code, "record_date", "ex_date", "cash_dividend_per_share", "payment_date"), ["fund_code", "record_date", "ex_date"]
        ),
        "fund_overview_feed": (
            feeds["fund_overview_feed"].select("requested_code", "fetched_at", "fund_code", "fund_name", "tracking_target"), ["requested_code", "fetched_at"]
        ),
        "margin_feed": (feeds["margin_feed"].select("trade_date", "exchange", "security_code", "security_name", "financing_buy_amount"), ["trade_date", "exchange", "security_code"]),
        "security_list": (feeds["security_list"], ["bs_code"]),
        "daily_bars": (feeds["daily_bars"], ["bs_code", "trade_date", "adjust_flag"]),
        "fund_index_map": (universe_plan.trim_universe(feeds["fund_index_map"]), ["fund_code"]),
    }
    return reduce(DataFrame.unionByName, [validation.key_report(frame, key, table) for table, (frame, key) in keyed.items()])


def check_join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup sides that must be unique per join key, with the number of repeated keys.

    Covers the fund map, clean shares and NAVs, combined splits, the security master and
    paired prices; every count should be 0.
    """
    feeds = Feeds(spark, data_dir)
    lookups = {
        "fund_index_map": (universe_plan.trim_universe(feeds["fund_index_map"]), ["fund_code"]),
        "shares": (std.standardize_shares(feeds["etf_share_feed"]).rows, ["fund_code", "date"]),
        "navs": (std.standardize_navs(feeds["etf_nav_feed"]).rows, ["fund_code", "trade_date"]),
        "splits": (std.standardize_splits(feeds["etf_split_feed"]).rows, ["fund_code", "split_date", "split_type", "split_ratio"]),
        "security_master": (std.standardize_security_list(feeds["security_list"]).rows.where(F.col("exchange").isNotNull()), ["exchange", "security_code"]),
        "prices": (margin.pair_price_bars(feeds["daily_bars"], None), ["trade_date", "exchange", "security_code"]),
    }
    reports = []
    for name, (frame, key) in lookups.items():
        repeated = frame.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        reports.append(
            repeated.agg(F.count(F.lit(1)).alias("repeated_keys")).select(
                F.lit(name).alias("lookup"), F.lit(", ".join(key)).alias("key"), "repeated_keys"
            )
        )
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct fund code as delivered in the share feed, cleaned in each mode."""
    raw = Feeds(spark, data_dir)["etf_share_feed"].select(F.col("fund_code").alias("raw_code")).distinct()
    return raw.select(
        "raw_code", *[normalize_code("raw_code", mode).alias(f"code_{mode}") for mode in ("pad", "float", "float_trim", "strict", "extract")]
    )


def parse_split_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split ratio text with its parsed value (new shares per old share) and validity."""
    feed = Feeds(spark, data_dir)["etf_split_feed"]
    return feed.select(
        normalize_code("fund_code").alias("fund_code"), "split_date", "split_ratio_text", split_ratio("split_ratio_text").alias("split_ratio")
    ).withColumn("valid", F.col("split_ratio").isNotNull())


def vendor_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor symbols split into (exchange, code) and rebuilt from them."""
    listing = Feeds(spark, data_dir)["security_list"]
    keyed = listing.select("bs_code", symbol_exchange("bs_code").alias("exchange"), symbol_code("bs_code").alias("security_code"))
    return keyed.withColumn("rebuilt_symbol", vendor_symbol("exchange", "security_code"))


def decode_security_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor type code with its type name, report label and display order."""
    codes = Feeds(spark, data_dir)["security_list"].select(F.col("type").alias("type_code")).distinct()
    named = codes.withColumn("security_type", decode_security_type("type_code"))
    return named.select(
        "type_code", "security_type", security_type_label("security_type").alias("security_type_name"),
        security_type_order("security_type").alias("security_type_order"),
    )


def coerce_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-bar text parsed to day and numbers, with a flag for non-blank text that failed."""
    bars = Feeds(spark, data_dir)["daily_bars"]
    parsed = {name: lenient_number(name) for name in ("close", "volume", "amount")}
    day = lenient_date("trade_date")
    return bars.select(
        "bs_code", "adjust_flag", day.alias("trade_date"), *[column.alias(name) for name, column in parsed.items()],
        reduce(or_, [strict_violation(name, column) for name, column in parsed.items()], strict_violation("trade_date", day)).alias("rejected"),
    )


def calendar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange's landed share range: each calendar year touched, the six-month look-back
    from the last day, and the range ends as ``yyyyMMdd`` request keys."""
    spans = Feeds(spark, data_dir)["etf_share_feed"].groupBy("exchange").agg(
        F.min("stat_date").alias("first_date"), F.max("stat_date").alias("last_date")
    )
    return spans.select(
        "exchange", "first_date", "last_date",
        F.explode(calendar_plan.years_touched(F.col("first_date"), F.col("last_date"))).alias("year"),
        calendar_plan.six_months_before(F.col("last_date")).alias("six_months_before_last"),
        calendar_plan.compact_day(F.col("first_date")).alias("first_key"),
        calendar_plan.compact_day(F.col("last_date")).alias("last_key"),
    )


def _mapped_codes(feeds: Feeds) -> DataFrame:
    return load_universe(feeds["fund_index_map"]).rows.select("fund_code")


def load_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean shares (one per fund and day, latest delivery, above zero) of mapped funds only."""
    feeds = Feeds(spark, data_dir)
    return std.standardize_shares(feeds["etf_share_feed"]).rows.join(_mapped_codes(feeds), "fund_code", "left_semi")


def load_navs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean NAVs of mapped funds only, keyed by (fund_code, date)."""
    feeds = Feeds(spark, data_dir)
    navs = std.standardize_navs(feeds["etf_nav_feed"]).rows.join(_mapped_codes(feeds), "fund_code", "left_semi")
    return navs.withColumnRenamed("trade_date", "date")


def standardize_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """One margin-detail row per (trade_date, exchange, security_code), codes padded to six."""
    return std.standardize_margin(Feeds(spark, data_dir)["margin_feed"]).rows


def standardize_security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor list split into exchange and code, types decoded, dates parsed; repeated keys removed."""
    return std.standardize_security_list(Feeds(spark, data_dir)["security_list"]).rows


def splits_in_range(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """Parsed splits of mapped funds that fall within the fund's first and last share dates
    (shares cut at the as-of date), one row per split event."""
    return _study(spark, data_dir, cap).flows.in_range_splits.select("fund_code", "split_date", "split_type", "split_ratio", "first_date", "last_date")


def attach_splits(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """Every share row of a mapped fund with the previous row's shares and that day's combined
    split, if any (NULL split columns on ordinary days)."""
    return _study(spark, data_dir, cap).flows.share_rows


def entry_nav(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """Each candidate batch with the NAV and NAV position of exactly its subscription date."""
    return _study(spark, data_dir, cap).entries.select(
        "fund_code", "subscription_date", "net_subscription_shares", "entry_unit_nav", "entry_nav_position"
    )


def as_of_nav(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """Each mapped fund's NAV and NAV position on the common as-of date."""
    study = _study(spark, data_dir, cap)
    return study.timeline.where(F.col("trade_date") == study.as_of).select(
        "fund_code", F.col("trade_date").alias("as_of_date"), F.col("unit_nav").alias("as_of_unit_nav"),
        F.col("nav_position").alias("as_of_nav_position"),
    )


def horizon_nav(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """Per priced batch: the NAV and date 60 NAV rows after entry, capped at the as-of row,
    and whether the full horizon was reached."""
    return _study(spark, data_dir, cap).priced.select(
        "fund_code", "subscription_date", "entry_unit_nav", "return_60_date", "return_60_unit_nav", "completed_60_trade_days"
    )


def eligible_dividends(spark: SparkSession, data_dir: str, cap=None, exit_column: str = "return_60_date") -> DataFrame:
    """Dividends credited to each batch by its horizon exit (``exit_column`` picks the exit:
    ``return_60_date`` or ``as_of_date``)."""
    study = _study(spark, data_dir, cap)
    events = sub.eligible_dividend_events(study.priced, study.dividends.rows, exit_column)
    return events.select(
        "fund_code", "subscription_date", exit_column, "record_date", "ex_date", "payment_date", "cash_dividend_per_share"
    )


def batch_dividends(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """Per priced batch: eligible cash per share by the horizon exit and by the as-of date, 0 if none."""
    study = _study(spark, data_dir, cap)
    return sub.credit_dividends(study.priced, study.dividends.rows).select(
        "fund_code", "subscription_date", "return_60_date", "as_of_date",
        "cash_dividend_per_share_60_trade_days", "cash_dividend_per_share_to_date",
    )


def batch_returns(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """Per priced batch: amount, both returns with dividends, flags, profitable amounts and weights."""
    study = _study(spark, data_dir, cap)
    return sub.batch_returns(sub.credit_dividends(study.priced, study.dividends.rows))


def attach_index(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """Candidate batches with their fund name and index keys."""
    study = _study(spark, data_dir, cap)
    return sub.attach_index(study.candidates, study.universe.rows)


def check_batch_navs(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """Batches missing their entry or as-of NAV, one row per missing value; empty when all
    batches can be valued (the horizon NAV falls back to the as-of NAV, so it is never missing)."""
    entries = _study(spark, data_dir, cap).entries
    missing = F.array_compact(
        F.array(
            F.when(F.col("entry_unit_nav").isNull(), F.lit("entry_unit_nav")),
            F.when(F.col("entry_unit_nav").isNotNull() & F.col("as_of_unit_nav").isNull(), F.lit("as_of_unit_nav")),
        )
    )
    return entries.select("fund_code", "subscription_date", F.explode(missing).alias("missing_nav"))


def overall_summary(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """The grand-total row of the index summary (present even when there are no batches)."""
    return index_summary(spark, data_dir, cap).where(F.col("index_code") == sub.ALL_INDEX[0])


def index_totals(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """Every mapped index, with zero amounts and counts where it had no batches."""
    return index_summary(spark, data_dir, cap).where(F.col("index_code") != sub.ALL_INDEX[0])


def index_summary_display(spark: SparkSession, data_dir: str, cap=None) -> DataFrame:
    """The index summary for review: ratios as percent text, a dash where nothing was subscribed."""
    return reports.summary_display(index_summary(spark, data_dir, cap))


def latest_share_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arriving share delivery per (fund, day), before value rules."""
    return std.latest_shares(Feeds(spark, data_dir)["etf_share_feed"])


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share deliveries of all exchanges in one table, in which they are landed."""
    return Feeds(spark, data_dir)["etf_share_feed"]


def universe_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean share fund code with whether the fund map holds it."""
    feeds = Feeds(spark, data_dir)
    codes = std.standardize_shares(feeds["etf_share_feed"]).rows.select("fund_code").distinct()
    mapped = _mapped_codes(feeds).distinct().withColumn("in_map", F.lit(True))
    return codes.join(mapped, "fund_code", "left").select("fund_code", F.coalesce("in_map", F.lit(False)).alias("mapped"))


def index_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct (index_code, index_name, index_order) of the validated map."""
    return universe_plan.index_reference(load_universe(Feeds(spark, data_dir)["fund_index_map"]).rows)


def check_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of broken fund-map rules (empty cells, bad or repeated codes, index keys not one-to-one)."""
    return load_universe(Feeds(spark, data_dir)["fund_index_map"]).quarantine


def first_day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every positive first-day purchase with its security type, label, order and rank within type."""
    study = _margin_study(spark, data_dir)
    return margin.annotate_types(study.ranked.drop("_before", "_day_total"), study.master)


def type_rank(spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """Sample securities ranked from 1 within their security type by amount."""
    return _margin_study(spark, data_dir, threshold).sample.select(
        "security_type", "type_rank", "exchange", "security_code", "security_name", "financing_buy_amount", "rank"
    )


def coverage_sample(spark: SparkSession, data_dir: str, threshold: float = margin.DEFAULT_THRESHOLD) -> DataFrame:
    """The shortest ranked prefix of first-day purchases reaching ``threshold``, crossing row included."""
    return _margin_study(spark, data_dir, threshold).selected.drop("_before", "_day_total")


def merge_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unadjusted and adjusted daily bars of every security paired by day; a day missing from
    either flag is dropped."""
    return margin.pair_price_bars(Feeds(spark, data_dir)["daily_bars"], None)
