"""The whole ETF subscription study from landed feeds to the index summary."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.plans import standardize as std
from capflow.plans import subscriptions as sub
from capflow.plans.universe import index_set_differences, profile_is_valid, trim_universe, universe_profile, universe_violations
from capflow.session import materialize
from capflow.sources.buckets import publish_bucketed, read_bucketed
from capflow.sources.export import export_csv
from capflow.sources.tables import Feeds


@dataclass
class EtfStudy:
    """Lazy frames of one study run: cleaned inputs, the as-of date and every result.

    Nothing runs until a result is read or :meth:`publish` is called.
    """

    feeds: Feeds
    cap: dt.date | str | None = None
    horizon: int = sub.HORIZON_ROWS
    # Index definitions (code, name, order) that the fund map must have, or None for any.
    expected_indexes: Iterable[tuple[str, str, int]] | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    @cached_property
    def universe_profile(self) -> dict:
        """Rule counts and the fund count of the map: one small action, one row."""
        return universe_profile(trim_universe(self.feeds["fund_index_map"])).first().asDict()

    @cached_property
    def universe(self) -> std.Cleaned:
        """The validated map; a rejected map gives no rows."""
        trimmed = trim_universe(self.feeds["fund_index_map"])
        return std.Cleaned(trimmed if self.universe_is_valid else trimmed.limit(0), lambda: universe_violations(trimmed, self.expected_indexes))

    @cached_property
    def universe_is_valid(self) -> bool:
        if not profile_is_valid(self.universe_profile):
            return False
        return self.expected_indexes is None or index_set_differences(trim_universe(self.feeds["fund_index_map"]), self.expected_indexes).isEmpty()

    @property
    def fund_count(self) -> int:
        return self.universe_profile["codes"] if self.universe_is_valid else 0

    @cached_property
    def latest_shares(self) -> DataFrame:
        return std.latest_shares(self.feeds["etf_share_feed"], described=False)

    @cached_property
    def shares(self) -> std.Cleaned:
        return std.check_shares(self.latest_shares)

    def write_shares_once(self) -> None:
        """Clean the share feed now and let every result of this study read the written rows."""
        latest = materialize(self.latest_shares)
        for derived in ("shares", "flows", "candidates", "entries", "priced", "valued", "day_totals"):
            self.__dict__.pop(derived, None)
        self.latest_shares = latest

    def publish_inputs(self, target_dir: str, buckets: int | None = None) -> str:
        """Publish the clean shares and NAVs bucketed by fund, for :meth:`read_inputs`."""
        tables = {"shares": (self.shares.rows, ["fund_code", "date"]), "navs": (self.navs.rows, ["fund_code", "trade_date"])}
        return publish_bucketed(tables, target_dir, "fund_code", buckets)

    def read_inputs(self, target_dir: str) -> None:
        """Use the shares and NAVs published by :meth:`publish_inputs` in place of the feeds.

        Flows, NAV lookups and batches all go by fund, so none of them shuffles these tables.
        """
        self.latest_shares = read_bucketed(self.feeds.spark, target_dir, "shares")
        navs = read_bucketed(self.feeds.spark, target_dir, "navs")
        self.mapped_navs = navs.join(self.universe.rows.select("fund_code"), "fund_code", "left_semi")

    @cached_property
    def navs(self) -> std.Cleaned:
        return std.standardize_navs(self.feeds["etf_nav_feed"])

    @cached_property
    def splits(self) -> std.Cleaned:
        return std.standardize_splits(self.feeds["etf_split_feed"])

    @cached_property
    def dividends(self) -> std.Cleaned:
        return std.standardize_dividends(self.feeds["etf_dividend_feed"], self.universe.rows)

    @cached_property
    def mapped_navs(self) -> DataFrame:
        """Clean NAVs of mapped funds, written once to the shared checkpoint folder: the as-of
        date and the NAV timeline both read them, so the NAV feed is cleaned once per run."""
        return materialize(self.navs.rows.join(self.universe.rows.select("fund_code"), "fund_code", "left_semi"))

    @cached_property
    def as_of_frame(self) -> DataFrame:
        return sub.common_as_of_date(self.mapped_navs, self.universe.rows, self.cap, self.fund_count)

    @cached_property
    def as_of_date(self) -> dt.date | None:
        """The as-of date, resolved with one small action (a single date to the driver)."""
        row = self.as_of_frame.first()
        return None if row is None else row["as_of_date"]

    @cached_property
    def as_of(self) -> Column:
        """The as-of date as a literal, so date cuts prune at the scans and no copy of the
        NAV cleaning hides in a subquery."""
        return F.lit(self.as_of_date).cast("date")

    @cached_property
    def flows(self) -> sub.Flows:
        return sub.net_subscriptions(self.shares.rows, self.splits.rows, self.universe.rows, self.as_of)

    @cached_property
    def timeline(self) -> DataFrame:
        return sub.nav_timeline(self.mapped_navs, self.universe.rows, self.as_of, self.horizon)

    @cached_property
    def candidates(self) -> DataFrame:
        return sub.subscription_candidates(self.flows.net_subscriptions)

    @cached_property
    def entries(self) -> DataFrame:
        """Candidate batches with their entry NAV row (NULL when the fund has none that day)."""
        return sub.attach_entry_navs(self.candidates, self.timeline)

    @cached_property
    def priced(self) -> DataFrame:
        """Batches with an entry NAV, with their horizon and as-of exits."""
        return sub.exit_navs(self.entries, self.as_of)

    @cached_property
    def valued(self) -> sub.Batches:
        return sub.value_batches(
            self.flows.net_subscriptions, self.mapped_navs, self.dividends.rows, self.universe.rows, self.as_of, self.horizon
        )

    @property
    def batches(self) -> DataFrame:
        return self.valued.batches

    @property
    def dividend_events(self) -> DataFrame:
        return self.valued.dividend_events

    @cached_property
    def day_totals(self) -> DataFrame:
        return sub.index_day_totals(self.batches)

    @property
    def index_daily_batches(self) -> DataFrame:
        return sub.index_daily_batches(self.day_totals)

    @property
    def index_summary(self) -> DataFrame:
        return sub.index_summary(self.day_totals, self.universe.rows)

    @property
    def index_daily_ratios(self) -> DataFrame:
        return sub.index_daily_ratios(self.day_totals)

    @property
    def profit_curve(self) -> DataFrame:
        return sub.profit_curve(self.priced, self.mapped_navs, self.dividends.rows, self.universe.rows, self.as_of)

    @property
    def dividend_review(self) -> DataFrame:
        return sub.dividend_review(self.dividend_events, self.universe.rows)

    @property
    def component_review(self) -> DataFrame:
        return sub.component_review(self.universe.rows)

    @property
    def quarantine(self) -> DataFrame:
        """Every rejected input row or batch, as (table_name, reason, key, detail)."""
        universe_rules = self.universe.quarantine.select(
            F.lit("universe").alias("table_name"), F.col("rule").alias("reason"), F.lit(None).cast("string").alias("key"),
            F.col("count").cast("string").alias("detail"),
        )
        misaligned = self.flows.misaligned_splits.select(
            F.lit("splits").alias("table_name"), F.col("problem").alias("reason"),
            F.concat_ws("/", "fund_code", F.col("split_date").cast("string")).alias("key"), F.lit(None).cast("string").alias("detail"),
        )
        # Funds that the feed has, but without a clean NAV, are in the NAV quarantine already.
        no_navs = std.funds_without_navs(self.universe.rows, std.delivered_nav_funds(self.feeds["etf_nav_feed"]))
        parts = [
            universe_rules,
            self.shares.quarantine,
            self.navs.quarantine,
            no_navs,
            self.splits.quarantine,
            self.dividends.quarantine,
            misaligned,
            self.valued.quarantine,
        ]
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result

    def results(self) -> dict[str, DataFrame]:
        """The six result tables of a run, sharing one as-of date."""
        return {
            "split_adjustments": self.flows.split_adjustments,
            "batches": self.batches,
            "dividend_events": self.dividend_events,
            "index_daily_batches": self.index_daily_batches,
            "index_daily_ratios": self.index_daily_ratios,
            "summary": self.index_summary,
        }

    def reviews(self) -> dict[str, DataFrame]:
        return {"dividend_review": self.dividend_review, "component_review": self.component_review}

    def export_reviews(self, review_dir: str) -> None:
        """Export the review tables as CSV with a byte-order mark."""
        for name, frame in self.reviews().items():
            export_csv(frame, f"{review_dir}/{name}", order_by=frame.columns[:2])

    @property
    def held_capital_summary(self) -> DataFrame:
        return sub.held_capital_summary(self.batches, self.flows.net_subscriptions, self.universe.rows)

    @property
    def holding_period_profit(self) -> DataFrame:
        return sub.holding_period_profit(self.priced, self.mapped_navs, self.dividends.rows, self.as_of)

    def publish(self, output_dir: str, review_dir: str | None = None) -> str:
        """Write all six result tables as one published group, plus the quarantine.

        The share feed, the largest, is cleaned and written once.  Batches are staged next,
        and the credited dividends and roll-ups are computed from the staged files, so the
        dependent outputs neither repeat the valuation nor hold it in memory, and a lost
        executor resumes from the written batches.  Review tables are exported
        as CSV with a byte-order mark when ``review_dir`` is given.  Returns the run id.
        Without a valid fund map or an as-of date it raises an error and leaves the
        published tables as they are.
        """
        from capflow.sources.publish import RunWriter

        if self.as_of_date is None:
            raise ValueError("nothing to publish: the fund map was rejected or no day has a NAV of every fund")
        writer = RunWriter(self.feeds.spark, output_dir)
        self.write_shares_once()
        staged = writer.stage_and_read("batches", self.batches, ["fund_code", "subscription_date"])
        self.valued = sub.Batches(staged, sub.credited_dividends(staged, self.dividends.rows), self.valued.quarantine)
        self.__dict__.pop("day_totals", None)
        for name, frame in self.results().items():
            if name != "batches":
                writer.stage(name, frame)
        writer.stage("quarantine", self.quarantine)
        run_id = writer.commit()
        if review_dir:
            self.export_reviews(review_dir)
        return run_id
