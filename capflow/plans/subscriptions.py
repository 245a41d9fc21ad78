"""ETF subscription profitability: flows, batches, dividends and index roll-ups.

A *batch* is a positive split-adjusted day-over-day rise in a fund's outstanding shares,
bought at that day's unit NAV.  Each batch is valued 60 NAV rows later (capped at the
as-of row) and at the as-of date, the latest day on which every mapped fund has a NAV,
with paid cash dividends added.  Batches roll up to the tracked index weighted by amount.

Plan shape:

* Shares and NAVs are windowed per fund (``partitionBy(fund_code).orderBy(date)``).  A
  fund has at most one row per trading day after cleaning, so a window partition is
  bounded by the calendar length however large the fund is.
* The three NAV lookups of a batch (entry, horizon, as-of) come from one window pass over
  the NAV timeline (``row_number``, ``lead`` and a whole-partition ``last``), joined to
  batches once.
* Both dividend horizons come from one interval join, since the horizon exit is never
  after the as-of date.
* The as-of date is passed in as a column: the study resolves it once with a small
  action and plans every output with the literal date, which prunes at the scans.
* Dimension joins (fund map, splits, dividends) carry no broadcast hints: the planner
  and adaptive execution broadcast them only when their measured size is under
  ``spark.sql.autoBroadcastJoinThreshold`` and shuffle-join them otherwise.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capflow.functions.calendar import as_date
from capflow.operators.marking import TOTALS, gain_above, holding_totals, position_totals
from capflow.plans.standardize import DIVIDEND_EVENT_KEY
from capflow.plans.universe import INDEX_KEYS, index_reference

HORIZON_ROWS = 60
PERIODS = ("60_trade_days", "to_date")
SPLIT_TYPE_SEPARATOR = "、"

ALL_INDEX = ("ALL", "总体", 99)


def _fund_codes(universe: DataFrame) -> DataFrame:
    return universe.select("fund_code")


def common_as_of_date(navs: DataFrame, universe: DataFrame, cap: dt.date | str | None = None, fund_count: int | None = None) -> DataFrame:
    """One row (``as_of_date``): the latest day, at or before ``cap``, on which every
    mapped fund has a clean NAV.  No row when there is none.

    Clean NAVs are unique per (fund, day), so a day qualifies when its mapped-row count
    equals the number of mapped funds.  The count per day is combined map-side.  A known
    ``fund_count`` is used as a literal; otherwise it is a scalar subquery.
    """
    codes = _fund_codes(universe)
    if fund_count is None:
        fund_count = codes.agg(F.count_distinct("fund_code")).scalar()
    else:
        fund_count = F.lit(int(fund_count))
    mapped = navs.join(codes, "fund_code", "left_semi")
    cap_day = as_date(cap)
    if cap_day is not None:
        mapped = mapped.where(F.col("trade_date") <= F.lit(cap_day))
    per_day = mapped.groupBy("trade_date").agg(F.count(F.lit(1)).alias("funds"))
    return (
        per_day.where(F.col("funds") == fund_count)
        .agg(F.max("trade_date").alias("as_of_date"))
        .where(F.col("as_of_date").isNotNull())
    )


@dataclass(frozen=True)
class Flows:
    """Split-adjusted flows and the split audit of one as-of date."""

    net_subscriptions: DataFrame
    split_adjustments: DataFrame
    misaligned_splits: DataFrame
    combined_splits: DataFrame
    in_range_splits: DataFrame
    share_rows: DataFrame


def net_subscriptions(shares: DataFrame, splits: DataFrame, universe: DataFrame, as_of: Column) -> Flows:
    """Day-over-day share changes of mapped funds, adjusted for splits.

    ``net = total_shares - previous_total_shares * coalesce(split_ratio, 1)`` where the
    previous row is the fund's previous row by date (gaps are not filled), and the split
    ratio multiplies all of that fund-day's splits.  Splits count only within the fund's
    first and last share dates (shares cut at ``as_of``).  An in-range split on no share
    row, or on the fund's first row, is misaligned and its fund is left out of the audit.
    """
    cut = (
        shares.join(_fund_codes(universe), "fund_code", "left_semi")
        .where(F.col("date") <= as_of)
        .select("fund_code", "date", "total_shares")
    )
    bounds = cut.groupBy("fund_code").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    in_range = splits.join(bounds, "fund_code").where(F.col("split_date").between(F.col("first_date"), F.col("last_date")))
    combined = in_range.groupBy("fund_code", "split_date").agg(
        F.array_join(F.array_sort(F.collect_set("split_type")), SPLIT_TYPE_SEPARATOR).alias("split_type"),
        F.product("split_ratio").alias("split_ratio"),
        F.first("first_date").alias("first_date"),
    )
    # A split on a share row lies within the fund's share range by definition, so the flows
    # join the splits combined per fund-day without the range: the shares are read once.
    per_day = splits.join(_fund_codes(universe), "fund_code", "left_semi").groupBy("fund_code", "split_date").agg(
        F.array_join(F.array_sort(F.collect_set("split_type")), SPLIT_TYPE_SEPARATOR).alias("split_type"),
        F.product("split_ratio").alias("split_ratio"),
    )
    misaligned = misaligned_split_days(cut, per_day)

    by_date = Window.partitionBy("fund_code").orderBy("date")
    previous = F.col("previous_total_shares")
    flows = (
        cut.select("fund_code", "date", "total_shares", F.lag("total_shares").over(by_date).alias("previous_total_shares"))
        .join(
            per_day.select("fund_code", F.col("split_date").alias("date"), "split_date", "split_type", "split_ratio"),
            ["fund_code", "date"],
            "left",
        )
        .select(
            "fund_code",
            "date",
            "total_shares",
            "previous_total_shares",
            "split_ratio",
            (F.col("total_shares") - previous).alias("unadjusted_share_change"),
            (F.col("total_shares") - previous * F.coalesce(F.col("split_ratio"), F.lit(1.0))).alias("net_subscription_shares"),
            "split_date",
            "split_type",
        )
    )
    net = flows.drop("split_date", "split_type")
    adjustments = (
        flows.where(F.col("split_date").isNotNull())
        .join(misaligned.select("fund_code"), "fund_code", "left_anti")
        .select(
            "fund_code",
            "split_date",
            "split_type",
            "split_ratio",
            "previous_total_shares",
            "total_shares",
            "unadjusted_share_change",
            "net_subscription_shares",
        )
    )
    return Flows(net, adjustments, misaligned, combined.drop("first_date"), in_range, flows)


def misaligned_split_days(cut: DataFrame, split_days: DataFrame) -> DataFrame:
    """In-range split days on no share row (``no_share_row``) or on the fund's first row
    (``first_row``).

    The shares are read once and reduced before the shuffle by fund: to one row per fund for
    its days without a split, and one per split day.  The fund's first and last share days
    come from a window over these rows, so memory grows with the funds and their splits, not
    with the share rows.
    """
    split_dates = split_days.select("fund_code", "split_date", F.col("split_date").alias("date"))
    shares = cut.join(split_dates, ["fund_code", "date"], "left").select("fund_code", "split_date", "date")
    splits = split_days.select("fund_code", "split_date", F.lit(None).cast("date").alias("date"))
    marks = (
        shares.unionByName(splits)
        .groupBy("fund_code", "split_date")
        .agg(F.min("date").alias("share_date"), F.max("date").alias("last_share_date"))
    )
    fund = Window.partitionBy("fund_code")
    bounded = marks.select("*", F.min("share_date").over(fund).alias("first_date"), F.max("last_share_date").over(fund).alias("last_date"))
    problem = F.when(F.col("share_date").isNull(), F.lit("no_share_row")).when(F.col("split_date") == F.col("first_date"), F.lit("first_row"))
    return (
        bounded.where(F.col("split_date").between(F.col("first_date"), F.col("last_date")))
        .select("fund_code", "split_date", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def nav_timeline(navs: DataFrame, universe: DataFrame, as_of: Column, horizon: int = HORIZON_ROWS) -> DataFrame:
    """Mapped NAVs up to ``as_of``, numbered per fund from 0, with horizon and as-of values.

    Every mapped fund has a NAV on the as-of date, so the as-of row is the last row of the
    cut timeline.  ``horizon_date`` is NULL when fewer than ``horizon`` rows follow.
    """
    by_date = Window.partitionBy("fund_code").orderBy("trade_date")
    whole = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        navs.join(_fund_codes(universe), "fund_code", "left_semi")
        .where(F.col("trade_date") <= as_of)
        .select(
            "fund_code",
            "trade_date",
            "unit_nav",
            (F.row_number().over(by_date) - 1).alias("nav_position"),
            F.lead("unit_nav", horizon).over(by_date).alias("horizon_unit_nav"),
            F.lead("trade_date", horizon).over(by_date).alias("horizon_date"),
            F.last("unit_nav").over(whole).alias("as_of_unit_nav"),
        )
    )


@dataclass(frozen=True)
class Batches:
    batches: DataFrame
    dividend_events: DataFrame
    quarantine: DataFrame


BATCH_COLUMNS = (
    "fund_code",
    "subscription_date",
    "index_code",
    "index_name",
    "index_order",
    "fund_name",
    "net_subscription_shares",
    "entry_unit_nav",
    "as_of_date",
    "as_of_unit_nav",
    "return_60_date",
    "return_60_unit_nav",
    "completed_60_trade_days",
    "estimated_subscription_amount",
    "cash_dividend_per_share_60_trade_days",
    "cash_dividend_per_share_to_date",
    "return_60_trade_days",
    "return_to_date",
    "profitable_60_trade_days",
    "profitable_to_date",
    "profitable_amount_60_trade_days",
    "profitable_amount_to_date",
    "weighted_return_60_trade_days",
    "weighted_return_to_date",
)


def subscription_candidates(net: DataFrame) -> DataFrame:
    """Fund-days with a positive split-adjusted net subscription: the batches to value."""
    return net.where(F.col("net_subscription_shares") > 0).select(
        "fund_code", F.col("date").alias("subscription_date"), "net_subscription_shares"
    )


def attach_entry_navs(candidates: DataFrame, timeline: DataFrame) -> DataFrame:
    """Each candidate batch with the NAV row of exactly its subscription date (left join).

    Carries the entry NAV, its position in the fund's timeline and the horizon and as-of
    values of that row; all are NULL when the fund has no NAV on that day.
    """
    entries = timeline.select(
        "fund_code",
        F.col("trade_date").alias("subscription_date"),
        F.col("unit_nav").alias("entry_unit_nav"),
        F.col("nav_position").alias("entry_nav_position"),
        "horizon_unit_nav",
        "horizon_date",
        "as_of_unit_nav",
    )
    return candidates.join(entries, ["fund_code", "subscription_date"], "left")


def batches_without_entry_nav(joined: DataFrame) -> DataFrame:
    """Candidate batches with no NAV on their own date, as quarantine rows."""
    return joined.where(F.col("entry_unit_nav").isNull()).select(
        F.lit("batches").alias("table_name"),
        F.lit("no_entry_nav").alias("reason"),
        F.concat_ws("/", "fund_code", F.col("subscription_date").cast("string")).alias("key"),
        F.lit(None).cast("string").alias("detail"),
    )


def exit_navs(joined: DataFrame, as_of: Column) -> DataFrame:
    """Priced batches with their two exits: the as-of NAV, and the NAV ``horizon`` rows after
    entry capped at the as-of row (``completed_60_trade_days`` says whether the cap was
    needed)."""
    return joined.where(F.col("entry_unit_nav").isNotNull()).select(
        "fund_code",
        "subscription_date",
        "net_subscription_shares",
        "entry_unit_nav",
        as_of.alias("as_of_date"),
        "as_of_unit_nav",
        F.coalesce("horizon_date", as_of).alias("return_60_date"),
        F.coalesce("horizon_unit_nav", "as_of_unit_nav").alias("return_60_unit_nav"),
        F.col("horizon_date").isNotNull().alias("completed_60_trade_days"),
    )


def batch_cash_dividends(events: DataFrame) -> DataFrame:
    """Per batch: cash per share paid by the horizon exit and by the as-of date.

    Batches with no eligible event have no row here; joins fill them with 0.
    """
    return events.groupBy("fund_code", "subscription_date").agg(
        F.sum(F.when(F.col("payment_date") <= F.col("return_60_date"), F.col("cash_dividend_per_share")).otherwise(F.lit(0.0))).alias(
            "cash_dividend_per_share_60_trade_days"
        ),
        F.sum("cash_dividend_per_share").alias("cash_dividend_per_share_to_date"),
    )


def with_cash_dividends(priced: DataFrame, cash: DataFrame) -> DataFrame:
    """Priced batches with both cash-per-share columns, 0 where nothing was paid."""
    return priced.join(cash, ["fund_code", "subscription_date"], "left").select(
        *priced.columns,
        *[
            F.coalesce(F.col(f"cash_dividend_per_share_{period}"), F.lit(0.0)).alias(f"cash_dividend_per_share_{period}")
            for period in PERIODS
        ],
    )


def credit_dividends(priced: DataFrame, dividends: DataFrame) -> DataFrame:
    """Priced batches with cash per share paid by the horizon exit and by the as-of date.

    One left join whose condition is the eligibility rule (same fund, subscribed before
    the record date, paid by the as-of date), then one aggregate per batch: the batches
    are read once, and a batch with no eligible event gets 0.  A fund's events are few,
    so each batch meets only its own fund's handful of rows.
    """
    left = priced.alias("b")
    right = dividends.alias("d")
    condition = (
        (F.col("b.fund_code") == F.col("d.fund_code"))
        & (F.col("b.subscription_date") < F.col("d.record_date"))
        & F.col("d.payment_date").isNotNull()
        & (F.col("d.payment_date") <= F.col("b.as_of_date"))
    )
    cash = F.col("d.cash_dividend_per_share")
    by_horizon = F.when(F.col("d.payment_date") <= F.col("b.return_60_date"), cash).otherwise(F.lit(0.0))
    return left.join(right, condition, "left").groupBy(*[F.col(f"b.{name}") for name in priced.columns]).agg(
        F.coalesce(F.sum(by_horizon), F.lit(0.0)).alias("cash_dividend_per_share_60_trade_days"),
        F.coalesce(F.sum(cash), F.lit(0.0)).alias("cash_dividend_per_share_to_date"),
    )


def batch_returns(paid: DataFrame) -> DataFrame:
    """Amount, both dividend-inclusive returns, profit flags, profitable amounts and weights.

    ``return = (exit NAV + dividends - entry NAV) / entry NAV``, evaluated in that order;
    profitable means strictly above zero.
    """
    exits = {"60_trade_days": F.col("return_60_unit_nav"), "to_date": F.col("as_of_unit_nav")}
    returned = paid.select(
        "*",
        (F.col("net_subscription_shares") * F.col("entry_unit_nav")).alias("estimated_subscription_amount"),
        *[
            ((exits[period] + F.col(f"cash_dividend_per_share_{period}") - F.col("entry_unit_nav")) / F.col("entry_unit_nav")).alias(
                f"return_{period}"
            )
            for period in PERIODS
        ],
    )
    return returned.select(
        "*",
        *[(F.col(f"return_{period}") > 0).alias(f"profitable_{period}") for period in PERIODS],
        *[
            F.when(F.col(f"return_{period}") > 0, F.col("estimated_subscription_amount")).otherwise(F.lit(0.0)).alias(
                f"profitable_amount_{period}"
            )
            for period in PERIODS
        ],
        *[(F.col("estimated_subscription_amount") * F.col(f"return_{period}")).alias(f"weighted_return_{period}") for period in PERIODS],
    )


def attach_index(batches: DataFrame, universe: DataFrame) -> DataFrame:
    """Fund name and index keys of each batch: a many-to-one lookup on the fund code.

    The map holds one row per fund and is joined by key, so Spark may broadcast it when
    its measured size is under the broadcast limit and shuffle it otherwise.
    """
    return batches.join(universe.select("fund_code", "fund_name", *INDEX_KEYS), "fund_code", "left")


def value_batches(
    net: DataFrame,
    navs: DataFrame,
    dividends: DataFrame,
    universe: DataFrame,
    as_of: Column,
    horizon: int = HORIZON_ROWS,
) -> Batches:
    """Value every batch at the horizon and at the as-of date, dividends included.

    Candidates meet their entry NAV row, take both exits, collect eligible dividends and
    get their returns and index keys.  Splits do not adjust NAVs.  A batch without a NAV
    on its own date is quarantined.
    """
    timeline = nav_timeline(navs, universe, as_of, horizon)
    joined = attach_entry_navs(subscription_candidates(net), timeline)
    priced = exit_navs(joined, as_of)
    valued = attach_index(batch_returns(credit_dividends(priced, dividends)), universe)
    return Batches(valued.select(*BATCH_COLUMNS), credited_dividends(priced, dividends), batches_without_entry_nav(joined))


def credited_dividends(batches: DataFrame, dividends: DataFrame) -> DataFrame:
    """One row per batch and dividend paid to it by the as-of date."""
    return eligible_dividend_events(batches.select("fund_code", "subscription_date", "as_of_date"), dividends)


def eligible_dividend_events(batches: DataFrame, dividends: DataFrame, exit_column: str = "as_of_date") -> DataFrame:
    """Dividends credited to each batch up to its exit date.

    Same fund, ``subscription_date < record_date`` and a non-NULL ``payment_date`` on or
    before the exit.  Subscribing on the record date earns nothing; ex_date plays no part.
    An equi-join on the fund with two residual inequalities: a fund's events are few (at
    most one per record date), so each batch meets only its own fund's handful of events.
    """
    left = batches.alias("b")
    right = dividends.alias("d")
    condition = (
        (F.col("b.fund_code") == F.col("d.fund_code"))
        & (F.col("b.subscription_date") < F.col("d.record_date"))
        & F.col("d.payment_date").isNotNull()
        & (F.col("d.payment_date") <= F.col(f"b.{exit_column}"))
    )
    return left.join(right, condition, "inner").select(
        F.col("b.fund_code").alias("fund_code"),
        *[F.col(f"b.{name}") for name in batches.columns if name != "fund_code"],
        *[F.col(f"d.{name}") for name in ("record_date", "ex_date", "payment_date", "cash_dividend_per_share")],
    )


def index_day_totals(batches: DataFrame) -> DataFrame:
    """Per index and subscription day: amount, profitable and weighted sums, completion."""
    return batches.groupBy(*INDEX_KEYS, "subscription_date").agg(
        F.sum("estimated_subscription_amount").alias("estimated_subscription_amount"),
        F.sum("profitable_amount_60_trade_days").alias("profitable_amount_60_trade_days"),
        F.sum("profitable_amount_to_date").alias("profitable_amount_to_date"),
        F.sum("weighted_return_60_trade_days").alias("weighted_return_sum_60_trade_days"),
        F.sum("weighted_return_to_date").alias("weighted_return_sum_to_date"),
        F.bool_and("completed_60_trade_days").alias("completed_60_trade_days"),
    )


def index_daily_batches(day_totals: DataFrame) -> DataFrame:
    """Index-day returns and flags.

    ``weighted_return`` is the sum of amount times return, ``return`` that sum over the
    day's amount.  The index-day flag uses the weighted return, so it can disagree with per-batch flags.
    """
    columns = [*INDEX_KEYS, "subscription_date", "estimated_subscription_amount"]
    weighted = {
        period: F.try_divide(F.col(f"weighted_return_sum_{period}"), F.col("estimated_subscription_amount")) for period in PERIODS
    }
    return day_totals.select(
        *columns,
        *[F.col(f"weighted_return_sum_{period}").alias(f"weighted_return_{period}") for period in PERIODS],
        "completed_60_trade_days",
        *[weighted[period].alias(f"return_{period}") for period in PERIODS],
        *[(weighted[period] > 0).alias(f"profitable_{period}") for period in PERIODS],
    )


def summed_by_index(rows: DataFrame, universe: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """``sums`` over ``rows`` per index of the map and over all of them (``ALL``), 0 without rows.

    Both levels come from one grouping-sets aggregate, so ``rows`` are read once; it is then
    left-joined onto the index list plus the ``ALL`` key.
    """
    grouped = rows.groupingSets([list(INDEX_KEYS), []], *INDEX_KEYS).agg(*[value.alias(name) for name, value in sums.items()], F.grouping_id().alias("_level"))
    labels = [F.when(F.col("_level") != 0, F.lit(value)).otherwise(F.col(name)).alias(name) for name, value in zip(INDEX_KEYS, ALL_INDEX)]
    total_key = universe.sparkSession.range(1).select(*[F.lit(value).alias(name) for name, value in zip(INDEX_KEYS, ALL_INDEX)])
    keys = index_reference(universe).unionByName(total_key)
    return keys.join(grouped.select(*labels, *sums), list(INDEX_KEYS), "left").fillna(0, list(sums))


def index_summary(day_totals: DataFrame, universe: DataFrame) -> DataFrame:
    """Per index plus an ``ALL`` row: share of subscribed capital in profit.

    Indexes without batches get zeros and NULL ratios.  ``subscription_batches`` counts
    index-days with batches and ``completed_60_trade_day_batches`` those whose batches
    all completed; ``ALL`` sums the index rows and is present even with no batches.
    """
    amounts = ["subscription_amount", "profitable_amount_60_trade_days", "profitable_amount_to_date"]
    counts = {"subscription_batches": F.count(F.lit(1)), "completed_60_trade_day_batches": F.count_if("completed_60_trade_days")}
    totals = {"subscription_amount": F.sum("estimated_subscription_amount"), **{name: F.sum(name) for name in amounts[1:]}}
    both = summed_by_index(day_totals, universe, totals | counts)
    return both.select(
        *INDEX_KEYS,
        *amounts,
        *counts,
        *[
            F.when(F.col("subscription_amount") > 0, F.col(f"profitable_amount_{period}") / F.col("subscription_amount")).alias(
                f"profitable_capital_ratio_{period}"
            )
            for period in PERIODS
        ],
    )


def index_daily_ratios(day_totals: DataFrame) -> DataFrame:
    """Each index-day's profitable amount over the index's whole-period subscriptions.

    An index's daily ratios sum to its summary ratio.  The whole-period total is a window
    over the (small) index-day table, bounded by the number of days per index.
    """
    whole_index = Window.partitionBy("index_code")
    full = F.sum("estimated_subscription_amount").over(whole_index)
    return day_totals.select(
        *INDEX_KEYS,
        "subscription_date",
        F.col("estimated_subscription_amount").alias("subscription_amount"),
        "profitable_amount_60_trade_days",
        "profitable_amount_to_date",
        full.alias("full_period_subscription_amount"),
    ).select(
        "*",
        *[
            F.try_divide(F.col(f"profitable_amount_{period}"), F.col("full_period_subscription_amount")).alias(
                f"profitable_capital_ratio_{period}"
            )
            for period in PERIODS
        ],
    )


def dividend_review(events: DataFrame, universe: DataFrame) -> DataFrame:
    """Per credited dividend event: the fund's name and how many batches received it."""
    per_event = events.groupBy(*DIVIDEND_EVENT_KEY, "cash_dividend_per_share").agg(
        F.count_distinct("subscription_date").alias("credited_batches")
    )
    return per_event.join(universe.select("fund_code", "fund_name"), "fund_code", "left").select(
        "fund_code", "fund_name", "record_date", "ex_date", "payment_date", "cash_dividend_per_share", "credited_batches"
    )


def component_review(universe: DataFrame) -> DataFrame:
    """Per index: number of funds and their names joined by ``、`` in fund-code order."""
    return universe.groupBy(*INDEX_KEYS).agg(
        F.count(F.lit(1)).alias("fund_count"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("fund_code", "fund_name"))), lambda item: item["fund_name"]),
            SPLIT_TYPE_SEPARATOR,
        ).alias("fund_names"),
    )


def entry_date_profit(batches: DataFrame) -> DataFrame:
    """Per subscription date, the money whose batches are in profit on the as-of date."""
    amount, profitable = F.col("estimated_subscription_amount"), F.col("profitable_to_date")
    return (
        batches.groupBy(F.col("subscription_date").alias("entry_date"), F.col("as_of_date").alias("evaluation_date"))
        .agg(
            F.sum(amount).alias("entry_amount"),
            F.sum(F.when(profitable, amount).otherwise(0.0)).alias("profitable_amount"),
            F.count_if(profitable).alias("profitable_batch_count"),
            F.count(F.lit(1)).alias("batch_count"),
        )
        .select(
            F.lit("etf").alias("source"), "entry_date", "evaluation_date", "entry_amount", "profitable_amount",
            F.try_divide("profitable_amount", "entry_amount").alias("profit_ratio"), "profitable_batch_count", "batch_count",
        )
    )


LEAST_GAIN = 1e-9  # per share; less is rounding noise


def _marking_tables(priced: DataFrame, navs: DataFrame, dividends: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Batches, NAVs and paid dividends up to ``as_of`` as positions, prices and payouts."""
    amount = F.col("net_subscription_shares") * F.col("entry_unit_nav")
    positions = priced.select("fund_code", F.col("subscription_date").alias("day"), amount.alias("amount"), F.col("entry_unit_nav").alias("entry_price"))
    prices = navs.where(F.col("trade_date") <= as_of).select("fund_code", F.col("trade_date").alias("day"), F.col("unit_nav").alias("close"))
    payouts = dividends.where(F.col("payment_date") <= as_of).select(
        "fund_code", "record_date", F.col("payment_date").alias("day"), F.col("cash_dividend_per_share").alias("amount")
    )
    return positions, prices, payouts


def holding_period_profit(priced: DataFrame, navs: DataFrame, dividends: DataFrame, as_of: Column) -> DataFrame:
    """For each number of NAV days held, the batches that reached it and those in profit then."""
    positions, prices, payouts = _marking_tables(priced, navs, dividends, as_of)
    return holding_totals(positions, prices, ["fund_code"], gain_above(LEAST_GAIN), payouts)


def held_parts(net: DataFrame) -> DataFrame:
    """(fund_code, subscription_date, held_part): what redemptions left of each subscription.

    Redemptions take a fund's oldest shares first, beginning with those it had on its first
    row.  Counted in shares of that first day, so that splits drop out, a subscription keeps
    what exceeds the redemptions of the whole period when all subscriptions up to it are
    added up.  Less than half a share left is none.
    """
    by_date = Window.partitionBy("fund_code").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    opening = F.col("previous_total_shares").isNull()
    split = net.withColumn("_factor", F.product(F.when(opening, 1.0).otherwise(F.coalesce("split_ratio", F.lit(1.0)))).over(so_far))
    moved = split.withColumn("_moved", F.when(opening, F.col("total_shares")).otherwise(F.col("net_subscription_shares")) / F.col("_factor"))
    entered, redeemed = F.greatest("_moved", F.lit(0.0)), F.greatest(-F.col("_moved"), F.lit(0.0))
    over = F.sum(entered).over(so_far) - F.sum(redeemed).over(whole)
    left = moved.select("*", F.least(entered, F.greatest(over, F.lit(0.0))).alias("_left"), F.last("_factor").over(whole).alias("_last"))
    part = F.when(F.col("_left") * F.col("_last") < 0.5, 0.0).otherwise(F.col("_left") / F.col("_moved"))
    return left.where(~opening & (F.col("_moved") > 0)).select("fund_code", F.col("date").alias("subscription_date"), part.alias("held_part"))


def held_capital_summary(batches: DataFrame, net: DataFrame, universe: DataFrame) -> DataFrame:
    """Per index plus ``ALL``: the subscribed money that is still invested, and its profitable share."""
    held = F.col("estimated_subscription_amount") * F.col("held_part")
    sums = {
        "subscription_amount": F.sum("estimated_subscription_amount"),
        "held_amount": F.sum(held),
        "profitable_held_amount": F.sum(F.when(F.col("profitable_to_date"), held).otherwise(0.0)),
    }
    parts = batches.join(held_parts(net), ["fund_code", "subscription_date"])
    return summed_by_index(parts, universe, sums).select(
        "*",
        F.try_divide("held_amount", "subscription_amount").alias("held_ratio"),
        F.try_divide("profitable_held_amount", "held_amount").alias("profitable_held_ratio"),
    )


def profit_curve(priced: DataFrame, navs: DataFrame, dividends: DataFrame, universe: DataFrame, as_of: Column) -> DataFrame:
    """Per index and day, plus ``ALL``: the share of the money entered so far that is in profit.

    A batch is worth the day's NAV and the dividends paid to it by then.  A fund without a
    NAV on a day leaves both sums, so the entered amount can fall.
    """
    positions, prices, payouts = _marking_tables(priced, navs, dividends, as_of)
    per_fund = position_totals(positions, prices, ["fund_code"], gain_above(LEAST_GAIN), payouts)
    day = "evaluation_date"
    grouped = per_fund.join(universe.select("fund_code", *INDEX_KEYS), "fund_code").groupingSets([[*INDEX_KEYS, day], [day]], *INDEX_KEYS, day).agg(
        *[F.sum(name).alias(name) for name in TOTALS], F.grouping_id().alias("_level")
    )
    return grouped.select(
        *[F.when(F.col("_level") != 0, F.lit(value)).otherwise(F.col(name)).alias(name) for name, value in zip(INDEX_KEYS, ALL_INDEX)],
        day,
        "cumulative_entry_amount",
        "profitable_amount",
        F.try_divide("profitable_amount", "cumulative_entry_amount").alias("profit_ratio"),
        "profitable_batch_count",
        "total_batch_count",
    )


def split_corrected_batches(batches: DataFrame, splits: DataFrame, dividends: DataFrame) -> DataFrame:
    """Batches held over a share split, with ``corrected``: whether they are in profit then.

    One share of the batch has become the product of the splits' ratios by the as-of date,
    and as many as the splits up to the record date gave when a dividend was paid.
    """
    key = ["fund_code", "subscription_date"]
    events = splits.select("fund_code", "split_date", "split_ratio")
    held = F.col("split_date") > F.col("subscription_date")
    factors = (
        batches.select(*key, "as_of_date").join(events, "fund_code").where(held & (F.col("split_date") <= F.col("as_of_date")))
        .groupBy(*key).agg(F.product("split_ratio").alias("_factor"))
    )
    affected = batches.join(factors, key)
    credited = eligible_dividend_events(affected.select(*key, "as_of_date"), dividends).alias("c")
    before_record = (
        (F.col("c.fund_code") == F.col("s.fund_code"))
        & (F.col("s.split_date") > F.col("c.subscription_date"))
        & (F.col("s.split_date") <= F.least("c.record_date", "c.as_of_date"))
    )
    event_key = [F.col(f"c.{name}") for name in (*key, "record_date", "ex_date", "payment_date", "cash_dividend_per_share")]
    cash = (
        credited.join(events.alias("s"), before_record, "left")
        .groupBy(*event_key).agg(F.product(F.coalesce("s.split_ratio", F.lit(1.0))).alias("_shares"))
        .groupBy(*key).agg(F.sum(F.col("cash_dividend_per_share") * F.col("_shares")).alias("_cash"))
    )
    gain = F.col("as_of_unit_nav") * F.col("_factor") + F.coalesce("_cash", F.lit(0.0)) - F.col("entry_unit_nav")
    return affected.join(cash, key, "left").withColumn("corrected", gain > LEAST_GAIN)


def split_corrected_summary(summary: DataFrame, corrected: DataFrame) -> DataFrame:
    """The index summary's profitable share next to the one after correction for splits."""
    amount = F.col("estimated_subscription_amount")
    gained = F.when(F.col("corrected"), amount).otherwise(0.0) - F.when(F.col("profitable_to_date"), amount).otherwise(0.0)
    grouped = corrected.groupingSets([["index_code"], []], "index_code").agg(
        F.sum(amount).alias("_affected"),
        F.count_if(F.col("corrected") != F.col("profitable_to_date")).alias("_changed"),
        F.sum(gained).alias("_gained"),
        F.grouping_id().alias("_level"),
    )
    changes = grouped.select(
        F.when(F.col("_level") != 0, F.lit(ALL_INDEX[0])).otherwise(F.col("index_code")).alias("index_code"), "_affected", "_changed", "_gained"
    )
    profitable = F.col("profitable_amount_to_date") + F.coalesce("_gained", F.lit(0.0))
    return summary.join(changes, "index_code", "left").select(
        *INDEX_KEYS,
        "subscription_amount",
        F.coalesce("_affected", F.lit(0.0)).alias("affected_amount"),
        F.coalesce("_changed", F.lit(0)).cast("long").alias("changed_batches"),
        "profitable_capital_ratio_to_date",
        F.when(F.col("subscription_amount") > 0, profitable / F.col("subscription_amount")).alias("corrected_capital_ratio_to_date"),
    )
