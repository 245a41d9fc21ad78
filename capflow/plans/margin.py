"""Margin-financing profitability: a fixed first-day sample marked to market.

The sample is the smallest set of securities whose purchases reach a share (default
80%) of the first day's positive margin purchases, ranked by amount.  It never changes.
Every later margin purchase of a sample security becomes a position at that day's
average traded price, and each trading day reports the share of the money entered so far
that is in profit.

Plan shape:

* The first day is a single date, resolved with one small action so the day slice is a
  pushed-down filter.
* Ranking the day slice by amount uses a range-partitioned running total
  (:mod:`capflow.operators.prefix`), not a window without partitions.
* The ranked first day is written once to the shared checkpoint folder; the sample, its
  summary, prices and entries all read those rows.
* The sample's paired prices are written once when an output reads them twice (entries
  and the valuation both need them), so the bars are scanned once.
* The profit curve compares a security's positions with blocks of its price days
  (:mod:`capflow.operators.marking`) instead of joining positions to every later price.
"""

from __future__ import annotations

import copy
import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from capflow.functions.parsing import (
    lenient_date,
    lenient_number,
    security_type_label,
    security_type_order,
    symbol_code,
    symbol_exchange,
)
from capflow.operators.marking import TOTALS, holding_totals, position_totals
from capflow.operators.prefix import global_rank_and_running_sum
from capflow.session import materialize

DEFAULT_THRESHOLD = 0.8
SAMPLE_KEY = ["exchange", "security_code"]
RANKS_PER_STRETCH = 10_000
# Money is summed as an exact decimal so totals do not depend on partitioning.
MONEY = "decimal(38,6)"
TOTAL_TYPE = ("total", "总体", -1)


def check_threshold(threshold: float) -> float:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    return float(threshold)


def first_day(margin: DataFrame) -> dt.date | None:
    """The earliest trade date of the margin table, before any filter (one small action)."""
    return margin.agg(F.min("trade_date").alias("day")).first()["day"]


def rank_first_day(margin: DataFrame, day: dt.date | None) -> DataFrame:
    """The first day's positive purchases ranked by amount, with running totals.

    Ties keep the order of exchange, then security code.  ``cumulative_ratio`` is the
    running amount over the day's positive total.
    """
    day_rows = margin.where((F.col("trade_date") == F.lit(day)) & (F.col("financing_buy_amount") > 0)).select(
        "trade_date", "exchange", "security_code", "security_name", "financing_buy_amount",
        F.col("financing_buy_amount").cast(MONEY).alias("_money"),
    )
    order = [F.col("financing_buy_amount").desc(), F.col("exchange").asc(), F.col("security_code").asc()]
    ranked = global_rank_and_running_sum(day_rows, order, "_money", sum_name="_running")
    day_total = day_rows.agg(F.sum("_money")).scalar()
    return ranked.select(
        "trade_date",
        "exchange",
        "security_code",
        "security_name",
        "financing_buy_amount",
        F.col("rank").cast("long").alias("rank"),
        F.col("_running").cast("double").alias("cumulative_amount"),
        (F.col("_running").cast("double") / day_total.cast("double")).alias("cumulative_ratio"),
        (F.col("_running") - F.col("_money")).alias("_before"),
        day_total.alias("_day_total"),
    )


def select_sample(ranked: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The shortest ranked prefix whose running ratio reaches ``threshold``, crossing row included.

    A row belongs when the running ratio *before* it is still below the threshold.
    """
    threshold = check_threshold(threshold)
    before_ratio = F.col("_before").cast("double") / F.col("_day_total").cast("double")
    return ranked.where(before_ratio < F.lit(threshold))


def annotate_types(sample: DataFrame, master: DataFrame) -> DataFrame:
    """Attach security type, display label and order, and the rank within type.

    Unmatched securities are ``unknown``.  The rank within a type orders by amount, ties
    in overall rank order.
    """
    typed = sample.join(master.select(*SAMPLE_KEY, "security_type"), SAMPLE_KEY, "left").withColumn(
        "security_type", F.coalesce(F.col("security_type"), F.lit("unknown"))
    )
    # Most securities are stocks.  Ranks are counted within stretches of the overall rank
    # and the stretches before are added, so that no type has to fit into one task.
    typed = typed.withColumn("_stretch", F.floor((F.col("rank") - 1) / RANKS_PER_STRETCH))
    stretch = ["security_type", "_stretch"]
    before = Window.partitionBy("security_type").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = typed.groupBy(*stretch).agg(F.count(F.lit(1)).alias("_count")).select(*stretch, F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before_stretch"))
    in_stretch = F.row_number().over(Window.partitionBy(*stretch).orderBy("rank"))
    return typed.withColumn("_in_stretch", in_stretch).join(counts, stretch).select(
        "trade_date",
        "exchange",
        "security_code",
        "security_name",
        "financing_buy_amount",
        "rank",
        "cumulative_amount",
        "cumulative_ratio",
        "security_type",
        security_type_label("security_type").alias("security_type_name"),
        security_type_order("security_type").alias("security_type_order"),
        (F.col("_before_stretch") + F.col("_in_stretch")).cast("long").alias("type_rank"),
    )


def sample_summary(sample: DataFrame, ranked: DataFrame) -> DataFrame:
    """Sample size, amount, and that amount's share of the first day's positive total."""
    day_total = ranked.agg(F.sum(F.col("financing_buy_amount").cast(MONEY))).scalar()
    return sample.agg(
        F.count(F.lit(1)).alias("security_count"),
        F.sum(F.col("financing_buy_amount").cast(MONEY)).alias("_amount"),
    ).select(
        "security_count",
        F.col("_amount").cast("double").alias("financing_buy_amount"),
        (F.col("_amount").cast("double") / day_total.cast("double")).alias("amount_ratio"),
    )


def security_type_rollup(sample: DataFrame, base_date: dt.date | None) -> DataFrame:
    """Per type in the sample plus a leading total row (order -1, ``total``, 总体, ratio 1)."""
    keys = ["security_type_order", "security_type", "security_type_name"]
    sample_total = sample.agg(F.sum(F.col("financing_buy_amount").cast(MONEY))).scalar()
    grouped = sample.groupingSets([keys, []], *keys).agg(
        F.count(F.lit(1)).alias("security_count"),
        F.sum(F.col("financing_buy_amount").cast(MONEY)).alias("_amount"),
        F.grouping_id().alias("_level"),
    )
    is_total = F.col("_level") > 0
    return grouped.select(
        F.lit(base_date).cast("date").alias("base_date"),
        F.when(is_total, F.lit(TOTAL_TYPE[2])).otherwise(F.col("security_type_order")).cast("int").alias("security_type_order"),
        F.when(is_total, F.lit(TOTAL_TYPE[0])).otherwise(F.col("security_type")).alias("security_type"),
        F.when(is_total, F.lit(TOTAL_TYPE[1])).otherwise(F.col("security_type_name")).alias("security_type_name"),
        F.col("security_count").cast("long").alias("security_count"),
        F.col("_amount").cast("double").alias("financing_buy_amount"),
        F.when(is_total, F.lit(1.0)).otherwise(F.col("_amount").cast("double") / sample_total.cast("double")).alias(
            "sample_amount_ratio"
        ),
    )


def security_type_summary(sample: DataFrame) -> DataFrame:
    """Per type: count, amount and share of the sample total (no total row)."""
    return security_type_rollup(sample, None).where(F.col("security_type_order") >= 0).drop("base_date")


def sample_keys(sample: DataFrame) -> DataFrame:
    """Distinct (exchange, security_code) of the sample."""
    return sample.select(*SAMPLE_KEY).distinct()


def sample_coverage(margin: DataFrame, sample: DataFrame) -> DataFrame:
    """Per trade date: market purchases, sample purchases, active sample codes, coverage.

    Active codes count distinct security codes without the exchange, zero amounts
    included.  Coverage is NULL when the day's market total is 0; days without sample
    rows give zeros.
    """
    flagged = margin.join(sample_keys(sample).withColumn("_in_sample", F.lit(True)), SAMPLE_KEY, "left")
    in_sample = F.coalesce(F.col("_in_sample"), F.lit(False))
    money = F.col("financing_buy_amount").cast(MONEY)
    daily = flagged.groupBy("trade_date").agg(
        F.sum(money).alias("_all"),
        F.coalesce(F.sum(F.when(in_sample, money)), F.lit(0).cast(MONEY)).alias("_sample"),
        F.count_distinct(F.when(in_sample, F.col("security_code"))).alias("sample_active_count"),
    )
    all_amount = F.col("_all").cast("double")
    return daily.select(
        "trade_date",
        all_amount.alias("all_margin_purchase"),
        F.col("_sample").cast("double").alias("sample_margin_purchase"),
        F.col("sample_active_count").cast("long").alias("sample_active_count"),
        F.when(all_amount != 0, F.col("_sample").cast("double") / all_amount).alias("sample_coverage"),
    )


def sample_drift(margin: DataFrame, sample: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per trade date, the overlap of ``sample`` with the sample chosen on that day alone.

    ``kept_ratio`` counts securities, ``kept_amount_ratio`` weighs them by the day's
    purchases.  The window of a day is bounded by the number of listed securities.
    """
    day = Window.partitionBy("trade_date")
    ranked = day.orderBy(F.col("financing_buy_amount").desc(), F.col("exchange").asc(), F.col("security_code").asc())
    money = F.col("financing_buy_amount").cast(MONEY)
    own = (
        margin.where(F.col("financing_buy_amount") > 0)
        .select("trade_date", *SAMPLE_KEY, "financing_buy_amount")
        .withColumn("_before", F.sum(money).over(ranked.rowsBetween(Window.unboundedPreceding, 0)) - money)
        .withColumn("_day_total", F.sum(money).over(day))
    )
    flagged = select_sample(own, threshold).join(sample_keys(sample).withColumn("_kept", F.lit(True)), SAMPLE_KEY, "left")
    daily = flagged.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("day_sample_count"),
        F.count("_kept").alias("kept_count"),
        F.coalesce(F.sum(F.when(F.col("_kept"), money)), F.lit(0).cast(MONEY)).cast("double").alias("_kept_amount"),
        F.sum(money).cast("double").alias("_amount"),
    )
    return daily.select(
        "trade_date",
        "day_sample_count",
        "kept_count",
        (F.col("kept_count") / F.col("day_sample_count")).alias("kept_ratio"),
        (F.col("_kept_amount") / F.col("_amount")).alias("kept_amount_ratio"),
    )


def pair_price_bars(
    bars: DataFrame,
    securities: DataFrame | None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Daily prices of ``securities``: the unadjusted (flag 3) and adjusted (flag 1) bars paired.

    ``close`` comes from the adjusted bar; ``close_unadjusted``, ``volume`` and
    ``amount`` from the unadjusted one.  A day missing from either is dropped.  Exact
    repeats collapse; conflicting repeats of a bar keep the greatest values.

    Bars are narrowed to the securities and years before their text is parsed, and both
    flags of a day meet in one grouped aggregate rather than a self-join.  With
    ``securities`` None every security is paired.
    """
    # Every accepted form of a day starts with the year, so this much reaches the scan.
    if start is not None:
        bars = bars.where(F.col("trade_date") >= F.lit(f"{start.year:04d}"))
    if end is not None:
        bars = bars.where(F.col("trade_date") < F.lit(f"{end.year + 1:04d}"))
    keyed = bars.select(
        symbol_exchange("bs_code").alias("exchange"),
        symbol_code("bs_code").alias("security_code"),
        "trade_date",
        "adjust_flag",
        "close",
        "volume",
        "amount",
    )
    if securities is not None:
        keyed = keyed.join(sample_keys(securities), SAMPLE_KEY, "left_semi")
    parsed = keyed.select(
        *SAMPLE_KEY,
        lenient_date("trade_date").alias("trade_date"),
        "adjust_flag",
        lenient_number("close").alias("close"),
        lenient_number("volume").alias("volume"),
        lenient_number("amount").alias("amount"),
    ).where(F.col("trade_date").isNotNull())
    if start is not None:
        parsed = parsed.where(F.col("trade_date") >= F.lit(start))
    if end is not None:
        parsed = parsed.where(F.col("trade_date") <= F.lit(end))
    flag = F.col("adjust_flag")
    paired = parsed.groupBy("trade_date", *SAMPLE_KEY).agg(
        F.max(F.when(flag == "3", F.struct("close", "volume", "amount"))).alias("raw"),
        F.max(F.when(flag == "1", F.struct("close"))).alias("adjusted"),
    )
    return paired.where(F.col("raw").isNotNull() & F.col("adjusted").isNotNull()).select(
        "trade_date",
        *SAMPLE_KEY,
        F.col("adjusted.close").alias("close"),
        F.col("raw.close").alias("close_unadjusted"),
        F.col("raw.volume").alias("volume"),
        F.col("raw.amount").alias("amount"),
    )


def has_negative_price() -> Column:
    negative = (F.col("close") < 0) | (F.col("close_unadjusted") < 0) | (F.col("volume") < 0) | (F.col("amount") < 0)
    return F.coalesce(negative, F.lit(False))


def price_violations(prices: DataFrame) -> DataFrame:
    """Price rows with a negative close, volume or amount."""
    return prices.where(has_negative_price())


def entry_prices(margin: DataFrame, sample: DataFrame, prices: DataFrame) -> DataFrame:
    """Sample purchases with a same-day entry price.

    Keeps purchases above 0 on days with a price row whose volume and unadjusted close are
    above 0.  ``entry_price = amount / volume * close / close_unadjusted``, the day's
    average traded price on the adjusted scale.
    """
    bought = margin.join(sample_keys(sample), SAMPLE_KEY, "left_semi").where(F.col("financing_buy_amount") > 0)
    priced = bought.join(prices, ["trade_date", *SAMPLE_KEY], "inner").where(
        (F.col("volume") > 0) & (F.col("close_unadjusted") > 0)
    )
    return priced.select(
        "trade_date",
        *SAMPLE_KEY,
        "financing_buy_amount",
        (F.col("amount") / F.col("volume") * F.col("close") / F.col("close_unadjusted")).alias("entry_price"),
    )


def mark_to_market(entries: DataFrame, prices: DataFrame) -> DataFrame:
    """Every entry valued at each price day of its security on or after the entry day.

    ``return = close / entry_price - 1`` (NULL when the entry price is 0); profitable when
    the return is above 0, or when the close is above 0 for a zero entry price.  This is
    the detailed position-by-day table; the daily profit curve is computed without it.
    """
    e = entries.alias("e")
    p = prices.alias("p")
    joined = e.join(
        p,
        (F.col("e.exchange") == F.col("p.exchange"))
        & (F.col("e.security_code") == F.col("p.security_code"))
        & (F.col("p.trade_date") >= F.col("e.trade_date")),
        "inner",
    )
    entry = F.col("e.entry_price")
    close = F.col("p.close")
    ret = F.when(entry != 0, close / entry - 1)
    profitable = F.when(entry == 0, close > 0).otherwise(ret > 0)
    return joined.select(
        F.col("e.trade_date").alias("entry_date"),
        F.col("e.exchange").alias("exchange"),
        F.col("e.security_code").alias("security_code"),
        F.col("p.trade_date").alias("evaluation_date"),
        F.col("e.financing_buy_amount").alias("financing_buy_amount"),
        entry.alias("entry_price"),
        close.alias("close"),
        ret.alias("return"),
        F.coalesce(profitable, F.lit(False)).alias("profitable"),
    )


def entry_date_profit(entries: DataFrame, prices: DataFrame) -> DataFrame:
    """Per entry date, the margin money that is in profit on the latest day with a valued entry.

    Only that day's prices are joined; entries whose security has none then are left out.
    """
    latest = prices.join(sample_keys(entries), SAMPLE_KEY, "left_semi").agg(F.max("trade_date")).scalar()
    amount = F.col("financing_buy_amount")
    return (
        mark_to_market(entries, prices.where(F.col("trade_date") == latest))
        .groupBy("entry_date", "evaluation_date")
        .agg(
            F.sum(amount).alias("entry_amount"),
            F.sum(F.when(F.col("profitable"), amount).otherwise(0.0)).alias("profitable_amount"),
            F.count_if("profitable").alias("profitable_batch_count"),
            F.count(F.lit(1)).alias("batch_count"),
        )
        .select(
            F.lit("margin").alias("source"), "entry_date", "evaluation_date", "entry_amount", "profitable_amount",
            F.try_divide("profitable_amount", "entry_amount").alias("profit_ratio"), "profitable_batch_count", "batch_count",
        )
    )


def holding_period_profit(entries: DataFrame, prices: DataFrame) -> DataFrame:
    """For each number of priced days held, the entries that reached it and those in profit then."""
    day = F.col("trade_date").alias("day")
    positions = entries.select(*SAMPLE_KEY, day, F.col("financing_buy_amount").alias("amount"), "entry_price")
    return holding_totals(positions, prices.select(*SAMPLE_KEY, day, "close"), SAMPLE_KEY)


def profit_curve(entries: DataFrame, prices: DataFrame) -> DataFrame:
    """Per evaluation day: amount entered so far and still priced, profitable amount, ratio.

    A security without a price that day leaves both sums, so the entered amount can fall.
    """
    day = F.col("trade_date").alias("day")
    positions = entries.select(*SAMPLE_KEY, day, F.col("financing_buy_amount").alias("amount"), "entry_price")
    per_security = position_totals(positions, prices.select(*SAMPLE_KEY, day, "close"), SAMPLE_KEY)
    return per_security.groupBy("evaluation_date").agg(*[F.sum(name).alias(name) for name in TOTALS]).select(
        "evaluation_date",
        "cumulative_entry_amount",
        "profitable_amount",
        F.try_divide(F.col("profitable_amount"), F.col("cumulative_entry_amount")).alias("profit_ratio"),
        F.col("profitable_batch_count").cast("long").alias("profitable_batch_count"),
        F.col("total_batch_count").cast("long").alias("total_batch_count"),
    )


def missing_prices(sample: DataFrame, prices: DataFrame) -> DataFrame:
    """Sample securities without any price row, with the sample's priced and unpriced counts."""
    keys = sample.select(*SAMPLE_KEY).distinct()
    priced_keys = prices.select(*SAMPLE_KEY).distinct()
    unpriced = keys.join(priced_keys, SAMPLE_KEY, "left_anti")
    total = keys.agg(F.count(F.lit(1))).scalar()
    priced = keys.join(priced_keys, SAMPLE_KEY, "left_semi").agg(F.count(F.lit(1))).scalar()
    return unpriced.select(
        *SAMPLE_KEY,
        total.cast("long").alias("sample_total"),
        priced.cast("long").alias("priced"),
        (total - priced).cast("long").alias("unpriced"),
    )


def result_law_breaches(sample: DataFrame, coverage: DataFrame, curve: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per broken law: the sample reaches the threshold and is minimal; coverage and
    profit ratios lie in [0, 1] and are not NULL."""
    reaching = F.col("cumulative_ratio") >= F.lit(threshold)
    sample_laws = sample.agg(
        F.when(F.coalesce(F.max("cumulative_ratio"), F.lit(-1.0)) < F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).alias("reach"),
        F.greatest(F.count_if(reaching) - F.lit(1), F.lit(0)).alias("minimal"),
    )

    def outside(column: str) -> Column:
        return ~F.coalesce(F.col(column).between(0, 1), F.lit(False))

    def law(frame: DataFrame, name: str, count: Column) -> DataFrame:
        return frame.select(F.lit(name).alias("law"), count.cast("long").alias("count"))

    laws = (
        law(sample_laws, "sample_reaches_threshold", F.col("reach"))
        .unionByName(law(sample_laws, "sample_is_minimal", F.col("minimal")))
        .unionByName(law(coverage.agg(F.count_if(outside("sample_coverage")).alias("n")), "sample_coverage_in_unit_interval", F.col("n")))
        .unionByName(law(curve.agg(F.count_if(outside("profit_ratio")).alias("n")), "profit_ratio_in_unit_interval", F.col("n")))
    )
    return laws.where(F.col("count") > 0)


@dataclass
class MarginStudy:
    """Lazy frames of one margin study run over cleaned margin rows, master and bars."""

    margin: DataFrame
    master: DataFrame
    bars: DataFrame
    threshold: float = DEFAULT_THRESHOLD
    price_start: dt.date | None = None
    price_end: dt.date | None = None
    # The first day when already known (for example from the landed feed, whose dates are
    # those of the cleaned table); found from the cleaned rows otherwise.
    base_date: dt.date | None = None

    def __post_init__(self):
        check_threshold(self.threshold)
        if self.base_date is None:
            self.base_date = first_day(self.margin)
        self.ranked = materialize(rank_first_day(self.margin, self.base_date))
        self.selected = select_sample(self.ranked, self.threshold)
        self._derive()

    def _derive(self) -> None:
        """Frames that follow from the selected sample."""
        self.prices = pair_price_bars(self.bars, self.selected, self.price_start, self.price_end)
        self.entries = entry_prices(self.margin, self.selected, self.prices)
        self.__dict__.pop("staged_prices", None)

    def fixed_to(self, sample: DataFrame) -> MarginStudy:
        """The same study with the sample taken from ``sample`` (for example the staged
        sample table of a run), so every later output derives from the written rows."""
        fixed = copy.copy(self)
        fixed.selected = sample
        fixed.sample = sample
        fixed._derive()
        return fixed

    @cached_property
    def sample(self) -> DataFrame:
        return annotate_types(self.selected, self.master)

    @cached_property
    def staged_prices(self) -> DataFrame:
        """The sample's paired prices written once, for outputs that read them twice.

        Negative prices are counted on the way, see :attr:`negative_prices`.
        """
        seen = Observation("price rules")
        stored = materialize(self.prices.observe(seen, F.count_if(has_negative_price()).alias("negative")))
        self._negative_prices = seen.get["negative"]
        return stored

    @property
    def negative_prices(self) -> int:
        """How many of the staged prices have a negative close, volume or amount."""
        self.staged_prices
        return self._negative_prices

    def publish(self, output_dir: str) -> str | None:
        """Publish sample, type roll-up, coverage, missing prices and curve as one run.

        The sample is staged first and the rest is computed from it.  Nothing becomes
        visible when a coverage or profit ratio leaves [0, 1] or the sample breaks its
        laws; the broken laws are returned by :attr:`law_breaches`.
        """
        from capflow.sources.publish import RunWriter

        writer = RunWriter(self.margin.sparkSession, output_dir)
        fixed = self.fixed_to(writer.stage_and_read("sample", self.sample, ["rank"]))
        coverage = writer.stage_and_read("sample_coverage", fixed.coverage, ["trade_date"])
        curve = writer.stage_and_read("profit_ratio", fixed.curve, ["evaluation_date"])
        if result_law_breaches(fixed.selected, coverage, curve, self.threshold).limit(1).count() > 0:
            return None
        writer.stage("security_type_rollup", fixed.type_rollup)
        writer.stage("missing_prices", fixed.missing)
        return writer.commit()

    @property
    def summary(self) -> DataFrame:
        return sample_summary(self.selected, self.ranked)

    @property
    def type_rollup(self) -> DataFrame:
        return security_type_rollup(self.sample, self.base_date)

    @property
    def coverage(self) -> DataFrame:
        return sample_coverage(self.margin, self.selected)

    @property
    def marked(self) -> DataFrame:
        prices = self.staged_prices
        return mark_to_market(entry_prices(self.margin, self.selected, prices), prices)

    @property
    def curve(self) -> DataFrame:
        prices = self.staged_prices
        return profit_curve(entry_prices(self.margin, self.selected, prices), prices)

    @property
    def entry_date_profit(self) -> DataFrame:
        prices = self.staged_prices
        return entry_date_profit(materialize(entry_prices(self.margin, self.selected, prices)), prices)

    @property
    def holding_period_profit(self) -> DataFrame:
        prices = self.staged_prices
        return holding_period_profit(entry_prices(self.margin, self.selected, prices), prices)

    @property
    def missing(self) -> DataFrame:
        return missing_prices(self.selected, self.staged_prices)

    @property
    def law_breaches(self) -> DataFrame:
        return result_law_breaches(self.selected, self.coverage, self.curve, self.threshold)
