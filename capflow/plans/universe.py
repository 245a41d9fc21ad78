"""The curated fund-to-index map: validation, industry classification and refresh."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.functions.codes import SIX_DIGITS, trim_ws
from capflow.operators.dedup import keep_last
from capflow.operators.quality import only_if_clean
from capflow.plans.standardize import Cleaned

UNIVERSE_COLUMNS = ("index_code", "index_name", "index_order", "fund_code", "fund_name", "tracking_target")
INDEX_KEYS = ("index_code", "index_name", "index_order")

# Industry groups regenerated from tracking targets: index code, name, order, the keyword
# the target must contain, and keywords that exclude a match.
INDUSTRY_RULES = (
    ("industry_semiconductor", "半导体", 8, "半导体", ()),
    ("industry_nonferrous", "有色金属", 9, "有色", ()),
    ("industry_power", "电力", 10, "电力", ()),
    ("industry_medicine", "医药", 11, "医药", ("医疗", "创新药", "生物医药")),
)


# The indexes that the study covers: code, name and order.
STUDY_INDEXES = (
    ("000016", "上证50", 1),
    ("000300", "沪深300", 2),
    ("000905", "中证500", 3),
    ("000852", "中证1000", 4),
    ("932000", "中证2000", 5),
    ("H30269", "红利低波", 6),
    ("000688", "科创50", 7),
    *((code, name, order) for code, name, order, _, _ in INDUSTRY_RULES),
)


def universe_profile(universe: DataFrame) -> DataFrame:
    """One row of counts over a trimmed map: rows, blank cells, bad codes, distinct codes,
    distinct index definitions and distinct index codes, names and orders."""
    string_columns = [name for name in UNIVERSE_COLUMNS if name != "index_order"]
    blank_cell = reduce(
        or_, [F.col(name).isNull() | (F.col(name) == "") for name in string_columns], F.col("index_order").isNull()
    )
    return universe.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(blank_cell).alias("blank"),
        F.count_if(~F.coalesce(F.col("fund_code").rlike(SIX_DIGITS), F.lit(True))).alias("bad_code"),
        F.count_distinct("fund_code").alias("codes"),
        F.count_distinct(F.struct(*INDEX_KEYS)).alias("definitions"),
        *[F.count_distinct(name).alias(f"distinct_{name}") for name in INDEX_KEYS],
    )


def profile_is_valid(profile: dict) -> bool:
    """Whether a collected :func:`universe_profile` row passes every rule."""
    definitions = profile["definitions"]
    return (
        profile["rows"] > 0
        and profile["blank"] == 0
        and profile["bad_code"] == 0
        and profile["rows"] == profile["codes"]
        and all(profile[f"distinct_{name}"] == definitions for name in INDEX_KEYS)
    )


def index_set_differences(universe: DataFrame, expected: Iterable[tuple[str, str, int]] = STUDY_INDEXES) -> DataFrame:
    """Index definitions that are only in the trimmed map or only in ``expected``.

    An index with another name or order gives two rows.  Nulls count as values.
    """
    wanted = universe.sparkSession.createDataFrame(list(expected), "index_code string, index_name string, index_order int").distinct()
    tagged = universe.select(*INDEX_KEYS, F.lit(1).alias("_map"), F.lit(0).alias("_expected"))
    both = tagged.unionByName(wanted.select("*", F.lit(0).alias("_map"), F.lit(1).alias("_expected")))
    counted = both.groupBy(*INDEX_KEYS).agg(F.sum("_map").alias("fund_count"), F.max("_expected").alias("_expected"))
    problem = F.when(F.col("fund_count") == 0, "missing").when(F.col("_expected") == 0, "unexpected")
    return counted.select(*INDEX_KEYS, problem.alias("problem"), "fund_count").where("problem is not null")


def universe_violations(universe: DataFrame, expected_indexes: Iterable[tuple[str, str, int]] | None = None) -> DataFrame:
    """Rule breaches of a trimmed map as (rule, count); empty when the map is valid.

    Rules: not empty; no NULL or blank cell; six-digit fund codes, each once; index code,
    name and order one-to-one; and, when given, exactly the expected index set.  All
    rules come from one aggregate pass: a key is one-to-one with the index definition
    when both have the same number of distinct values.
    """
    counts = universe_profile(universe)
    rules = {
        "empty": F.when(F.col("rows") == 0, F.lit(1)),
        "null_or_blank_cell": F.col("blank"),
        "bad_fund_code": F.col("bad_code"),
        "duplicate_fund_code": F.col("rows") - F.col("codes"),
        **{f"conflicting_{name}": F.col("definitions") - F.col(f"distinct_{name}") for name in INDEX_KEYS},
    }
    stack = ", ".join(f"'{name}', cast(c{i} as bigint)" for i, name in enumerate(rules))
    result = (
        counts.select(*[F.coalesce(rule, F.lit(0)).alias(f"c{i}") for i, rule in enumerate(rules.values())])
        .selectExpr(f"stack({len(rules)}, {stack}) as (rule, count)")
        .where(F.col("count") > 0)
    )
    if expected_indexes is not None:
        mismatch = index_set_differences(universe, expected_indexes).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 0)
        result = result.unionByName(mismatch.select(F.lit("unexpected_index_set").alias("rule"), "count"))
    return result


def trim_universe(raw: DataFrame) -> DataFrame:
    """Trim every text cell and type the index order."""
    return raw.select(
        *[
            (F.col(name).try_cast("int") if name == "index_order" else trim_ws(F.col(name))).alias(name)
            for name in UNIVERSE_COLUMNS
        ]
    )


def load_universe(raw: DataFrame, expected_indexes: Iterable[tuple[str, str, int]] | None = None) -> Cleaned:
    """Validated map: every row, trimmed, or no rows at all when any rule is broken.

    The quarantine holds the broken rules as (rule, count).
    """
    trimmed = trim_universe(raw)
    violations = universe_violations(trimmed, expected_indexes)
    return Cleaned(only_if_clean(trimmed, violations), violations)


def read_universe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a map stored as CSV: all text, no inference (``000016`` stays text), exact header.

    Cells may hold commas, doubled quotes and line breaks if they are quoted; an empty cell
    is NULL.  Another header is an error.
    """
    frame = spark.read.csv(path, header=True, encoding="UTF-8", multiLine=True, quote='"', escape='"')
    header = [name.lstrip("\ufeff") for name in frame.columns]
    if header != list(UNIVERSE_COLUMNS):
        raise ValueError(f"universe header must be {', '.join(UNIVERSE_COLUMNS)}, got {', '.join(header)}")
    return frame.toDF(*header)


def index_reference(universe: DataFrame) -> DataFrame:
    return universe.select(*INDEX_KEYS).distinct()


def _matched_industries(profiles: DataFrame, rules) -> DataFrame:
    """Profiles with ``hits``, the industries whose keyword their tracking target has."""
    matches = []
    for code, name, order, keyword, exclusions in rules:
        hit = F.col("tracking_target").contains(keyword)
        for word in exclusions:
            hit = hit & ~F.col("tracking_target").contains(word)
        matches.append(F.when(hit, F.struct(F.lit(code).alias("index_code"), F.lit(name).alias("index_name"), F.lit(order).alias("index_order"))))
    return profiles.select(
        "fund_code", "fund_name", "tracking_target", F.filter(F.array(*matches), lambda m: m.isNotNull()).alias("hits")
    )


def ambiguous_targets(profiles: DataFrame, rules=INDUSTRY_RULES) -> DataFrame:
    """Funds that match several industries, with the industries' names in order."""
    names = F.transform(F.array_sort(F.transform("hits", lambda m: F.struct(m["index_order"], m["index_name"]))), lambda m: m["index_name"])
    return _matched_industries(profiles, rules).where(F.size("hits") > 1).select("fund_code", "fund_name", "tracking_target", F.array_join(names, "、").alias("industries"))


def classify_industries(profiles: DataFrame, mapped_codes: DataFrame, rules=INDUSTRY_RULES) -> Cleaned:
    """Assign industry groups by keyword in each profile's tracking target.

    A target matching two rules is reported and the fund skipped, even if it is already
    mapped; then funds already in the curated groups (``mapped_codes``) are skipped.

    The rule list is a handful of literals, so each rule is one ``contains`` expression
    evaluated per profile row; no join between profiles and rules is needed.
    """
    matched = _matched_industries(profiles, rules)
    ambiguous = matched.where(F.size("hits") > 1)
    single = matched.where(F.size("hits") == 1).join(mapped_codes.select("fund_code"), "fund_code", "left_anti")
    classified = single.select(
        F.col("hits")[0]["index_code"].alias("index_code"),
        F.col("hits")[0]["index_name"].alias("index_name"),
        F.col("hits")[0]["index_order"].alias("index_order"),
        "fund_code",
        "fund_name",
        "tracking_target",
    )
    report = ambiguous.select(
        F.lit("overviews").alias("table_name"),
        F.lit("multiple_industries").alias("reason"),
        F.col("fund_code").alias("key"),
        F.array_join(F.transform("hits", lambda m: m["index_code"]), ",").alias("detail"),
    )
    return Cleaned(classified, report)


def curated_base(universe: DataFrame, rules=INDUSTRY_RULES) -> DataFrame:
    """Rows of the map outside the generated industry groups."""
    industry_codes = [rule[0] for rule in rules]
    return universe.where(~F.col("index_code").isin(industry_codes))


def universe_changes(current: Cleaned, profiles: DataFrame) -> DataFrame:
    """Per fund that a refresh would change: the kind of change, and old and new index and target.

    Funds outside the industry groups keep their index and take their profile's target; the
    industry groups are classified anew.  ``no_profile`` marks a fund that would stop the
    refresh.  A rejected map gives no rows.
    """
    old = current.rows.select("fund_code", F.col("index_code").alias("old_index_code"), F.col("tracking_target").alias("old_tracking_target"))
    curated = curated_base(current.rows)
    kept = curated.select("fund_code", F.col("index_code").alias("new_index_code")).join(
        profiles.select("fund_code", F.col("tracking_target").alias("new_tracking_target")), "fund_code", "left"
    )
    classified = classify_industries(profiles, curated).rows.select(
        "fund_code", F.col("index_code").alias("new_index_code"), F.col("tracking_target").alias("new_tracking_target")
    )
    both = old.join(kept.unionByName(classified), "fund_code", "full")
    no_profile = F.col("new_index_code").isNotNull() & F.col("new_tracking_target").isNull()
    change = (
        F.when(no_profile, "no_profile")
        .when(F.col("old_index_code").isNull(), "added")
        .when(F.col("new_index_code").isNull(), "removed")
        .when(F.col("old_index_code") != F.col("new_index_code"), "moved")
        .when(F.col("old_tracking_target") != F.col("new_tracking_target"), "retargeted")
    )
    changed = both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "fund_code",
        "change",
        "old_index_code",
        F.when(F.col("change") != "no_profile", F.col("new_index_code")).alias("new_index_code"),
        "old_tracking_target",
        "new_tracking_target",
    )
    return only_if_clean(changed, current.quarantine)


def latest_snapshot(shares: DataFrame) -> DataFrame:
    """Clean share rows on each exchange's own latest date.

    The latest date per exchange (one row per exchange) is resolved with one small action;
    the rows are then selected by literal dates, a filter on the cleaning's grouping key
    that reaches the scan, so the second pass reads only those days.
    """
    latest = [row for row in shares.groupBy("exchange").agg(F.max("date").alias("date")).collect() if row["date"] is not None]
    columns = ["exchange", "fund_code", "date", "total_shares"]
    if not latest:
        return shares.select(*columns).limit(0)
    on_latest = F.lit(False)
    for row in latest:
        on_latest = on_latest | (F.col("exchange").eqNullSafe(F.lit(row["exchange"])) & (F.col("date") == F.lit(row["date"])))
    days = sorted({row["date"] for row in latest})
    return shares.where(F.col("date").isin(days)).where(on_latest).select(*columns)


def candidate_codes(shares: DataFrame) -> DataFrame:
    """Distinct fund codes listed on either exchange's latest share date."""
    return latest_snapshot(shares).select("fund_code").where(F.col("fund_code").isNotNull()).distinct()


OVERVIEW_COLUMNS = ["fund_code", "fund_name", "tracking_target", "fetched_at"]


def upsert_overviews(store: DataFrame | None, profiles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge valid profiles into the stored overviews; last wins, nothing is removed.

    Pending codes are candidates absent from the store; their valid profiles are added.
    A stored code keeps its row unless a profile fetched later exists, which replaces it.
    Rerunning with the same inputs gives the same store.  Rows carry ``fetched_at``.
    """
    spark = profiles.sparkSession
    if store is None:
        store = spark.createDataFrame([], "fund_code string, fund_name string, tracking_target string, fetched_at timestamp")
    store = store.select(*OVERVIEW_COLUMNS)
    stored_codes = store.select("fund_code")
    pending = candidates.select("fund_code").distinct().join(stored_codes, "fund_code", "left_anti")
    fresh = profiles.select(*OVERVIEW_COLUMNS).join(pending, "fund_code", "left_semi")
    refreshed = profiles.select(*OVERVIEW_COLUMNS).join(stored_codes, "fund_code", "left_semi")
    # On equal fetch times the stored row stays.
    merged = store.withColumn("_stored", F.lit(1)).unionByName(
        fresh.unionByName(refreshed).withColumn("_stored", F.lit(0))
    )
    return keep_last(merged, ["fund_code"], ["fetched_at", "_stored"]).select(*OVERVIEW_COLUMNS)


def rebuild_universe(universe: DataFrame, store: DataFrame, classified: DataFrame, rules=INDUSTRY_RULES) -> Cleaned:
    """The refreshed map: curated rows with stored targets plus classified industry rows.

    Each curated fund takes its tracking target from the store; a curated fund without a
    stored profile, or a fund code appearing twice, rejects the whole result.
    """
    base = curated_base(universe, rules).select("index_code", "index_name", "index_order", "fund_code", "fund_name")
    refreshed = base.join(store.select("fund_code", "tracking_target"), "fund_code", "left")
    rebuilt = refreshed.select(*UNIVERSE_COLUMNS).unionByName(classified.select(*UNIVERSE_COLUMNS))
    missing = refreshed.where(F.col("tracking_target").isNull())
    violations = (
        missing.agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 0).select(F.lit("missing_overview").alias("rule"), "count")
        .unionByName(
            rebuilt.groupBy("fund_code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 0)
            .select(F.lit("duplicate_fund_code").alias("rule"), "count")
        )
    )
    return Cleaned(only_if_clean(rebuilt, violations), violations)
