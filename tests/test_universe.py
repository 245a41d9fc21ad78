"""The fund map: validation, industry classification, overview store and refresh."""

from __future__ import annotations

import datetime as dt

from capflow.plans import universe

SCHEMA = "index_code string, index_name string, index_order int, fund_code string, fund_name string, tracking_target string"


def _map(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_valid_map_is_trimmed(spark):
    loaded = universe.load_universe(_map(spark, [("000016 ", "上证50 ", 1, " 510050", "a", "t"), ("000300", "沪深300", 2, "510300", "b", "t")]))
    assert sorted((r.index_code, r.index_name, r.fund_code) for r in loaded.rows.collect()) == [("000016", "上证50", "510050"), ("000300", "沪深300", "510300")]
    assert loaded.quarantine.count() == 0


def test_map_rejections(spark):
    cases = {
        "duplicate_fund_code": [("A", "a", 1, "510050", "x", "t"), ("A", "a", 1, "510050", "y", "t")],
        "conflicting_index_code": [("A", "a", 1, "510050", "x", "t"), ("A", "b", 1, "510300", "y", "t")],
        "bad_fund_code": [("A", "a", 1, "51005", "x", "t")],
        "null_or_blank_cell": [("A", "a", 1, "510050", " ", "t")],
    }
    for rule, rows in cases.items():
        loaded = universe.load_universe(_map(spark, rows))
        assert loaded.rows.count() == 0
        assert rule in {r.rule for r in loaded.quarantine.collect()}
    empty = universe.load_universe(spark.createDataFrame([], SCHEMA))
    assert [r.rule for r in empty.quarantine.collect()] == ["empty"]


def _profiles(spark, rows):
    return spark.createDataFrame(rows, "fund_code string, fund_name string, tracking_target string")


def test_each_rule_finds_its_keyword_and_respects_its_exclusions(spark):
    """Profiles are made from the rule list itself: keyword alone, then with each excluded word."""
    rows, expected = [], {}
    for i, (code, _, _, keyword, exclusions) in enumerate(universe.INDUSTRY_RULES):
        rows.append((f"56{i:02d}00", "made up", f"示例{keyword}主题"))
        expected[f"56{i:02d}00"] = code
        rows += [(f"56{i:02d}{j:02d}", "made up", f"{word}{keyword}主题") for j, word in enumerate(exclusions, 1)]
    mapped = spark.createDataFrame([("560000",)], "fund_code string")
    found = universe.classify_industries(_profiles(spark, rows), mapped).rows.collect()
    del expected["560000"]
    assert {r.fund_code: r.index_code for r in found} == expected


def test_target_of_two_industries_is_listed_with_both_names(spark):
    first, second = universe.INDUSTRY_RULES[1], universe.INDUSTRY_RULES[2]
    profiles = _profiles(spark, [("560001", "both", f"{second[3]}与{first[3]}"), ("560002", "one", first[3])])
    listed = universe.ambiguous_targets(profiles).collect()
    assert [(r.fund_code, r.industries) for r in listed] == [("560001", f"{first[1]}、{second[1]}")]
    nothing_mapped = spark.createDataFrame([], "fund_code string")
    assert [r.fund_code for r in universe.classify_industries(profiles, nothing_mapped).rows.collect()] == ["560002"]


def test_candidates_of_exchanges_with_different_last_days(spark):
    """A fund that left before its exchange's last day is no candidate, whatever the other exchange does."""
    listed = {"SSE": {"560010": (1, 2, 3), "560011": (1, 2), "560012": (3,)}, "SZSE": {"160010": (1,), "160011": (1, 2)}}
    rows = [(e, fund, dt.date(2025, 3, d), 10.0) for e, funds in listed.items() for fund, on in funds.items() for d in on]
    shares = spark.createDataFrame(rows, "exchange string, fund_code string, date date, total_shares double")
    assert {r.fund_code for r in universe.candidate_codes(shares).collect()} == {"560010", "560012", "160011"}


def test_upsert_keeps_old_rows_and_takes_newer(spark):
    schema = "fund_code string, fund_name string, tracking_target string, fetched_at timestamp"
    store = spark.createDataFrame([("510050", "old", "t0", dt.datetime(2026, 1, 1)), ("159915", "keep", "t", dt.datetime(2026, 1, 1))], schema)
    profiles = spark.createDataFrame(
        [("510050", "new", "t1", dt.datetime(2026, 2, 1)), ("159915", "same", "t", dt.datetime(2026, 1, 1)), ("512480", "fresh", "t2", dt.datetime(2026, 2, 1)), ("588000", "not a candidate", "t3", dt.datetime(2026, 2, 1))],
        schema,
    )
    candidates = spark.createDataFrame([("512480",), ("510050",)], "fund_code string")
    merged = universe.upsert_overviews(store, profiles, candidates)
    rows = sorted((r.fund_code, r.fund_name) for r in merged.collect())
    assert rows == [("159915", "keep"), ("510050", "new"), ("512480", "fresh")]
    again = universe.upsert_overviews(merged, profiles, candidates)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_rebuilt_map_replaces_industry_groups_and_refreshes_targets(spark):
    """Curated funds take the stored target; an industry fund not classified again leaves the map."""
    code, name, order, keyword, _ = universe.INDUSTRY_RULES[0]
    existing = _map(spark, [("C1", "Curated", 1, "560020", "kept", "before"), (code, name, order, "560021", "leaves", "before")])
    store = _profiles(spark, [("560020", "kept", "after"), ("560022", "joins", keyword), ("560021", "leaves", "no keyword")])
    classified = universe.classify_industries(store, universe.curated_base(existing)).rows
    rebuilt = universe.rebuild_universe(existing, store, classified).rows.collect()
    assert {(r.fund_code, r.index_code, r.tracking_target) for r in rebuilt} == {("560020", "C1", "after"), ("560022", code, keyword)}
    without_profile = universe.rebuild_universe(existing, store.where("fund_code <> '560020'"), classified)
    assert without_profile.rows.count() == 0 and without_profile.quarantine.first().rule == "missing_overview"
