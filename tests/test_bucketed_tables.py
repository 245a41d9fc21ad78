"""Batches from tables bucketed by fund: the same rows, without a shuffle of shares or NAVs."""

from __future__ import annotations

import re

import pytest

from capflow import jobs


def shuffled_scans(frame) -> list[str]:
    """The file scans below any shuffle in the frame's plan."""
    found, shuffles = [], []
    for line in frame._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(re.match(r"[ :+\-*|]*", line)[0])
        shuffles = [d for d in shuffles if d < depth]
        if re.search(r"\bExchange\b", line):
            shuffles.append(depth)
        if "FileScan" in line and shuffles:
            found.append(line)
    return [scan for scan in found if "total_shares" in scan or "unit_nav" in scan]


@pytest.fixture
def no_chance_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")  # the test's shares and NAVs are above, the fund map below
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_batches_need_no_shuffle_of_shares_or_navs(spark, data_root, scratch, no_chance_broadcasts):
    folder = str(data_root / "sf0.01")
    found = jobs.published_etf_batches(spark, folder, f"{scratch}/inputs")
    plain = jobs.etf_batches(spark, folder)
    assert shuffled_scans(plain)
    assert not shuffled_scans(found)
    assert "SelectedBucketsCount" in found._jdf.queryExecution().executedPlan().toString()
    again = jobs.published_etf_batches(spark, folder, f"{scratch}/inputs")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, again.collect())) == sorted(map(tuple, plain.collect()))
