"""Every job with reference SQL matches DuckDB over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from capflow import jobs
from capflow.plans.sql import available, reference_sql

JOB_FOR = {name: getattr(jobs, name) for name in available() if hasattr(jobs, name)}
JOB_FOR["load_universe"] = jobs.load_universe_job


def _normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.9g}")
    return value


def _duck(folder):
    connection = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            connection.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return connection


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return _duck(small_dir)


@pytest.fixture(scope="module")
def duck_odd(data_root):
    return _duck(str(data_root / "odd"))


def _compare(spark, folder, connection, name):
    frame = JOB_FOR[name](spark, folder)
    got = sorted((tuple(_normal(v) for v in row) for row in frame.collect()), key=repr)
    result = connection.execute(reference_sql(name))
    assert [column[0] for column in result.description] == frame.columns
    want = sorted((tuple(_normal(v) for v in row) for row in result.fetchall()), key=repr)
    assert got == want


@pytest.mark.parametrize("name", sorted(JOB_FOR))
def test_matches_reference_sql(spark, small_dir, duck_small, name):
    _compare(spark, small_dir, duck_small, name)
