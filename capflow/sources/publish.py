"""All-or-nothing publishing of a group of tables.

Spark's ``overwrite`` deletes the old table before the new one is complete, and several
tables cannot be replaced together.  Instead every run writes its group into a new run
folder and, only after all tables are written, appends one row to a manifest.  Readers
resolve the newest run in the manifest, so a failed or stopped run is invisible and the
previous group stays published.  A rerun with the same inputs publishes a new run with
the same content.  Old runs are left in place for readers still using them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"
RUNS = "runs"


class NothingPublishedError(LookupError):
    """No complete run exists under a target folder."""


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_path(target_dir: str, run_id: str, name: str) -> str:
    return f"{target_dir.rstrip('/')}/{RUNS}/{run_id}/{name}"


def mark_published(spark: SparkSession, target_dir: str, run_id: str, tables: list[str]) -> None:
    """Append a complete run to the manifest: from now on readers see it."""
    marker = spark.createDataFrame(
        [(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), sorted(tables))],
        "run_id string, published_at timestamp, tables array<string>",
    )
    marker.coalesce(1).write.mode("append").json(f"{target_dir.rstrip('/')}/{MANIFEST}")


class RunWriter:
    """Stages the tables of one run; nothing is visible to readers until :meth:`commit`.

    A staged table can be read back with :meth:`stage_and_read`, so later tables of the
    same run are computed from the written rows: their lineage starts at the staged
    files, and a lost executor recomputes from there, not from the raw feeds.
    """

    def __init__(self, spark, target_dir: str, run_id: str | None = None):
        self.spark = spark
        self.target_dir = target_dir.rstrip("/")
        self.run_id = run_id or new_run_id()
        self.tables: list[str] = []

    def stage(self, name: str, frame: DataFrame, sort_within: list[str] | None = None) -> None:
        ordered = frame.sortWithinPartitions(*sort_within) if sort_within else frame
        ordered.write.mode("errorifexists").option("compression", "zstd").parquet(run_path(self.target_dir, self.run_id, name))
        self.tables.append(name)

    def stage_and_read(self, name: str, frame: DataFrame, sort_within: list[str] | None = None) -> DataFrame:
        self.stage(name, frame, sort_within)
        return self.spark.read.parquet(run_path(self.target_dir, self.run_id, name))

    def commit(self) -> str:
        """Append the run to the manifest, making the whole group visible at once."""
        if not self.tables:
            raise ValueError("nothing to publish")
        mark_published(self.spark, self.target_dir, self.run_id, self.tables)
        return self.run_id


def publish_tables(tables: Mapping[str, DataFrame], target_dir: str, run_id: str | None = None, sort_within: Mapping[str, list[str]] | None = None) -> str:
    """Stage every table of the group, then mark the run complete; returns the run id.

    Tables are zstd Parquet.  ``sort_within`` optionally names columns to sort each
    output partition by, for better compression and range pruning.
    """
    if not tables:
        raise ValueError("nothing to publish")
    writer = RunWriter(next(iter(tables.values())).sparkSession, target_dir, run_id)
    for name, frame in tables.items():
        writer.stage(name, frame, (sort_within or {}).get(name))
    return writer.commit()


def published_runs(spark: SparkSession, target_dir: str) -> DataFrame:
    """The manifest: one row per complete run."""
    return spark.read.schema("run_id string, published_at timestamp, tables array<string>").json(
        f"{target_dir.rstrip('/')}/{MANIFEST}"
    )


def latest_run(spark: SparkSession, target_dir: str, table: str | None = None) -> str:
    """Id of the newest complete run (holding ``table`` when given)."""
    try:
        runs = published_runs(spark, target_dir)
    except Exception as error:
        raise NothingPublishedError(f"nothing published under {target_dir}") from error
    if table is not None:
        runs = runs.where(F.array_contains("tables", table))
    row = runs.agg(F.max_by("run_id", F.struct("published_at", "run_id")).alias("run_id")).first()
    if row is None or row["run_id"] is None:
        raise NothingPublishedError(f"nothing published under {target_dir}")
    return row["run_id"]


def read_published(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """The named table of the newest complete run."""
    return spark.read.parquet(run_path(target_dir, latest_run(spark, target_dir, name), name))
