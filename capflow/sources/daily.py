"""Groups of tables kept by day, of which only the days that changed are rewritten.

Every run writes the changed days of all tables into its own folder, then a day list that
names, for each table and day, the run that holds it, and last one row in the manifest.
Readers start from the newest run in the manifest and read each day from the run its list
names, so all tables change together, a failed run changes nothing, and the days that a
correction doesn't touch stay where they are.

The day list also holds a digest of each day's rows.  Comparing digests takes one aggregate
over the new rows; the published rows are read again only for the days that differ.

One run at a time may publish to a folder.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capflow.session import written
from capflow.sources.publish import NothingPublishedError, latest_run, mark_published, new_run_id

DAY_LIST = "_days"
DAY_LIST_SCHEMA = "table_name string, day date, run_id string, rows long, row_bits long, row_sum decimal(38,0)"
DIGEST = ["rows", "row_bits", "row_sum"]
ROWS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class DailyTable:
    """Rows with a non-null ``day`` column, unique per ``day`` and ``keys``."""

    rows: DataFrame
    day: str
    keys: tuple[str, ...]


def _row_hash(columns: list[str], seed: int) -> Column:
    # Hashing skips nulls, so each value goes with a flag that tells where they are.
    return F.xxhash64(F.lit(seed), *[c for name in columns for c in (F.col(name), F.col(name).isNull())])


def day_digests(table: DailyTable) -> DataFrame:
    """(day, rows, row_bits, row_sum): the same for the same rows in any order."""
    columns = sorted(table.rows.columns)
    return table.rows.groupBy(F.col(table.day).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bit_xor(_row_hash(columns, 1)).alias("row_bits"),
        F.sum(_row_hash(columns, 2).cast("decimal(28,0)")).alias("row_sum"),
    )


def _day_list_path(target_dir: str, run_id: str) -> str:
    return f"{target_dir.rstrip('/')}/{DAY_LIST}/{run_id}"


def published_days(spark: SparkSession, target_dir: str) -> DataFrame:
    """The newest run's day list; no rows before the first run."""
    try:
        return spark.read.schema(DAY_LIST_SCHEMA).parquet(_day_list_path(target_dir, latest_run(spark, target_dir)))
    except NothingPublishedError:
        return spark.createDataFrame([], DAY_LIST_SCHEMA)


def _read_days(spark: SparkSession, target_dir: str, name: str, day: str, held: list) -> DataFrame:
    """The rows of (day, run_id) pairs; a filter on the day column reads its folders only."""
    base, runs = f"{target_dir.rstrip('/')}/{name}", {}
    for at, run_id in held:
        runs.setdefault(run_id, []).append(at)
    rows = spark.read.option("basePath", base).parquet(*[f"{base}/run={run_id}" for run_id in sorted(runs)])
    # Folders are listed once per run; which of its days still count is told by the folder names.
    current = reduce(or_, [(F.col("run") == run_id) & F.col(day).isin(days) for run_id, days in runs.items()])
    return rows.withColumn(day, F.col(day).cast("date")).where(current).drop("run")


def read_daily(spark: SparkSession, target_dir: str, name: str, day: str) -> DataFrame:
    """The whole named table as of the newest run."""
    held = published_days(spark, target_dir).where(F.col("table_name") == name).select("day", "run_id").collect()
    if not held:
        raise NothingPublishedError(f"no day of {name} is published under {target_dir}")
    return _read_days(spark, target_dir, name, day, held)


CHANGES_SCHEMA = "table_name string, date date, added_rows long, changed_rows long, removed_rows long"


def row_changes(name: str, table: DailyTable, before: DataFrame) -> DataFrame:
    """Per day, how many keys of ``table`` were added, changed or removed since ``before``."""
    keys = [table.day, *table.keys]
    others = [c for c in table.rows.columns if c not in keys]
    state = lambda rows: rows.select(*keys, F.struct(F.lit(True).alias("held"), *others).alias("state"))
    new, old = state(table.rows).withColumnRenamed("state", "new"), state(before).withColumnRenamed("state", "old")
    kinds = {
        "added_rows": F.col("old").isNull(),
        "changed_rows": F.col("old").isNotNull() & F.col("new").isNotNull() & reduce(or_, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in others], F.lit(False)),
        "removed_rows": F.col("new").isNull(),
    }
    counted = new.join(old, keys, "full").groupBy(F.col(table.day).alias("date")).agg(*[F.count_if(kind).alias(kind_name) for kind_name, kind in kinds.items()])
    return counted.where("added_rows + changed_rows + removed_rows > 0").select(F.lit(name).alias("table_name"), "date", "added_rows", "changed_rows", "removed_rows")


def republish_daily(spark: SparkSession, target_dir: str, tables: Mapping[str, DailyTable]) -> DataFrame:
    """Bring the published group up to ``tables`` and return what changed, per table and day.

    Writes only days whose rows differ from the published ones; days without rows leave the
    list.  If nothing differs, nothing is published.  Tables of the folder that are not in
    ``tables`` stay as they are.
    """
    target_dir, run_id = target_dir.rstrip("/"), new_run_id()
    before = published_days(spark, target_dir)
    tables = {name: DailyTable(written(t.rows, name), t.day, t.keys) for name, t in tables.items()}
    wanted = reduce(DataFrame.unionByName, [day_digests(t).select(F.lit(name).alias("table_name"), "*") for name, t in tables.items()])

    same = reduce(and_, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in DIGEST])
    old = before.where(F.col("table_name").isin(*tables)).select("table_name", "day", F.struct("run_id", *DIGEST).alias("old"))
    compared = wanted.select("table_name", "day", F.struct(*DIGEST).alias("new")).join(old, ["table_name", "day"], "full")
    compared = written(compared.withColumn("same", F.coalesce(same, F.lit(False))), "compared-days")

    # Days only, of which a calendar has few.
    differing = [tuple(r) for r in compared.where("not same").select("table_name", "day", "old.run_id", F.coalesce("new.rows", F.lit(0))).collect()]
    if not differing:
        return spark.createDataFrame([], CHANGES_SCHEMA)
    changes = []
    for name, table in tables.items():
        days = [(day, run, count) for of, day, run, count in differing if of == name]
        if not days:
            continue
        rows = table.rows.where(F.col(table.day).isin([day for day, _, _ in days]))
        if most := max(count for _, _, count in days):
            # A task writes whole days, or a share of a large one.
            share = F.pmod(F.xxhash64(*table.keys), F.lit(most // ROWS_PER_FILE + 1))
            dealt = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), table.day, share)
            dealt.sortWithinPartitions(table.day, *table.keys).write.partitionBy(table.day).parquet(f"{target_dir}/{name}/run={run_id}")
        held = [(day, run) for day, run, _ in days if run]
        earlier = _read_days(spark, target_dir, name, table.day, held) if held else rows.limit(0)
        changes.append(row_changes(name, DailyTable(rows, table.day, table.keys), earlier))

    kept = compared.where("new is not null").select("table_name", "day", F.when(F.col("same"), F.col("old.run_id")).otherwise(run_id).alias("run_id"), "new.*")
    untouched = before.where(~F.col("table_name").isin(*tables))
    kept.unionByName(untouched).coalesce(1).write.parquet(_day_list_path(target_dir, run_id))
    mark_published(spark, target_dir, run_id, [*tables, *[r[0] for r in untouched.select("table_name").distinct().collect()]])
    return reduce(DataFrame.unionByName, changes)

