"""Published tables whose files are dealt out by a key, so that later joins and windows on it need no shuffle.

A table is written once into a fixed number of buckets by the hash of its key, sorted within
each.  Spark skips the exchange below any window, aggregate or join on that key, and two tables
with the same key and number of buckets are joined bucket by bucket.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from capflow.sources.publish import RunWriter, latest_run, run_path

LAYOUT = "_buckets"
LAYOUT_SCHEMA = "table_name string, key string, buckets int, sorted_by array<string>"


def publish_bucketed(tables: dict[str, tuple[DataFrame, list[str]]], target_dir: str, key: str, buckets: int | None = None) -> str:
    """Publish all ``tables`` (rows and the columns to sort by) as one group; returns the run id.

    By default there are as many buckets as shuffle partitions.  A key with more rows than one
    task can sort doesn't suit this layout; a fund has one row a day at most.
    """
    spark = next(iter(tables.values()))[0].sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = RunWriter(spark, target_dir)
    for name, (rows, order) in tables.items():
        scratch = f"bucketed_{uuid.uuid4().hex}"
        # Saving with a path of its own makes an external table: dropping it keeps the files.
        writing = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(*order)
        writing.option("path", run_path(writer.target_dir, writer.run_id, name)).option("compression", "zstd").saveAsTable(scratch)
        spark.sql(f"DROP TABLE {scratch}")
        writer.tables.append(name)
    writer.stage(LAYOUT, spark.createDataFrame([(name, key, buckets, order) for name, (_, order) in tables.items()], LAYOUT_SCHEMA).coalesce(1))
    return writer.commit()


def read_bucketed(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """The newest run's table, with its buckets known to the planner."""
    run_id = latest_run(spark, target_dir, name)
    layout = spark.read.schema(LAYOUT_SCHEMA).parquet(run_path(target_dir, run_id, LAYOUT)).where(f"table_name = '{name}'").first()
    path, scratch = run_path(target_dir, run_id, name), f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in spark.read.parquet(path).schema)
    spark.sql(
        f"CREATE TABLE {scratch} ({columns}) USING parquet CLUSTERED BY ({layout['key']}) "
        f"SORTED BY ({', '.join(layout['sorted_by'])}) INTO {layout['buckets']} BUCKETS LOCATION '{path}'"
    )
    try:
        return spark.table(scratch)
    finally:
        spark.sql(f"DROP TABLE {scratch}")
