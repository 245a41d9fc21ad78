"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and partition counts at
# run time, and skew-join splitting breaks up hot keys.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Partitioning for large inputs, used on a cluster where nothing else is set: shuffles
# start with many partitions and adaptive execution merges them to the advisory size, so a
# partition neither spills nor stays tiny whatever the input volume; scans split files
# into tasks of the same size.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(master: str | None = None, app_name: str = "capflow", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults.

    On a cluster ``master`` stays ``None`` so the launcher decides, and the partitioning
    settings of :data:`CLUSTER_CONF` fill in whatever the launch left unset.  Extra
    settings in ``conf`` override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if master is None:
        for key, value in CLUSTER_CONF.items():
            if key not in (conf or {}) and spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach.  Only when the setting is absent,
    as in a local test session, a fresh folder under the system temporary directory is
    configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"capflow-checkpoints-{uuid.uuid4().hex}")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the session's ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet into the shared folder and continue from the files.

    Later plans restart from the files when executors are lost, read only the columns and
    row groups they need, and Spark knows the table's true size when it picks a join.
    """
    path = shared_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """:func:`written` for intermediate rows that need no name of their own."""
    return written(frame, "rows")
