"""Incremental intake of fund overview responses with Structured Streaming.

Overview responses land as Parquet files in a folder over time.  A file-source stream
picks up new files, and each micro-batch is cleaned (latest valid profile per requested
code) and merged into the published overview store with the same upsert the batch job
uses.  The upsert is idempotent, so a micro-batch replayed after a failure publishes the
same store again; the stream's own progress lives in a checkpoint folder under the shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from capflow.plans.standardize import standardize_overviews
from capflow.plans.universe import OVERVIEW_COLUMNS, upsert_overviews
from capflow.session import checkpoint_root
from capflow.sources.publish import NothingPublishedError, publish_tables, read_published

RESPONSE_SCHEMA = (
    "ingest_seq long, requested_code string, fund_code string, fund_name string, "
    "tracking_target string, fetched_at timestamp"
)
STORE_TABLE = "overviews"


def merge_responses(responses: DataFrame, store_dir: str) -> DataFrame:
    """Merge one set of responses into the published store and publish the result.

    Every valid profile in ``responses`` is a candidate: new codes are added and stored
    codes are replaced by later fetches.  Returns the new store.
    """
    spark = responses.sparkSession
    try:
        store = read_published(spark, store_dir, STORE_TABLE)
    except NothingPublishedError:
        store = None
    profiles = standardize_overviews(responses).rows
    merged = upsert_overviews(store, profiles, profiles.select("fund_code")).select(*OVERVIEW_COLUMNS)
    publish_tables({STORE_TABLE: merged}, store_dir)
    return merged


def start_overview_stream(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into the store at ``store_dir``.

    ``available_now`` processes the files present now and stops, for scheduled runs.
    """
    checkpoint_dir = checkpoint_dir or f"{checkpoint_root(spark).rstrip('/')}/overview-stream"
    responses = spark.readStream.schema(RESPONSE_SCHEMA).parquet(landing_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.limit(1).count() > 0:
            merge_responses(batch, store_dir)

    writer = responses.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
