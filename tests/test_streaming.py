"""The overview stream merges newly landed responses into the published store."""

from __future__ import annotations

import datetime as dt
import os

from capflow.sources.publish import read_published
from capflow.streaming.overviews import RESPONSE_SCHEMA, start_overview_stream


def _land(spark, folder, rows):
    spark.createDataFrame(rows, RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_upserts_store(spark, scratch):
    landing, store, checkpoint = (os.path.join(scratch, name) for name in ("landing", "store", "checkpoint"))
    # Made-up overview responses.
    _land(spark, landing, [(1, "510050", "510050", "上证50ETF", "上证50指数", dt.datetime(2026, 1, 1)), (2, "512480", "512480", "", "x", dt.datetime(2026, 1, 1))])
    start_overview_stream(spark, landing, store, checkpoint, available_now=True).awaitTermination()
    first = sorted((r.fund_code, r.fund_name) for r in read_published(spark, store, "overviews").collect())
    assert first == [("510050", "上证50ETF")]
    _land(spark, landing, [(3, "510050", "510050", "上证50ETF华夏", "上证50指数", dt.datetime(2026, 2, 1)), (4, "512480", "512480", "半导体ETF", "中证全指半导体产品与设备指数", dt.datetime(2026, 2, 1))])
    start_overview_stream(spark, landing, store, checkpoint, available_now=True).awaitTermination()
    second = sorted((r.fund_code, r.fund_name) for r in read_published(spark, store, "overviews").collect())
    assert second == [("510050", "上证50ETF华夏"), ("512480", "半导体ETF")]
