"""CSV export of small report tables.

Reports are read by people in spreadsheet tools, so they are written as one sorted file
with a header, and by default with a UTF-8 byte-order mark so Chinese text opens
correctly.  Spark has no ``utf-8-sig`` encoding; the mark is put in front of the first
header name instead.  Use this only for report-sized tables: one file means one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

BYTE_ORDER_MARK = "\ufeff"


def export_csv(frame: DataFrame, path: str, order_by: Sequence[str] | None = None, byte_order_mark: bool = True, mode: str = "overwrite") -> None:
    """Write ``frame`` as a single headed CSV file under ``path``."""
    columns = list(frame.columns)
    single = frame.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    if byte_order_mark and columns:
        single = single.withColumnRenamed(columns[0], BYTE_ORDER_MARK + columns[0])
    single.write.mode(mode).option("header", True).option("encoding", "UTF-8").csv(path)


def read_exported_csv(spark, path: str) -> DataFrame:
    """Read an exported report back as text columns, dropping the byte-order mark."""
    frame = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return frame.toDF(*[name.lstrip(BYTE_ORDER_MARK) for name in frame.columns])
