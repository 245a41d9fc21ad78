"""Keep one row per key by arrival order.

Written as an aggregate, not a ranking window: ``max_by`` over a struct of the other
columns is combined map-side, so a key delivered many times (a hot group of repeats)
collapses before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types a hash aggregate can keep in its fixed-width buffer.
FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DateType, T.TimestampType)


def keep_last(frame: DataFrame, keys: Sequence[str], order: str | Sequence[str] = "ingest_seq") -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` value(s).

    ``order`` may name several columns, compared in turn, which must be unique within a key
    (an arrival sequence).  The order columns are kept.

    When the order and every kept column are fixed-width, each column is picked on its own
    (the unique order makes them come from the same row) and the aggregate runs hashed;
    otherwise the columns travel together as one struct through a sort-based aggregate.
    """
    keys = list(keys)
    order_columns = [order] if isinstance(order, str) else list(order)
    rest = [name for name in frame.columns if name not in keys]
    types = {field.name: field.dataType for field in frame.schema.fields}
    if len(order_columns) == 1 and all(isinstance(types[name], FIXED_WIDTH) for name in rest):
        order_key = F.col(order_columns[0])
        picked = frame.groupBy(*keys).agg(
            *[(F.max(order_key) if name == order_columns[0] else F.max_by(F.col(name), order_key)).alias(name) for name in rest]
        )
        return picked.select(*frame.columns)
    order_key = F.struct(*order_columns) if len(order_columns) > 1 else F.col(order_columns[0])
    picked = frame.groupBy(*keys).agg(F.max_by(F.struct(*rest), order_key).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{name}").alias(name) for name in rest]).select(*frame.columns)
