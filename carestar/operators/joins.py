"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables at or under this many rows are broadcast to every task. The
# lookups broadcast here are narrow (a key and a few labels), so this bound
# keeps a broadcast to tens of megabytes; code books are far below it, and the
# patient dimension passes it once the data grows.
BROADCAST_MAX_ROWS = 500_000


_checked: dict = {}


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count.

    Beyond the bound the plan is left to Spark, which then shuffles both sides
    (sort-merge join, with AQE able to split skewed keys). The count stops at
    the bound, and its outcome is remembered per plan (tables are immutable
    versions, so one plan always has one size).
    """
    key = (df.semanticHash(), max_rows)
    small = _checked.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _checked[key] = small
    return F.broadcast(df) if small else df
