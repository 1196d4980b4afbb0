"""Join-strategy helpers: broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a dimension that may be copied to every task.  An
# airport list holds a few thousand rows; 200k rows of a handful of columns
# stay far below Spark's broadcast size limits.
DEFAULT_BROADCAST_ROW_LIMIT = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Counting runs the side's plan once (for a dimension this is a small scan).
    Beyond the limit Spark's own planner chooses the join, normally a
    sort-merge join that shuffles both sides on the key.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
