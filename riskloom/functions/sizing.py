"""Size-checked broadcast joins.

A side is broadcast only after counting it: the count is one cheap aggregate,
and a side above the limit takes the ordinary shuffle join, so a dimension
that grows with the business can never exhaust executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold; 1M narrow rows stay well below the default
# broadcast size limit of 8 GB and within executor memory.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df
