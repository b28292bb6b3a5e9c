"""Join helpers.

``small_side`` broadcasts a dimension only after counting it: below the row
limit it is shipped to every task (no shuffle of the large side); above it
the join falls back to a shuffled sort-merge join, which AQE may still turn
into a broadcast at run time from real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(df) if df.count() <= max_rows else df
