"""Join helpers that broadcast a side only behind a counted size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(side: DataFrame, max_rows: int) -> DataFrame:
    """Mark `side` for broadcast when it has at most `max_rows` rows.

    The count runs one cheap job on the (small, column-pruned) side; beyond
    the bound the side is returned unmarked and Spark plans a shuffle join.
    """
    if side.count() <= max_rows:
        return F.broadcast(side)
    return side
