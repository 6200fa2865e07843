"""Per-key ordered operations that stay parallel when one key is very hot.

A window partitioned by key alone sends all rows of a key to one task. These
helpers cut each key's rows into chunks of the ordering column (`span` wide,
so a chunk never holds more than `span` rows when the ordering column is
unique) and finish the work across chunk boundaries with small per-chunk
summaries, so a key holding a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.joins import bounded_broadcast

DEFAULT_SPAN = 1_000_000


def chunked_lag(df: DataFrame, key: str, order: str, cols: list[str], span: int = DEFAULT_SPAN,
                out: str = "prev", max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Add `out`: struct(order, *cols) of the previous row of the same key, or null.

    Within a chunk an ordinary `lag` window does the work; the first row of a
    chunk takes the last row of the key's nearest earlier chunk, found from a
    one-row-per-chunk summary.
    """
    chunk = F.floor(F.col(order) / F.lit(span)).cast("bigint")
    packed = F.struct(order, *cols)
    with_chunk = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(key, "_chunk").orderBy(order)
    local = (with_chunk.withColumn("_local_prev", F.lag(packed).over(w))
             .withColumn("_is_first", F.row_number().over(w) == 1))
    lasts = with_chunk.groupBy(key, "_chunk").agg(F.max_by(packed, F.col(order)).alias("_last"))
    wc = Window.partitionBy(key).orderBy("_chunk")
    carried = lasts.select(key, "_chunk", F.lag("_last").over(wc).alias("_carried"))
    carried = bounded_broadcast(carried, max_broadcast_rows)
    joined = local.join(carried, [key, "_chunk"], "left")
    prev = F.when(F.col("_is_first"), F.col("_carried")).otherwise(F.col("_local_prev"))
    return joined.withColumn(out, prev).drop("_chunk", "_local_prev", "_is_first", "_carried")


def chunked_top_n(df: DataFrame, key: str, order: str, n: int, span: int = DEFAULT_SPAN) -> DataFrame:
    """The n rows with the greatest `order` per key (ties kept in order value).

    Each chunk keeps its own top n first, so the final per-key ranking sees at
    most n rows per chunk.
    """
    with_chunk = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(span)).cast("bigint"))
    wl = Window.partitionBy(key, "_chunk").orderBy(F.col(order).desc())
    local = with_chunk.withColumn("_r", F.row_number().over(wl)).where(F.col("_r") <= n).drop("_r", "_chunk")
    wg = Window.partitionBy(key).orderBy(F.col(order).desc())
    return local.withColumn("_r", F.row_number().over(wg)).where(F.col("_r") <= n).drop("_r")
