"""Postcode dimension and geocoding.

The postcode file may list a postcode on several lines and may have lost
leading zeros. The dimension keeps one row per postcode key, taken from the
key's first line even when that line lacks a coordinate. Transactions then
find coordinates by key with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.geo import great_circle_km
from cardsentry.functions.postcode import postcode_key
from cardsentry.operators.joins import bounded_broadcast


def postcode_keys(geo_lines: DataFrame) -> DataFrame:
    """line_no, postcode as stored, and its comparable key."""
    return geo_lines.select("line_no", "postcode", postcode_key("postcode").alias("postcode_key"))


def geo_dimension(geo_lines: DataFrame) -> DataFrame:
    """One row per postcode key: its first line's coordinates and the line count.

    `min_by` over a struct picks the first line's pair in one aggregation with
    map-side partial aggregation, so a postcode repeated on many lines never
    gathers in one task.
    """
    first = F.min_by(F.struct("line_no", "lat", "lon"), "line_no")
    dim = (geo_lines.select(postcode_key("postcode").alias("postcode_key"), "line_no", "lat", "lon")
           .groupBy("postcode_key")
           .agg(first.alias("first"), F.count(F.lit(1)).alias("lines")))
    return dim.select("postcode_key", F.col("first.line_no").alias("first_line_no"),
                      F.col("first.lat").alias("lat"), F.col("first.lon").alias("lon"), "lines")


def attach_coordinates(df: DataFrame, dim: DataFrame, postcode_col: str = "postcode",
                       lat_col: str = "lat", lon_col: str = "lon",
                       max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Left-join each row's postcode to the dimension by key.

    The dimension holds one row per distinct postcode, a size fixed by
    geography rather than by the transaction volume, so it is broadcast after
    a row-count check and the large side is never shuffled for this join.
    """
    key = "_geo_key"
    side = dim.select(F.col("postcode_key").alias(key), F.col("lat").alias(lat_col),
                      F.col("lon").alias(lon_col))
    side = bounded_broadcast(side, max_broadcast_rows)
    keyed = df.withColumn(key, postcode_key(postcode_col))
    return keyed.join(side, on=key, how="left").drop(key)


def geo_conflicts(geo_lines: DataFrame) -> DataFrame:
    """Keys on several lines, with the farthest later line from the first.

    One aggregation finds each key's first line; a join back to the key's
    lines measures every later line's distance, and a second aggregation takes
    the maximum. Both aggregations combine map-side.
    """
    keyed = geo_lines.select(postcode_key("postcode").alias("postcode_key"), "line_no", "lat", "lon")
    firsts = (keyed.groupBy("postcode_key")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.min_by(F.struct("line_no", "lat", "lon"), "line_no").alias("first"))
              .where(F.col("lines") >= 2))
    later = keyed.join(firsts, "postcode_key").where(F.col("line_no") > F.col("first.line_no"))
    shift = great_circle_km(F.col("first.lat"), F.col("first.lon"), F.col("lat"), F.col("lon"))
    shifts = later.groupBy("postcode_key").agg(F.max(shift).alias("max_shift_km"))
    return (firsts.join(shifts, "postcode_key", "left")
            .select("postcode_key", "lines", F.col("first.line_no").alias("first_line_no"),
                    "max_shift_km"))
