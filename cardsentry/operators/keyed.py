"""Keyed-table work: cell encoding, ingestion and repeated payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.sources.messages import distinct_records

CELL_FAMILY = "cf:"


def utc_text(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of an instant in UTC, whatever the session time zone.

    Built from epoch seconds (a day count and a time of day), so neither the
    session zone nor daylight-saving changes can shift it.
    """
    secs = F.unix_seconds(ts)
    days = F.floor(secs / F.lit(86400))
    tod = secs - days * F.lit(86400)
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))

    def two(x):
        return F.lpad(x.cast("bigint").cast("string"), 2, "0")

    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), two(F.floor(tod / 3600)), F.lit(":"),
                    two(F.floor((tod % 3600) / 60)), F.lit(":"), two(tod % 60))


def _as_text(df: DataFrame, name: str):
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return utc_text(col)
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def encode_cells(df: DataFrame, key: str) -> DataFrame:
    """A text row key plus a map of 'cf:<column>' to the value as text.

    Every column, the key included, becomes a cell; a null value gives no
    cell rather than a placeholder text.
    """
    entries = F.array(*[F.struct(F.lit(CELL_FAMILY + c.lower()).alias("k"), _as_text(df, c).alias("v"))
                        for c in df.columns])
    present = F.filter(entries, lambda e: e["v"].isNotNull())
    return df.select(F.col(key).cast("string").alias("row_key"), F.map_from_entries(present).alias("cells"))


def db_ingest(card_member: DataFrame, member_score: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cards with every column, members with only their score, rows read per table)."""
    cards = card_member
    members = member_score.select("member_id", F.col("score").alias("credit_score"))
    report = (card_member.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit("card_member").alias("table"), "rows_read")
              .unionByName(member_score.agg(F.count(F.lit(1)).alias("rows_read"))
                           .select(F.lit("member_score").alias("table"), "rows_read")))
    return cards, members, report


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Records whose payload equals, byte for byte, that of a record arriving earlier.

    Payloads are replaced by their SHA-256 digest and length before anything
    is shuffled, so a record moves the same few bytes however long it is.
    One aggregation finds each payload's first record and copy count; a
    join then lists the later copies. A payload repeated very often (say, the
    same junk text) is still one aggregation group, combined map-side.
    """
    keyed = distinct_records(messages.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.sha2("value", 256).alias("_digest"), F.length("value").alias("_len")))
    groups = (keyed.groupBy("_digest", "_len")
              .agg(F.min(F.struct("partition", "offset")).alias("_first"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    later = keyed.join(groups, ["_digest", "_len"])
    later = later.where(F.struct("partition", "offset") != F.col("_first"))
    return later.select("partition", "offset", F.col("_first.partition").alias("first_partition"),
                        F.col("_first.offset").alias("first_offset"), "copies")
