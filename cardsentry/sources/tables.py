"""Named Parquet tables in one folder, plus the CSV forms of two inputs.

Every table is read lazily with `spark.read.parquet`, so Catalyst prunes
columns and pushes filters into the scan of whichever job uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.operators.joins import bounded_broadcast

# Headerless postcode file: postcode, latitude, longitude, place, region.
GEO_CSV_SCHEMA = T.StructType([
    T.StructField("postcode", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("place", T.StringType()),
    T.StructField("state", T.StringType()),
])

HISTORY_COLUMNS = ["card_id", "member_id", "amount", "pos_id", "postcode", "transaction_dt", "status"]


class TableSet:
    """The screen's tables stored as `<root>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def geo_postcodes(self) -> DataFrame:
        return self.read("geo_postcodes")

    def card_member(self) -> DataFrame:
        return self.read("card_member")

    def member_score(self) -> DataFrame:
        return self.read("member_score")

    def card_lookup(self) -> DataFrame:
        return self.read("card_lookup")

    def txn_history(self) -> DataFrame:
        return self.read("txn_history")

    def txn_messages(self) -> DataFrame:
        return self.read("txn_messages")


def read_geo_csv(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """Load a headerless postcode CSV with its line number (from 1).

    Line numbers come from the file position, so 'the first matching line'
    stays defined when the file is split across tasks: each split knows its
    byte offset, and rows are numbered in (file, offset, row) order.
    """
    raw = (spark.read.schema(GEO_CSV_SCHEMA).option("header", "false").option("nullValue", null_value).csv(path)
           .withColumn("_file", F.col("_metadata.file_path"))
           .withColumn("_start", F.col("_metadata.file_block_start"))
           .withColumn("_row", F.monotonically_increasing_id()))
    return _number_lines(raw, GEO_CSV_SCHEMA.fieldNames())


def read_history_csv(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """Load a headered history CSV, taking the seven columns by name.

    Values that do not fit their type become null instead of failing the job.
    A field equal to `null_value` (by default an empty field) reads as null;
    spaces inside fields are kept.
    """
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("nullValue", null_value).csv(path))
    typed = raw.select(
        F.col("card_id").try_cast("bigint").alias("card_id"),
        F.col("member_id").try_cast("bigint").alias("member_id"),
        F.col("amount").try_cast("double").alias("amount"),
        F.col("pos_id").try_cast("bigint").alias("pos_id"),
        F.col("postcode").cast("string").alias("postcode"),
        F.col("transaction_dt").cast("string").alias("transaction_dt"),
        F.col("status").cast("string").alias("status"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
    )
    return _number_lines(typed, HISTORY_COLUMNS)


def _number_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """Number rows 1.. in file order without moving the rows.

    Each input split (file, byte start) is counted once; a running sum over
    that small split table gives each split's first line number, and a row's
    number is that base plus its position inside the split (rows of one split
    are contiguous in one task, so the position follows from the row id).
    Only the split table, one row per split, is ever ordered as a whole.
    """
    splits = (df.groupBy("_file", "_start")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")))
    order = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bases = splits.withColumn("_base", F.sum("_n").over(order) - F.col("_n")).drop("_n")
    numbered = df.join(bounded_broadcast(bases, 2_000_000), ["_file", "_start"])
    line_no = (F.col("_base") + (F.col("_row") - F.col("_first")) + 1).cast("bigint")
    return numbered.select(line_no.alias("line_no"), *columns)
