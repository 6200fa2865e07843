"""Tables kept on shared storage between the steps of one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsentry.session import new_work_dir


def store(df: DataFrame, purpose: str, compression: str = "zstd", schema: StructType | None = None) -> DataFrame:
    """Write `df` once to the shared work folder and continue from the written table.

    Later steps then never repeat the work behind it, whichever executors are
    lost, and Spark plans their joins with the table's real size. `schema` names
    other types that are stored alike, such as vectors.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)


def store_by_key(df: DataFrame, purpose: str, key: str, buckets: int) -> DataFrame:
    """Like `store`, in buckets of a key, so that a later join on it shuffles only the other side.

    Spark keeps buckets for tables of its catalog only. The table's entry there
    is dropped again at once, which leaves its files.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, purpose)
    name = "spark_catalog.default." + path.rsplit("/", 1)[1].replace("-", "_")
    df.write.option("compression", "zstd").option("path", path).bucketBy(buckets, key).saveAsTable(name, format="parquet")
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def part_offsets(df: DataFrame, part: str, size: str) -> DataFrame:
    """One row per part with `base`: the summed `size` of all parts before it.

    The second pass of a two-pass prefix sum. It sees one row per part of the
    input, never the parts' own rows.
    """
    totals = df.groupBy(part).agg(F.sum(size).alias("_total"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("base"))
