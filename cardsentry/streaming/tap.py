"""A raw tap beside the screen: every topic record as text, valid or not.

The tap is its own streaming query with its own checkpoint, so stopping or
failing the screening query does not change what the tap writes. Spark's file
sink writes each micro-batch exactly once. The tap keeps every record that
arrives, in whatever order, and copies of a record are removed when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.session import new_work_dir
from cardsentry.sources.messages import decode_payload, distinct_records
from cardsentry.sources.tables import TableSet
from cardsentry.streaming.screen_stream import read_topic_files


def run_tap(records: DataFrame, root: str, available_now: bool = True):
    """Start writing all records below `root`; returns the StreamingQuery."""
    writer = (decode_payload(records).writeStream.format("parquet").option("path", f"{root}/tap")
              .option("checkpointLocation", f"{root}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_tap(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct record that the tap has written."""
    return distinct_records(spark.read.parquet(f"{root}/tap"))


def raw_stream_tap_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the tap over the topic until caught up and return everything it wrote."""
    root = out_dir or new_work_dir(spark, "tap")
    topic = TableSet(spark, data_dir).path("txn_messages")
    query = run_tap(read_topic_files(spark, topic, max_files_per_trigger), root)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_tap(spark, root)
