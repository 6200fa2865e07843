"""Continuous screening of the transaction topic with Structured Streaming.

    topic stream -> parse -> profile and postcode joins -> stateless rules
        -> per-card travel check with state in Spark's state store
        -> card transactions, rejects, profiles with advanced place and time

The rules and the travel check are those of the batch screen, so a stream and
a batch over the same records give the same verdicts. Profiles are read from
the table that the stream was started with, which it never changes, and a
card's place and time from the state store. The stored profile table is only
written: every batch puts the advanced places into the buckets of its cards.

All outputs of a batch are written under its id and replaced if the batch is
repeated. So the checkpoint makes the query restartable at any point.

One card's records of a micro-batch are judged together in one task; bound the
size of a micro-batch (`maxFilesPerTrigger`, `maxOffsetsPerTrigger`) where a
card may hold many of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.config import DEFAULT_RULES, ScreenRules
from cardsentry.operators.geo import attach_coordinates, geo_dimension
from cardsentry.operators.profiles import STORED_COLUMNS, partial_upsert, profile_defaults
from cardsentry.operators.rules import stateless_reason
from cardsentry.plans.screen import card_state
from cardsentry.session import new_work_dir, ship_by_value
from cardsentry.sources.messages import BAD_AMOUNT, BAD_TIME, NULL_CARD, parsed_records
from cardsentry.sources.store import CARD_TRANSACTIONS, SCREEN_LOGS, TableStore
from cardsentry.sources.tables import TableSet
from cardsentry.streaming.card_state import JUDGED, CardScreen, card_group, stream_card_state

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
REJECT_REASONS = [NULL_CARD, BAD_AMOUNT, BAD_TIME]
TOPIC_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

CLASSIFY_COLUMNS = ["partition", "offset", "card_id", "member_id", "amount", "pos_id", "postcode",
                    "txn_ts", "status", "reason"]


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic's records as a stream of Parquet files (a stand-in for a Kafka source).

    With Kafka, use `spark.readStream.format('kafka')` with
    `startingOffsets=earliest`; the columns `partition`, `offset`, `key` and
    `value` have the same meaning.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(exact_glob(path))


def read_topic_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                     max_offsets_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """The topic's records from Kafka, from the earliest offset, as the screen reads them.

    Needs the spark-sql-kafka connector on the classpath. Broker addresses and
    any security settings are parameters; nothing is built in.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select("partition", "offset", F.col("timestamp").alias("msg_ts"), "key", "value")


def exact_glob(path: str) -> str:
    """A glob matching exactly `path`.

    A file stream source watches a directory or a glob; written as a glob,
    a path naming a single file is accepted as well as a folder of files.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def log_rows(verdicts: DataFrame) -> DataFrame:
    """Verdicts on topic records as rows of the card transaction table."""
    record = F.concat_ws(":", F.lit("m"), "partition", "offset")
    return verdicts.select(
        record.alias("record_id"), F.lit("topic").alias("source"), "partition", "offset", "card_id", "member_id", "amount",
        "pos_id", "postcode", F.lit(None).cast("string").alias("transaction_dt"), "txn_ts", "status", "reason")


def judged_records(records: DataFrame, profiles: DataFrame, geo_lines: DataFrame, rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """Verdicts and refusals of a stream of topic records, copies marked `late` where an earlier batch may have judged them.

    profiles: card_id, credit_score, ucl, last_postcode, last_txn_ts; a card without a row is unknown.
    """
    dimension = geo_dimension(geo_lines)
    timed = F.col("last_postcode").isNotNull() & F.col("last_txn_ts").isNotNull()
    known = attach_coordinates(profiles, dimension, "last_postcode", "start_lat", "start_lon").select(
        "card_id", F.coalesce("credit_score", F.lit(0)).alias("credit_score"), F.coalesce("ucl", F.lit(0.0)).alias("ucl"),
        F.lit(True).alias("has_profile"), F.when(timed, F.col("last_postcode")).alias("start_postcode"),
        F.when(timed, F.unix_seconds("last_txn_ts")).alias("start_ts"), "start_lat", "start_lon")
    parsed = parsed_records(records, keep_raw=True)
    joined = parsed.join(known, "card_id", "left").withColumn("has_profile", F.coalesce("has_profile", F.lit(False)))
    ready = attach_coordinates(joined, dimension).select(
        "partition", "offset", F.coalesce("card_id", F.lit(0)).alias("card"), F.col("member_id").cast("string").alias("member_id"),
        "amount", F.col("pos_id").cast("string").alias("pos_id"), "postcode", F.unix_seconds("txn_ts").alias("ts"),
        "raw_value", "lat", "lon", F.coalesce("reject_reason", stateless_reason(rules)).alias("reason"),
        "start_postcode", "start_ts", "start_lat", "start_lon", card_group().alias("card_group"))
    ship_by_value()
    return ready.groupBy("card_group").transformWithStateInPandas(
        CardScreen(float(rules.max_kmh)), JUDGED, "Append", "None")


class BatchWriter:
    """The foreachBatch function: writes one micro-batch's verdicts, rejects and advanced places."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def _without_copies(self, judged: DataFrame, tag: str) -> DataFrame:
        """Drop late records that an earlier batch has written.

        Only the offsets around the late records are looked up. A log's files
        hold one batch each, so Parquet's statistics skip all other batches.
        """
        spans = judged.where("late").groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
        if not spans:
            return judged
        around = reduce(Column.__or__, [(F.col("partition") == s.partition) & F.col("offset").between(s.low, s.high) for s in spans])
        written = [self.store.read_log(name, schema).where(F.col("run").startswith("stream-") & (F.col("run") != tag) & around)
                   .select("partition", "offset") for name, schema in SCREEN_LOGS.items()]
        late = judged.where("late").join(written[0].union(written[1]), ["partition", "offset"], "left_anti")
        return judged.where("not late").unionByName(late)

    def __call__(self, judged: DataFrame, batch_id: int) -> None:
        tag = f"stream-{batch_id}"
        judged = judged.persist()
        fresh = self._without_copies(judged, tag)
        refused = F.col("reason").isin(*REJECT_REASONS)
        try:
            self.store.append("rejects", fresh.where(refused).select("partition", "offset", "raw_value", "reason"), tag)
            verdicts = fresh.where(~refused).select(
                "partition", "offset", "card_id", F.col("member_id").cast("bigint").alias("member_id"), "amount",
                F.col("pos_id").cast("bigint").alias("pos_id"), "postcode", F.timestamp_seconds("ts").alias("txn_ts"),
                "status", "reason", "late")
            self.store.append("card_transactions", log_rows(verdicts), tag)
            advanced = card_state(verdicts.where("not late"), ["partition", "offset"])
            self.store.update("card_lookup", "card_id", advanced.select("card_id", "last_postcode", "last_txn_ts"))
        finally:
            judged.unpersist()


def run_screen(spark: SparkSession, records: DataFrame, profiles: DataFrame, geo_lines: DataFrame, root: str,
               rules: ScreenRules = DEFAULT_RULES, available_now: bool = True):
    """Start the screening query over the tables below `root`; returns the StreamingQuery.

    The stored profile table is written anew at every start: `profiles`, with
    the places and times in the stream's state where it has run before.
    """
    checkpoint, stored = f"{root}/checkpoint", profiles.select(*STORED_COLUMNS)
    store = TableStore(spark, root)
    if store.exists("checkpoint/commits/0"):
        state = stream_card_state(spark, checkpoint).select("card_id", "last_postcode", "last_txn_ts")
        stored = partial_upsert(stored, state, ["last_postcode", "last_txn_ts"]).drop("updated")
    store.write_keyed("card_lookup", "card_id", stored)
    writer = (judged_records(records, profiles, geo_lines, rules).writeStream.foreachBatch(BatchWriter(spark, root))
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()  # the query keeps the settings it was started with
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def screen_topic(spark: SparkSession, topic_path: str, stored_profiles: DataFrame, geo_lines: DataFrame,
                 root: str, rules: ScreenRules = DEFAULT_RULES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Screen the topic files below `topic_path` until caught up; return all verdicts in `root`.

    Running it again with the same `root` resumes from the checkpoint and
    screens only records not yet screened.
    """
    records = read_topic_files(spark, topic_path, max_files_per_trigger)
    query = run_screen(spark, records, stored_profiles, geo_lines, root, rules)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    log = TableStore(spark, root).read_log("card_transactions", CARD_TRANSACTIONS)
    return log.where(F.col("run").startswith("stream-")).select(*CLASSIFY_COLUMNS)


def stream_classify_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Screen the topic as a stream against the stored profile table until caught up.

    Verdicts, rejects and profiles are written below `out_dir` (a new folder
    under the shared checkpoint folder by default), with the stream's
    checkpoint beside them; the returned rows are all verdicts.
    """
    t = TableSet(spark, data_dir)
    root = out_dir or new_work_dir(spark, "stream")
    return screen_topic(spark, t.path("txn_messages"), profile_defaults(t.card_lookup()), t.geo_postcodes(),
                        root, max_files_per_trigger=max_files_per_trigger)
