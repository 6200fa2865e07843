"""Reports over the screen's verdicts and the labelled history, for those who watch and tune the screen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry import jobs
from cardsentry.functions.geo import great_circle_km
from cardsentry.functions.labels import clean_label
from cardsentry.functions.postcode import postcode_key
from cardsentry.operators import geo as geo_ops
from cardsentry.operators import profiles as prof_ops
from cardsentry.operators.history import history_reason, history_rows, ucl_from_history
from cardsentry.operators.rules import FRAUD, GENUINE, SCORE, SPEED, TIME_ORDER, UCL, UNKNOWN_CARD
from cardsentry.sources.tables import TableSet

DAY_SECONDS = 86400


def utc_day(ts: str) -> Column:
    """Calendar date of an instant in UTC, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / DAY_SECONDS).cast("int"))


def card_velocity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's daily transactions, their amount, and the share judged fraud by each rule.

    A late transaction counts on the day of its own time, not of its arrival.
    """
    verdicts = jobs.classify_job(spark, data_dir)
    share = lambda reason: F.avg((F.col("reason") == reason).cast("double")).alias(f"{reason}_share")
    return verdicts.groupBy("card_id", utc_day("txn_ts").alias("day")).agg(
        F.count("*").alias("records"), F.sum("amount").alias("amount_sum"),
        *[share(reason) for reason in (UNKNOWN_CARD, UCL, SCORE, TIME_ORDER, SPEED)])


def last_on_other_card(rows: DataFrame) -> DataFrame:
    """Add `other`: the member's last row before this one that is on another card.

    rows: member_id, card_id, txn_ts, partition, offset and what `other` is to
    carry. A member's rows are compared day by day, and what earlier days
    contribute comes from two rows a day, so a busy member spreads over tasks.
    """
    row, key = F.struct(*rows.columns), ["txn_ts", "partition", "offset"]

    def compared(rows: DataFrame, *keys: str) -> DataFrame:
        """The row before a run of one card is the answer for the whole run."""
        order = Window.partitionBy(*keys).orderBy(*key)
        before = F.lag("row").over(order)
        begins = F.when(before["card_id"] != F.col("card_id"), before)
        other = F.last("begins", ignorenulls=True).over(order)
        return rows.withColumn("begins", begins).withColumn("other", other).drop("begins")

    dated = compared(rows.withColumn("row", row).withColumn("day", F.floor(F.unix_seconds("txn_ts") / DAY_SECONDS)),
                     "member_id", "day")
    last = dated.groupBy("member_id", "day").agg(F.max_by(F.struct("row", "other"), F.struct(*key)).alias("last"))
    two = last.select("day", F.explode(F.array("last.row", "last.other")).alias("row")).where("row is not null")
    chain = compared(two.select("row.*", "row", "day"), "member_id")
    ends = chain.groupBy("member_id", "day").agg(F.max_by(F.struct("row", "other"), F.struct(*key)).alias("end"))
    days = Window.partitionBy("member_id").orderBy("day")
    carried = ends.select("member_id", "day", F.lag("end").over(days).alias("carried"))
    joined = dated.join(carried, ["member_id", "day"], "left")
    earlier = F.when(F.col("carried.row.card_id") != F.col("card_id"), F.col("carried.row")).otherwise(F.col("carried.other"))
    return joined.select(*rows.columns, F.coalesce("other", earlier).alias("other"))


def member_travel_conflicts_job(spark: SparkSession, data_dir: str, max_kmh: float = 500.0) -> DataFrame:
    """Genuine transactions too far from the member's last one on another card for the time between them.

    The screen checks each card alone, so it cannot see these.
    """
    t = TableSet(spark, data_dir)
    genuine = jobs.classify_job(spark, data_dir).where(F.col("status") == GENUINE)
    cards = t.card_member().select("card_id", "member_id")
    rows = genuine.select("partition", "offset", "card_id", "postcode", "txn_ts").join(cards, "card_id")
    located = geo_ops.attach_coordinates(rows, geo_ops.geo_dimension(t.geo_postcodes()))
    pairs = last_on_other_card(located.drop("postcode"))
    km = great_circle_km(F.col("other.lat"), F.col("other.lon"), F.col("lat"), F.col("lon"))
    hours = (F.unix_seconds("txn_ts") - F.unix_seconds("other.txn_ts")) / F.lit(3600.0)
    moved = (F.col("lat") != F.col("other.lat")) | (F.col("lon") != F.col("other.lon"))
    found = pairs.where(moved).select(
        "partition", "offset", "member_id", "card_id", F.col("other.partition").alias("other_partition"),
        F.col("other.offset").alias("other_offset"), F.col("other.card_id").alias("other_card_id"),
        km.alias("km"), hours.alias("hours"))
    return found.where(F.col("km") > F.lit(float(max_kmh)) * F.col("hours"))


def _labelled_lines(t: TableSet) -> DataFrame:
    """History lines that can serve as labelled transactions, with their clean label."""
    checked = history_rows(t.txn_history()).where(history_reason().isNull())
    return checked.withColumn("label", clean_label("status"))


def common_purchase_points_job(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """For each place, how many of the cards used there had fraud within `days` days after.

    A card's next fraud is found day by day, and later days contribute only
    their first one, so a busy card spreads over tasks.
    """
    lines = _labelled_lines(TableSet(spark, data_dir)).select(
        "card_id", "label", postcode_key("postcode").alias("postcode_key"), F.unix_seconds("txn_ts").alias("ts"))
    fraud = F.when(F.col("label") == FRAUD, F.col("ts"))
    dated = lines.withColumn("day", F.floor(F.col("ts") / DAY_SECONDS)).withColumn("fraud", fraud)
    later_that_day = Window.partitionBy("card_id", "day").orderBy(-F.col("ts")).rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("card_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    following = dated.groupBy("card_id", "day").agg(F.min("fraud").alias("first")).select(
        "card_id", "day", F.min("first").over(later_days).alias("following"))
    uses = (dated.withColumn("next", F.min("fraud").over(later_that_day)).where(F.col("label") == GENUINE)
            .where("postcode_key is not null").join(following, ["card_id", "day"]))
    hit = F.coalesce(F.coalesce("next", "following") - F.col("ts") <= days * DAY_SECONDS, F.lit(False))
    cards = uses.groupBy("postcode_key", "card_id").agg(F.max(hit).alias("hit"))
    return cards.groupBy("postcode_key").agg(
        F.count("*").alias("cards"), F.count_if("hit").alias("hit_cards"), F.avg(F.col("hit").cast("double")).alias("hit_share"))


def ucl_backtest_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Fraud rates by label when the history is screened under stored limits and under limits derived from it."""
    t = TableSet(spark, data_dir)
    stored = prof_ops.profile_build(t.card_member(), t.member_score())
    derived = stored.drop("ucl").join(ucl_from_history(t.txn_history(), n).select("card_id", "ucl"), "card_id", "left")

    def outcome(limits: str, profiles: DataFrame) -> DataFrame:
        verdicts = jobs.screen_history(t, profiles)
        is_fraud = F.col("status") == FRAUD
        return verdicts.groupBy(F.lit(limits).alias("limits"), "label").agg(
            F.count("*").alias("records"), F.count_if(is_fraud).alias("frauds"),
            F.count_if(F.col("reason") == UCL).alias("ucl_frauds"), F.avg(is_fraud.cast("double")).alias("fraud_rate"))

    return outcome("stored", stored).unionByName(outcome("history", derived))


def history_seed_profiles_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles that start from each card's last genuine history line, stored for the screen to start from.

    A card without such a line keeps its member's postcode and an empty time,
    as in a plain profile build.
    """
    t = TableSet(spark, data_dir)
    genuine = _labelled_lines(t).where(F.col("label") == GENUINE)
    seeds = genuine.groupBy("card_id").agg(F.max_by(F.struct("line_no", "postcode", "txn_ts"), "line_no").alias("seed"))
    seeded = prof_ops.profile_build(t.card_member(), t.member_score()).join(seeds, "card_id", "left").select(
        "card_id", "member_id", "credit_score", "ucl",
        F.when(F.col("seed").isNull(), F.col("postcode")).otherwise(F.col("seed.postcode")).alias("last_postcode"),
        F.col("seed.txn_ts").alias("last_txn_ts"), F.col("seed.line_no").alias("seed_line_no"))
    return jobs.table_store(spark, out_dir).write_snapshot("seeded_profiles", seeded)
