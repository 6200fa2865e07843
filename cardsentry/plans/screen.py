"""Screening plans: from raw inputs to verdicts, rejects and their reports.

`TransactionScreen` wires the pieces together for one source of
transactions (the topic or the history export):

    parse -> validate -> profile join -> coordinates -> stateless rules
          -> per-card fold (shuffle by card) -> verdicts

Every step is a DataFrame transformation; the only Python code is the fold's
per-card loop, which Spark feeds group by group through Arrow.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.config import DEFAULT_FOLD, DEFAULT_RULES, FoldSettings, ScreenRules
from cardsentry.functions.geo import great_circle_km, travel_kmh
from cardsentry.operators.fold import ROW, PerCardFold
from cardsentry.operators.geo import attach_coordinates, geo_dimension
from cardsentry.operators.joins import bounded_broadcast
from cardsentry.operators.profiles import screening_profiles
from cardsentry.operators.rules import GENUINE, SCORE, SPEED, TIME_ORDER, UCL, UNKNOWN_CARD, stateless_reason
from cardsentry.sources.messages import distinct_records, parsed_records, payload_text, screenable

VERDICT_COLUMNS = ["card_id", "member_id", "amount", "pos_id", "postcode", "txn_ts", "status", "reason"]


@dataclass
class TransactionScreen:
    """Screens transactions in arrival order against per-card profiles.

    transactions: screenable rows with card_id, member_id, amount, pos_id,
        postcode, txn_ts and the arrival-order columns (copies allowed; rows
        with an equal arrival key count once).
    profiles: card_id, member_id, credit_score, ucl (as built; nulls read as 0).
    geo_lines: the postcode file (line_no, postcode, lat, lon).
    initial: optional starting reference per card: card_id, last_postcode,
        last_txn_ts (rows with either missing start with none).
    dimension: the postcode dimension, where it is built already; geo_lines
        are then not read.
    """

    transactions: DataFrame
    profiles: DataFrame
    geo_lines: DataFrame
    order_cols: list[str]
    rules: ScreenRules = DEFAULT_RULES
    settings: FoldSettings = DEFAULT_FOLD
    initial: DataFrame | None = None
    extra_carry: list[str] = field(default_factory=list)
    hot_source: DataFrame | None = None
    dimension: DataFrame | None = None

    def _dimension(self) -> DataFrame:
        return geo_dimension(self.geo_lines) if self.dimension is None else self.dimension

    def _enrich(self, rows: DataFrame, hot_ids: DataFrame | None) -> DataFrame:
        prof = screening_profiles(self.profiles).withColumn("has_profile", F.lit(True))
        if hot_ids is not None:
            # Few cards: restrict the profiles to them and broadcast the result
            # (one row per hot card, counted), so hot rows are never shuffled by card.
            prof = bounded_broadcast(prof.join(hot_ids, "card_id", "left_semi"),
                                     self.settings.max_broadcast_rows)
        joined = rows.join(prof, "card_id", "left").withColumn(
            "has_profile", F.coalesce("has_profile", F.lit(False)))
        located = attach_coordinates(joined, self._dimension(),
                                     max_broadcast_rows=self.settings.max_broadcast_rows)
        return (located.withColumn("pre_reason", stateless_reason(self.rules))
                .withColumn("ts", F.unix_seconds("txn_ts")))

    def _initial_state(self) -> DataFrame | None:
        if self.initial is None:
            return None
        start = self.initial.where(F.col("last_postcode").isNotNull() & F.col("last_txn_ts").isNotNull())
        located = attach_coordinates(start, self._dimension(), postcode_col="last_postcode",
                                     max_broadcast_rows=self.settings.max_broadcast_rows)
        order_types = {f.name: f.dataType for f in self.transactions.schema.fields}
        return located.select(
            "card_id", F.lit(True).alias("s_exists"),
            *[F.lit(None).cast(order_types[c]).alias("s_" + c) for c in self.order_cols],
            F.col("last_postcode").alias("s_postcode"), F.unix_seconds("last_txn_ts").alias("s_ts"),
            F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))

    def folded_rows(self, newest_only: bool = False) -> DataFrame:
        """Every distinct row with its verdict and the reference it was compared with.

        newest_only: rows that are followed by a later one of their card may be missing.
        """
        carry = ["member_id", "amount", "pos_id", "postcode", "ts", "lat", "lon", *self.extra_carry]
        fold = PerCardFold(self.order_cols, self.rules, self.settings, carry=carry, newest_only=newest_only)
        out = fold.run(self.transactions, initial=self._initial_state(), enrich=self._enrich,
                       hot_source=self.hot_source)
        return (out.where(F.col("kind") == ROW)
                .select(*self.order_cols, "card_id", "member_id", "amount", "pos_id", "postcode",
                        F.timestamp_seconds("ts").alias("txn_ts"), "status", "reason",
                        "lat", "lon",
                        "prev_exists", *["prev_" + c for c in self.order_cols], "prev_postcode",
                        F.timestamp_seconds("prev_ts").alias("prev_txn_ts"), "prev_lat", "prev_lon",
                        *self.extra_carry))

    def verdicts(self, newest_only: bool = False) -> DataFrame:
        """One row per distinct transaction: its fields, status and reason; `newest_only` as in `folded_rows`."""
        return self.folded_rows(newest_only).select(*self.order_cols, *VERDICT_COLUMNS, *self.extra_carry)

    def outcome_counts(self, settings: list[ScreenRules]) -> DataFrame:
        """Verdicts by reason under each of several settings: min_score, max_kmh, reason, records."""

        def enrich(rows: DataFrame, hot_ids: DataFrame | None) -> DataFrame:
            return self._enrich(rows, hot_ids).withColumns(
                {f"pre_reason_{i}": stateless_reason(rules) for i, rules in enumerate(settings)})

        counts = PerCardFold(self.order_cols, settings=self.settings).count(self.transactions, settings, enrich, self.hot_source)
        limits = F.array(*[F.struct(F.lit(int(r.min_score)).alias("min_score"), F.lit(float(r.max_kmh)).alias("max_kmh"))
                           for r in settings])
        return counts.select(F.get(limits, F.col("setting")).alias("of"), "reason", "records").select("of.*", "reason", "records")


# -- reports over verdicts ---------------------------------------------------

def previous_genuine(folded: DataFrame, order_cols: list[str]) -> DataFrame:
    """Rows that reach the travel check, with the card's last genuine row before them."""
    reached = folded.where(~F.col("reason").isin(UNKNOWN_CARD, UCL, SCORE))
    return reached.select(*order_cols, "card_id", *["prev_" + c for c in order_cols],
                          "prev_postcode", "prev_txn_ts", "postcode", "txn_ts", "lat", "lon",
                          "prev_lat", "prev_lon", "status", "reason")


def rule_speed(folded: DataFrame, order_cols: list[str], rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """Distance, elapsed hours and speed for every row compared with a known place."""
    pg = previous_genuine(folded, order_cols)
    compared = pg.where(F.col("prev_" + order_cols[-1]).isNotNull()
                        & F.col("lat").isNotNull() & F.col("lon").isNotNull()
                        & F.col("prev_lat").isNotNull() & F.col("prev_lon").isNotNull())
    km = great_circle_km("prev_lat", "prev_lon", "lat", "lon")
    hours = (F.unix_seconds("txn_ts") - F.unix_seconds("prev_txn_ts")) / F.lit(3600.0)
    out = compared.select(*order_cols, "card_id", km.alias("km"), hours.alias("hours"))
    out = out.withColumn("kmh", travel_kmh("km", "hours"))
    return out.withColumn("too_fast", (F.col("hours") <= 0) | (F.col("kmh") > F.lit(float(rules.max_kmh))))


def card_state(folded: DataFrame, order_cols: list[str]) -> DataFrame:
    """Each card's last genuine place and time (partial aggregation per card)."""
    genuine = folded.where(F.col("status") == GENUINE)
    latest = F.max_by(F.struct(*order_cols, "postcode", "txn_ts"), F.struct(*order_cols))
    agg = genuine.groupBy("card_id").agg(latest.alias("s"))
    return agg.select("card_id", *[F.col("s." + c).alias("last_" + c) for c in order_cols],
                      F.col("s.postcode").alias("last_postcode"), F.col("s.txn_ts").alias("last_txn_ts"))


def late_events(folded: DataFrame, order_cols: list[str]) -> DataFrame:
    """Rows whose time is not after the card's last genuine time when they arrive."""
    pg = previous_genuine(folded, order_cols)
    late = pg.where(F.col("prev_txn_ts").isNotNull() & (F.col("txn_ts") <= F.col("prev_txn_ts")))
    behind = (F.unix_seconds("prev_txn_ts") - F.unix_seconds("txn_ts")).cast("bigint")
    return late.select(*order_cols, "card_id", "txn_ts", "prev_txn_ts", behind.alias("behind_seconds"),
                       "status", "reason")


def latest_per_card(verdicts: DataFrame, order_cols: list[str], columns: list[str]) -> DataFrame:
    """The card-keyed view: each card's last-arriving row, whatever its time.

    `max_by` keeps one candidate per card per task before the shuffle, so a
    hot card costs no more than any other.
    """
    others = [c for c in columns if c != "card_id"]
    latest = F.max_by(F.struct(*others), F.struct(*order_cols))
    return verdicts.groupBy("card_id").agg(latest.alias("r")).select(
        "card_id", *[F.col("r." + c).alias(c) for c in others])


def fraud_summary(verdicts: DataFrame, refused: DataFrame) -> DataFrame:
    """Outcome counts by (status, reason), rejects included, with cards and amounts."""
    judged = verdicts.select("status", "reason", "card_id", "amount")
    rej = refused.select(F.lit("rejected").alias("status"), "reason", "card_id",
                         F.lit(None).cast("double").alias("amount"))
    both = judged.unionByName(rej)
    return both.groupBy("status", "reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("card_id").alias("cards"),
        F.sum("amount").alias("amount_sum"))


def topic_screen(messages: DataFrame, profiles: DataFrame, geo_lines: DataFrame,
                 rules: ScreenRules = DEFAULT_RULES, settings: FoldSettings = DEFAULT_FOLD,
                 initial: DataFrame | None = None) -> tuple[TransactionScreen, DataFrame]:
    """The screen over topic records, and the records it refuses (partition, offset, card_id, reason).

    Copies of a record meet in its card's fold, which counts them once, so
    the topic is shuffled by card alone.
    """
    parsed = parsed_records(messages)
    rows = screenable(parsed)
    refused = distinct_records(parsed.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "card_id", F.col("reject_reason").alias("reason")))
    screen = TransactionScreen(rows, profiles, geo_lines, ["partition", "offset"], rules, settings, initial,
                               hot_source=message_cards(messages))
    return screen, refused


def message_cards(messages: DataFrame) -> DataFrame:
    """Card ids read from the record keys (card number as text), or from the payload where there is no key.

    Only used to find hot cards cheaply: a key that disagrees with the payload
    changes which cards are cut into chunks, never a verdict.
    """
    key, payload = F.col("key").cast("string"), F.get_json_object(payload_text(), "$.card_id")
    return messages.select(F.when(key.isNotNull(), key).otherwise(payload).try_cast("bigint").alias("card_id"))


__all__ = [
    "TransactionScreen", "previous_genuine", "rule_speed", "card_state", "late_events",
    "latest_per_card", "fraud_summary", "topic_screen", "SPEED", "TIME_ORDER", "bounded_broadcast",
]
