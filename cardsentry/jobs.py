"""Runnable screening jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables as
`<name>.parquet` (see `sources.tables.TableSet`) and returns a DataFrame.
Jobs that keep tables (profiles, transaction log, rejects) write new
snapshots below `out_dir`, or below the session's shared checkpoint folder
when `out_dir` is not given.

Inputs:
  txn_messages   records of the transaction topic (partition, offset, value)
  card_member    cards and their members (SQL table)
  member_score   members' credit scores and limits (SQL table)
  geo_postcodes  the postcode file with line numbers
  card_lookup    stored profile cells of an earlier run
  txn_history    the labelled history export with line numbers
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.config import DEFAULT_FOLD, DEFAULT_RULES, FoldSettings, ScreenRules
from cardsentry.functions.labels import clean_label
from cardsentry.functions.postcode import postcode_key
from cardsentry.operators import geo as geo_ops
from cardsentry.operators import profiles as prof_ops
from cardsentry.operators.history import (
    LABELS, elapsed_hours, history_ingest, history_reason, history_rows, history_validate, load_count,
    txn_distance, txn_speed, ucl_from_history,
)
from cardsentry.operators.joins import bounded_broadcast
from cardsentry.operators.keyed import db_ingest, encode_cells, repeated_payloads
from cardsentry.operators.rules import low_score, over_limit
from cardsentry.plans import screen as scr
from cardsentry.session import cut_lineage, new_work_dir
from cardsentry.sources.jdbc import keyed_import, table_reader
from cardsentry.sources.messages import (
    NULL_CARD, distinct_records, parse_transactions, parsed_records, rejects, screenable,
)
from cardsentry.sources.store import TableStore
from cardsentry.sources.tables import TableSet
from cardsentry.streaming.screen_stream import log_rows

TOPIC_ORDER = ["partition", "offset"]
PARSED_COLUMNS = ["partition", "offset", "card_id", "member_id", "amount", "pos_id", "postcode",
                  "transaction_dt"]
CLASSIFY_COLUMNS = ["partition", "offset", "card_id", "member_id", "amount", "pos_id", "postcode",
                    "txn_ts", "status", "reason"]


def table_store(spark: SparkSession, out_dir: str | None) -> TableStore:
    """The tables below `out_dir`, or in a new folder on shared storage."""
    return TableStore(spark, out_dir or new_work_dir(spark, "store"))


def _screen(spark: SparkSession, data_dir: str, rules: ScreenRules = DEFAULT_RULES,
            settings: FoldSettings = DEFAULT_FOLD):
    t = TableSet(spark, data_dir)
    profiles = prof_ops.profile_build(t.card_member(), t.member_score())
    return scr.topic_screen(t.txn_messages(), profiles, t.geo_postcodes(), rules, settings)


# -- topic records -------------------------------------------------------------

def parse_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct topic record and parse its JSON into six typed fields."""
    t = TableSet(spark, data_dir)
    return distinct_records(parse_transactions(t.txn_messages())).select(*PARSED_COLUMNS)


def drop_null_card_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep parsed records that carry a card id; write the others to the rejects."""
    t = TableSet(spark, data_dir)
    parsed = parse_transactions(t.txn_messages(), keep_raw=True)
    refused = distinct_records(parsed.where(F.col("card_id").isNull()).select(
        "partition", "offset", "raw_value", F.lit(NULL_CARD).alias("reason")))
    table_store(spark, out_dir).append("rejects", refused)
    return distinct_records(parsed.where(F.col("card_id").isNotNull()).select(*PARSED_COLUMNS))


def reject_quarantine_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct record the screen refuses, with its raw payload and first reason."""
    t = TableSet(spark, data_dir)
    refused = rejects(parsed_records(t.txn_messages(), keep_raw=True))
    out = refused.select("partition", "offset", "raw_value", "reason")
    return table_store(spark, out_dir).append("rejects", out)


# -- postcodes -----------------------------------------------------------------

def postcode_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each postcode line with its comparable key."""
    return geo_ops.postcode_keys(TableSet(spark, data_dir).geo_postcodes())


def geo_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per postcode key from its first line."""
    return geo_ops.geo_dimension(TableSet(spark, data_dir).geo_postcodes())


def geo_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode keys on several lines and how far later lines lie from the first."""
    return geo_ops.geo_conflicts(TableSet(spark, data_dir).geo_postcodes())


def _keyed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    parsed = parse_transactions(t.txn_messages())
    return distinct_records(parsed.where(F.col("card_id").isNotNull()))


def geocode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of each keyed transaction's postcode, first matching line winning."""
    t = TableSet(spark, data_dir)
    dim = geo_ops.geo_dimension(t.geo_postcodes())
    rows = _keyed_transactions(spark, data_dir).select("partition", "offset", "postcode")
    return geo_ops.attach_coordinates(rows, dim).select("partition", "offset", "postcode", "lat", "lon")


def unknown_postcode_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes of keyed transactions that have no coordinates, by key."""
    t = TableSet(spark, data_dir)
    dim = geo_ops.geo_dimension(t.geo_postcodes())
    rows = _keyed_transactions(spark, data_dir).select("card_id", "postcode")
    located = geo_ops.attach_coordinates(rows, dim)
    missing = located.where(F.col("lat").isNull() | F.col("lon").isNull()).withColumn(
        "postcode_key", postcode_key("postcode"))
    counts = missing.groupBy("postcode_key").agg(F.count(F.lit(1)).alias("records"),
                                                 F.count_distinct("card_id").alias("cards"))
    keys = bounded_broadcast(dim.select("postcode_key", F.lit(True).alias("_in")),
                             DEFAULT_FOLD.max_broadcast_rows)
    return (counts.join(keys, "postcode_key", "left")
            .select("postcode_key", "records", "cards",
                    (F.coalesce("_in", F.lit(False)) & F.col("postcode_key").isNotNull()).alias("in_geo")))


# -- profiles ------------------------------------------------------------------

def profile_build_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One profile per scored card, written into the stored profile table by card.

    A rebuilt card's stored row is replaced whole (its place and time are
    cleared); cards not rebuilt keep theirs. Returns the built profiles.
    """
    t = TableSet(spark, data_dir)
    built = prof_ops.profile_build(t.card_member(), t.member_score())
    store = table_store(spark, out_dir)
    stored = store.write_snapshot("profiles", built)
    merged = prof_ops.keyed_upsert(_stored_profiles(t, store), _rebuilt_profiles(t))
    store.write_snapshot("card_lookup", merged.select(*prof_ops.STORED_COLUMNS))
    return stored


def unscored_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose member has no score row."""
    t = TableSet(spark, data_dir)
    return prof_ops.unscored_cards(t.card_member(), t.member_score())


def profile_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed transaction with its card's profile (member id unchecked)."""
    t = TableSet(spark, data_dir)
    profiles = prof_ops.profile_build(t.card_member(), t.member_score())
    return prof_ops.profile_lookup(_keyed_transactions(spark, data_dir), profiles)


def profile_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profile cells read as typed values with the screen's defaults."""
    return prof_ops.profile_defaults(TableSet(spark, data_dir).card_lookup())


def _screenable_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    rows = distinct_records(screenable(parsed_records(t.txn_messages())))
    profiles = prof_ops.screening_profiles(prof_ops.profile_build(t.card_member(), t.member_score()))
    return rows.join(profiles, "card_id", "inner")


def rule_unknown_card_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screenable records whose card has no profile, with the cause."""
    t = TableSet(spark, data_dir)
    rows = distinct_records(screenable(parsed_records(t.txn_messages())))
    profiles = prof_ops.profile_build(t.card_member(), t.member_score()).select("card_id")
    unknown = rows.join(profiles, "card_id", "left_anti")
    cards = t.card_member().select("card_id", F.lit(True).alias("_known"))
    return (unknown.join(cards, "card_id", "left")
            .select("partition", "offset", "card_id",
                    F.when(F.col("_known").isNull(), F.lit("no_card")).otherwise(F.lit("unscored"))
                    .alias("cause")))


def rule_ucl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each screenable record of a profiled card against its limit."""
    rows = _screenable_with_profiles(spark, data_dir)
    return rows.select("partition", "offset", "card_id", "amount", "ucl", over_limit().alias("over_limit"))


def rule_score_job(spark: SparkSession, data_dir: str, rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """Each screenable record of a profiled card against the minimum score."""
    rows = _screenable_with_profiles(spark, data_dir)
    return rows.select("partition", "offset", "card_id", "credit_score",
                       low_score(rules).alias("low_score"))


def member_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed transactions naming a member other than the card's registered one."""
    t = TableSet(spark, data_dir)
    rows = _keyed_transactions(spark, data_dir)
    cards = t.card_member().select("card_id", F.col("member_id").alias("card_member_id"))
    joined = rows.join(cards, "card_id", "inner")
    differs = F.col("member_id").isNull() | (F.col("member_id") != F.col("card_member_id"))
    return joined.where(differs).select("partition", "offset", "card_id",
                                        F.col("member_id").alias("sent_member_id"), "card_member_id")


# -- the screen ----------------------------------------------------------------

def classify_job(spark: SparkSession, data_dir: str, rules: ScreenRules = DEFAULT_RULES,
                 settings: FoldSettings = DEFAULT_FOLD) -> DataFrame:
    """Label every distinct screenable topic record genuine or fraud, with the deciding rule."""
    screen, _ = _screen(spark, data_dir, rules, settings)
    return screen.verdicts().select(*CLASSIFY_COLUMNS)


def previous_genuine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows reaching the travel check with their card's last genuine row."""
    screen, _ = _screen(spark, data_dir)
    pg = scr.previous_genuine(screen.folded_rows(), TOPIC_ORDER)
    return pg.select("partition", "offset", "card_id", "prev_partition", "prev_offset",
                     "prev_postcode", "prev_txn_ts")


def rule_speed_job(spark: SparkSession, data_dir: str, rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """Distance, hours and speed of each travel comparison."""
    screen, _ = _screen(spark, data_dir, rules)
    return scr.rule_speed(screen.folded_rows(), TOPIC_ORDER, rules)


def card_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's last genuine place and time after screening the topic."""
    screen, _ = _screen(spark, data_dir)
    return scr.card_state(screen.verdicts(), TOPIC_ORDER)


def late_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions not later than their card's last genuine time."""
    screen, _ = _screen(spark, data_dir)
    return scr.late_events(screen.folded_rows(), TOPIC_ORDER)


def latest_per_card_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's last-arriving verdict, as a card-keyed table holds it."""
    screen, _ = _screen(spark, data_dir)
    cols = ["card_id", "partition", "offset", "member_id", "amount", "pos_id", "postcode", "txn_ts",
            "status", "reason"]
    return scr.latest_per_card(screen.verdicts(newest_only=True), TOPIC_ORDER, cols).select(*cols)


def fraud_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts by status and reason, rejects included."""
    screen, refused = _screen(spark, data_dir)
    return scr.fraud_summary(screen.verdicts(), refused)


# -- history export ------------------------------------------------------------

HISTORY_INGEST_COLUMNS = ["line_no", "card_id", "member_id", "amount", "pos_id", "postcode",
                          "transaction_dt", "txn_ts", "status"]


def load_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines in the history export, distinct cards named and null-card lines."""
    return load_count(TableSet(spark, data_dir).txn_history())


def history_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every keyed history line as the full transaction log; quarantine null-card lines.

    Reports lines read and distinct cards read (see `load_count`) beside the log.
    """
    history = TableSet(spark, data_dir).txn_history()
    stored, refused = history_ingest(history)
    store = table_store(spark, out_dir)
    store.append("history_rejects", refused)
    store.write_snapshot("history_load_report", load_count(history))
    log = store.append("card_transactions", history_log_rows(stored), "history")
    line_no = F.substring_index("record_id", ":", -1).cast("bigint").alias("line_no")
    return log.select(line_no, *HISTORY_INGEST_COLUMNS[1:])


def history_log_rows(stored: DataFrame) -> DataFrame:
    """History lines as rows of the card transaction table."""
    nothing = lambda name, kind: F.lit(None).cast(kind).alias(name)
    return stored.select(
        F.concat(F.lit("h:"), F.col("line_no").cast("string")).alias("record_id"), F.lit("history").alias("source"),
        nothing("partition", "int"), nothing("offset", "bigint"), "card_id", "member_id", "amount", "pos_id", "postcode",
        "transaction_dt", "txn_ts", "status", nothing("reason", "string"))


def history_validate_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine history lines that cannot serve as labelled transactions."""
    bad = history_validate(TableSet(spark, data_dir).txn_history())
    return table_store(spark, out_dir).write_snapshot("history_quarantine", bad)


def history_latest_per_card_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a card-keyed table holds after loading the export: each card's last line."""
    stored, _ = history_ingest(TableSet(spark, data_dir).txn_history())
    cols = ["card_id", "line_no", "member_id", "amount", "pos_id", "postcode", "transaction_dt", "txn_ts",
            "status"]
    return scr.latest_per_card(stored, ["line_no"], cols).select(*cols)


def txn_elapsed_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed hours between each history line and its card's previous readable line."""
    return elapsed_hours(TableSet(spark, data_dir).txn_history())


def txn_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometres between each history line's place and the cardholder's postcode."""
    t = TableSet(spark, data_dir)
    return txn_distance(t.txn_history(), t.card_member(), geo_ops.geo_dimension(t.geo_postcodes()))


def txn_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied speed between consecutive history lines of each card."""
    t = TableSet(spark, data_dir)
    return txn_speed(t.txn_history(), geo_ops.geo_dimension(t.geo_postcodes()))


def ucl_from_history_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Extension: each card's control limit from its last n genuine history amounts."""
    return ucl_from_history(TableSet(spark, data_dir).txn_history(), n)


def screen_history(t: TableSet, profiles: DataFrame, rules: ScreenRules = DEFAULT_RULES,
                   settings: FoldSettings = DEFAULT_FOLD) -> DataFrame:
    """Verdicts on the history export in line order, each with the line's clean label."""
    rows = history_rows(t.txn_history()).withColumn("_reason", history_reason(include_status=False))
    rows = rows.where(F.col("_reason").isNull()).select(
        "line_no", "card_id", "member_id", "amount", "pos_id", "postcode", "txn_ts",
        clean_label("status").alias("label"))
    return scr.TransactionScreen(rows, profiles, t.geo_postcodes(), ["line_no"], rules, settings,
                                 extra_carry=["label"], hot_source=t.txn_history().select("card_id")).verdicts()


def history_screen_job(spark: SparkSession, data_dir: str, rules: ScreenRules = DEFAULT_RULES,
                       settings: FoldSettings = DEFAULT_FOLD) -> DataFrame:
    """Screen the history export in line order and compare each verdict with its label."""
    t = TableSet(spark, data_dir)
    v = screen_history(t, prof_ops.profile_build(t.card_member(), t.member_score()), rules, settings)
    agrees = F.when(F.col("label").isin(*LABELS), F.col("label") == F.col("status"))
    return v.select("line_no", "card_id", "status", "reason", "label", agrees.alias("agrees"))


# -- stored profile table ------------------------------------------------------

def _stored_profiles(t: TableSet, store: TableStore | None = None) -> DataFrame:
    """The stored profile table, or the cells of an earlier run where none is stored yet."""
    current = store and store.current("card_lookup")
    return current if current is not None else prof_ops.profile_defaults(t.card_lookup())


def _rebuilt_profiles(t: TableSet) -> DataFrame:
    built = prof_ops.profile_build(t.card_member(), t.member_score())
    return built.select("card_id", F.coalesce("credit_score", F.lit(0)).alias("credit_score"),
                        F.coalesce("ucl", F.lit(0.0)).alias("ucl"),
                        F.col("postcode").alias("last_postcode"), "last_txn_ts")


def keyed_upsert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write rebuilt profiles over the stored profile table, whole rows by card."""
    t = TableSet(spark, data_dir)
    store = table_store(spark, out_dir)
    merged = prof_ops.keyed_upsert(_stored_profiles(t, store), _rebuilt_profiles(t))
    store.write_snapshot("card_lookup", merged.select(*prof_ops.STORED_COLUMNS))
    return merged


def profile_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fresh scores and limits per built profile, keeping each card's stored place and time."""
    t = TableSet(spark, data_dir)
    built = prof_ops.profile_build(t.card_member(), t.member_score())
    store = table_store(spark, out_dir)
    return store.write_snapshot("card_lookup", prof_ops.profile_refresh(built, _stored_profiles(t, store)))


def stored_profile_screen(spark: SparkSession, data_dir: str, rules: ScreenRules = DEFAULT_RULES,
                          settings: FoldSettings = DEFAULT_FOLD):
    """The topic screened against the stored profile table, starting from its place and time."""
    t = TableSet(spark, data_dir)
    stored = _stored_profiles(t)
    profiles = stored.select("card_id", F.lit(None).cast("bigint").alias("member_id"), "credit_score", "ucl")
    parsed = parsed_records(t.txn_messages(), keep_raw=True)
    rows = distinct_records(screenable(parsed).drop("raw_value"))
    screen = scr.TransactionScreen(rows, profiles, t.geo_postcodes(), TOPIC_ORDER, rules, settings,
                                   initial=stored.select("card_id", "last_postcode", "last_txn_ts"),
                                   hot_source=scr.message_cards(t.txn_messages()))
    return screen, rejects(parsed)


def partial_upsert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the screen's advanced place and time back into the stored profiles, nothing else."""
    t = TableSet(spark, data_dir)
    screen, _ = stored_profile_screen(spark, data_dir)
    state = scr.card_state(screen.verdicts(), TOPIC_ORDER).select("card_id", "last_postcode", "last_txn_ts")
    merged = cut_lineage(prof_ops.partial_upsert(_stored_profiles(t), state, ["last_postcode", "last_txn_ts"]), "advanced")
    table_store(spark, out_dir).write_snapshot("card_lookup", merged.select(*prof_ops.STORED_COLUMNS))
    return merged


def encode_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card table as a text row key plus text cells named cf:<column>."""
    return encode_cells(TableSet(spark, data_dir).card_member(), "card_id")


def db_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the card and member-score tables into keyed tables; members keep only their score."""
    t = TableSet(spark, data_dir)
    cards, members, report = db_ingest(t.card_member(), t.member_score())
    store = table_store(spark, out_dir)
    store.write_snapshot("card_member", cards)
    store.write_snapshot("ingest_report", report)
    return store.write_snapshot("member_score", members)


def jdbc_keyed_import_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          slices: int = 4) -> DataFrame:
    """Import card_member keyed by card_id and member_score keyed by member_id in parallel slices."""
    t = TableSet(spark, data_dir)
    store = table_store(spark, out_dir)
    cards = keyed_import(table_reader(t.card_member()), "card_id", slices)
    members = keyed_import(table_reader(t.member_score()), "member_id", slices)
    store.write_snapshot("member_score", members)
    return store.write_snapshot("card_member", cards)


# -- topic reports --------------------------------------------------------------

def repeated_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose payload repeats an earlier record's byte for byte."""
    return repeated_payloads(TableSet(spark, data_dir).txn_messages())


def distinct_cards_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cards on the topic (HyperLogLog++) and exact distinct records.

    Copies of a record are removed first, so one sketch per task counts the
    cards while the records are counted beside it.
    """
    t = TableSet(spark, data_dir)
    records = distinct_records(parse_transactions(t.txn_messages()).select("partition", "offset", "card_id"))
    return records.agg(F.approx_count_distinct("card_id", rsd=0.01).cast("bigint").alias("approx_cards"),
                       F.count("*").alias("rows_read"))


def transaction_log_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """History lines and screened topic records in one log, appended per run."""
    t = TableSet(spark, data_dir)
    stored, _ = history_ingest(t.txn_history())
    screen, _ = _screen(spark, data_dir)
    log = history_log_rows(stored).unionByName(log_rows(screen.verdicts()))
    return table_store(spark, out_dir).append("card_transactions", log).select(
        "record_id", "source", "card_id", "member_id", "amount", "pos_id", "postcode", "txn_ts", "status")


def rule_threshold_sweep_job(spark: SparkSession, data_dir: str, settings_list: list[tuple[int, float]] | None = None,
                             settings: FoldSettings = DEFAULT_FOLD) -> DataFrame:
    """Outcome counts per reason under several (min_score, max_kmh) settings, all judged in one pass over the topic."""
    pairs = settings_list or [(150, 400.0), (200, 500.0), (250, 600.0), (300, 800.0)]
    screen, _ = _screen(spark, data_dir, settings=settings)
    return screen.outcome_counts([ScreenRules(min_score=int(score), max_kmh=float(kmh)) for score, kmh in pairs])
