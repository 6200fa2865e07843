"""Records of the transaction topic: decoding, JSON parsing and first checks.

A topic record carries `partition`, `offset` and a binary `value` holding one
JSON transaction. Records with equal (partition, offset) are copies of one
record (a source may capture a record twice); arrival order is (partition,
offset). The parse is Spark's `from_json` with a fixed schema, plus guards for
the few inputs it would otherwise half-accept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.timeparse import day_first_ts

_SCHEMA_FIELDS = ("card_id: BIGINT, member_id: BIGINT, amount: DOUBLE, pos_id: BIGINT, "
                  "postcode: STRING, transaction_dt: STRING")
TRANSACTION_FIELDS = ["card_id", "member_id", "amount", "pos_id", "postcode", "transaction_dt"]
RECORD_KEY = ["partition", "offset"]
LAST = "end of payload 5f0c9d1e"  # nothing that a time would say

# Reject reasons, checked in this order; a rejected record gets no verdict.
NULL_CARD, BAD_AMOUNT, BAD_TIME = "null_card", "bad_amount", "bad_time"


def payload_text(value: Column | str = "value") -> Column:
    """The value as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def decode_payload(messages: DataFrame) -> DataFrame:
    """partition, offset and the payload as text (null stays null)."""
    return messages.select("partition", "offset", payload_text().alias("raw_value"))


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns whose expressions Spark must evaluate exactly once per row.

    The optimizer may copy an expression into every consumer (a filter pushed
    below a projection, each field of a parsed struct). For costly expressions
    such as a JSON parse this multiplies the work, so they are computed inside
    an `inline` generator, which later operators cannot see into.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def parse_transactions(messages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One row per record with the six typed fields; nulls where nothing fits.

    A payload that is not a JSON object (junk, empty, truncated, an array,
    null, or an object followed by stray text) gives six nulls; a field of the
    wrong JSON type (a quoted id or amount, say) gives null for that field only.
    The payload is decoded once; the JSON parse runs once per record.
    """
    decoded = messages.select("partition", "offset", payload_text().alias("_text"))
    text = F.col("_text")
    # Parsed as an array that ends with an object of our own. Where the payload is not one object
    # alone, the parser finds another number of objects or stops before it comes to ours.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"transaction_dt":"{LAST}"}}]')), f"array<struct<{_SCHEMA_FIELDS}>>",
                         {"allowSingleQuotes": "false"})
    parsed = computed_once(decoded, {"_d": listed})
    whole = (F.size("_d") == 2) & (F.get("_d", F.lit(1))["transaction_dt"] == LAST)
    field = {c: F.when(whole, F.get("_d", F.lit(0))[c]) for c in TRANSACTION_FIELDS}
    for c in ("postcode", "transaction_dt"):
        # from_json gives the JSON text of values that are neither text nor numbers.
        odd = field[c].rlike(r"^(true|false|\[.*|\{.*)$") & text.rlike(rf'"{c}"\s*:\s*(true|false|\[|\{{)')
        # It also rewrites numbers with a fraction or an exponent; their own digits are in the payload.
        digits = F.regexp_extract(text, rf'(?s).*"{c}"\s*:\s*(-?\d[\d.eE+-]*)', 1)
        rewritten = field[c].rlike(r"^-?\d+\.\d+(E-?\d+)?$")
        field[c] = F.when(rewritten & (digits != ""), digits).when(~F.coalesce(odd, F.lit(False)), field[c])
    amount = field["amount"]
    # from_json also reads the quoted strings "NaN" and "Infinity" as doubles, and
    # the bare token Infinity; only a JSON number or the bare token NaN counts.
    special = F.isnan(amount) | (F.abs(amount) == F.lit(float("inf")))
    refused = text.rlike(r'"amount"\s*:\s*"') | text.rlike(r'"amount"\s*:\s*[+-]?(Infinity|INF)')
    field["amount"] = F.when(special & refused, F.lit(None).cast("double")).otherwise(amount)
    extra = [text.alias("raw_value")] if keep_raw else []
    return parsed.select("partition", "offset", *[field[c].alias(c) for c in TRANSACTION_FIELDS], *extra)


def distinct_records(df: DataFrame) -> DataFrame:
    """Count copies once: one row per (partition, offset)."""
    return df.dropDuplicates(RECORD_KEY)


def reject_reason(card_id="card_id", amount="amount", txn_ts="txn_ts") -> Column:
    """The first failed check, or null for a screenable transaction."""
    return (F.when(F.col(card_id).isNull(), F.lit(NULL_CARD))
            .when(F.col(amount).isNull() | F.isnan(F.col(amount)), F.lit(BAD_AMOUNT))
            .when(F.col(txn_ts).isNull(), F.lit(BAD_TIME)))


def parsed_records(messages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Parsed records with txn_ts and reject_reason, copies not yet removed.

    keep_raw: add `raw_value`, the payload of refused records. Others have
    null there, so that later joins don't move their text a second time.
    """
    parsed = parse_transactions(messages, keep_raw=keep_raw)
    with_ts = computed_once(parsed, {"txn_ts": day_first_ts("transaction_dt")})
    checked = with_ts.withColumn("reject_reason", reject_reason())
    return checked.withColumn("raw_value", F.when(F.col("reject_reason").isNotNull(), F.col("raw_value"))) if keep_raw else checked


def screenable(parsed: DataFrame) -> DataFrame:
    """Records the screen judges (copies still present; the fold drops them)."""
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejects(parsed: DataFrame) -> DataFrame:
    """Distinct refused records with their raw payload and first reason."""
    refused = parsed.where(F.col("reject_reason").isNotNull())
    return distinct_records(refused.select("partition", "offset", "raw_value",
                                           F.col("reject_reason").alias("reason"), "card_id"))
