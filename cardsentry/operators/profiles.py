"""Screening profiles: one row per card with score, limit and last place/time.

A profile is built by joining cards to their member's score row. Screening
reads a profile's score and limit with null counted as 0, and keeps the card's
last genuine place and time beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.cells import cell_double, cell_int, cell_text, cell_time

STORED_COLUMNS = ["card_id", "credit_score", "ucl", "last_postcode", "last_txn_ts"]


def profile_build(card_member: DataFrame, member_score: DataFrame) -> DataFrame:
    """Inner join of cards to member scores; a member without a score row gives no profile.

    The member's postcode is carried as stored and the last time starts empty.
    Nulls in score or limit stay null here; screening reads them as 0.
    """
    cards = card_member.select("card_id", "member_id", "postcode")
    scores = member_score.select("member_id", F.col("score").alias("credit_score"), "ucl")
    return (cards.join(scores, "member_id", "inner")
            .select("card_id", "member_id", "credit_score", "ucl", "postcode",
                    F.lit(None).cast("timestamp").alias("last_txn_ts")))


def unscored_cards(card_member: DataFrame, member_score: DataFrame) -> DataFrame:
    """Cards whose member has no score row, so every transaction screens as fraud."""
    return (card_member.select("card_id", "member_id")
            .join(member_score.select("member_id"), "member_id", "left_anti")
            .select("card_id", "member_id"))


def profile_defaults(card_lookup: DataFrame) -> DataFrame:
    """Stored profile cells read as typed values with the screen's defaults."""
    return card_lookup.select(
        "card_id",
        cell_int("credit_score").alias("credit_score"),
        cell_double("ucl").alias("ucl"),
        cell_text("postcode").alias("last_postcode"),
        cell_time("transaction_dt").alias("last_txn_ts"),
    )


def screening_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles as the rules read them: null score and limit counted as 0."""
    return profiles.select(
        "card_id", F.col("member_id").alias("profile_member_id"),
        F.coalesce("credit_score", F.lit(0)).alias("credit_score"),
        F.coalesce("ucl", F.lit(0.0)).alias("ucl"))


def profile_lookup(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each transaction with its card's profile; the message's member is not checked."""
    prof = screening_profiles(profiles).withColumn("has_profile", F.lit(True))
    joined = transactions.select("partition", "offset", "card_id").join(prof, "card_id", "left")
    return joined.select("partition", "offset", "card_id",
                         F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
                         "profile_member_id", "credit_score", "ucl")


def keyed_upsert(old: DataFrame, new: DataFrame, key: str = "card_id") -> DataFrame:
    """Replace whole rows by key: a key in `new` takes its new row, others keep theirs.

    Written as a full outer join on the key, so each side is shuffled once
    and no key is ever looked up row by row. Applying the same `new` again
    gives the same table.
    """
    cols = [c for c in new.columns if c != key]
    n = new.select(key, *[F.col(c).alias("_n_" + c) for c in cols], F.lit(True).alias("_in_new"))
    o = old.select(key, *[F.col(c).alias("_o_" + c) for c in cols])
    merged = o.join(n, key, "full_outer")
    taken = F.coalesce(F.col("_in_new"), F.lit(False))
    out = [F.when(taken, F.col("_n_" + c)).otherwise(F.col("_o_" + c)).alias(c) for c in cols]
    source = F.when(taken, F.lit("rebuilt")).otherwise(F.lit("kept")).alias("source")
    return merged.select(key, *out, source)


def partial_upsert(old: DataFrame, updates: DataFrame, columns: list[str],
                   key: str = "card_id") -> DataFrame:
    """Overwrite only `columns` of rows whose key has an update; keep every other column.

    Keys without a stored row are not added. `updated` tells which rows changed.
    """
    u = updates.select(key, *[F.col(c).alias("_u_" + c) for c in columns], F.lit(True).alias("_hit"))
    merged = old.join(u, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    keep = [c for c in old.columns if c != key]
    out = [F.when(hit, F.col("_u_" + c)).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c in keep]
    return merged.select(key, *out, hit.alias("updated"))


def profile_refresh(profiles: DataFrame, stored: DataFrame) -> DataFrame:
    """Fresh score and limit per built profile, keeping the stored place and time.

    Cards only in the stored table drop out; a card without a stored row gets
    no place or time.
    """
    fresh = screening_profiles(profiles).select("card_id", "credit_score", "ucl")
    kept = stored.select("card_id", "last_postcode", "last_txn_ts")
    return fresh.join(kept, "card_id", "left").select(*STORED_COLUMNS)
