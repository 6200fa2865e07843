"""The screen's stateless rules and the verdict vocabulary.

For each card, in arrival order, the first rule that holds decides:
  1. no profile                    -> fraud, unknown_card
  2. amount > ucl                  -> fraud, ucl
  3. credit_score < min_score      -> fraud, score
  4. no stored place or time       -> genuine, ok
  5. either place lacks coordinates-> genuine, ok
  6. hours since stored time <= 0  -> fraud, time_order
  7. km / hours > max_kmh          -> fraud, speed
  8. otherwise                     -> genuine, ok
Rules 1-3 need no state and are column expressions; rules 4-8 compare with
the card's last genuine transaction and run in the per-card fold. Only a
genuine verdict replaces the card's stored place and time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.config import ScreenRules

GENUINE, FRAUD = "genuine", "fraud"
OK, UNKNOWN_CARD, UCL, SCORE, TIME_ORDER, SPEED = (
    "ok", "unknown_card", "ucl", "score", "time_order", "speed")


def stateless_reason(rules: ScreenRules, has_profile: str = "has_profile", amount: str = "amount",
                     ucl: str = "ucl", credit_score: str = "credit_score") -> Column:
    """The fraud reason of rules 1-3, or null when the travel check decides."""
    return (F.when(~F.col(has_profile), F.lit(UNKNOWN_CARD))
            .when(F.col(amount) > F.col(ucl), F.lit(UCL))
            .when(F.col(credit_score) < F.lit(rules.min_score), F.lit(SCORE)))


def over_limit(amount: str = "amount", ucl: str = "ucl") -> Column:
    return F.col(amount) > F.col(ucl)


def low_score(rules: ScreenRules, credit_score: str = "credit_score") -> Column:
    return F.col(credit_score) < F.lit(rules.min_score)
