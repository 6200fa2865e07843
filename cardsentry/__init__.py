"""cardsentry: payment-card transaction screening on Apache Spark.

The package loads cardholder, score, postcode and transaction data, builds one
screening profile per card and labels every transaction genuine or fraud by
its spending limit, the holder's credit score and the travel speed implied
since the card's last genuine use. Everything is expressed with DataFrames,
Spark SQL functions and Structured Streaming.
"""

from cardsentry.config import ScreenRules, FoldSettings

__all__ = ["ScreenRules", "FoldSettings"]
