"""Typed reads of text cells from the stored profile table.

Stored cells are text and may be absent, empty or the literal text 'None'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.functions.timeparse import day_first_ts


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def _usable(text: Column) -> Column:
    return F.when(text.isNotNull() & (text != "") & (text != "None"), text)


def cell_int(text, default: int | None = 0) -> Column:
    """Whole number after trimming spaces; anything else gives the default."""
    trimmed = F.trim(_c(text))
    value = F.when(trimmed.rlike(r"^[+-]?\d+$"), trimmed.try_cast("int"))
    return value if default is None else F.coalesce(value, F.lit(default))


def cell_double(text, default: float | None = 0.0) -> Column:
    """Decimal number after trimming spaces; anything else gives the default."""
    trimmed = F.trim(_c(text))
    numeric = trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    value = F.when(numeric, trimmed.try_cast("double"))
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def cell_text(text) -> Column:
    """The cell unchanged, or null when absent, empty or 'None'."""
    return _usable(_c(text))


def cell_time(text) -> Column:
    """A day-first UTC time, or null when absent, empty, 'None' or unreadable."""
    return day_first_ts(_usable(_c(text)))
