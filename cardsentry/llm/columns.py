"""Column expressions over texts that several jobs share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute `value` once and use it as often as `body` likes."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def parts(text: Column, separators: str) -> Column:
    """The non-empty parts of a text between runs of separators; a null text has none."""
    cut = F.split(F.coalesce(text, F.lit("")), separators)
    return F.filter(cut, lambda part: part != "")


def fill(values: list) -> Column:
    """A literal array."""
    return F.array(*[F.lit(v) for v in values])
