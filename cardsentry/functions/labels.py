"""Normalised history labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_label(status) -> Column:
    """The stored status with spaces trimmed at both ends and lower-cased."""
    col = F.col(status) if isinstance(status, str) else status
    return F.lower(F.trim(col))
