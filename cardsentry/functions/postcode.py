"""Comparable postcode text.

Postcode files often lose leading zeros ('501' for '00501') and carry stray
spaces, while messages keep them. Matching therefore uses a key: the text with
spaces trimmed at both ends and every leading zero removed. A postcode of only
zeros gives the empty string; null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def postcode_key(postcode: Column | str) -> Column:
    col = F.col(postcode) if isinstance(postcode, str) else postcode
    return F.regexp_replace(F.trim(col), r"^0+", "")
