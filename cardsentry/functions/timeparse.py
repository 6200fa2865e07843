"""Day-first transaction times such as '31-01-2018 13:05:00'.

A time reads when it is day-month-year hour:minute:second with '-' and ':'
separators and one space; day, month, hour, minute and second have one or two
digits, the year four, and the date must exist on the calendar. The text is
taken as UTC, whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"


def day_first_ts(text: Column | str) -> Column:
    """Parse to TIMESTAMP (the UTC instant), or null when the text does not read.

    One regular-expression match checks the shape (one or two digits per
    field, a four-digit year); the parse itself appends an explicit +0000
    offset, so the result never depends on the session time zone, and
    `try_to_timestamp` rejects impossible dates such as 31-02-2017 without
    failing the job.
    """
    col = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(F.concat(col, F.lit(" +0000")), F.lit("d-M-yyyy H:m:s Z"))
    return F.when(col.rlike(DAY_FIRST_PATTERN), parsed)


def is_day_first(text: Column | str) -> Column:
    return day_first_ts(text).isNotNull()
