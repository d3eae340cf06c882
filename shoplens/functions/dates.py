"""Date and time expressions.

Dates and hours are computed from epoch milliseconds by integer arithmetic,
so they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A time of the form yyyy-MM-dd HH:mm:ss with an optional fraction.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a timestamp, truncating microseconds."""
    return F.unix_millis(ts)


def utc_date_of_millis(ms: Column) -> Column:
    """``yyyy-MM-dd`` text of the UTC day holding ``ms``."""
    day = F.floor(ms / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day).cast("string")


def utc_hour_of_millis(ms: Column) -> Column:
    """Two-digit UTC hour of ``ms``."""
    hour = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def utc_date(ts: Column) -> Column:
    """``yyyy-MM-dd`` text of the UTC day of a timestamp."""
    return utc_date_of_millis(epoch_millis(ts))


def strict_date(text: Column) -> Column:
    """A DATE for text that is a real day written as yyyy-MM-dd, else NULL."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(ISO_DATE_PATTERN) & (parsed.cast("string") == text), parsed)


def completed_years(birth: Column, as_of: Column) -> Column:
    """Whole years from ``birth`` to ``as_of`` (both DATE).

    A birthday counts as reached on its month and day; 29 February is
    reached on 1 March in other years. NULL when either is NULL or the
    birthday lies after ``as_of``.
    """
    years = F.year(as_of) - F.year(birth)
    before_birthday = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth)))
    age = years - F.when(before_birthday, 1).otherwise(0)
    return F.when(birth <= as_of, age.cast("int"))


def previous_day(day_text: Column) -> Column:
    """``yyyy-MM-dd`` of the day before a ``yyyy-MM-dd`` text."""
    return F.date_sub(F.to_date(day_text), 1).cast("string")
