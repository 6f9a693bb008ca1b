"""Date parsing and day arithmetic on enrolment dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmint.functions.columns import col_of

# ISO date, optionally followed by one space and a time of day.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
# ISO date, optionally followed by a midnight time, as the request rules accept.
ISO_DATE_OR_MIDNIGHT_PATTERN = r"^\d{4}-\d{2}-\d{2}( 00:00:00)?\z"


def trim_whitespace(c: str | Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def _timestamp_of_form(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text).try_cast("timestamp_ntz")


def parse_iso_timestamp(c: str | Column) -> Column:
    """Text → timestamp_ntz.

    After trimming, `YYYY-MM-DD` optionally followed by ` HH:MM:SS` that names a
    real calendar date and time becomes that timestamp; everything else
    (day-first dates, slashes, words, impossible dates, null) is null. The
    format is explicit rather than guessed, so `04-09-2012` is never read
    month-first or day-first by accident.
    """
    return _timestamp_of_form(trim_whitespace(c), ISO_TIMESTAMP_PATTERN)


def is_iso_request_date(c: str | Column) -> Column:
    """True for text that is exactly a real `YYYY-MM-DD`, optionally ` 00:00:00`."""
    text = col_of(c)
    return F.coalesce(
        _timestamp_of_form(text, ISO_DATE_OR_MIDNIGHT_PATTERN).isNotNull(), F.lit(False)
    )


def whole_days_until(ts: str | Column, as_of: dt.datetime) -> Column:
    """Whole days from `ts` to `as_of`, rounded down (negative when ts is later).

    Computed as the calendar-day difference, minus one when the time of day of
    `ts` is past that of `as_of`; this is floor((as_of - ts) / 1 day) without
    any time-zone conversion.
    """
    t = col_of(ts)
    as_of_date = F.lit(as_of.date())
    days = F.datediff(as_of_date, F.to_date(t))
    t_secs = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    as_of_secs = as_of.hour * 3600 + as_of.minute * 60 + as_of.second
    later_in_day = F.when(t_secs > F.lit(as_of_secs), F.lit(1)).otherwise(F.lit(0))
    return (days - later_in_day).cast("bigint")
