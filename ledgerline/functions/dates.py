"""Dates written as text, and calendar helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.numbers import as_column

# yyyy-MM-dd, optionally followed by a space and a time of day
# (HH:mm, HH:mm:ss or HH:mm:ss.fraction). Group 1 is the date part.
DATE_TEXT_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?\z"
)


def date_text(text) -> Column:
    """Date from 'yyyy-MM-dd' text with an optional time part.

    The time part is dropped and never moves the date. Any other shape
    ('03/04/2024', 'NULL', empty) and impossible dates give NULL.
    """
    text = as_column(text)
    day = F.regexp_extract(text, DATE_TEXT_PATTERN, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def month_start(day) -> Column:
    """First day of the calendar month of a date (NULL stays NULL)."""
    return F.trunc(as_column(day), "month")


# The catalogue writes launch times as yyyy-MM-dd HH:mm:ss.SSS.
STAMP_TEXT_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}\z"


def stamp_date(text) -> Column:
    """Date part of 'yyyy-MM-dd HH:mm:ss.SSS' text; any other shape gives NULL."""
    day = F.regexp_extract(as_column(text), STAMP_TEXT_PATTERN, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def wall_clock(value) -> Column:
    """A local date-time (no time zone) as a TIMESTAMP_NTZ literal, built from
    its text so it compares with TIMESTAMP_NTZ columns whatever the session
    and process time zones are."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
