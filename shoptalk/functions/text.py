"""Column functions over post text and the platform's time text.

Post times arrive as text such as ``Sat Mar 28 15:01:46 +0000 2020``.  Reports
that fold all days together cut characters out of that text without parsing
it; reports that need a calendar parse it strictly (English names, ``+0000``,
weekday matching the date) with built-in expressions.  Unicode normalisation
is the one step Spark has no built-in for; it runs as an Arrow-batched pandas
function.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# English day and month abbreviations of the platform's time text.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

POST_TIME_PATTERN = (
    r"^(" + "|".join(WEEKDAYS) + r") (" + "|".join(MONTHS) + r") "
    r"(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d) \+0000 (\d{4})\z"
)

# Zero-width characters removed before case-insensitive matching.
ZERO_WIDTH = "\u200b\u200c\u200d\ufeff"


def minute_of_day(col: Column) -> Column:
    """``HH:mm`` cut from the time text (characters 12-16), unparsed."""
    return F.substring(col, 12, 5)


def year_of(col: Column) -> Column:
    """The four-character year cut from the time text (characters 27-30)."""
    return F.substring(col, 27, 4)


def fractional_hour(hhmm: Column) -> Column:
    """Hours plus minutes / 60 from an ``HH:mm`` key: ``09:30`` gives 9.5.

    Null when either part is not a whole decimal number.
    """
    hours = F.substring(hhmm, 1, 2)
    minutes = F.substring(hhmm, 4, 2)
    whole = hours.rlike(r"^\d+$") & minutes.rlike(r"^\d+$")
    return F.when(
        whole, hours.try_cast("int") + minutes.try_cast("int") / F.lit(60.0)
    ).cast("double")


def post_wall_clock(col: Column) -> Column:
    """Strictly parsed post time as a UTC wall-clock ``TIMESTAMP_NTZ``.

    Null when the text does not have the exact layout, names an impossible
    date, or names a weekday that does not match the date.  The layout is
    fixed-width, so one pattern test validates it and the fields are cut by
    position.
    """
    ok = col.rlike(POST_TIME_PATTERN)

    def cut(start: int, length: int) -> Column:
        return F.substring(col, start, length)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), cut(5, 3))
    ts = F.try_make_timestamp_ntz(
        cut(27, 4).try_cast("int"),
        month.cast("int"),
        cut(9, 2).try_cast("int"),
        cut(12, 2).try_cast("int"),
        cut(15, 2).try_cast("int"),
        cut(18, 2).try_cast("decimal(8,6)"),
    )
    weekday = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), cut(1, 3))
    return F.when(ok & ((F.weekday(ts) + 1) == weekday), ts)


def utc_instant(wall_clock: Column) -> Column:
    """A UTC wall-clock ``TIMESTAMP_NTZ`` in whole seconds as an instant (``TIMESTAMP``).

    Counted from the epoch, so clock changes of the session time zone play no part.
    """
    days = F.unix_date(F.to_date(wall_clock)).cast("long")
    seconds = F.hour(wall_clock) * 3600 + F.minute(wall_clock) * 60 + F.second(wall_clock)
    return F.timestamp_seconds(days * 86400 + seconds)


def post_time(col: Column) -> Column:
    """Strictly parsed post time as an instant; see :func:`post_wall_clock`."""
    return utc_instant(post_wall_clock(col))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


@F.pandas_udf(T.StringType())
def nfkc(text: pd.Series) -> pd.Series:
    """Unicode NFKC normal form; nulls stay null.  ASCII text is already in
    NFKC form and passes through without being normalised."""

    def one(value):
        if not isinstance(value, str) or value.isascii():
            return value
        return unicodedata.normalize("NFKC", value)

    return text.map(one)


def fold_case_width(col: Column) -> Column:
    """NFKC, then lower case: folds case, full-width and compatibility forms."""
    return F.lower(nfkc(col))


def strip_zero_width(col: Column) -> Column:
    return F.translate(col, ZERO_WIDTH, "")


def squash_space(col: Column) -> Column:
    """Every run of white space as one space, trimmed at both ends."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))
