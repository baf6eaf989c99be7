"""Date-text helpers.

Readings carry their date as text. Monthly and daily keys are plain prefixes of
that text, so odd formats give odd keys that are kept rather than dropped;
validity checks are separate predicates used by the quality and coverage jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A whole datetime: yyyy-MM-dd, optionally followed by T and a time HH:mm:ss.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
# The start of a datetime: yyyy-MM-dd, anything may follow.
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# A month key: four digits, a hyphen and a month number 01 to 12.
MONTH_KEY_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def month_key(c: Column | str) -> Column:
    """First seven characters of the date text (``2020-01-15`` gives ``2020-01``)."""
    return F.substring(_col(c), 1, 7)


def day_key(c: Column | str) -> Column:
    """First ten characters of the date text."""
    return F.substring(_col(c), 1, 10)


def short_month_label(c: Column | str) -> Column:
    """Month text without its century (``2020-01`` gives ``20-01``)."""
    return F.substr(_col(c), F.lit(3))


def month_of_year(c: Column | str) -> Column:
    """Last two characters of a month key (``2020-01`` gives ``01``)."""
    return F.substring(_col(c), -2, 2)


def is_month_key(c: Column | str) -> Column:
    """True for a well-formed month key, false otherwise (NULL gives false)."""
    return F.coalesce(_col(c).rlike(MONTH_KEY_PATTERN), F.lit(False))


def year_of_month_key(c: Column | str) -> Column:
    """Calendar year of a month key as a long, from its first four characters.

    NULL when those characters are not a number (odd keys such as ``07/02/2``),
    in ANSI mode too.
    """
    return F.substring(_col(c), 1, 4).try_cast("long")


def parse_month(c: Column | str) -> Column:
    """First day of the month named by a month key; NULL for bad text."""
    c = _col(c)
    return F.when(is_month_key(c), F.try_to_date(c, "yyyy-MM"))


def year_of(d: Column | str) -> Column:
    """Calendar year of a date, as a long."""
    return F.year(_col(d)).cast("long")


def leading_date(c: Column | str) -> Column:
    """The real calendar date a datetime text starts with, else NULL.

    The text must begin with ``yyyy-MM-dd`` naming a date that exists
    (``2021-02-30`` does not).
    """
    c = _col(c)
    head = F.substring(c, 1, 10)
    # After the pattern check the head is exactly yyyy-MM-dd, which the text
    # to date cast reads strictly (no such day gives NULL) and much faster
    # than a formatter-based parse.
    return F.when(c.rlike(DATE_PREFIX_PATTERN), head.try_cast("date"))


def is_valid_datetime(c: Column | str) -> Column:
    """True when the text is a real date ``yyyy-MM-dd``, optionally ``THH:mm:ss``.

    NULL text is not valid.
    """
    c = _col(c)
    return F.coalesce(c.rlike(DATETIME_PATTERN) & leading_date(c).isNotNull(), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def month_start_utc(month: Column | str) -> Column:
    """First instant (UTC) of the month named by a well-formed month key."""
    d = parse_month(month)
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86400))


def month_close_utc(month: Column | str, lateness_days: int = 0) -> Column:
    """First instant (UTC) of the following month plus ``lateness_days`` days.

    Computed on dates and epoch seconds only, so the session time zone (and
    its daylight-saving shifts) cannot move it.
    """
    next_month = F.add_months(parse_month(month), 1)
    seconds = (F.unix_date(next_month).cast("long") + F.lit(int(lateness_days))) * F.lit(86400)
    return F.timestamp_seconds(seconds)
