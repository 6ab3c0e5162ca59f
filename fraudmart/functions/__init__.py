"""Column expressions shared by the loaders, rules and audits.

Every function returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation; none runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudmart.schemas import OPEN_END

# A feed amount is a number once every ',' became '.': optional sign, digits
# with at most one point, optional exponent; spaces around it do not matter.
AMOUNT_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"
# A feed time is exactly 'yyyy-MM-dd HH:mm:ss', without zone.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# The DDMMYYYY date sits after the last underscore, before the extension.
FILE_DATE_PATTERN = r"_([0-9]{8})[.][^._/]*$"

EPOCH = dt.datetime(1970, 1, 1)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def batch_date_of(file_name: str | Column) -> Column:
    """Batch date of a feed file: its ``DDMMYYYY`` part as a DATE, NULL if invalid."""
    digits = F.regexp_extract(col_(file_name), FILE_DATE_PATTERN, 1)
    year, month, day = digits.substr(5, 4), digits.substr(3, 2), digits.substr(1, 2)
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def feed_kind_of(file_name: str | Column) -> Column:
    """'transactions', 'blacklist' or 'terminals' from a file name prefix, else NULL."""
    name = F.regexp_extract(col_(file_name), r"([^/]*)$", 1)
    return (F.when(name.startswith("transactions_"), F.lit("transactions"))
            .when(name.startswith("passport_blacklist_"), F.lit("blacklist"))
            .when(name.startswith("terminals_"), F.lit("terminals")))


def amount_text_is_valid(amount: str | Column) -> Column:
    """True when :func:`to_amount` gives an amount."""
    return to_amount(amount).isNotNull()


def to_amount(amount: str | Column) -> Column:
    """Feed amount text as DECIMAL(10,2); ',' and '.' both mark decimals,
    extra decimals round half up, anything else or too large gives NULL."""
    text = F.replace(col_(amount), F.lit(","), F.lit("."))
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(10,2)")) \
        .cast("decimal(10,2)")


def to_feed_time(text: str | Column) -> Column:
    """Feed time text ``yyyy-MM-dd HH:mm:ss`` as TIMESTAMP_NTZ, NULL if invalid.

    The text is read as a time without zone, so the result never depends on the
    session time zone (a zoned parser would shift wall times inside
    daylight-saving gaps).
    """
    c = col_(text)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ."""
    return F.timestamp_diff("SECOND", ntz(EPOCH), col_(ts))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact whole seconds from ``start`` to ``end`` (no floating point)."""
    return F.timestamp_diff("SECOND", col_(start), col_(end))


def full_name(last: str | Column = "last_name", first: str | Column = "first_name",
              patronymic: str | Column = "patronymic") -> Column:
    """Last, first and patronymic joined by single spaces; NULL if any is NULL."""
    return F.concat(col_(last), F.lit(" "), col_(first), F.lit(" "), col_(patronymic))


def expired(valid_to: str | Column, batch_date: dt.date) -> Column:
    """Validity ended strictly before the batch date; NULL never expires."""
    return F.coalesce(col_(valid_to) < F.lit(batch_date), F.lit(False))


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (cast from text, so no time zone is involved)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def open_end() -> Column:
    return ntz(OPEN_END)


def day_start(day: dt.date) -> dt.datetime:
    """Load time of a batch: 00:00:00 on its date."""
    return dt.datetime(day.year, day.month, day.day)


def day_end(day: dt.date) -> dt.datetime:
    """Report time of a batch: 23:59:59 on its date."""
    return dt.datetime(day.year, day.month, day.day, 23, 59, 59)


def feed_file_name(kind: str, day: dt.date) -> str:
    """File name of a daily feed, e.g. ``transactions_01052023.txt``."""
    from fraudmart.schemas import FEED_KINDS
    prefix, ext = FEED_KINDS[kind]
    return f"{prefix}{day:%d%m%Y}{ext}"
