"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "true" for the unique-visitor flag: only the exact lower-case word counts.
UNIQUE_FLAG = "true"


def full_name(person: Column | str) -> Column:
    """``first_name`` + one space + ``last_name`` of a name struct; null if the struct or a part is null."""
    person = F.col(person) if isinstance(person, str) else person
    return F.concat(person.getField("first_name"), F.lit(" "), person.getField("last_name"))


def id_label(prefix: str, ident: Column | str) -> Column:
    """A label such as ``Customer 101``; a null id gives a null label."""
    ident = F.col(ident) if isinstance(ident, str) else ident
    return F.concat(F.lit(prefix), ident.cast("string"))


def date_key(day: Column | str) -> Column:
    """A date as its ``yyyyMMdd`` integer key."""
    day = F.col(day) if isinstance(day, str) else day
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def utc_midnight(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day`` as an aware datetime (a timestamp literal)."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def on_dates(ts: Column | str, first: dt.date, last: dt.date) -> Column:
    """``ts`` falls on a UTC calendar date from ``first`` to ``last``, both included.

    Written as a half-open range of instants so the predicate is pushed into the Parquet scan.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    start = utc_midnight(first)
    stop = utc_midnight(last + dt.timedelta(days=1))
    return (ts >= F.lit(start)) & (ts < F.lit(stop))


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def trailing_dates(as_of: dt.date, days: int = 7) -> tuple[dt.date, dt.date]:
    """First and last date of a trailing window: ``as_of - days`` to ``as_of``, both included."""
    return as_of - dt.timedelta(days=days), as_of


def clean_address(text: Column | str) -> Column:
    """Each comma, carriage return and line feed becomes one space; nothing is collapsed or trimmed."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(text, ",\r\n", "   ")


def stripped(text: Column | str) -> Column:
    """Text without surrounding whitespace."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, r"^\s+|\s+$", "")


# Strict text shapes accepted by the loaders.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_KEY_TEXT = r"^[0-9]{8}$"


def parse_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """Signed digits (surrounding blanks ignored) as an integer; anything else, or overflow, gives null."""
    s = stripped(text)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast(type_name))


def parse_money(text: Column | str, type_name: str = "decimal(10,2)") -> Column:
    """A plain or exponent-notation decimal rounded half-up to the target scale; null if malformed or too big."""
    s = stripped(text)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(type_name))


def parse_date_key(text: Column | str) -> Column:
    """Eight digits naming a real ``yyyyMMdd`` calendar day, as a date; otherwise null."""
    s = stripped(text)
    return F.when(s.rlike(DATE_KEY_TEXT), F.try_to_date(s, "yyyyMMdd"))


# Zone-less ISO-8601 date-time with an optional fraction of up to nine digits.
ISO_LOCAL_DATETIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]"


def event_time(text: Column | str) -> Column:
    """Zone-less ISO-8601 text read as a UTC timestamp; absent, empty or invalid text gives null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(text, F.lit(ISO_LOCAL_DATETIME))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
