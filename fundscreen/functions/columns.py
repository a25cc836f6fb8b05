"""Column expressions shared by every job.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation: rounding, NaN handling, parsing of vendor
text and UTC calendar arithmetic that does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as vendors write it: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
FOUR_DIGITS_PATTERN = r"^[0-9]{4}$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: Column | str) -> Column:
    """Round half away from zero to two decimals."""
    return F.round(as_col(c), 2)


def null_double() -> Column:
    return F.lit(None).cast("double")


def nan_to_null(c: Column | str) -> Column:
    """A NaN becomes NULL; every other value is kept."""
    return F.nanvl(as_col(c), null_double())


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def parse_decimal(c: Column | str) -> Column:
    """Read text as a decimal number, ignoring surrounding blanks.

    Anything that is not a plain decimal number ('None', '', 'n/a', '1,204.00',
    'NaN', 'Infinity') gives NULL.
    """
    text = strip_blanks(c)
    return F.when(text.rlike(DECIMAL_PATTERN), nan_to_null(text.try_cast("double")))


def drop_last_char(c: Column | str) -> Column:
    """Text without its last character ('' stays '')."""
    c = as_col(c)
    return F.left(c, F.greatest(F.length(c) - 1, F.lit(0)))


def leading_year(c: Column | str) -> Column:
    """The integer formed by the first four characters when they are all digits."""
    head = F.substring(as_col(c), 1, 4)
    return F.when(head.rlike(FOUR_DIGITS_PATTERN), head.cast("int"))


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(as_col(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    us = _micros(ts)
    days = ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    us = _micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC month holding an instant."""
    return F.trunc(utc_date(ts), "month")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two instants in hours, as a fraction."""
    return (_micros(later) - _micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def to_utc_micros(value: str | _dt.datetime) -> int:
    """Microseconds since the epoch of a UTC wall-clock time or aware datetime."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_timestamp(value: str | _dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session zone."""
    return F.timestamp_micros(F.lit(to_utc_micros(value)))


def count_true(*conditions: Column) -> Column:
    """Number of conditions that are true; false and NULL add nothing."""
    total = F.lit(0)
    for cond in conditions:
        total = total + F.when(cond, F.lit(1)).otherwise(F.lit(0))
    return total.cast("int")
