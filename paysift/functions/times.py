"""Strict parsing of delivered text fields and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed formats: times are "yyyy-MM-dd HH:mm:ss", dates "yyyy-MM-dd", amounts
# plain decimals such as -12.5.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_FRACTION_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DECIMAL_PATTERN = r"^-?[0-9]+([.][0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_strict_timestamp(text: Column | str) -> Column:
    """True when the text is a valid calendar time in yyyy-MM-dd HH:mm:ss."""
    return strict_timestamp(text).isNotNull()


def strict_timestamp(text: Column | str, fraction: bool = False) -> Column:
    """yyyy-MM-dd HH:mm:ss as TIMESTAMP_NTZ; null for anything else
    (other layouts, impossible dates such as 2024-11-31).  With
    ``fraction`` up to six fractional-second digits are accepted."""
    t = _col(text)
    pattern = TIMESTAMP_FRACTION_PATTERN if fraction else TIMESTAMP_PATTERN
    return F.when(t.rlike(pattern), t.try_cast("timestamp_ntz"))


def delivered_time(text: Column | str, layout: str | None = None) -> Column:
    """A zone-less time with up to six fractional digits; null for anything else.

    Without ``layout``, both ISO forms are read: a space or a T between date and
    time.  Another layout is a Spark datetime pattern such as
    ``dd/MM/yyyy HH:mm:ss``; it is read as if in UTC and turned into a zone-less
    time by counting microseconds, so no session time zone shifts it."""
    t = _col(text)
    if layout is None:
        return strict_timestamp(F.when(F.substring(t, 11, 1) == "T", F.overlay(t, F.lit(" "), F.lit(11))).otherwise(t), True)
    micros = F.unix_micros(F.try_to_timestamp(F.concat(t, F.lit(" +00:00")), F.lit(f"{layout} XXX")))
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def strict_date(text: Column | str) -> Column:
    """yyyy-MM-dd read as midnight TIMESTAMP_NTZ; null for anything else."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date").cast("timestamp_ntz"))


def is_plain_decimal(text: Column | str) -> Column:
    return _col(text).rlike(DECIMAL_PATTERN)


def plain_decimal(text: Column | str) -> Column:
    """A plain decimal number as DOUBLE; null for anything else."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp.

    Computed from the calendar fields, so it never depends on the session
    time zone (a cast to a zoned timestamp would, around daylight-saving
    changes)."""
    t = _col(ts)
    day_micros = F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
    clock = (F.hour(t).cast("long") * F.lit(3_600_000_000)
             + F.minute(t).cast("long") * F.lit(60_000_000)
             + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long"))
    return day_micros + clock


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime``/``date``/ISO text.

    Formatted as text and cast, so neither the Python process's nor the
    session's time zone shifts it."""
    import datetime as _dt
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(text: Column | str) -> Column:
    """A decimal or scientific number as DOUBLE; null for anything else."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
