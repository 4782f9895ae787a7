"""Date and time functions.

Everything here is independent of the session time zone: instants are built from epoch
microseconds, and UTC days and hours are cut from them arithmetically.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# ISO-8601 date, optionally followed by a time with optional seconds and fraction, then an
# optional zone suffix: Z or +hh:mm / -hh:mm.
ISO_INSTANT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)


def _as_of_date(as_of: str | _dt.date | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)).cast("date")


def birth_date(text: Column) -> Column:
    """Calendar date written at the start of the text, or null when none can be read.

    Accepts yyyy, yyyy-mm and yyyy-mm-dd, optionally followed by a time and zone, whose
    zone is ignored so the written date is kept. Impossible dates give null, not an error.
    """
    return text.try_cast("date")


def age_years(birth: Column, as_of: str | _dt.date | Column | None = None) -> Column:
    """Days from `birth` to `as_of` over 365, rounded half up, as int.

    This is a rounded age, not completed years. `as_of` defaults to the current date, which
    Spark fixes once per query or micro-batch; pin it for reproducible results.
    """
    return F.round(F.datediff(_as_of_date(as_of), birth) / F.lit(365)).cast("int")


def _floor_to(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    m = F.unix_micros(ts)
    return F.date_from_unix_date((_floor_to(m, _MICROS_PER_DAY) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(_floor_to(F.unix_micros(ts), _MICROS_PER_HOUR))


def iso_instant(text: Column) -> Column:
    """Instant of an ISO-8601 text, or null when unreadable.

    A zone suffix (Z or +hh:mm) is honoured, text without zone is UTC, and a date alone is
    midnight. Invalid calendar dates or clock times give null.
    """
    pat = ISO_INSTANT_PATTERN

    def grp(i: int) -> Column:
        return F.regexp_extract(text, pat, i)

    matched = text.rlike(pat)
    day = F.try_to_date(F.when(matched, grp(1)), "yyyy-MM-dd")
    hh = F.when(grp(2) == "", 0).otherwise(grp(2).try_cast("int"))
    mi = F.when(grp(3) == "", 0).otherwise(grp(3).try_cast("int"))
    ss = F.when(grp(4) == "", 0).otherwise(grp(4).try_cast("int"))
    frac = F.rpad(F.substring(grp(5), 1, 6), 6, "0")
    frac_us = F.when(grp(5) == "", 0).otherwise(frac.try_cast("long"))
    zone = grp(6)
    zsign = F.when(F.substring(zone, 1, 1) == "-", -1).otherwise(1)
    zh = F.substring(zone, 2, 2)
    zm = F.substring(zone, 5, 2)
    zone_ok = (zone.isin("", "Z")) | ((zh.try_cast("int") <= 23) & (zm.try_cast("int") <= 59))
    zone_us = F.when(zone.isin("", "Z"), 0).otherwise(
        zsign * (zh.try_cast("long") * _MICROS_PER_HOUR + zm.try_cast("long") * 60_000_000)
    )
    clock_ok = (hh <= 23) & (mi <= 59) & (ss <= 59)
    micros = (
        F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY)
        + hh.cast("long") * _MICROS_PER_HOUR
        + mi.cast("long") * 60_000_000
        + ss.cast("long") * 1_000_000
        + frac_us
        - zone_us
    )
    return F.when(matched & day.isNotNull() & clock_ok & zone_ok, F.timestamp_micros(micros))
