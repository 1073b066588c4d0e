"""Compact ``yyyyMMddHHmmss`` wall-clock times.

Call records carry their start time as 14 digits of local wall-clock time.
These helpers turn such text into epoch milliseconds for a named zone and back
into local dates, without depending on the session time zone: parsing uses an
explicit zone (integer arithmetic for fixed offsets, ``try_make_timestamp``
for region zones) and rendering goes through ``from_utc_timestamp`` on the
instant.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellar.functions.common import ColumnOrName, col

# Zone the call feed's wall-clock times are written in.
DEFAULT_ZONE = "+08:00"

MILLIS_PER_DAY = 86_400_000

# 0001-01-02 to 9999-12-30 in UTC: instants that have a four-digit year in every zone.
DATED_MILLIS = (-62_135_510_400_000, 253_402_214_399_999)


def _digits(s: Column, start: int, length: int) -> Column:
    return F.substring(s, start, length).try_cast("int")


def is_compact_time(s: ColumnOrName) -> Column:
    """True when ``s`` is exactly 14 ASCII digits (not yet a calendar check)."""
    return F.coalesce(col(s).rlike(r"^[0-9]{14}\z"), F.lit(False))


def fixed_offset_millis(zone: str) -> int | None:
    """Offset in milliseconds of a fixed-offset zone id (``+08:00``, ``UTC+8``, ``Z``), else None."""
    z = zone.strip()
    if z.upper() in ("Z", "UTC", "GMT", "UT"):
        return 0
    m = re.fullmatch(r"(?:UTC|GMT|UT)?([+-])(\d{1,2})(?::?(\d{2}))?(?::?(\d{2}))?", z, flags=re.IGNORECASE)
    if not m:
        return None
    sign = -1 if m.group(1) == "-" else 1
    hours, minutes, seconds = int(m.group(2)), int(m.group(3) or 0), int(m.group(4) or 0)
    if hours > 18 or minutes > 59 or seconds > 59:
        return None
    return sign * ((hours * 60 + minutes) * 60 + seconds) * 1000


def compact_time_to_millis(s: ColumnOrName, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch milliseconds of ``s`` read as wall-clock time in ``zone``; NULL before 1970-01-01 00:00:00 UTC."""
    ms = _wall_clock_millis(s, zone)
    return F.when(ms >= 0, ms)


def _wall_clock_millis(s: ColumnOrName, zone: str) -> Column:
    """Epoch milliseconds of ``s``, below zero before 1970.

    NULL unless ``s`` is exactly 14 ASCII digits naming a real calendar time
    (no rolling over of 30 February, month 13, hour 24 or second 60).  For a fixed-offset zone the wall-clock time is
    built zone-free and the offset subtracted; a region zone (with
    daylight-saving rules) goes through ``try_make_timestamp``.
    """
    s = col(s)
    year, month, day = _digits(s, 1, 4), _digits(s, 5, 2), _digits(s, 7, 2)
    hour, minute, second = _digits(s, 9, 2), _digits(s, 11, 2), _digits(s, 13, 2)
    offset = fixed_offset_millis(zone)
    if offset is not None:
        local = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
        seconds = F.unix_date(F.to_date(local)).cast("bigint") * 86_400 + hour * 3600 + minute * 60 + second
        ms = seconds * 1000 - F.lit(offset)
    else:
        ms = F.unix_millis(F.try_make_timestamp(year, month, day, hour, minute, second, F.lit(zone)))
    ok = is_compact_time(s) & (second < 60)
    return F.when(ok, ms)


def day_start_millis(day: ColumnOrName, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch milliseconds of 00:00:00 of an 8-digit ``yyyyMMdd`` day in ``zone``.

    Below zero where 1970-01-01 begins before the epoch, as it does east of Greenwich.
    """
    return _wall_clock_millis(F.concat(col(day), F.lit("000000")), zone)


def day_number(date: ColumnOrName) -> Column:
    """Days from 1970-01-01 to the day that a valid ``yyyyMMddHHmmss`` time names; NULL if it names none."""
    date = col(date)
    midnight = F.try_make_timestamp_ntz(_digits(date, 1, 4), _digits(date, 5, 2), _digits(date, 7, 2), F.lit(0), F.lit(0), F.lit(0))
    return F.unix_date(F.to_date(midnight))


def local_millis(ms: ColumnOrName, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock milliseconds in ``zone`` of the instant ``ms``, counted from 1970-01-01.

    NULL beyond the years 1 to 9999, which have no date.
    """
    ms = F.when(col(ms).between(*DATED_MILLIS), col(ms))
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), zone))


def local_day(ms: ColumnOrName, zone: str = DEFAULT_ZONE) -> Column:
    """The ``yyyyMMdd`` calendar date in ``zone`` of the instant ``ms``."""
    days = F.floor(local_millis(ms, zone) / F.lit(MILLIS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def render_compact_time(ts: ColumnOrName, zone: str = DEFAULT_ZONE) -> Column:
    """Render a timestamp as ``yyyyMMddHHmmss`` wall-clock time in ``zone``.

    Fractions of a second are dropped; every field is zero-padded.
    """
    local = F.unix_millis(F.from_utc_timestamp(col(ts), zone))
    days = F.floor(local / F.lit(MILLIS_PER_DAY))
    secs_of_day = F.floor((local - days * F.lit(MILLIS_PER_DAY)) / F.lit(1000)).cast("int")
    date = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyyMMdd")
    return F.concat(
        date,
        F.lpad((secs_of_day / 3600).cast("int").cast("string"), 2, "0"),
        F.lpad(((secs_of_day % 3600) / 60).cast("int").cast("string"), 2, "0"),
        F.lpad((secs_of_day % 60).cast("string"), 2, "0"),
    )
