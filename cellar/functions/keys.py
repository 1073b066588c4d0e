"""Row keys of the phone table.

A call row is keyed ``pnum + '_' + (Long.MAX_VALUE - epoch ms)``, so that in
byte order a subscriber's calls come newest first.  A day bundle uses the same
key at the local midnight of its day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellar.functions.common import ColumnOrName, col
from cellar.functions.times import DEFAULT_ZONE, compact_time_to_millis, day_start_millis

# Largest signed 64-bit integer; keys count down from it.
MAX_LONG = 9223372036854775807


def reverse_time_key(pnum: ColumnOrName, ms: ColumnOrName) -> Column:
    """``pnum_(MAX_LONG - ms)``; NULL when either input is NULL."""
    return F.concat(col(pnum), F.lit("_"), (F.lit(MAX_LONG).cast("decimal(20,0)") - col(ms)).cast("string"))


def call_key(pnum: ColumnOrName, date: ColumnOrName, zone: str = DEFAULT_ZONE) -> Column:
    """Key of a call started at compact wall-clock ``date``; NULL for an invalid date."""
    return reverse_time_key(pnum, compact_time_to_millis(date, zone))


def day_key(pnum: ColumnOrName, day: ColumnOrName, zone: str = DEFAULT_ZONE) -> Column:
    """Key of the bundle of ``pnum`` for the ``yyyyMMdd`` day, at its local midnight."""
    return reverse_time_key(pnum, day_start_millis(day, zone))


_TIME_KEY = r"(?s)^(.*)_([0-9]{19})\z"


def key_subscriber(rowkey: ColumnOrName) -> Column:
    """The subscriber part of a ``pnum_<19 digits>`` key; NULL for other keys."""
    rk = col(rowkey)
    return F.when(rk.rlike(_TIME_KEY), F.regexp_extract(rk, _TIME_KEY, 1))


def key_millis(rowkey: ColumnOrName) -> Column:
    """Epoch milliseconds encoded in a ``pnum_<19 digits>`` key; NULL for other keys."""
    rk = col(rowkey)
    digits = F.when(rk.rlike(_TIME_KEY), F.regexp_extract(rk, _TIME_KEY, 2))
    return (F.lit(MAX_LONG).cast("decimal(20,0)") - digits.cast("decimal(20,0)")).cast("bigint")


def holder(rowkey: ColumnOrName) -> Column:
    """The key up to its last ``'_'`` (the whole key when it has none): whose row it is, whatever follows."""
    rk = col(rowkey)
    return F.when(rk.contains("_"), F.regexp_extract(rk, r"(?s)^(.*)_", 1)).otherwise(rk)
