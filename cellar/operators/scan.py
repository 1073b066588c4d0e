"""Lookups over a keyed table: by key, key range, key prefix and cell value.

Each is a plain ``where``/``select`` so Catalyst pushes the key predicate into
the Parquet scan (``PushedFilters``) and prunes unread columns; on a table
stored sorted by key, min/max statistics then skip every row group outside
the requested keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.common import any_not_null
from cellar.operators.ordering import with_position


def key_range(df: DataFrame, start: str | None = None, stop: str | None = None,
              key: str = "rowkey") -> DataFrame:
    """Rows with ``start <= key < stop`` in byte order; an empty or missing bound is open."""
    conds = []
    if start:
        conds.append(F.col(key) >= F.lit(start))
    if stop:
        conds.append(F.col(key) < F.lit(stop))
    return df.where(reduce(and_, conds)) if conds else df


def prefix_predicate(prefix: str, key: str = "rowkey") -> Column:
    """True for keys that begin with exactly the bytes of ``prefix``."""
    return F.col(key).startswith(F.lit(prefix)) if prefix else F.lit(True)


def key_prefix(df: DataFrame, prefix: str, key: str = "rowkey") -> DataFrame:
    """Rows whose key starts with ``prefix``; an empty prefix keeps every row."""
    return df.where(prefix_predicate(prefix, key)) if prefix else df


def value_predicate(column: str, value: str, keep_missing: bool = True) -> Column:
    """True where ``column`` equals ``value`` byte for byte, or (optionally) is absent."""
    eq = F.col(column) == F.lit(value)
    return (F.col(column).isNull() | eq) if keep_missing else F.coalesce(eq, F.lit(False))


def column_value(df: DataFrame, column: str, value: str, keep_missing: bool = True) -> DataFrame:
    """Rows whose ``column`` equals ``value``; rows without the cell pass unless ``keep_missing`` is off."""
    return df.where(value_predicate(column, value, keep_missing))


def filter_all(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Rows passing every predicate; an empty list keeps every row."""
    return df.where(reduce(and_, predicates)) if predicates else df


def select_columns(df: DataFrame, columns: Sequence[str], key: str = "rowkey") -> DataFrame:
    """Key plus ``columns``, omitting rows in which every listed column is absent."""
    return df.select(key, *columns).where(any_not_null(*columns))


def get_rows(df: DataFrame, requests: DataFrame, key: str = "rowkey") -> DataFrame:
    """One row per request whose key equals a stored key byte for byte.

    ``requests`` holds a ``key`` column and any request columns (an id);
    repeated requests each get the row, and misses give nothing.
    """
    return requests.join(df, on=key, how="inner")


def scan_in_key_order(df: DataFrame, key: str = "rowkey", name: str = "pos") -> DataFrame:
    """Every key with its 1-based rank in ascending byte order."""
    return with_position(df.select(key), [key], name=name, dtype="bigint")
