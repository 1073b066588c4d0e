"""Lookups over the phone table: full scan, key, range, prefix and value filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellar.operators import scan
from cellar.operators.calls import CALL_CELLS
from cellar.sources.tables import read_table

# Key bounds of the range example: the keys of subscribers 18600000000 to 18600000009.
EXAMPLE_START = "18600000000"
EXAMPLE_STOP = "18600000010"
# Subscriber whose keys the prefix and filter examples select.
EXAMPLE_PREFIX = "18655501234"


def _phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "phone")


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the phone table, as stored."""
    return _phone(spark, tables_dir)


def select_columns(spark: SparkSession, tables_dir: str, columns: Sequence[str] = CALL_CELLS) -> DataFrame:
    """Key and ``columns`` of rows holding at least one of them."""
    return scan.select_columns(_phone(spark, tables_dir), list(columns))


def key_range_scan(spark: SparkSession, tables_dir: str, start: str = EXAMPLE_START,
                   stop: str = EXAMPLE_STOP) -> DataFrame:
    """Rows with ``start <= rowkey < stop`` in byte order."""
    return scan.key_range(_phone(spark, tables_dir), start, stop)


def key_prefix_filter(spark: SparkSession, tables_dir: str, prefix: str = EXAMPLE_PREFIX) -> DataFrame:
    """Rows whose key starts with ``prefix``."""
    return scan.key_prefix(_phone(spark, tables_dir), prefix)


def column_value_filter(spark: SparkSession, tables_dir: str, column: str = "type", value: str = "1",
                        keep_missing: bool = True) -> DataFrame:
    """Rows whose ``column`` equals ``value``, plus rows without the cell when ``keep_missing``."""
    return scan.column_value(_phone(spark, tables_dir), column, value, keep_missing)


def filter_all(spark: SparkSession, tables_dir: str, prefix: str = EXAMPLE_PREFIX, column: str = "type",
               value: str = "1") -> DataFrame:
    """Rows passing both a key-prefix filter and a value filter that lets absent cells pass."""
    predicates = [scan.prefix_predicate(prefix), scan.value_predicate(column, value, keep_missing=True)]
    return scan.filter_all(_phone(spark, tables_dir), predicates)


def scan_in_key_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key with its rank in ascending byte order: ``rowkey, pos``."""
    return scan.scan_in_key_order(_phone(spark, tables_dir))


def get_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phone row of every key request that hits a stored key: ``request_id`` and all eight columns."""
    requests = read_table(spark, tables_dir, "key_requests").select("request_id", "rowkey")
    return scan.get_rows(_phone(spark, tables_dir), requests).select(
        "request_id", "rowkey", "name", "age", "dnum", "date", "length", "type", "dayPhone"
    )
