"""Delimited ``key,name,age,height`` lines: validation, import, rejects, export.

Lines are split at every comma with no quoting or trimming and lose trailing
empty fields (see :func:`cellar.functions.text.split_fields`).  A line imports
when exactly four fields remain and the first, the key, is non-empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.text import join_fields, split_fields
from cellar.operators.ordering import with_position

PEOPLE_CELLS = ("name", "age", "height")
FIELD_COUNT = "field_count"
EMPTY_KEY = "empty_key"


def with_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``fields`` (the split line) and ``n_fields``."""
    return lines.withColumn("fields", split_fields(value)).withColumn("n_fields", F.size("fields"))


def field_count_filter(lines: DataFrame, n: int = 4, value: str = "value") -> DataFrame:
    """Lines with exactly ``n`` fields, columns as read; repeated rows stay repeated."""
    return lines.where(F.size(split_fields(value)) == n)


def _valid(lines: DataFrame, n: int = 4) -> DataFrame:
    return with_fields(lines).where((F.col("n_fields") == n) & (F.col("fields")[0] != ""))


def rejected_lines(lines: DataFrame, n: int = 4, keep=()) -> DataFrame:
    """Every line the import drops: ``*keep, file_name, line_no, value, n_fields, reason``.

    ``field_count`` when the line does not have ``n`` fields, ``empty_key`` when
    it does but the first is empty.
    """
    reason = (
        F.when(F.col("n_fields") != n, F.lit(FIELD_COUNT))
        .when(F.col("fields")[0] == "", F.lit(EMPTY_KEY))
    )
    return (
        with_fields(lines)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*keep, "file_name", "line_no", "value", F.col("n_fields").cast("int").alias("n_fields"), "reason")
    )


def import_lines(lines: DataFrame) -> DataFrame:
    """One row per key of the valid lines; the greatest ``(file_name, line_no)`` wins the key.

    Values are fields 1 to 4 byte for byte.  A single partial aggregation per
    key picks the winner, so repeated keys combine before the shuffle.
    """
    latest = F.max(F.struct("file_name", "line_no", "fields"))
    picked = _valid(lines).groupBy(F.col("fields")[0].alias("rowkey")).agg(latest["fields"].alias("fields"))
    return picked.select("rowkey", *[F.col("fields")[i + 1].alias(c) for i, c in enumerate(PEOPLE_CELLS)])


def import_lines_sorted(lines: DataFrame, mapping: Sequence[int] = (2, 3, 4)) -> DataFrame:
    """Import where, among the valid lines of a key, the bytewise greatest whole line wins.

    ``mapping`` gives the 1-based fields that fill name, age and height (the key
    is always field 1).  The winner is found with ``max`` on the raw line alone,
    then split again.
    """
    valid = _valid(lines).select(F.col("fields")[0].alias("rowkey"), "value")
    best = valid.groupBy("rowkey").agg(F.max("value").alias("value"))
    fields = split_fields("value")
    return best.select("rowkey", *[fields[m - 1].alias(c) for m, c in zip(mapping, PEOPLE_CELLS)])


def sort_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``pos``, its rank in byte order of ``value``; duplicates kept.

    The origin of a line breaks ties, so a value repeated in many files still
    spreads over several partitions.
    """
    ranked = with_position(lines.select("value", "file_name", "line_no"), ["value", "file_name", "line_no"],
                           name="pos", dtype="bigint")
    return ranked.select("pos", "value")


def export_lines(table: DataFrame, columns: Sequence[str] = PEOPLE_CELLS) -> DataFrame:
    """One text line per row: the cells joined by commas, absent ones printed as ``null``."""
    return table.select(join_fields(*columns).alias("value"))
