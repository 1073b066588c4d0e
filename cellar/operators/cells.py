"""Cell-wise versioning: collapsing put logs, upserts and by-key copies.

A keyed table keeps only the newest value of each cell, column by column.  A
put log (rows of key, version ``seq`` and some cells) collapses to current rows
with one aggregation per key in which each column independently takes the
value of its highest-version non-NULL write.  The aggregate is partial, so the
work for a hot key is combined in every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.common import all_of, any_not_null
from cellar.operators.ordering import with_position, with_running


def newest_written(column: str, version: str = "seq") -> Column:
    """Value of ``column`` from the highest ``version`` that wrote it (non-NULL).

    Several writes at that version are resolved to the greatest value in byte
    order, so the result never depends on row order.
    """
    written = F.when(F.col(column).isNotNull(), F.struct(F.col(version).alias("v"), F.col(column).alias("x")))
    return F.max(written)["x"]


def latest_cells(puts: DataFrame, columns: Sequence[str], key: str = "rowkey",
                 version: str = "seq") -> DataFrame:
    """One row per key holding, per column, the newest written value.

    Keys whose puts write no cell at all are left out.  A NULL never overwrites
    a value; ``''`` counts as written.
    """
    collapsed = puts.groupBy(key).agg(*[newest_written(c, version).alias(c) for c in columns])
    return collapsed.where(any_not_null(*columns))


def upsert_cells(base: DataFrame, puts: DataFrame, columns: Sequence[str], key: str = "rowkey",
                 version: str = "seq") -> DataFrame:
    """Apply a put log to ``base`` column by column; base cells rank below every put.

    Each column is the newest written value among the puts of the key, else the
    base value (possibly NULL).  Keys only in the puts that write nothing are
    left out.  Re-applying the same puts changes nothing.
    """
    current = latest_cells(puts, columns, key, version)
    merged = base.select(key, *columns).alias("b").join(current.alias("p"), on=key, how="full_outer")
    return merged.select(key, *[F.coalesce(F.col(f"p.{c}"), F.col(f"b.{c}")).alias(c) for c in columns])


def cell_history(base: DataFrame, puts: DataFrame, columns: Sequence[str], key: str = "rowkey",
                 version: str = "seq") -> DataFrame:
    """Every version of every cell: ``key, column_name, version, value, valid_from, valid_to``.

    A base value is the oldest version and has no ``valid_from``; the newest has no ``valid_to``.  Several writes of a
    cell at one version are one, with the greatest value in byte order.  Versions are numbered across partitions and
    each meets its successor in a join on its number, so a key that is written very often is spread over tasks.
    """
    def cells(rows: DataFrame, since: Column) -> DataFrame:
        cell = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
        return rows.select(key, since.alias("valid_from"), cell.alias("c")).select(
            key, "c.column_name", "valid_from", "c.value").where("value IS NOT NULL")

    written = cells(puts, F.col(version)).groupBy(key, "column_name", "valid_from").agg(F.max("value").alias("value"))
    every = cells(base, F.lit(None).cast("bigint")).unionByName(written)  # NULL sorts first
    numbered = with_position(every, ["valid_from"], group=[key, "column_name"], name="version")
    later = numbered.select(key, "column_name", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return numbered.join(later, [key, "column_name", "version"], "left").select(
        key, "column_name", "version", "value", "valid_from", "valid_to")


def cells_as_of(log: DataFrame, puts: DataFrame, columns: Sequence[str], key: str = "rowkey", version: str = "seq") -> DataFrame:
    """For every cell version in ``log`` (``rowkey, column_name, seq, value``), the cell that ``puts`` had led to by then.

    Returns the log's four columns, each different row once, with ``held``, the value of the newest put up to that version
    that wrote the column (ties: the greatest value), and ``held_seq``, the version of that put; both are NULL if there was
    none.  Rows without a key, column or version drop out.
    """
    names = [key, "column_name", version]
    written = puts.select(key, version, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("c"))
    written = written.select(*[F.col(c) for c in (key, "c.column_name", version, "c.value")]).where("value IS NOT NULL").groupBy(*names).agg(
        F.max("value").alias("value"))
    asked = log.select(*names, "value").distinct().withColumn("asked", F.lit(True))
    every = written.withColumn("asked", F.lit(False)).unionByName(asked).dropna(subset=names)
    put = F.when(~F.col("asked"), F.struct(F.col(version).alias("seq"), "value"))
    # At equal versions the put comes first.
    swept = with_running(every, [version, "asked"], [key, "column_name"], lasts={"put": put})
    return swept.where("asked").select(*names, "value", F.col("put.value").alias("held"), F.col("put.seq").alias("held_seq"))


def compared_rows(left: DataFrame, right: DataFrame, columns: Sequence[str], only_left: str, only_right: str,
                  key: str = "rowkey") -> DataFrame:
    """The rows of ``left`` for every key of either table, with ``status``: same, differs, or which table alone has the key."""
    a, b = (df.select(key, *columns, F.lit(True).alias("there")).alias(name) for df, name in ((left, "a"), (right, "b")))
    same = all_of(*[F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns])
    status = (F.when(F.col("b.there").isNull(), only_left).when(F.col("a.there").isNull(), only_right)
              .when(same, "same").otherwise("differs"))
    return a.join(b, key, "full_outer").select(key, *[F.col(f"a.{c}").alias(c) for c in columns], status.alias("status"))


def overwrite_rows(base: DataFrame, rows: DataFrame, columns: Sequence[str], key: str = "rowkey") -> DataFrame:
    """Replace whole rows of ``base`` by ``rows`` on matching keys, keeping other rows and adding new keys.

    Every listed column of a key in ``rows`` takes the ``rows`` value, even when
    it is NULL or ``''``.
    """
    tagged = rows.select(key, *columns, F.lit(True).alias("__new"))
    merged = base.select(key, *columns).alias("b").join(tagged.alias("n"), on=key, how="full_outer")
    new = F.col("n.__new").isNotNull()
    return merged.select(key, *[F.when(new, F.col(f"n.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in columns])


def group_by_key(df: DataFrame, key: str = "rowkey", order: Sequence[str] = ()) -> DataFrame:
    """Bring each key's records together, every record unchanged.

    Records are range-partitioned on ``(key, *order)`` and sorted within
    partitions, so a key's records are contiguous and in order; a hot key may
    continue into the next partition instead of overloading one task.
    """
    return df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)


def fill_absent(df: DataFrame, columns: Sequence[str], key: str = "rowkey", fill: str = "") -> DataFrame:
    """Key plus ``columns`` with every absent (NULL) cell replaced by ``fill``."""
    return df.select(key, *[F.coalesce(F.col(c), F.lit(fill)).alias(c) for c in columns])
