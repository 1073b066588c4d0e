"""Positions in a sort order, computed without funnelling rows into one task.

``row_number()`` over a window with no partition moves every row to a single
task, and over a window partitioned by a hot group it does the same for that
group.  :func:`with_position` instead range-partitions on ``(group, order)``,
so a large group spreads over consecutive partitions, numbers rows inside each
partition, and adds the counts of the group's rows in earlier partitions.  The
per-partition counts table has at most one row per (group, partition) pair.
The numbered rows are checkpointed first, so the counts and the rows they are
joined back to come from the same materialised data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.sources.storage import checkpoint_dir

_PID = "__part"
_IDX = "__idx"


def with_position(df: DataFrame, order: Sequence[str | Column], group: Sequence[str] = (),
                  name: str = "pos", dtype: str = "bigint") -> DataFrame:
    """Add ``name``: 1-based rank of each row in ``order`` within its ``group``.

    Rows that tie on ``order`` take consecutive positions in an unspecified
    order.  ``group`` columns must not be NULL.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = [*group, *order]
    numbered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_IDX, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy(*group, _PID).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_IDX).alias("__first")
    )
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group, _PID, "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")
    )
    if not group:
        # One row per partition: bounded by the partition count, safe to broadcast.
        offsets = F.broadcast(offsets)
    out = numbered.join(offsets, on=[*group, _PID])
    pos = (F.col("__before") + (F.col(_IDX) - F.col("__first")) + F.lit(1)).cast(dtype)
    return out.withColumn(name, pos).drop(_PID, _IDX, "__first", "__before")


def with_running(df: DataFrame, order: Sequence[str], group: Sequence[str], sums: dict[str, Column] | None = None,
                 lasts: dict[str, Column] | None = None) -> DataFrame:
    """Add running values over the rows of each ``group`` in ``order``, the row itself included.

    ``sums`` adds up; ``lasts`` takes the last value that isn't NULL.  A large group spreads over consecutive partitions:
    each one computes its own running values, and what earlier partitions end with is carried into it.  The table of these
    ends has one row per (group, partition) pair.  Rows that tie on ``order`` follow each other in an unspecified order;
    ``group`` columns must not be NULL.
    """
    checkpoint_dir(df.sparkSession)
    sums, lasts = sums or {}, lasts or {}
    for name, value in {**sums, **lasts}.items():
        df = df.withColumn(name, value)
    placed = (df.repartitionByRange(*group, *order).withColumn(_PID, F.spark_partition_id()).withColumn(_IDX, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    here = Window.partitionBy(_PID, *group).orderBy(*order, _IDX).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sequence = F.struct(*order, _IDX)
    ends = placed.groupBy(*group, _PID).agg(
        *[F.sum(c).alias(f"__{c}") for c in sums],
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(sequence.alias("at"), F.col(c).alias("value"))))["value"].alias(f"__{c}") for c in lasts])
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*group, _PID, *[F.sum(f"__{c}").over(earlier).alias(f"__{c}") for c in sums],
                          *[F.last(f"__{c}", ignorenulls=True).over(earlier).alias(f"__{c}") for c in lasts])
    running = placed.withColumns({**{c: F.sum(c).over(here) for c in sums}, **{c: F.last(c, ignorenulls=True).over(here) for c in lasts}})
    joined = running.join(carried, [*group, _PID])
    whole = {**{c: F.col(c) + F.coalesce(F.col(f"__{c}"), F.lit(0)) for c in sums}, **{c: F.coalesce(c, f"__{c}") for c in lasts}}
    return joined.withColumns(whole).drop(_PID, _IDX, *[f"__{c}" for c in whole])
