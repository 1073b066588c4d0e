"""Keyed tables kept current by micro-batches.

Each micro-batch collapses its own rows to one versioned entry per key (every
cell carries the version that wrote it) and appends those entries to the
table's log folder.  The current table is the log folded once more with the
same cell-wise maximum.  Because that fold is associative, commutative and
idempotent, the order in which batches arrive does not matter, a late record
lands where its version puts it, and a batch replayed after a restart (its
files appended a second time) changes nothing.  Writing a batch costs what
the batch holds; :func:`compact` folds the log into a plain keyed table when
reads should stop paying for the fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellar.functions.common import any_not_null
from cellar.sources.tables import write_keyed_table


def start_batches(stream: DataFrame, handler, checkpoint: str, name: str, every: str | None = None) -> StreamingQuery:
    """Run ``handler`` on each batch: one ``every`` so often ("1 minute"), or all that is there, then stop."""
    return (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def versioned(column: str, version: Column) -> Column:
    """``struct(v, x)`` for a written (non-NULL) cell, else NULL."""
    return F.when(F.col(column).isNotNull(), F.struct(version.alias("v"), F.col(column).alias("x")))


def fold_versions(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key, the greatest ``struct(v, x)`` of each versioned column (ties: greatest value)."""
    return df.groupBy(key).agg(*[F.max(c).alias(c) for c in columns])


def append_batch(batch: DataFrame, log: str, partition_by: Sequence[str] = ()) -> None:
    """Append one micro-batch's entries to a log folder."""
    writer = batch.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(log)


def read_log(spark: SparkSession, log: str, schema: T.StructType) -> DataFrame:
    """All entries of a log folder; an empty DataFrame before the first batch lands."""
    try:
        return spark.read.schema(schema).parquet(log)
    except Exception as exc:  # the folder does not exist until the first batch
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def current_cells(log: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Fold a versioned log to current rows: each column's newest value, keys with no cell dropped."""
    folded = fold_versions(log, key, columns)
    return folded.select(key, *[F.col(c)["x"].alias(c) for c in columns]).where(any_not_null(*columns))


def compact(current: DataFrame, target: str, key: str = "rowkey", sources=()) -> None:
    """Write the folded current table as a plain keyed table at ``target``."""
    write_keyed_table(current, target, key=key, sources=sources)
