"""Streaming people-table maintenance: landed-line imports and partial puts.

Both jobs read their input as it lands and fold each micro-batch into a
versioned log (see :mod:`cellar.streaming.store`), so the table they keep is
the same as the batch job over everything seen so far, whatever the order
and however often a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellar.operators.delimited import PEOPLE_CELLS, rejected_lines, with_fields
from cellar.sources.text import number_lines
from cellar.streaming.store import append_batch, current_cells, fold_versions, read_log, start_batches, versioned

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])
PUT_SCHEMA = T.StructType([
    T.StructField("rowkey", T.StringType()),
    T.StructField("seq", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in PEOPLE_CELLS],
])

_WINNER = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in PEOPLE_CELLS],
])
IMPORT_LOG_SCHEMA = T.StructType([T.StructField("rowkey", T.StringType()), T.StructField("w", _WINNER)])
REJECT_SCHEMA = T.StructType([
    T.StructField("landed_from", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("n_fields", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])
_VERSIONED = T.StructType([T.StructField("v", T.LongType()), T.StructField("x", T.StringType())])
PUT_LOG_SCHEMA = T.StructType([T.StructField("rowkey", T.StringType())]
                              + [T.StructField(c, _VERSIONED) for c in PEOPLE_CELLS])


def landed_stream(spark: SparkSession, landing: str, schema: T.StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """Rows of Parquet files landing in ``landing``, with the file each came from."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).withColumn("landed_from", F.col("_metadata.file_path"))


# ------------------------------------------------------------- line imports

def import_batch(batch: DataFrame, store: str) -> None:
    """Fold one micro-batch of landed lines into the import at ``store``.

    Rejected lines go to ``store/quarantine`` with the file they landed in; the
    valid ones become, per key, the line with the greatest
    ``(file_name, line_no)`` in ``store/lines``.
    """
    lines = batch.persist()
    try:
        rejected = rejected_lines(lines, keep=["landed_from"])
        append_batch(rejected, f"{store}/quarantine")
        valid = with_fields(lines).where((F.col("n_fields") == 4) & (F.col("fields")[0] != ""))
        winner = F.struct(
            "file_name", "line_no", *[F.col("fields")[i + 1].alias(c) for i, c in enumerate(PEOPLE_CELLS)]
        )
        entries = valid.groupBy(F.col("fields")[0].alias("rowkey")).agg(F.max(winner).alias("w"))
        append_batch(entries, f"{store}/lines")
    finally:
        lines.unpersist()


def start_import(stream: DataFrame, store: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Run the line import over everything available in ``stream``, or keep running if ``every`` is given.

    ``stream`` holds ``file_name, line_no, value`` and ``landed_from`` (see
    :func:`landed_stream`).
    """
    return start_batches(stream, lambda df, _batch_id: import_batch(df, store), checkpoint, "import_lines", every)


def start_text_import(stream: DataFrame, store: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Run the line import over raw text files landing as a stream (see ``landed_text_stream``).

    Lines are numbered per file inside each batch; the landed file is its own origin.
    """

    def handle(batch: DataFrame, _batch_id: int) -> None:
        lines = number_lines(batch).withColumn("landed_from", F.col("file_name"))
        import_batch(lines, store)

    return start_batches(stream, handle, checkpoint, "import_text", every)


def read_import(spark: SparkSession, store: str) -> DataFrame:
    """The current imported table: ``rowkey, name, age, height``."""
    log = read_log(spark, f"{store}/lines", IMPORT_LOG_SCHEMA)
    best = log.groupBy("rowkey").agg(F.max("w").alias("w"))
    return best.select("rowkey", *[F.col(f"w.{c}").alias(c) for c in PEOPLE_CELLS])


def read_line_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Rejected lines so far, once per landed copy: ``file_name, line_no, value, n_fields, reason``."""
    log = read_log(spark, f"{store}/quarantine", REJECT_SCHEMA).distinct()
    return log.select("file_name", "line_no", "value", "n_fields", "reason")


# ------------------------------------------------------------- partial puts

def upsert_batch(batch: DataFrame, store: str) -> None:
    """Fold one micro-batch of puts into ``store/puts``: per key, each column's newest write."""
    entries = fold_versions(
        batch.select("rowkey", *[versioned(c, F.col("seq")).alias(c) for c in PEOPLE_CELLS]), "rowkey", PEOPLE_CELLS
    )
    append_batch(entries, f"{store}/puts")


def start_upsert(stream: DataFrame, store: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Run the put folding over everything available in ``stream``, or keep running if ``every`` is given."""
    return start_batches(stream, lambda df, _batch_id: upsert_batch(df, store), checkpoint, "upsert_cells", every)


def read_upserted(spark: SparkSession, base: DataFrame, store: str) -> DataFrame:
    """``base`` with every folded put applied cell by cell (base cells rank below every put)."""
    puts = current_cells(read_log(spark, f"{store}/puts", PUT_LOG_SCHEMA), "rowkey", PEOPLE_CELLS)
    merged = base.select("rowkey", *PEOPLE_CELLS).alias("b").join(puts.alias("p"), on="rowkey", how="full_outer")
    return merged.select("rowkey", *[F.coalesce(F.col(f"p.{c}"), F.col(f"b.{c}")).alias(c) for c in PEOPLE_CELLS])
