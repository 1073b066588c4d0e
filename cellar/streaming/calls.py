"""Streaming call ingestion: the keyed call table and day bundles kept current.

Both jobs read the call feed as it lands (a folder of Parquet files, or any
streaming source with the feed's columns) and process it in micro-batches;
Spark's checkpoint records which files each batch took, so a stopped job resumes with the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellar.functions.keys import day_key
from cellar.functions.times import DEFAULT_ZONE
from cellar.functions.wire import bundle_from_hex, with_call_hex
from cellar.operators.bundles import usable_calls
from cellar.operators.calls import CALL_CELLS, distinct_deliveries, with_call_key
from cellar.streaming.store import append_batch, current_cells, fold_versions, read_log, start_batches, versioned

CALL_RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("pnum", T.StringType()),
    T.StructField("dnum", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("length", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

_VERSIONED = T.StructType([T.StructField("v", T.LongType()), T.StructField("x", T.StringType())])
CALL_LOG_SCHEMA = T.StructType([T.StructField("rowkey", T.StringType())]
                               + [T.StructField(c, _VERSIONED) for c in CALL_CELLS])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("pnum", T.StringType()), T.StructField("date", T.StringType()),
])
BUNDLE_CALL_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("pnum", T.StringType()),
    T.StructField("call_hex", T.StringType()), T.StructField("day", T.StringType()),
])
BUNDLE_LOG_SCHEMA = T.StructType([
    T.StructField("rowkey", T.StringType()), T.StructField("dayPhone", T.BinaryType()),
    T.StructField("version", T.LongType()),
])


def call_feed(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The call feed landing in ``landing`` as a stream of Parquet files, oldest file first."""
    reader = spark.readStream.schema(CALL_RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


# ---------------------------------------------------------------- keyed calls

def load_calls_batch(batch: DataFrame, store: str, zone: str = DEFAULT_ZONE) -> None:
    """Upsert one micro-batch of deliveries into the keyed call table at ``store``.

    Deliveries without a subscriber or valid date go to ``store/quarantine``;
    the rest become one versioned entry per call key in ``store/cells``.
    """
    keyed = with_call_key(batch, zone).persist()
    try:
        rejected = keyed.where(F.col("reason").isNotNull()).select("seq", "reason", "pnum", "date").distinct()
        append_batch(rejected, f"{store}/quarantine")
        good = keyed.where(F.col("reason").isNull())
        entries = fold_versions(
            good.select("rowkey", *[versioned(c, F.col("seq")).alias(c) for c in CALL_CELLS]), "rowkey", CALL_CELLS
        )
        append_batch(entries, f"{store}/cells")
    finally:
        keyed.unpersist()


def start_load_calls(stream: DataFrame, store: str, checkpoint: str, zone: str = DEFAULT_ZONE,
                     every: str | None = None) -> StreamingQuery:
    """Run the keyed-call upsert over everything available in ``stream``, or keep running if ``every`` is given."""
    return start_batches(stream, lambda df, _batch_id: load_calls_batch(df, store, zone), checkpoint, "load_calls", every)


def read_calls(spark: SparkSession, store: str) -> DataFrame:
    """The current keyed call table: ``rowkey, dnum, date, length, type``."""
    return current_cells(read_log(spark, f"{store}/cells", CALL_LOG_SCHEMA), "rowkey", CALL_CELLS)


def read_call_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Deliveries set aside so far, each once: ``seq, reason, pnum, date``."""
    return read_log(spark, f"{store}/quarantine", QUARANTINE_SCHEMA).distinct()


# ---------------------------------------------------------------- day bundles

def bundle_entries(feed: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Complete, keyable calls of the feed as wire entries: ``seq, pnum, day, call_hex, arrived_at``."""
    calls = usable_calls(feed, zone, complete_only=True, keep=["arrived_at"])
    return with_call_hex(calls).select("seq", "pnum", "day", "call_hex", "arrived_at")


def bundle_batch(batch: DataFrame, store: str, zone: str = DEFAULT_ZONE) -> None:
    """Add one micro-batch of deliveries to the day bundles at ``store``.

    Complete calls are appended to ``store/calls`` (partitioned by day); every
    subscriber-day the batch touches is then rebuilt from all its stored calls,
    in ``seq`` order, and appended to ``store/bundles``.  Its version is the number
    of its entries, which only grows, also if the job starts anew on an old store.
    Only the touched days' partitions of the entry log are read.
    """
    spark = batch.sparkSession
    calls = bundle_entries(batch, zone).drop("arrived_at").persist()
    try:
        # By day and subscriber, so that files grow with the data and a busy day is split over tasks.
        append_batch(calls.repartitionByRange("day", "pnum"), f"{store}/calls", partition_by=["day"])
        # One value per calendar day that the batch has calls of, whatever its size.
        days = [r["day"] for r in calls.select("day").distinct().collect()]
        if not days:
            return
        touched = calls.select("pnum", "day").distinct()
        stored = (
            read_log(spark, f"{store}/calls", BUNDLE_CALL_SCHEMA)
            .where(F.col("day").isin(days))
            .join(touched, on=["pnum", "day"], how="left_semi")
        )
        bundles = stored.groupBy("pnum", "day").agg(
            F.sort_array(F.collect_set(F.struct("seq", "call_hex"))).alias("entries")
        ).select(
            day_key("pnum", "day", zone).alias("rowkey"),
            bundle_from_hex(F.transform("entries", lambda e: e["call_hex"])).alias("dayPhone"),
            F.size("entries").cast("bigint").alias("version"),
        )
        append_batch(bundles, f"{store}/bundles")
    finally:
        calls.unpersist()


def start_bundle_calls(stream: DataFrame, store: str, checkpoint: str, zone: str = DEFAULT_ZONE,
                     every: str | None = None) -> StreamingQuery:
    """Keep the day bundles at ``store`` current over everything available in ``stream``, or keep running if ``every`` is given.

    Each batch appends its calls to the entry log and rebuilds the bundles of
    the subscriber-days it touches from the log, so a late call rewrites its
    day's bundle and a replay changes nothing.
    """
    return start_batches(stream, lambda df, _batch_id: bundle_batch(df, store, zone), checkpoint, "bundle_calls", every)


def read_bundles(spark: SparkSession, store: str) -> DataFrame:
    """The current day bundles, the latest version of each key: ``rowkey, dayPhone``."""
    log = read_log(spark, f"{store}/bundles", BUNDLE_LOG_SCHEMA)
    latest = log.groupBy("rowkey").agg(F.max(F.struct("version", "dayPhone")).alias("w"))
    return latest.select("rowkey", F.col("w.dayPhone").alias("dayPhone"))
