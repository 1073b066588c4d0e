"""Watching the call feed for subscribers who fall silent.

A subscriber's call times are kept as spans: runs of calls with no silence between them.  What lies between two spans, or between the
last one and now, is a silence.  Spans merge in any order, so a late call shortens, splits or removes a silence however late it is,
and a repeated delivery changes nothing.

"Now" is the latest arrival of any delivery.  Each batch looks again at two kinds of subscribers: those it brings calls of, and those
whose last call has just become too old.  The latter are found through the log of spans, which is partitioned by the time they end, so
that a silence is reported in time though its subscriber sends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellar.functions.times import DEFAULT_ZONE, MILLIS_PER_DAY, render_compact_time
from cellar.operators.calls import with_call_key
from cellar.streaming.store import append_batch, read_log, start_batches

DAYS = 30
SPAN_SCHEMA = "pnum string, first long, last long, ends int"
CLOCK_SCHEMA = "now long"
REPORT_SCHEMA = "pnum string, version long, silences array<struct<last_call:long,next_call:long>>"


def merged_spans(spans: DataFrame, gap: int) -> DataFrame:
    """(pnum, first, last): ``spans`` joined where one begins no more than ``gap`` ms after those before it end."""
    order = Window.partitionBy("pnum").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("first") - before > gap, F.lit(True)).cast("int")
    return (spans.withColumn("new", new).withColumn("run", F.sum("new").over(order)).groupBy("pnum", "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def silences_at(spans: DataFrame, now: int, gap: int) -> DataFrame:
    """(pnum, silences) for every subscriber of the merged ``spans``: the silences over ``gap`` ms at ``now`` (in microseconds)."""
    following = F.lead("first").over(Window.partitionBy("pnum").orderBy("first"))
    ends = spans.select("pnum", F.col("last").alias("last_call"), following.alias("next_call"))
    silent = F.col("next_call").isNotNull() | (F.lit(now) - F.col("last_call") * 1000 > gap * 1000)
    return ends.groupBy("pnum").agg(F.sort_array(F.collect_list(F.when(silent, F.struct("last_call", "next_call")))).alias("silences"))


def watch_batch(batch: DataFrame, store: str, days: int = DAYS, zone: str = DEFAULT_ZONE) -> None:
    """Add one batch of deliveries to ``store`` and report the silences of every subscriber for whom they may have changed.

    The clock is written last: a batch that is repeated after a failure starts from the same clock and reports the same.
    """
    spark, gap = batch.sparkSession, days * MILLIS_PER_DAY
    clock = read_log(spark, f"{store}/clock", CLOCK_SCHEMA)
    batches, before = clock.agg(F.count("*"), F.max("now")).first()
    arrived = batch.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
    if arrived is None:
        return
    now = max(arrived, before or arrived)
    # One row per subscriber and day, whatever the number of calls.
    called = with_call_key(batch.select("pnum", "date"), zone).where("reason IS NULL").groupBy(
        "pnum", F.floor(F.col("ms") / MILLIS_PER_DAY)).agg(F.min("ms").alias("first"), F.max("ms").alias("last"))
    spans = merged_spans(called.select("pnum", "first", "last"), gap).withColumn("ends", F.floor(F.col("last") / gap).cast("int")).persist()
    try:
        append_batch(spans.repartition("ends"), f"{store}/spans", partition_by=["ends"])
        log = read_log(spark, f"{store}/spans", SPAN_SCHEMA)
        looked_at = spans.select("pnum")
        if before is not None:
            # Calls that were not too old at the clock before, but are now.
            old, new = ((t // 1000 - gap) // gap for t in (before, now))
            looked_at = looked_at.unionAll(log.where(F.col("ends").between(old - 1, new)).select("pnum"))
        kept = log.join(looked_at.distinct(), "pnum", "left_semi").select("pnum", "first", "last")
        reports = silences_at(merged_spans(kept, gap), now, gap).select("pnum", F.lit(batches).cast("long").alias("version"), "silences")
        append_batch(reports, f"{store}/reports")
    finally:
        spans.unpersist()
    append_batch(spark.createDataFrame([(now,)], CLOCK_SCHEMA), f"{store}/clock")


def start_watch(stream: DataFrame, store: str, checkpoint: str, days: int = DAYS, zone: str = DEFAULT_ZONE,
                every: str | None = None) -> StreamingQuery:
    """Watch everything available in ``stream`` (a call feed), or keep watching if ``every`` is given."""
    return start_batches(stream, lambda df, _batch_id: watch_batch(df, store, days, zone), checkpoint, "silent_subscribers", every)


def read_silences(spark: SparkSession, store: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The silences as last reported: ``pnum, last_call, next_call``; the last is NULL while a silence goes on."""
    newest = read_log(spark, f"{store}/reports", REPORT_SCHEMA).groupBy("pnum").agg(F.max_by("silences", "version").alias("silences"))
    return newest.select("pnum", F.inline("silences")).select(
        "pnum", *[render_compact_time(F.timestamp_millis(c), zone).alias(c) for c in ("last_call", "next_call")])
