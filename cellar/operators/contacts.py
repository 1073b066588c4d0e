"""How many different parties a subscriber had calls with, for any span of days, from summaries stored once per day.

A summary is a sketch of the parties' numbers.  Sketches of several days merge into one that counts a party once, so a span needs
only its days' sketches and no calls.  A late or repeated delivery adds a sketch to a day that has one; merging makes it right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.times import DEFAULT_ZONE, compact_time_to_millis, day_number
from cellar.operators.calls import with_call_key

#: A sketch has two to this power registers; its count is then off by less than 1% in two of three cases.
REGISTERS = 14
#: Days are merged in runs of 2, 4, 8 and so on up to two to this power, so that a long span needs few sketches.
LEVELS = 10


def contact_sketches(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """(pnum, day, contacts): a sketch of the other parties of each subscriber's calls of each day, counted from 1970-01-01.

    Calls without a subscriber, another party or a valid date don't count.
    """
    calls = with_call_key(records.select("pnum", "dnum", "date"), zone).where("reason IS NULL AND dnum != ''")
    return calls.groupBy("pnum", day_number("date").alias("day")).agg(F.hll_sketch_agg("dnum", REGISTERS).alias("contacts"))


def _runs(first: Column, after: Column, level: int) -> Column:
    """The runs of two to the power ``level`` days that the days from ``first`` up to ``after`` need besides longer ones."""
    low, high = F.ceil(first / (1 << level)), F.floor(after / (1 << level))
    if level == LEVELS:
        needed = F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array())
    else:
        needed = F.when(low < high, F.array_compact(F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1)))).otherwise(F.array())
    return F.transform(needed.cast("array<bigint>"), lambda run: F.struct(F.lit(level).alias("level"), run.alias("run")))


def contacts_in_spans(requests: DataFrame, sketches: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """(request_id, n_days, n_contacts) for ``requests`` (request_id, pnum, from_date, to_date).

    A span runs from the day of ``from_date`` up to, but not including, that of ``to_date``; requests with an invalid bound or
    no day in their span give no row.  ``n_contacts`` is an estimate, and 0 if there were no calls.
    """
    valid = compact_time_to_millis("from_date", zone).isNotNull() & compact_time_to_millis("to_date", zone).isNotNull()
    asked = requests.where(valid).select("request_id", "pnum", day_number("from_date").alias("first"), day_number("to_date").alias("after"))
    asked = asked.where("first < after")
    first, last = sketches.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return asked.select("request_id", (F.col("after") - F.col("first")).alias("n_days"), F.lit(0.0).alias("n_contacts"))
    # Equal spans of one subscriber are answered once, and days without any calls are left out.
    spans = asked.select("pnum", "first", "after").distinct()
    low, high = F.greatest("first", F.lit(first)), F.least("after", F.lit(last + 1))
    needed = spans.withColumn("part", F.explode(F.concat(*[_runs(low, high, level) for level in range(LEVELS + 1)]))).select(
        "pnum", "first", "after", "part.level", "part.run")
    levels = F.array(*[F.struct(F.lit(k).alias("level"), F.floor(F.col("day") / (1 << k)).alias("run")) for k in range(LEVELS + 1)])
    merged = (sketches.join(spans.select("pnum").distinct(), "pnum", "left_semi").select("pnum", F.inline(levels), "contacts")
              .join(needed.select("pnum", "level", "run").distinct(), ["pnum", "level", "run"], "left_semi")
              .groupBy("pnum", "level", "run").agg(F.hll_union_agg("contacts").alias("contacts")))
    counted = needed.join(merged, ["pnum", "level", "run"]).groupBy("pnum", "first", "after").agg(
        F.hll_sketch_estimate(F.hll_union_agg("contacts")).cast("double").alias("n_contacts"))
    return asked.join(counted, ["pnum", "first", "after"], "left").select(
        "request_id", (F.col("after") - F.col("first")).alias("n_days"), F.coalesce("n_contacts", F.lit(0.0)).alias("n_contacts"))
