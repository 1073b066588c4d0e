"""Jobs over the call feed (``call_records``) and the phone table's call rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions import keys
from cellar.functions.text import padded_number
from cellar.functions.times import DEFAULT_ZONE, compact_time_to_millis, render_compact_time
from cellar.operators import calls as ops
from cellar.operators import contacts
from cellar.sources.storage import scratch_path
from cellar.sources.tables import holds_table, read_table, sorted_by_key, table_path, write_keyed_table

# Subscriber and period the statement examples ask about (May of the feed's year).
EXAMPLE_PNUM = "18655501234"
EXAMPLE_FROM = "20250501000000"
EXAMPLE_TO = "20250601000000"


def calls_in_period(spark: SparkSession, tables_dir: str, pnum: str = EXAMPLE_PNUM,
                    from_date: str = EXAMPLE_FROM, to_date: str = EXAMPLE_TO,
                    zone: str = DEFAULT_ZONE) -> DataFrame:
    """One subscriber's stored calls started in ``(from, to]``, newest first (``pos`` 1).

    A pruned key-range scan of the phone table: the period becomes the key
    bounds ``key(pnum, to) <= rowkey < key(pnum, from)``.
    """
    phone = read_table(spark, tables_dir, "phone")
    return ops.calls_in_period(phone, pnum, from_date, to_date, zone=zone)


def calls_in_period_by_type(spark: SparkSession, tables_dir: str, pnum: str = EXAMPLE_PNUM,
                            from_date: str = EXAMPLE_FROM, to_date: str = EXAMPLE_TO,
                            type_: str = "1", zone: str = DEFAULT_ZONE) -> DataFrame:
    """Like :func:`calls_in_period`, keeping calls of one type; rows without a type cell pass."""
    phone = read_table(spark, tables_dir, "phone")
    return ops.calls_in_period(phone, pnum, from_date, to_date, type_=type_, zone=zone)


def outgoing_calls(spark: SparkSession, tables_dir: str, pnum: str = EXAMPLE_PNUM, type_: str = "1") -> DataFrame:
    """All stored outgoing calls of one subscriber, newest first, without a period."""
    return ops.calls_of_type(read_table(spark, tables_dir, "phone"), pnum, type_)


def frequent_contacts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The other parties that each subscriber of the feed has most calls with."""
    return ops.frequent_contacts(read_table(spark, tables_dir, "call_records"), k)


def period_statements(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Answer every statement request in ``period_requests`` from the phone table."""
    requests = read_table(spark, tables_dir, "period_requests")
    phone = read_table(spark, tables_dir, "phone")
    return ops.period_statements(requests, phone, zone=zone)


def dedupe_call_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed with replayed deliveries removed: one row per ``seq``."""
    return ops.distinct_deliveries(read_table(spark, tables_dir, "call_records"))


def quarantine_bad_calls(spark: SparkSession, tables_dir: str, target: str | None = None,
                         zone: str = DEFAULT_ZONE) -> DataFrame:
    """Write the deliveries that cannot be keyed, with the reason, and return them as written."""
    rejected = ops.rejected_deliveries(read_table(spark, tables_dir, "call_records"), zone)
    target = target or scratch_path(spark, "call-quarantine")
    rejected.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def load_calls(spark: SparkSession, tables_dir: str, target: str | None = None,
               quarantine: str | None = None, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Key the feed into a new keyed call table and return the table as written.

    Replayed deliveries count once; deliveries without a subscriber or a valid
    date are written to ``quarantine`` with the reason.
    """
    records = read_table(spark, tables_dir, "call_records")
    target = target or scratch_path(spark, "calls")
    quarantine = quarantine or f"{target.rstrip('/')}-quarantine"
    ops.rejected_deliveries(records, zone).write.mode("errorifexists").parquet(quarantine)
    write_keyed_table(ops.load_calls(records, zone), target, sources=[table_path(tables_dir, "call_records")])
    return spark.read.parquet(target)


def merge_calls_into_phone(spark: SparkSession, tables_dir: str, target: str | None = None,
                           zone: str = DEFAULT_ZONE) -> DataFrame:
    """Upsert the keyed feed into the phone table cell by cell, written to a new location."""
    records = read_table(spark, tables_dir, "call_records")
    phone = read_table(spark, tables_dir, "phone")
    target = target or scratch_path(spark, "phone-merged")
    merged = ops.merge_calls(phone, ops.load_calls(records, zone))
    write_keyed_table(merged, target, sources=[table_path(tables_dir, t) for t in ("call_records", "phone")])
    return spark.read.parquet(target)


def lost_call_collisions(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Deliveries whose call key is taken by a later delivery, with the winning ``seq``."""
    return ops.key_collisions(read_table(spark, tables_dir, "call_records"), zone)


def reverse_time_key(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The call key of every storable delivery: ``seq, rowkey``."""
    keyed = ops.keyed_deliveries(read_table(spark, tables_dir, "call_records").select("seq", "pnum", "date"), zone)
    return keyed.select("seq", keys.reverse_time_key("pnum", "ms").alias("rowkey"))


def compact_time_to_millis_job(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Epoch milliseconds of each delivery's ``date`` read in ``zone``: ``seq, date, ms``."""
    records = ops.distinct_deliveries(read_table(spark, tables_dir, "call_records").select("seq", "date"))
    return records.select("seq", "date", compact_time_to_millis("date", zone).alias("ms"))


def format_padded(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Fixed-width numbers and compact arrival times built by zero padding: ``seq, number, stamp``."""
    records = ops.distinct_deliveries(read_table(spark, tables_dir, "call_records").select("seq", "arrived_at"))
    return records.select(
        "seq",
        padded_number("177", F.col("seq"), 8).alias("number"),
        render_compact_time("arrived_at", zone).alias("stamp"),
    )


def format_call_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored call in the detailed and the short listing layout."""
    return ops.format_call_lines(read_table(spark, tables_dir, "phone"))


def subscriber_day_summary(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per subscriber and local day of the stored calls: counts by direction and total length."""
    return ops.subscriber_day_summary(read_table(spark, tables_dir, "phone"), zone)


def overlapping_calls(spark: SparkSession, tables_dir: str, unit: int = 1, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Calls that one subscriber seems to have made at the same time; ``unit`` is the number of seconds in a unit of length."""
    return ops.overlapping_calls(read_table(spark, tables_dir, "call_records"), unit, zone)


def number_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber numbers of the feed that are probably different spellings of one."""
    return ops.number_spellings(read_table(spark, tables_dir, "call_records"))


def store_contacts(spark: SparkSession, tables_dir: str, target: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add the feed's summaries of other parties per subscriber and day to those at ``target``, without reading the latter."""
    sketches = contacts.contact_sketches(read_table(spark, tables_dir, "call_records"), zone)
    sorted_by_key(sketches, "pnum").write.mode("append").parquet(target)
    return spark.read.parquet(target)


def distinct_contacts(spark: SparkSession, tables_dir: str, stored: str | None = None, zone: str = DEFAULT_ZONE) -> DataFrame:
    """About how many different parties each request's subscriber had calls with in its span of days.

    ``stored`` holds summaries written by :func:`store_contacts`; without it, the feed's are stored first.
    """
    stored = stored or scratch_path(spark, "contacts")
    if not holds_table(spark, stored):
        store_contacts(spark, tables_dir, stored, zone)
    return contacts.contacts_in_spans(read_table(spark, tables_dir, "period_requests"), spark.read.parquet(stored), zone)
