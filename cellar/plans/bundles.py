"""Jobs that pack calls into day bundles, unpack them and check them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.times import DEFAULT_ZONE
from cellar.operators import bundles as ops
from cellar.sources.storage import checkpoint_dir, refuse_overwrite_of_source, scratch_path
from cellar.sources.tables import read_table, table_path, write_keyed_table

# Subscriber and day the single-bundle example reads.
EXAMPLE_PNUM = "18655501234"
EXAMPLE_DAY = "20250101"
# Retention and secret of the examples.
EXAMPLE_FIRST_DAY = "20250701"
EXAMPLE_SECRET = "pepper"


def _phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "phone")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "call_records")


def bundle_calls_by_day(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each subscriber's calls of each local day as one list in arrival order."""
    return ops.bundle_calls_by_day(_records(spark, tables_dir), zone)


def encode_bundles(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Encode every subscriber-day list of the feed: ``rowkey, n_calls, dayPhone``."""
    return ops.encode_bundles(_records(spark, tables_dir), zone)


def store_day_bundles(spark: SparkSession, tables_dir: str, target: str | None = None,
                      zone: str = DEFAULT_ZONE) -> DataFrame:
    """Pack the feed into bundle rows and write them into a copy of the phone table.

    Returns the bundle rows.  Deliveries a bundle cannot hold (no subscriber,
    invalid date, a missing call field) are set aside with the reason in
    ``<target>-set-aside``; the updated phone table (old bundles of the same
    keys replaced) is written to ``target``.
    """
    records = _records(spark, tables_dir)
    bundles = ops.store_day_bundles(records, zone)
    target = target or scratch_path(spark, "phone-bundled")
    ops.set_aside_calls(records, zone).write.mode("errorifexists").parquet(f"{target.rstrip('/')}-set-aside")
    written = f"{target.rstrip('/')}-bundles"
    write_keyed_table(bundles, written, sources=[table_path(tables_dir, "call_records")])
    stored = spark.read.parquet(written)
    write_keyed_table(ops.replace_bundles(_phone(spark, tables_dir), stored), target,
                      sources=[table_path(tables_dir, "phone"), table_path(tables_dir, "call_records")])
    return stored


def rebuild_day_bundles(spark: SparkSession, tables_dir: str, target: str | None = None,
                        zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rebuild bundles from the feed into the phone table, written to a new location."""
    bundles = ops.store_day_bundles(_records(spark, tables_dir), zone)
    target = target or scratch_path(spark, "phone-rebuilt")
    write_keyed_table(ops.replace_bundles(_phone(spark, tables_dir), bundles), target,
                      sources=[table_path(tables_dir, "phone"), table_path(tables_dir, "call_records")])
    return spark.read.parquet(target)


def validate_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every stored bundle: valid, corrupt or invalid."""
    return ops.validate_bundles(_phone(spark, tables_dir))


def decode_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every call of every valid stored bundle, with its list position."""
    return ops.decode_bundles(_phone(spark, tables_dir))


def calls_on_day(spark: SparkSession, tables_dir: str, pnum: str = EXAMPLE_PNUM, day: str = EXAMPLE_DAY,
                 zone: str = DEFAULT_ZONE) -> DataFrame:
    """The calls in one subscriber's bundle for one day, in list order."""
    return ops.calls_on_day(_phone(spark, tables_dir), pnum, day, zone)


def bundled_calls_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every key request naming a valid bundle, the bundle's calls."""
    return ops.bundled_calls_for_requests(read_table(spark, tables_dir, "key_requests"), _phone(spark, tables_dir))


def migrate_calls_to_bundles(spark: SparkSession, tables_dir: str, target: str | None = None,
                             zone: str = DEFAULT_ZONE) -> DataFrame:
    """Bundle stored call rows per subscriber and day where no bundle exists; write them into the phone table.

    The new bundle rows are returned; the phone table with them added (no
    existing bundle touched) is written to ``target``.
    """
    phone = _phone(spark, tables_dir)
    checkpoint_dir(spark)
    new = ops.migrate_calls_to_bundles(phone, zone).checkpoint(eager=True)
    target = target or scratch_path(spark, "phone-migrated")
    write_keyed_table(ops.replace_bundles(phone, new), target, sources=[table_path(tables_dir, "phone")])
    return new


def _parsed(spark: SparkSession, phone: DataFrame, keep: Sequence[str] = ("rowkey",)) -> DataFrame:
    """The parsed bundles of ``phone``, stored, so that jobs which need them more than once parse each bundle once."""
    parsed = ops.parse_bundles(phone, keep=keep)
    path = scratch_path(spark, "parsed-bundles")
    parsed.write.parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def unbundle_to_call_rows(spark: SparkSession, tables_dir: str, skipped: str | None = None,
                          zone: str = DEFAULT_ZONE) -> DataFrame:
    """Expand every valid bundle into keyed call rows.

    The bundles skipped as corrupt or invalid are written with their status to
    ``skipped`` (a fresh folder when not given).
    """
    parsed = _parsed(spark, _phone(spark, tables_dir))
    ops.skipped_bundles(parsed).write.mode("errorifexists").parquet(skipped or scratch_path(spark, "skipped-bundles"))
    return ops.unbundle_to_call_rows(parsed, zone)


def all_stored_calls(spark: SparkSession, tables_dir: str, skipped: str | None = None) -> DataFrame:
    """Every call the phone table holds, once, whether it is a call row, part of a day bundle or both.

    The bundles skipped as corrupt or invalid are written with their status to
    ``skipped`` (a fresh folder when not given).
    """
    phone = _phone(spark, tables_dir)
    parsed = _parsed(spark, phone)
    ops.skipped_bundles(parsed).write.mode("errorifexists").parquet(skipped or scratch_path(spark, "skipped-bundles"))
    return ops.all_stored_calls(phone, parsed)


def reconcile_bundles_with_calls(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per valid bundle, calls found only in the bundle or only in the call rows of its day."""
    phone = _phone(spark, tables_dir)
    return ops.reconcile_bundles_with_calls(phone, _parsed(spark, phone), zone)


def repair_bundles(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Cut every damaged bundle down to the calls that are still whole: ``rowkey, dayPhone, n_calls``.

    The damaged bundles go to ``<target>-set-aside`` as they were, with their status.  The phone table with the repaired
    ones, all other rows and cells unchanged, is written to ``target``.
    """
    target = (target or scratch_path(spark, "phone-repaired")).rstrip("/")
    phone = _phone(spark, tables_dir)
    work = scratch_path(spark, "repaired-bundles")
    ops.repair_bundles(phone).write.parquet(work)
    repaired = spark.read.parquet(work)
    repaired.select("rowkey", F.col("damaged").alias("dayPhone"), "status").write.mode("errorifexists").parquet(f"{target}-set-aside")
    write_keyed_table(ops.replace_bundles(phone, repaired), target, sources=[table_path(tables_dir, "phone")])
    return repaired.select("rowkey", "dayPhone", "n_calls")


def expire_old_calls(spark: SparkSession, tables_dir: str, first_day: str = EXAMPLE_FIRST_DAY, target: str | None = None,
                     zone: str = DEFAULT_ZONE) -> DataFrame:
    """Archive and drop all calls before ``first_day``, held as rows or in bundles.

    The dropped cells go to ``<target>-archive`` first; then the phone table without them is written to ``target``.
    """
    target = (target or scratch_path(spark, "phone-retained")).rstrip("/")
    refuse_overwrite_of_source(target, [table_path(tables_dir, "phone")])
    kept, dropped = ops.expired_rows(_phone(spark, tables_dir), first_day, zone)
    write_keyed_table(dropped, f"{target}-archive")
    write_keyed_table(kept, target)
    return spark.read.parquet(target)


def pseudonymize_phone(spark: SparkSession, tables_dir: str, secret: str = EXAMPLE_SECRET, target: str | None = None) -> DataFrame:
    """Copy the stored calls to ``target`` with tokens in place of all phone numbers.

    Give a ``secret`` of your own: whoever knows it can find the number of a token by trying all numbers.  The bundles left
    out as corrupt or invalid go to ``<target>-skipped`` with their status, under their tokens, too.
    """
    target = (target or scratch_path(spark, "phone-pseudonymized")).rstrip("/")
    phone = _phone(spark, tables_dir)
    parsed = _parsed(spark, phone, keep=("rowkey", *ops.CALL_CELLS))
    write_keyed_table(ops.pseudonymized_calls(phone, parsed, secret), target, sources=[table_path(tables_dir, "phone")])
    skipped = ops.skipped_bundles(parsed).select(ops.hidden_key(secret).alias("rowkey"), "status")
    skipped.write.mode("errorifexists").parquet(f"{target}-skipped")
    return spark.read.parquet(target)


def split_phone_by_shape(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Classify phone rows by shape and write one table per shape with only its columns.

    Each shape's table is written straight from the phone table, of which it reads
    only the columns that it needs.  Returns ``rowkey, shape``.
    """
    classified = _phone(spark, tables_dir).withColumn("shape", ops.phone_shape())
    target = target or scratch_path(spark, "phone-shapes")
    for shape, columns in ops.SHAPE_COLUMNS.items():
        part = classified.where(F.col("shape") == shape).select(*columns)
        part.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/{shape}")
    return classified.select("rowkey", "shape")
