"""Day bundles: one subscriber's calls of one local day packed into one cell.

A bundle row is keyed at the local midnight of its day
(``pnum_(MAX_LONG - midnight ms)``) and holds ``dayPhone``, the calls in
arrival order in the wire format of :mod:`cellar.functions.wire`.

Packing is a group-by on ``(pnum, day)`` followed by JVM-side encoding, so a
bundle never leaves the JVM.  A group is one subscriber's calls of one day,
which is what one bundle cell must hold anyway; a busy subscriber's groups
spread over its days.  Unpacking runs the wire parser in executors through
``mapInArrow`` on Arrow batches and explodes the result in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.functions.common import all_not_null, all_of, any_not_null
from cellar.functions.keys import call_key, day_key, holder, key_millis, key_subscriber
from cellar.functions.times import DEFAULT_ZONE, day_start_millis, local_day
from cellar.functions.wire import CALL_FIELDS, VALID, bundle_from_hex, encode_calls, parse_bundle, whole_calls, with_call_hex
from cellar.operators.calls import CALL_CELLS, distinct_deliveries, with_call_key

CALL_STRUCT = "struct<dnum:string,date:string,length:string,type:string>"
INCOMPLETE = "incomplete"

_RAW_CALL = T.StructType([T.StructField(f, T.BinaryType()) for f in CALL_FIELDS])


# Bundles parsed per output batch; a bundle can hold hundreds of calls, so output batches are
# cut well below Spark's input batch size to bound the memory of each one.
PARSE_SLICE_ROWS = 1024


def _parser(keep: Sequence[str], bundle: str, slice_rows: int = PARSE_SLICE_ROWS):
    """The ``mapInArrow`` function: parse the bundles of each Arrow batch, slice by slice."""

    def parse_slice(batch):
        import pyarrow as pa

        statuses, counts, offsets, valid = [], [], [0], []
        values = ([], [], [], [])
        for blob in batch.column(bundle).to_pylist():
            status, calls = parse_bundle(blob)
            statuses.append(status)
            if calls is None:
                counts.append(None)
                valid.append(False)
            else:
                counts.append(len(calls))
                valid.append(True)
                for call in calls:
                    for i in range(4):
                        values[i].append(call[i])
            offsets.append(len(values[0]))
        struct = pa.StructArray.from_arrays([pa.array(v, type=pa.binary()) for v in values], names=list(CALL_FIELDS))
        lists = pa.ListArray.from_arrays(
            pa.array(offsets, type=pa.int32()), struct, mask=pa.array([not v for v in valid])
        )
        columns = [batch.column(k) for k in keep] + [
            pa.array(statuses, type=pa.string()),
            pa.array(counts, type=pa.int32()),
            lists,
        ]
        return pa.RecordBatch.from_arrays(columns, names=[*keep, "status", "n_calls", "calls"])

    def run(batches: Iterator):
        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                yield parse_slice(batch.slice(start, slice_rows))

    return run


def parse_bundles(df: DataFrame, bundle: str = "dayPhone", keep: Sequence[str] = ("rowkey",)) -> DataFrame:
    """Parse every non-NULL bundle: ``*keep, status, n_calls, calls``.

    ``status`` is ``valid``, ``corrupt`` or ``invalid``; ``n_calls`` and
    ``calls`` (decoded as UTF-8, in list order) are set for valid bundles only.
    A bad bundle yields a status instead of failing the job.
    """
    src = df.where(F.col(bundle).isNotNull()).select(*keep, bundle)
    schema = T.StructType(
        [src.schema[k] for k in keep]
        + [
            T.StructField("status", T.StringType()),
            T.StructField("n_calls", T.IntegerType()),
            T.StructField("calls", T.ArrayType(_RAW_CALL)),
        ]
    )
    parsed = src.mapInArrow(_parser(list(keep), bundle), schema)
    decoded = F.transform(
        "calls", lambda c: F.struct(*[F.make_valid_utf8(c[f].cast("string")).alias(f) for f in CALL_FIELDS])
    )
    return parsed.withColumn("calls", decoded)


def validate_bundles(phone: DataFrame) -> DataFrame:
    """Status of every stored bundle: ``rowkey, status, n_calls``."""
    return parse_bundles(phone).select("rowkey", "status", "n_calls")


def repair_bundles(phone: DataFrame) -> DataFrame:
    """Bundles that are corrupt or invalid, cut down to their whole calls: ``rowkey, dayPhone, n_calls, status, damaged``.

    ``status`` is what the bundle was and ``damaged`` its bytes; every ``dayPhone`` returned is valid, and empty when no
    call is whole.
    """

    def repair(batches: Iterator):
        import pyarrow as pa

        for batch in batches:
            for start in range(0, batch.num_rows, PARSE_SLICE_ROWS):
                part = batch.slice(start, PARSE_SLICE_ROWS)
                blobs = part.column(1).to_pylist()
                statuses = [parse_bundle(blob)[0] for blob in blobs]
                damaged = [i for i, status in enumerate(statuses) if status != VALID]
                repaired = [whole_calls(blobs[i]) for i in damaged]
                yield pa.record_batch(
                    [part.column(0).take(pa.array(damaged, pa.int64())), pa.array([r[0] for r in repaired], pa.binary()),
                     pa.array([r[1] for r in repaired], pa.int32()), pa.array([statuses[i] for i in damaged], pa.string()),
                     pa.array([blobs[i] for i in damaged], pa.binary())],
                    names=["rowkey", "dayPhone", "n_calls", "status", "damaged"])

    stored = phone.where(F.col("dayPhone").isNotNull()).select("rowkey", "dayPhone")
    return stored.mapInArrow(repair, "rowkey string, dayPhone binary, n_calls int, status string, damaged binary")


def explode_calls(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per call of the valid bundles: ``*keep, pos`` (1-based) and the four fields."""
    return (
        parsed.where(F.col("status") == VALID)
        .select(*keep, F.posexplode("calls").alias("p", "call"))
        .select(*keep, (F.col("p") + 1).cast("int").alias("pos"), *[F.col(f"call.{f}").alias(f) for f in CALL_FIELDS])
    )


def decode_bundles(phone: DataFrame) -> DataFrame:
    """Every call of every valid stored bundle: ``rowkey, pos, dnum, date, length, type``."""
    return explode_calls(parse_bundles(phone), ["rowkey"])


def calls_on_day(phone: DataFrame, pnum: str, day: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The calls of one subscriber's bundle for one ``yyyyMMdd`` day, in list order.

    The midnight key folds to a literal, so the lookup is a pushed-down point
    read.  A missing, corrupt or invalid bundle gives no rows.
    """
    row = phone.where(F.col("rowkey") == day_key(F.lit(pnum), F.lit(day), zone))
    return explode_calls(parse_bundles(row), ["rowkey"]).drop("rowkey")


def bundled_calls_for_requests(requests: DataFrame, phone: DataFrame) -> DataFrame:
    """For each requested key naming a valid bundle, its calls: ``request_id, pos, ...``.

    Each requested bundle is parsed once, however often it is asked for, and
    the calls are joined back to every request of the key.
    """
    wanted = phone.select("rowkey", "dayPhone").join(requests.select("rowkey"), on="rowkey", how="left_semi")
    calls = explode_calls(parse_bundles(wanted), ["rowkey"])
    return requests.select("request_id", "rowkey").join(calls, on="rowkey").select(
        "request_id", "pos", *CALL_FIELDS
    )


def usable_calls(records: DataFrame, zone: str = DEFAULT_ZONE, complete_only: bool = False,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Deliveries with a subscriber and a valid date, plus their local ``day``.

    Replayed deliveries are not removed here: the grouping that follows
    collects a set, and a replay is an identical element, so the duplicates go
    in the same aggregation (partially, before the shuffle) instead of in a
    separate full shuffle.  With ``complete_only`` a delivery must also have all
    four call fields.  ``keep`` names further columns to carry along.
    """
    calls = with_call_key(records.select("seq", "pnum", *CALL_CELLS, *keep), zone).where(F.col("reason").isNull())
    if complete_only:
        calls = calls.where(all_not_null(*CALL_CELLS))
    return calls.drop("reason").withColumn("day", F.substring("date", 1, 8))


def day_lists(calls: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Group calls by ``(pnum, day)`` into lists in ascending ``seq``: ``rowkey, pnum, day, calls``."""
    entry = F.struct("seq", *CALL_CELLS)
    grouped = calls.groupBy("pnum", "day").agg(F.sort_array(F.collect_set(entry)).alias("calls"))
    return grouped.select(
        day_key("pnum", "day", zone).alias("rowkey"),
        "pnum",
        "day",
        F.transform("calls", lambda c: F.struct(*[c[f].alias(f) for f in CALL_CELLS])).cast(
            f"array<{CALL_STRUCT}>"
        ).alias("calls"),
    )


def bundle_calls_by_day(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each subscriber's calls of each local day as one list in arrival order, keyed at midnight."""
    return day_lists(usable_calls(records, zone), zone)


def day_bundles(calls: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Encode calls grouped by ``(pnum, day)`` in ascending ``seq``: ``rowkey, n_calls, dayPhone``.

    Each call's wire entry is built on its own row first; the group only sorts
    and concatenates entries.  ``dayPhone`` is NULL when a call has a NULL field.
    """
    entries = with_call_hex(calls).groupBy("pnum", "day").agg(
        F.sort_array(F.collect_set(F.struct("seq", "call_hex"))).alias("entries")
    )
    return entries.select(
        day_key("pnum", "day", zone).alias("rowkey"),
        F.size("entries").cast("int").alias("n_calls"),
        bundle_from_hex(F.transform("entries", lambda e: e["call_hex"])).alias("dayPhone"),
    )


def encode_bundles(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Encode each subscriber-day list of the feed: ``rowkey, n_calls, dayPhone``.

    The lists are those of :func:`bundle_calls_by_day`; a list holding a call
    with a NULL field encodes to NULL.
    """
    return day_bundles(usable_calls(records, zone), zone)


def store_day_bundles(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Bundle rows from the raw feed: ``rowkey, dayPhone``; incomplete calls are set aside."""
    return day_bundles(usable_calls(records, zone, complete_only=True), zone).select("rowkey", "dayPhone")


def set_aside_calls(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct deliveries a bundle cannot hold, with the reason: ``seq, reason, pnum`` and the four fields.

    ``no_subscriber`` and ``bad_date`` as for keying; ``incomplete`` when a
    storable delivery has a NULL call field.
    """
    keyed = with_call_key(distinct_deliveries(records.select("seq", "pnum", *CALL_CELLS)), zone)
    reason = F.coalesce(F.col("reason"), F.when(~all_not_null(*CALL_CELLS), F.lit(INCOMPLETE)))
    return keyed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "seq", "reason", "pnum", *CALL_CELLS
    )


PHONE_COLUMNS = ("rowkey", "name", "age", "dnum", "date", "length", "type", "dayPhone")


def replace_bundles(phone: DataFrame, bundles: DataFrame) -> DataFrame:
    """Write ``bundles`` (``rowkey, dayPhone``) into the phone table, replacing bundles of the same key.

    Other cells of those keys, and every other row, are kept.
    """
    merged = phone.alias("p").join(bundles.select("rowkey", "dayPhone").alias("b"), on="rowkey", how="full_outer")
    return merged.select(
        "rowkey",
        *[F.col(f"p.{c}").alias(c) for c in ("name", "age", *CALL_CELLS)],
        F.coalesce(F.col("b.dayPhone"), F.col("p.dayPhone")).alias("dayPhone"),
    )


def _with_key_time(rows: DataFrame, zone: str) -> DataFrame:
    ms = key_millis("rowkey")
    return rows.withColumn("pnum", key_subscriber("rowkey")).withColumn("day", local_day(ms, zone))


def migrate_calls_to_bundles(phone: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Bundle the stored call rows of each subscriber and day that has no bundle yet.

    Uses rows with no ``dayPhone`` and all four call cells; calls go oldest first
    (descending key).  Returns ``rowkey, dayPhone, n_calls``.
    """
    complete = all_not_null(*CALL_CELLS)
    rows = _with_key_time(phone.where(F.col("dayPhone").isNull() & complete).select("rowkey", *CALL_CELLS), zone)
    rows = rows.where(F.col("pnum").isNotNull() & F.col("day").isNotNull())
    grouped = with_call_hex(rows).groupBy("pnum", "day").agg(
        F.sort_array(F.collect_list(F.struct("rowkey", "call_hex")), asc=False).alias("entries")
    )
    lists = grouped.select(
        day_key("pnum", "day", zone).alias("rowkey"),
        bundle_from_hex(F.transform("entries", lambda e: e["call_hex"])).alias("dayPhone"),
        F.size("entries").cast("int").alias("n_calls"),
    )
    existing = phone.where(F.col("dayPhone").isNotNull()).select("rowkey")
    return lists.join(existing, on="rowkey", how="left_anti")


def unbundle_to_call_rows(parsed: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Expand parsed bundles (see :func:`parse_bundles`) into call rows keyed by each call's own time.

    The subscriber is the bundle key up to its last ``'_'``.  Calls with an
    invalid date are skipped.  When calls collide on a key the later one in list
    order wins, and across bundles the one from the greater bundle key.
    """
    calls = explode_calls(parsed, ["rowkey"]).withColumn("key", call_key(holder("rowkey"), "date", zone))
    calls = calls.where(F.col("key").isNotNull())
    best = F.max(F.struct(F.col("rowkey").alias("src"), "pos", *CALL_FIELDS))
    return calls.groupBy(F.col("key").alias("rowkey")).agg(best.alias("w")).select(
        "rowkey", *[F.col(f"w.{f}").alias(f) for f in CALL_FIELDS]
    )


def all_stored_calls(phone: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every distinct call of the table, held as a row or in a valid bundle, with how often it is held each way.

    ``parsed`` are the table's parsed bundles.  Returns ``pnum`` and the four fields, ``n_rows``, ``n_bundled`` and
    ``n_calls``, the greater of the two.  NULL fields are equal to each other, not to ``''``.
    """
    rows = phone.where(any_not_null(*CALL_CELLS)).select("rowkey", *CALL_CELLS, F.lit(0).alias("bundled"))
    bundled = explode_calls(parsed, ["rowkey"]).select("rowkey", *CALL_CELLS, F.lit(1).alias("bundled"))
    held = rows.unionAll(bundled).groupBy(holder("rowkey").alias("pnum"), *CALL_CELLS).agg(
        F.count(F.when(F.col("bundled") == 0, 1)).alias("n_rows"), F.sum("bundled").alias("n_bundled"))
    return held.withColumn("n_calls", F.greatest("n_rows", "n_bundled"))


def skipped_bundles(parsed: DataFrame) -> DataFrame:
    """Parsed bundles that hold no calls because they are corrupt or invalid, with their status."""
    return parsed.where(F.col("status") != VALID).select("rowkey", "status")


def reconcile_bundles_with_calls(phone: DataFrame, parsed: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compare each valid bundle with the call rows of the same subscriber and day.

    ``parsed`` are the table's parsed bundles.  Returns ``rowkey, n_bundle, n_rows, n_only_bundle, n_only_rows``, counting
    multiplicity; NULL cells compare equal.  Both sides are counted per distinct call first, so that one aggregation of the
    counts compares them.
    """
    valid = parsed.where(F.col("status") == VALID)
    none = F.lit(0).cast("bigint")
    in_bundle = explode_calls(parsed, ["rowkey"]).groupBy("rowkey", *CALL_FIELDS).agg(F.count("*").alias("b")).withColumn("r", none)
    rows = _with_key_time(phone.where(any_not_null(*CALL_CELLS)).select("rowkey", *CALL_CELLS), zone)
    counted = rows.where(F.col("day").isNotNull()).groupBy("pnum", "day", *CALL_CELLS).agg(F.count("*").alias("r"))
    # A bundle whose key is not pnum_<19 digits> has no day, so no call row is joined to it.
    days = _with_key_time(valid.select("rowkey"), zone).where(F.col("day").isNotNull())
    in_rows = counted.join(days, ["pnum", "day"]).select("rowkey", *CALL_CELLS, none.alias("b"), "r")
    # A bundle without calls is counted, too.
    every = in_bundle.unionByName(in_rows).unionByName(
        valid.select("rowkey", *[F.lit(None).cast("string").alias(f) for f in CALL_FIELDS], none.alias("b"), none.alias("r")))
    sums = every.groupBy("rowkey", *CALL_FIELDS).agg(F.sum("b").alias("b"), F.sum("r").alias("r")).groupBy("rowkey").agg(
        F.sum("b").alias("n_bundle"), F.sum("r").alias("n_rows"),
        F.sum(F.greatest(F.col("b") - F.col("r"), none)).alias("n_only_bundle"),
        F.sum(F.greatest(F.col("r") - F.col("b"), none)).alias("n_only_rows"))
    return sums.select("rowkey", *[F.col(c).cast("int").alias(c) for c in ("n_bundle", "n_rows", "n_only_bundle", "n_only_rows")])


def expired_rows(phone: DataFrame, first_day: str, zone: str = DEFAULT_ZONE) -> tuple[DataFrame, DataFrame]:
    """``phone`` without the calls and bundles keyed before 00:00 of ``first_day`` (``yyyyMMdd``), and what it loses by that.

    Only keys ``pnum_<19 digits>`` name a time.  A row that also holds a person keeps those cells; a row with nothing left goes.
    """
    start = day_start_millis(F.lit(first_day), zone)
    expired = F.coalesce(key_millis("rowkey").between(0, start - 1), F.lit(False))
    dropped = (*CALL_CELLS, "dayPhone")
    marked = phone.select(*PHONE_COLUMNS, expired.alias("expired"))
    kept = marked.where(~F.col("expired") | any_not_null("name", "age")).select(
        *[F.when(~F.col("expired"), F.col(c)).alias(c) if c in dropped else F.col(c) for c in PHONE_COLUMNS])
    return kept, marked.where(F.col("expired") & any_not_null(*dropped)).select("rowkey", *dropped)


def number_token(number: F.Column, secret: str) -> F.Column:
    """What stands for a phone number: equal for equal numbers, and no number can be told from it without ``secret``."""
    return F.when(number != "", F.sha2(F.concat(F.lit(secret), number).cast("binary"), 256)).otherwise(number)


def hidden_key(secret: str) -> F.Column:
    """The row key with a token for the number before its last ``'_'``."""
    whose = holder("rowkey")
    return F.concat(number_token(whose, secret), F.substring(F.col("rowkey"), F.length(whose) + 1, F.length("rowkey")))


def pseudonymized_calls(phone: DataFrame, parsed: DataFrame, secret: str) -> DataFrame:
    """Rows of ``phone`` that hold a call or a valid bundle, with tokens for the numbers in keys, cells and bundles.

    ``parsed`` are the table's parsed bundles with their rows' call cells.  Returns ``rowkey``, the four call cells and
    ``dayPhone``, which is NULL for bundles that aren't valid.
    """
    hidden = F.transform("calls", lambda c: F.struct(number_token(c["dnum"], secret).alias("dnum"), *[c[f].alias(f) for f in CALL_FIELDS[1:]]))
    # Rows are chosen before their bundles are encoded: a test of the result would encode them twice.
    held = parsed.where((F.col("status") == VALID) | any_not_null(*CALL_CELLS))
    bundled = held.withColumn("calls", hidden).select("rowkey", *CALL_CELLS, encode_calls("calls").alias("dayPhone"))
    plain = phone.where(F.col("dayPhone").isNull() & any_not_null(*CALL_CELLS)).select("rowkey", *CALL_CELLS, "dayPhone")
    rows = bundled.unionByName(plain)
    return rows.select(hidden_key(secret).alias("rowkey"), number_token(F.col("dnum"), secret).alias("dnum"), *CALL_CELLS[1:], "dayPhone")


SHAPE_COLUMNS = {
    "bundle_call": ("rowkey", *CALL_CELLS, "dayPhone"),
    "bundle": ("rowkey", "dayPhone"),
    "call": ("rowkey", *CALL_CELLS),
    "person": ("rowkey", "name", "age"),
    "empty": ("rowkey",),
}


def phone_shape() -> F.Column:
    """Shape of a phone row: bundle_call, bundle, call, person or empty ('' counts as present)."""
    has_call = any_not_null(*CALL_CELLS)
    has_bundle = F.col("dayPhone").isNotNull()
    return (
        F.when(has_bundle & has_call, "bundle_call")
        .when(has_bundle, "bundle")
        .when(has_call, "call")
        .when(any_not_null("name", "age"), "person")
        .otherwise("empty")
    )
