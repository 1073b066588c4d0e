"""The call-record feed and the keyed call rows of the phone table.

A raw delivery is ``(seq, pnum, dnum, date, length, type, arrived_at)``; a
replayed delivery repeats its ``seq`` with identical values.  A delivery can be
stored when it names a subscriber and a valid start time; it is then keyed
``pnum_(MAX_LONG - ms)`` so that each subscriber's calls sort newest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.functions.common import any_not_null
from cellar.functions.keys import call_key, holder, key_millis, key_subscriber, reverse_time_key
from cellar.functions.text import call_detail_line, call_short_line
from cellar.functions.times import DEFAULT_ZONE, compact_time_to_millis, local_day
from cellar.operators.cells import latest_cells
from cellar.operators.ordering import with_position, with_running
from cellar.operators.scan import prefix_predicate, value_predicate
from cellar.sources.storage import checkpoint_dir

CALL_CELLS = ("dnum", "date", "length", "type")
NO_SUBSCRIBER = "no_subscriber"
BAD_DATE = "bad_date"


def distinct_deliveries(records: DataFrame) -> DataFrame:
    """One row per delivery id.

    Rows sharing a ``seq`` are whole-row copies, so dropping exact duplicates
    keeps one per ``seq``; this is a plain hash aggregation on all columns with
    map-side combining, cheaper than picking a row per ``seq``.
    """
    return records.distinct()


def with_call_key(deliveries: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add ``ms`` (start instant), ``rowkey`` and ``reason`` (why it cannot be stored, else NULL)."""
    ms = compact_time_to_millis("date", zone)
    no_subscriber = F.col("pnum").isNull() | (F.col("pnum") == "")
    return (
        deliveries.withColumn("ms", ms)
        .withColumn(
            "reason",
            F.when(no_subscriber, F.lit(NO_SUBSCRIBER)).when(F.col("ms").isNull(), F.lit(BAD_DATE)),
        )
        .withColumn("rowkey", F.when(F.col("reason").isNull(), reverse_time_key("pnum", "ms")))
    )


def keyed_deliveries(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct deliveries that can be stored, with ``ms`` and ``rowkey``."""
    return with_call_key(distinct_deliveries(records), zone).where(F.col("reason").isNull()).drop("reason")


def rejected_deliveries(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct deliveries that cannot be keyed: ``seq, reason, pnum, date``.

    ``no_subscriber`` when pnum is NULL or empty, else ``bad_date``.
    """
    keyed = with_call_key(distinct_deliveries(records.select("seq", "pnum", "date")), zone)
    return keyed.where(F.col("reason").isNotNull()).select("seq", "reason", "pnum", "date")


def load_calls(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Key the feed and collapse it to one call row per key.

    Each cell takes the value of the highest-``seq`` delivery of the key whose
    cell is non-NULL, so of two calls in one second the later delivery wins.
    """
    # Repeated deliveries don't change a maximum, so they need no shuffle of their own.
    keyed = with_call_key(records.select("seq", "pnum", *CALL_CELLS), zone).where(F.col("reason").isNull())
    return latest_cells(keyed, CALL_CELLS, key="rowkey", version="seq")


def key_collisions(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Deliveries overshadowed on their key: ``seq, rowkey, winner_seq``.

    The winner of a key is its highest ``seq``; it is found with a partial
    aggregation and joined back, so a crowded key is combined map-side and a
    skewed join can be split by adaptive execution.
    """
    # Stating the non-NULL seq the join would infer on one side keeps both uses of ``keyed``
    # identical, so the deduplicating shuffle below them is computed once and reused.
    deliveries = records.select("seq", "pnum", "date").where(F.col("seq").isNotNull())
    keyed = keyed_deliveries(deliveries, zone).select("seq", "rowkey")
    winners = keyed.groupBy("rowkey").agg(F.max("seq").alias("winner_seq"), F.count(F.lit(1)).alias("n"))
    crowded = winners.where(F.col("n") > 1).select("rowkey", "winner_seq")
    return (
        keyed.join(crowded, on="rowkey")
        .where(F.col("seq") < F.col("winner_seq"))
        .select("seq", "rowkey", "winner_seq")
    )


def call_rows(phone: DataFrame) -> DataFrame:
    """Phone rows holding at least one call cell (person and bundle-only rows drop out)."""
    return phone.where(any_not_null(*CALL_CELLS))


def period_bounds(pnum, from_date, to_date, zone: str = DEFAULT_ZONE):
    """Key bounds ``(low, high)`` of calls started in ``(from, to]``: ``low <= rowkey < high``.

    Reversing time flips the bounds: the later instant gives the smaller key.
    """
    low = call_key(pnum, to_date, zone)
    high = call_key(pnum, from_date, zone)
    return low, high


def period_rows(phone: DataFrame, pnum: str, from_date: str, to_date: str, *,
                type_: str | None = None, zone: str = DEFAULT_ZONE,
                keep_missing_type: bool = True) -> DataFrame:
    """One subscriber's stored call rows started in ``(from, to]``, unordered.

    The bounds fold to literal keys, so the key range is pushed into the Parquet
    scan.  With ``type_``, also keep only keys starting with ``pnum`` and rows
    whose type equals it (or is absent, unless ``keep_missing_type`` is off).
    Invalid bounds give no rows.
    """
    low, high = period_bounds(F.lit(pnum), F.lit(from_date), F.lit(to_date), zone)
    rows = phone.where((F.col("rowkey") >= low) & (F.col("rowkey") < high))
    if type_ is not None:
        rows = rows.where(prefix_predicate(pnum) & value_predicate("type", type_, keep_missing_type))
    return call_rows(rows).select("rowkey", *CALL_CELLS)


def calls_in_period(phone: DataFrame, pnum: str, from_date: str, to_date: str, *,
                    type_: str | None = None, zone: str = DEFAULT_ZONE,
                    keep_missing_type: bool = True) -> DataFrame:
    """:func:`period_rows` numbered newest first: ``rowkey, dnum, date, length, type, pos``."""
    rows = period_rows(phone, pnum, from_date, to_date, type_=type_, zone=zone,
                       keep_missing_type=keep_missing_type)
    return with_position(rows, ["rowkey"], name="pos", dtype="int")


def calls_of_type(phone: DataFrame, pnum: str, type_: str) -> DataFrame:
    """All stored call rows of one subscriber and type, whatever their time, newest first (``pos`` 1).

    Rows without a type cell pass.  The key prefix reaches the Parquet scan; the exact test then drops longer
    numbers that begin with ``pnum``.
    """
    own = phone.where(F.col("rowkey").startswith(pnum) & (holder("rowkey") == pnum))
    rows = call_rows(own).where(F.col("type").isNull() | (F.col("type") == type_))
    return with_position(rows.select("rowkey", *CALL_CELLS), ["rowkey"], name="pos", dtype="int")


def frequent_contacts(records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` other parties that each subscriber has most calls with: ``pnum, pos, dnum, n_calls``.

    Ties go to the smaller number in byte order.  Spark keeps the first ``k`` of every map task before it shuffles
    for the ranking, so a subscriber with very many contacts doesn't fill one task.
    """
    named = (F.col("pnum") != "") & (F.col("dnum") != "")
    counts = records.where(named).select("seq", "pnum", "dnum").distinct().groupBy("pnum", "dnum").agg(
        F.count(F.lit(1)).alias("n_calls"))
    rank = F.row_number().over(Window.partitionBy("pnum").orderBy(F.desc("n_calls"), "dnum"))
    return counts.withColumn("pos", rank).where(F.col("pos") <= k).select("pnum", "pos", "dnum", "n_calls")


# Consecutive calls of a list that requests are joined with at once.
BLOCK_CALLS = 1000


def period_statements(requests: DataFrame, phone: DataFrame, zone: str = DEFAULT_ZONE,
                      block_calls: int = BLOCK_CALLS) -> DataFrame:
    """Every request's stored calls in its period, numbered newest first per request.

    ``requests`` has ``request_id`` (unique), ``pnum, from_date, to_date, type`` (type NULL
    for all calls).  Many requests can ask for the same calls, so the answers may be far larger
    than both tables; they are neither shuffled nor stored here.  Instead the calls are numbered
    once for each subscriber and type asked for, and the same pass finds where every period begins
    and ends among them.  A request then takes its calls from that list by number, in blocks of
    ``block_calls``.  Requests with an invalid bound or an empty period give nothing.
    """
    spark = phone.sparkSession
    from_ms, to_ms = compact_time_to_millis("from_date", zone), compact_time_to_millis("to_date", zone)
    low, high = period_bounds(F.col("pnum"), F.col("from_date"), F.col("to_date"), zone)
    asked = requests.where(from_ms < to_ms).select(
        "request_id", "pnum", F.col("type").alias("r_type"), F.coalesce(F.concat(F.lit("="), "type"), F.lit("")).alias("list"),
        low.alias("low"), high.alias("high"))
    lists = asked.groupBy("pnum", "list", "r_type").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    calls = (
        call_rows(phone).select("rowkey", *CALL_CELLS, key_subscriber("rowkey").alias("pnum")).join(lists, "pnum")
        .where((F.col("rowkey") >= F.col("low")) & (F.col("rowkey") < F.col("high")))
        .where(F.col("r_type").isNull() | F.col("type").isNull() | (F.col("type") == F.col("r_type")))
        .select("pnum", "list", "rowkey", F.lit(1).alias("is_call"), *CALL_CELLS)
    )
    bounds = asked.select("pnum", "list", F.explode(F.array("low", "high")).alias("rowkey"), F.lit(0).alias("is_call"), "request_id")
    # A bound comes before a call of the same key, so its count is that of the calls with smaller keys.
    listed = with_running(calls.unionByName(bounds, allowMissingColumns=True), ["rowkey", "is_call"], ["pnum", "list"],
                          sums={"n": F.col("is_call").cast("bigint")})
    spans = (listed.where("is_call = 0").groupBy("request_id", "pnum", "list").agg(F.min("n").alias("before"), F.max("n").alias("upto"))
             .where("before < upto")
             .withColumn("block", F.explode(F.sequence(F.expr(f"before div {block_calls}"), F.expr(f"(upto - 1) div {block_calls}")))))
    # A given number of partitions stays as it is: small as the blocks are, their answers may be many.
    blocks = (listed.where("is_call = 1").drop("request_id").withColumn("block", F.expr(f"(n - 1) div {block_calls}"))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "pnum", "list", "block"))
    return (blocks.join(spans, ["pnum", "list", "block"]).where("n > before AND n <= upto")
            .select("request_id", "rowkey", *CALL_CELLS, (F.col("n") - F.col("before")).cast("int").alias("pos")))


def format_call_lines(phone: DataFrame) -> DataFrame:
    """Both listing layouts of every stored call: ``rowkey, detail, short``."""
    return call_rows(phone).select(
        "rowkey",
        call_detail_line("dnum", "date", "length", "type").alias("detail"),
        call_short_line("dnum", "date", "length", "type").alias("short"),
    )


def merge_calls(phone: DataFrame, calls: DataFrame) -> DataFrame:
    """Upsert keyed call rows into the phone table cell by cell.

    For a loaded key each call cell is the loaded value when non-NULL, else the
    stored one; person and bundle cells are kept.  Other rows are unchanged.
    """
    p = phone.alias("p")
    c = calls.select("rowkey", *CALL_CELLS).alias("c")
    merged = p.join(c, on="rowkey", how="full_outer")
    return merged.select(
        "rowkey",
        F.col("p.name").alias("name"),
        F.col("p.age").alias("age"),
        *[F.coalesce(F.col(f"c.{x}"), F.col(f"p.{x}")).alias(x) for x in CALL_CELLS],
        F.col("p.dayPhone").alias("dayPhone"),
    )



def subscriber_day_summary(phone: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per subscriber and local day of the stored call rows: call counts and total length.

    Returns ``pnum, day, n_calls, n_outgoing, n_incoming, total_length, n_without_length``;
    ``type`` ``'1'`` is outgoing and ``'0'`` incoming (other types count only in
    ``n_calls``), and ``total_length`` sums the lengths that are plain decimal
    numbers of up to 30 digits; ``n_without_length`` counts the calls that have none.  The grouping is partial, so a busy subscriber's day is combined
    map-side; days come from the time in each key, not from the ``date`` cell.
    """
    rows = call_rows(phone).select(
        key_subscriber("rowkey").alias("pnum"), local_day(key_millis("rowkey"), zone).alias("day"), "type", "length"
    ).where(F.col("pnum").isNotNull() & F.col("day").isNotNull())
    length = F.when(F.col("length").rlike(r"^[0-9]{1,30}\z"), F.col("length").cast("decimal(30,0)"))
    return rows.groupBy("pnum", "day").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(F.col("type") == "1", 1)).alias("n_outgoing"),
        F.count(F.when(F.col("type") == "0", 1)).alias("n_incoming"),
        F.coalesce(F.sum(length), F.lit(0)).cast("decimal(38,0)").alias("total_length"),
        F.count(F.when(length.isNull(), 1)).alias("n_without_length"),
    )


def overlapping_calls(records: DataFrame, unit: int = 1, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Calls of one subscriber that have time in common with others: ``seq, pnum, date, length, n_overlaps``.

    A call takes ``length`` times ``unit`` seconds from its date; calls without a subscriber, a valid date or a length of 1 to
    9 digits above 0 take no part.  A sweep over each subscriber's starts and ends counts, for every call, the calls that
    began before its end, less those that were over by its start and itself, so no calls are paired.
    """
    calls = with_call_key(records.select("seq", "pnum", "date", "length").distinct(), zone).where("reason IS NULL")
    calls = calls.where(F.col("length").rlike(r"^[0-9]{1,9}\z")).withColumn("end", F.col("ms") + F.col("length").cast("bigint") * unit * 1000)
    ends = F.array(F.struct(F.col("ms").alias("at"), F.lit(1).alias("start")), F.struct(F.col("end").alias("at"), F.lit(0).alias("start")))
    events = calls.where(F.col("end") > F.col("ms")).select("seq", "pnum", "date", "length", F.inline(ends))
    # Ends come before starts of the same time, as a call doesn't hold its last instant.
    swept = with_running(events, ["at", "start"], ["pnum"],
                         sums={"began": F.col("start").cast("bigint"), "over": (1 - F.col("start")).cast("bigint")})
    counted = swept.groupBy("seq", "pnum", "date", "length").agg(
        (F.sum(F.when(F.col("start") == 0, F.col("began")).otherwise(-F.col("over"))) - 1).alias("n_overlaps"))
    return counted.where("n_overlaps > 0")


def number_spellings(records: DataFrame) -> DataFrame:
    """Subscriber numbers that are probably one: ``pnum_a, pnum_b, kind, n_calls_a, n_calls_b``.

    The core of a number is what follows a leading ``+86`` or ``0086``.  Two numbers match as ``prefix`` if their cores are
    equal, and as ``digit`` if one core is the other with one character more.  The index holds every core with each of its
    characters left out; looking the cores up in it finds the pairs.
    """
    calls = records.where("pnum != ''").select("pnum", "seq").distinct().groupBy("pnum").agg(F.count("*").alias("n_calls"))
    checkpoint_dir(records.sparkSession)
    numbers = calls.withColumn("core", F.regexp_replace("pnum", r"\A(\+86|0086)", "")).checkpoint()
    spelt = numbers.groupBy("core").agg(F.collect_list(F.struct("pnum", "n_calls")).alias("spellings"))  # three at most
    size = F.length("core")
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(F.col("core"), F.lit(1), i - 1), F.substring(F.col("core"), i + 1, size)))
    left_out = spelt.where(size > 0).select(F.col("spellings").alias("others"), F.explode(F.array_distinct(shorter)).alias("core"))
    digit = spelt.join(left_out, "core").select("spellings", "others", F.lit("digit").alias("kind"))
    prefix = spelt.where(F.size("spellings") > 1).select("spellings", F.col("spellings").alias("others"), F.lit("prefix").alias("kind"))
    pairs = digit.unionAll(prefix).select(F.explode("spellings").alias("x"), "others", "kind").select("x", F.explode("others").alias("y"), "kind")
    pairs = pairs.where((F.col("kind") == "digit") | (F.col("x.pnum") < F.col("y.pnum")))
    a, b = F.least("x", "y"), F.greatest("x", "y")
    return pairs.select(a["pnum"].alias("pnum_a"), b["pnum"].alias("pnum_b"), "kind", a["n_calls"].alias("n_calls_a"), b["n_calls"].alias("n_calls_b"))
