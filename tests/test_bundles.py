"""Bundle jobs: Spark round trips and brute-force recomputation in plain Python over the sf0.01 tables."""

import datetime
import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellar.functions.wire import VALID, encode_bundle, parse_bundle, whole_calls
from cellar.operators import bundles as ops
from cellar.plans import bundles as jobs
from tests.oracle import spark_rows

MAX_LONG = 9223372036854775807
UTC8 = datetime.timezone(datetime.timedelta(hours=8))


def phone_rows(tables):
    return pq.read_table(os.path.join(tables, "phone.parquet")).to_pylist()


def decoded(blob):
    status, calls = parse_bundle(blob)
    return status, None if calls is None else [tuple(v.decode("utf-8", "replace") for v in c) for c in calls]


def key_ms(text):
    try:
        t = datetime.datetime.strptime(text, "%Y%m%d%H%M%S").replace(tzinfo=UTC8)
    except (TypeError, ValueError):
        return None
    if len(text) != 14 or not text.isascii() or not text.isdigit():
        return None
    ms = int(t.timestamp() * 1000)
    return ms if ms >= 0 else None


def test_round_trip_through_spark(spark):
    # Made-up calls with empty, long and non-ASCII fields, so lengths need multi-byte varints.
    calls = [
        ("17700000001", "20250101000001", "1", "1"),
        ("", "", "", ""),
        ("9" * 200, "20250101000002", "7199", " 1"),
        ("名字" * 3000, "20250101000003", "0", "0"),
    ]
    rows = [(i + 1, "18600000001", *c) for i, c in enumerate(calls)]
    df = spark.createDataFrame(rows, "seq bigint, pnum string, dnum string, date string, length string, type string")
    packed = ops.day_bundles(df.withColumn("day", F.lit("20250101")))
    parsed = ops.decode_bundles(packed.select("rowkey", "dayPhone"))
    got = sorted((r["pos"], r["dnum"], r["date"], r["length"], r["type"]) for r in parsed.collect())
    assert got == [(i + 1, *c) for i, c in enumerate(calls)]
    assert packed.first()["n_calls"] == len(calls)


def test_validate_and_decode_match_python(spark, sf001):
    want_status = Counter()
    want_calls = Counter()
    for row in phone_rows(sf001):
        if row["dayPhone"] is None:
            continue
        status, calls = decoded(row["dayPhone"])
        want_status[(row["rowkey"], status, None if calls is None else len(calls))] += 1
        for pos, c in enumerate(calls or [], start=1):
            want_calls[(row["rowkey"], pos, *c)] += 1
    assert spark_rows(jobs.validate_bundles(spark, sf001)) == want_status
    assert spark_rows(jobs.decode_bundles(spark, sf001)) == want_calls
    assert {s for _, s, _ in want_status} >= {"valid", "corrupt", "invalid"}


def test_calls_on_day_and_requests_match_python(spark, sf001):
    rows = {r["rowkey"]: r for r in phone_rows(sf001)}
    key = f"18655501234_{MAX_LONG - key_ms('20250101000000')}"
    status, calls = decoded(rows[key]["dayPhone"]) if key in rows and rows[key]["dayPhone"] else (None, None)
    want = Counter((i, *c) for i, c in enumerate(calls or [], start=1)) if status == VALID else Counter()
    assert spark_rows(jobs.calls_on_day(spark, sf001)) == want

    want = Counter()
    for req in pq.read_table(os.path.join(sf001, "key_requests.parquet")).to_pylist():
        row = rows.get(req["rowkey"])
        if row is None or row["dayPhone"] is None:
            continue
        status, calls = decoded(row["dayPhone"])
        for i, c in enumerate(calls or [], start=1):
            want[(req["request_id"], i, *c)] += 1
    assert spark_rows(jobs.bundled_calls_for_requests(spark, sf001)) == want


def test_unbundle_and_reconcile_match_python(spark, sf001):
    rows = phone_rows(sf001)
    best = {}
    per_day = Counter()
    bundles = []
    for row in rows:
        parts = row["rowkey"].rsplit("_", 1)
        day = None
        if len(parts) == 2 and len(parts[1]) == 19 and parts[1].isdigit() and int(parts[1]) <= MAX_LONG:
            ms = MAX_LONG - int(parts[1])
            day = (parts[0], datetime.datetime.fromtimestamp(ms / 1000, UTC8).strftime("%Y%m%d"))
        cells = tuple(row[c] for c in ("dnum", "date", "length", "type"))
        if day and any(v is not None for v in cells):
            per_day[(day, cells)] += 1
        if row["dayPhone"] is None:
            continue
        status, calls = decoded(row["dayPhone"])
        if status != VALID:
            continue
        bundles.append((row["rowkey"], day, Counter(calls)))
        pnum = row["rowkey"].rsplit("_", 1)[0]
        for pos, c in enumerate(calls, start=1):
            ms = key_ms(c[1])
            if ms is None:
                continue
            k = f"{pnum}_{MAX_LONG - ms}"
            rank = (row["rowkey"], pos)
            if k not in best or best[k][0] < rank:
                best[k] = (rank, c)
    assert spark_rows(jobs.unbundle_to_call_rows(spark, sf001)) == Counter((k, *c) for k, (_, c) in best.items())

    want = Counter()
    for rowkey, day, b in bundles:
        r = Counter({cells: n for (d, cells), n in per_day.items() if day is not None and d == day})
        want[(rowkey, sum(b.values()), sum(r.values()), sum((b - r).values()), sum((r - b).values()))] += 1
    assert spark_rows(jobs.reconcile_bundles_with_calls(spark, sf001)) == want


def test_split_phone_by_shape_writes_one_table_per_shape(spark, sf001, tmp_path):
    target = str(tmp_path / "shapes")
    shapes = jobs.split_phone_by_shape(spark, sf001, target=target)
    counts = Counter(r["shape"] for r in shapes.collect())
    for shape, columns in ops.SHAPE_COLUMNS.items():
        path = os.path.join(target, shape)
        table = spark.read.parquet(path)
        assert tuple(table.columns) == columns
        assert table.count() == counts.get(shape, 0)


@pytest.mark.parametrize("job", [jobs.store_day_bundles, jobs.rebuild_day_bundles])
def test_rebuild_twice_gives_the_same_table(spark, sf001, tmp_path, job):
    once = job(spark, sf001, target=str(tmp_path / "a"))
    assert spark_rows(once) == spark_rows(job(spark, sf001, target=str(tmp_path / "b")))


def test_store_sets_aside_what_a_bundle_cannot_hold(spark, sf001, tmp_path):
    target = str(tmp_path / "phone")
    jobs.store_day_bundles(spark, sf001, target=target)
    reasons = {r["reason"] for r in spark.read.parquet(target + "-set-aside").collect()}
    assert reasons == {"no_subscriber", "bad_date", "incomplete"}


def test_unbundle_reports_skipped_bundles(spark, sf001, tmp_path):
    skipped = str(tmp_path / "skipped")
    jobs.unbundle_to_call_rows(spark, sf001, skipped=skipped)
    statuses = sorted(r["status"] for r in spark.read.parquet(skipped).collect())
    want = sorted(decoded(r["dayPhone"])[0] for r in phone_rows(sf001) if r["dayPhone"] is not None)
    assert statuses == [s for s in want if s != VALID]


def test_repair_replaces_damaged_bundles_only(spark, sf001, tmp_path):
    target = str(tmp_path / "phone")
    repaired = {r["rowkey"]: (bytes(r["dayPhone"]), r["n_calls"]) for r in jobs.repair_bundles(spark, sf001, target=target).collect()}
    before = {r["rowkey"]: r for r in phone_rows(sf001)}
    damaged = {k: r["dayPhone"] for k, r in before.items() if r["dayPhone"] is not None and decoded(r["dayPhone"])[0] != VALID}
    assert repaired == {k: whole_calls(blob) for k, blob in damaged.items()} and any(n for _, n in repaired.values())
    assert {r["rowkey"]: bytes(r["dayPhone"]) for r in spark.read.parquet(f"{target}-set-aside").collect()} == damaged
    after = spark.read.parquet(target)
    assert after.count() == len(before)
    for row in after.toLocalIterator():
        want = dict(before[row["rowkey"]])
        if row["rowkey"] in damaged:
            want["dayPhone"] = repaired[row["rowkey"]][0]
        assert row.asDict() == want
    assert ops.validate_bundles(after).where("status != 'valid'").isEmpty()


def test_unbundling_keeps_a_subscriber_with_an_underscore(spark):
    # Made-up bundle of one call.
    blob = bytearray(encode_bundle([("177", "20250101000000", "1", "1")]))
    phone = spark.createDataFrame([("a_b_9223370301193975807", blob)], "rowkey string, dayPhone binary")
    assert [r["rowkey"].rsplit("_", 1)[0] for r in ops.unbundle_to_call_rows(ops.parse_bundles(phone)).collect()] == ["a_b"]


def test_every_cell_is_kept_or_archived(spark, sf001, tmp_path):
    target = str(tmp_path / "phone")
    kept = jobs.expire_old_calls(spark, sf001, target=target)
    columns = ("name", "age", "dnum", "date", "length", "type", "dayPhone")

    def cells_of(rows):
        return Counter((r["rowkey"], c, bytes(r[c]) if c == "dayPhone" else r[c]) for r in rows for c in columns if c in r and r[c] is not None)

    archive = cells_of(r.asDict() for r in spark.read.parquet(f"{target}-archive").collect())
    assert archive and cells_of(r.asDict() for r in kept.collect()) + archive == cells_of(phone_rows(sf001))
    again = str(tmp_path / "again")
    (tmp_path / "tables").mkdir()
    kept.write.parquet(str(tmp_path / "tables" / "phone.parquet"))
    assert spark_rows(jobs.expire_old_calls(spark, str(tmp_path / "tables"), target=again)) == spark_rows(kept)
    assert spark.read.parquet(f"{again}-archive").isEmpty()


def test_no_number_is_left_in_a_pseudonymized_copy(spark, sf001, tmp_path):
    target = str(tmp_path / "copy")
    got = {r["rowkey"]: r for r in jobs.pseudonymize_phone(spark, sf001, secret="s", target=target).collect()}

    def token(number):
        return hashlib.sha256(f"s{number}".encode()).hexdigest() if number else number

    want, skipped = {}, 0
    for row in phone_rows(sf001):
        status, calls = (None, None) if row["dayPhone"] is None else decoded(row["dayPhone"])
        skipped += status not in (None, VALID)
        cells = [row[c] for c in ("dnum", "date", "length", "type")]
        if status == VALID or any(c is not None for c in cells):
            whose, mark, rest = row["rowkey"].rpartition("_") if "_" in row["rowkey"] else (row["rowkey"], "", "")
            blob = encode_bundle([(token(c[0]), *c[1:]) for c in calls]) if status == VALID else None
            want[f"{token(whose)}{mark}{rest}"] = (token(cells[0]), *cells[1:], blob)
    assert {k: (*[r[c] for c in ("dnum", "date", "length", "type")], None if r["dayPhone"] is None else bytes(r["dayPhone"]))
            for k, r in got.items()} == want
    assert spark.read.parquet(f"{target}-skipped").count() == skipped > 0
