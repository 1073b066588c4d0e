"""Lists over stored and delivered calls; the rows are made up and the expected ones worked out by hand."""

import datetime
from pathlib import Path

from cellar.functions.keys import MAX_LONG
from cellar.operators.bundles import all_stored_calls, parse_bundles
from cellar.operators.calls import calls_of_type, frequent_contacts, number_spellings, overlapping_calls, period_statements
from cellar.operators.cells import cell_history, compared_rows
from cellar.operators.contacts import contact_sketches, contacts_in_spans
from cellar.sources.storage import checkpoint_dir

PHONE = "rowkey string, dnum string, date string, length string, type string, dayPhone binary"


def test_calls_of_one_subscriber_and_type(spark):
    rows = [("1_3", "a", None, None, "1", None), ("1_2", "b", None, None, None, None), ("1_1", "c", None, None, "0", None),
            ("1", None, None, None, "1", None), ("12_1", "d", None, None, "1", None), ("1_2_3", "e", None, None, "1", None),
            ("1_4", None, None, None, None, b"")]
    got = calls_of_type(spark.createDataFrame(rows, PHONE), "1", "1").orderBy("pos").collect()
    assert [(r.pos, r.rowkey) for r in got] == [(1, "1"), (2, "1_2"), (3, "1_3")]


def test_call_held_as_row_and_in_bundle_counts_once(spark):
    call = b"\x0a\x01a\x12\x01d\x1a\x01l\x22\x01t"
    entry = b"\x0a" + bytes([len(call)]) + call
    rows = [("1_3", "a", "d", "l", "t", None), ("1_9", None, None, None, None, entry * 2), ("1_8", "a", None, "", "t", None),
            ("1_7", None, None, None, None, b"\xff")]
    phone = spark.createDataFrame(rows, PHONE)
    got = {tuple(r) for r in all_stored_calls(phone, parse_bundles(phone)).collect()}
    assert got == {("1", "a", "d", "l", "t", 1, 2, 2), ("1", "a", None, "", "t", 1, 0, 1)}


def test_contacts_rank_by_deliveries_then_number(spark):
    feed = [(1, "1", "b"), (1, "1", "b"), (2, "1", "a"), (3, "1", "c"), (4, "1", "c"), (5, "1", ""), (6, None, "a")]
    got = frequent_contacts(spark.createDataFrame(feed, "seq long, pnum string, dnum string"), k=2).orderBy("pos").collect()
    assert [tuple(r) for r in got] == [("1", 1, "c", 2), ("1", 2, "a", 1)]


def test_period_of_many_years_finds_its_calls(spark):
    phone = spark.createDataFrame([(f"1_{MAX_LONG - 1_740_801_600_000}", "a", None, None, None, None)], PHONE)
    requests = spark.createDataFrame([(7, "1", "19710101000000", "99990101000000", None), (8, "1", "19710101000000", "19720101000000", None)],
                                     "request_id long, pnum string, from_date string, to_date string, type string")
    assert [(r.request_id, r.pos) for r in period_statements(requests, phone).collect()] == [(7, 1)]
    assert period_statements(requests, phone.where("false")).count() == 0


REQUESTS = "request_id long, pnum string, from_date string, to_date string, type string"


def test_statements_number_calls_across_blocks(spark):
    start, kinds = 1_740_801_600_000, ["1", "0", None, "1", "0"]  # 12:00:00 on 2025-03-01 at UTC+08:00, newest last
    rows = [(f"1_{MAX_LONG - start - 1000 * i}", str(i), None, None, kind, None) for i, kind in enumerate(kinds)]
    requests = [(1, "1", "20250301000000", "20250302000000", None), (2, "1", "20250301000000", "20250302000000", "1"),
                (3, "1", "20250301120000", "20250301120003", None), (4, "1", "20250301120000", "20250301120003", "0"),
                (5, "1", "20250301000000", "20250302000000", "9"), (6, "1", "20250302000000", "20250301000000", None), (7, "2", "20250301000000", "20250302000000", None)]
    got = {}
    for r in sorted(period_statements(spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(rows, PHONE), block_calls=2).collect()):
        got.setdefault(r.request_id, []).append((r.pos, r.dnum))
    got = {k: [dnum for _, dnum in sorted(v)] for k, v in got.items() if sorted(pos for pos, _ in v) == list(range(1, len(v) + 1))}
    assert got == {1: ["4", "3", "2", "1", "0"], 2: ["3", "2", "0"], 3: ["3", "2", "1"], 4: ["2", "1"], 5: ["2"]}


def test_statements_store_calls_but_not_answers(spark):
    def stored():
        folder = Path(checkpoint_dir(spark).removeprefix("file:"))
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    phone = spark.range(300).selectExpr(f"concat('1_', {MAX_LONG - 1_740_801_600_000} - id) AS rowkey", "'a' AS dnum", "'b' AS date", "'c' AS length", "'1' AS type")
    requests = spark.range(300).selectExpr("id AS request_id", "'1' AS pnum", "'20250101000000' AS from_date", "'20250401000000' AS to_date", "string(NULL) AS type")
    before = stored()
    assert period_statements(requests, phone).count() == 90_000
    assert 0 < stored() - before < 100_000


def test_cell_versions_and_comparison(spark):
    base = spark.createDataFrame([("k", "old"), ("n", None)], "rowkey string, name string")
    puts = spark.createDataFrame([("k", 5, "b"), ("k", 5, "a"), ("k", 5, "b"), ("k", 9, ""), ("k", 7, None)], "rowkey string, seq long, name string")
    got = sorted(tuple(r) for r in cell_history(base, puts, ["name"]).collect())
    assert got == [("k", "name", 1, "old", None, 5), ("k", "name", 2, "b", 5, 9), ("k", "name", 3, "", 9, None)]
    other = spark.createDataFrame([("n", None), ("x", "1")], "rowkey string, name string")
    assert sorted((r.rowkey, r.status) for r in compared_rows(base, other, ["name"], "left", "right").collect()) == [
        ("k", "left"), ("n", "same"), ("x", "right")]


def test_overlaps_count_time_in_common(spark):
    calls = [(1, "a", "20250101000000", "10"), (1, "a", "20250101000000", "10"), (2, "a", "20250101000010", "5"), (3, "a", "20250101000009", "2"),
             (4, "a", "20250101000009", "0"), (5, "b", "20250101000000", "99"), (6, "a", "20250101000000", "10"), (7, "a", "20250101000000", "1x"),
             (8, "", "20250101000000", "10"), (9, "a", "20250230000000", "10"), (10, "a", "20250101000001", "1234567890"), (11, None, None, None)]
    frame = spark.createDataFrame(calls, "seq long, pnum string, date string, length string")
    assert {r.seq: r.n_overlaps for r in overlapping_calls(frame).collect()} == {1: 2, 2: 1, 3: 3, 6: 2}
    # With one call every second and minutes as unit, each call overlaps those up to a minute away.
    steady = spark.range(300).selectExpr("id AS seq", "'a' AS pnum", "date_format(timestamp_seconds(1e9 + id), 'yyyyMMddHHmmss') AS date", "'1' AS length")
    got = {r.seq: r.n_overlaps for r in overlapping_calls(steady, unit=60).collect()}
    assert got == {i: min(i, 59) + min(299 - i, 59) for i in range(300)}


def test_spellings_of_one_number(spark):
    numbers = ["18612", "+8618612", "008618612", "186612", "1861", "18613", "+86", "0086", "1", "+86+8618612", "１8612", "", None]
    feed = [(i, n) for i, n in enumerate(numbers)] + [(0, "18612"), (99, "18612")]
    got = {tuple(r) for r in number_spellings(spark.createDataFrame(feed, "seq long, pnum string")).collect()}
    count = {n: 2 if n == "18612" else 1 for n in numbers if n}

    def core(n):
        return next((n[len(p):] for p in ("+86", "0086") if n.startswith(p)), n)

    def kind(a, b):
        a, b = sorted((core(a), core(b)), key=len)
        return "prefix" if a == b else "digit" if a in {b[:i] + b[i + 1:] for i in range(len(b))} else None

    assert got == {(a, b, kind(a, b), count[a], count[b]) for a in count for b in count if a < b and kind(a, b)}


def test_contacts_in_any_span_of_days(spark, tmp_path):
    feed = [(f"{p}", f"{d % 7}-{d * k % 50}", f"2025{1 + d // 28:02}{1 + d % 28:02}120000") for p in "ab" for d in range(300) for k in range(6) if d < 290 or p == "a"]
    first, second = feed[:900], feed[800:] + [(None, "x", feed[0][2]), ("a", None, feed[0][2]), ("a", "", feed[0][2]), ("a", "far", "99991231000000")]
    store = str(tmp_path / "contacts")
    for part in (first, second):
        contact_sketches(spark.createDataFrame(part, "pnum string, dnum string, date string")).write.mode("append").parquet(store)
    day = [f"2025{m:02}{d:02}" for m in range(1, 12) for d in range(1, 29)]
    spans = [(day[i], day[j]) for i in (0, 1, 6, 100, 255) for j in (0, 2, 7, 101, 250, 299)] + [("19700102", "99991231"), ("20250230", "20250301")]
    asked = [(i, "abc"[i % 3], a + "235959", b + "000000") for i, (a, b) in enumerate(spans)]
    got = {r.request_id: r for r in contacts_in_spans(spark.createDataFrame(asked, "request_id long, pnum string, from_date string, to_date string"),
                                                      spark.read.parquet(store)).collect()}
    assert set(got) == {i for i, _, a, b in asked if a[:8] < b[:8] and a[:8] != "20250230"}
    for i, pnum, a, b in asked:
        if i in got:
            true = len({d for p, d, t in feed if p == pnum and a[:8] <= t[:8] < b[:8]})
            assert abs(got[i].n_contacts - true) <= 0.05 * true
            assert got[i].n_days == (datetime.date.fromisoformat(b[:8]) - datetime.date.fromisoformat(a[:8])).days


def test_contacts_without_calls(spark):
    none = contact_sketches(spark.createDataFrame([], "pnum string, dnum string, date string"))
    asked = spark.createDataFrame([(1, "a", "20250101000000", "20250103000000")], "request_id long, pnum string, from_date string, to_date string")
    assert [tuple(r) for r in contacts_in_spans(asked, none).collect()] == [(1, 2, 0.0)]
