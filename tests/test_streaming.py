"""Streaming jobs over small feeds built here and landed as files in two sittings."""

import datetime

import pyspark.sql.functions as F

from cellar.operators import bundles as bundle_ops
from cellar.operators import calls as call_ops
from cellar.streaming import calls as stream_calls
from cellar.streaming import silence
from tests.oracle import spark_rows

FEED = "seq bigint, pnum string, dnum string, date string, length string, type string, arrived_at string"

# Made-up deliveries: a late call, a replay, an invalid date, a missing field and a same-second pair.
FIRST = [
    (1, "18600000001", "17700000001", "20250101080000", "10", "1", "2025-01-01 00:10:00"),
    (2, "18600000001", "17700000002", "20250101090000", "11", "0", "2025-01-01 01:10:00"),
    (3, "18600000002", "17700000003", "20250230000000", "12", "1", "2025-01-01 02:00:00"),
    (4, "18600000002", "17700000004", "20250101100000", None, "1", "2025-01-01 02:10:00"),
    (5, "18600000003", "17700000005", "20250102100000", "5", "1", "2025-01-02 02:10:00"),
]
SECOND = [
    (2, "18600000001", "17700000002", "20250101090000", "11", "0", "2025-01-01 01:10:00"),
    (6, "18600000001", "17700000006", "20250101070000", "3", "1", "2025-01-05 00:00:00"),
    (7, "18600000003", "17700000007", "20250102100000", "6", "0", "2025-01-05 00:00:01"),
    (8, "", "17700000008", "20250102100000", "6", "0", "2025-01-05 00:00:02"),
]


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED).withColumn("arrived_at", F.to_timestamp("arrived_at"))


def run_in_two_sittings(spark, tmp_path, start):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    for i, rows in enumerate((FIRST, SECOND)):
        feed(spark, rows).coalesce(1).write.parquet(f"{landing}/part-{i}")
        start(stream_calls.call_feed(spark, f"{landing}/*/*.parquet"), checkpoint).awaitTermination()


def test_stream_load_calls_equals_batch(spark, tmp_path):
    store = str(tmp_path / "store")
    run_in_two_sittings(spark, tmp_path, lambda s, c: stream_calls.start_load_calls(s, store, c))
    batch = call_ops.load_calls(feed(spark, FIRST + SECOND))
    assert spark_rows(stream_calls.read_calls(spark, store)) == spark_rows(batch)
    assert sorted(r["seq"] for r in stream_calls.read_call_quarantine(spark, store).collect()) == [3, 8]


def test_stream_bundles_equal_batch(spark, tmp_path):
    store = str(tmp_path / "store")
    run_in_two_sittings(spark, tmp_path, lambda s, c: stream_calls.start_bundle_calls(s, store, c))
    batch = bundle_ops.store_day_bundles(feed(spark, FIRST + SECOND))
    assert spark_rows(stream_calls.read_bundles(spark, store)) == spark_rows(batch)


def test_older_bundles_do_not_win_after_a_new_checkpoint(spark, tmp_path):
    store, day = str(tmp_path / "store"), "20250301"
    for seq in (1, 2, 3):  # each a first batch for its checkpoint
        batch = feed(spark, [(seq, "186", "177", f"{day}10000{seq}", "5", "1", None)])
        stream_calls.bundle_batch(batch, store)
    rows = stream_calls.read_bundles(spark, store).collect()
    assert len(rows) == 1 and bytes(rows[0].dayPhone).count(day.encode()) == 3


def test_text_files_import_as_they_land(spark, tmp_path):
    from cellar.operators import delimited
    from cellar.sources.text import landed_text_stream
    from cellar.streaming import people as stream_people

    # Made-up landed files; the second sitting lands a later file that overwrites key 1001.
    files = {
        "people-1.csv": ["1001,ann,18,170", "1002,bob,20", "", ",flo,25,165", "1003,cy,21,180,,"],
        "people-2.csv": ["1001,al,19,171\r", "1004,di,22,"],
    }
    landing, store, checkpoint = tmp_path / "landing", str(tmp_path / "store"), str(tmp_path / "checkpoint")
    landing.mkdir()
    for name, lines in files.items():
        (landing / name).write_text("\n".join(lines), encoding="utf-8")
        query = stream_people.start_text_import(landed_text_stream(spark, str(landing)), store, checkpoint)
        query.awaitTermination()
    got = {r["rowkey"]: tuple(r)[1:] for r in stream_people.read_import(spark, store).collect()}
    assert got == {"1001": ("al", "19", "171\r"), "1003": ("cy", "21", "180")}
    rejected = sorted((r["line_no"], r["reason"]) for r in stream_people.read_line_quarantine(spark, store).collect())
    assert rejected == [(2, "field_count"), (2, "field_count"), (3, "field_count"), (4, "empty_key")]
    lines = spark.createDataFrame(
        [(n, i + 1, v) for n, ls in files.items() for i, v in enumerate(ls)], "file_name string, line_no bigint, value string"
    )
    assert {r["rowkey"] for r in delimited.import_lines(lines).collect()} == set(got)


def test_compacted_stream_store_equals_batch(spark, tmp_path):
    from cellar.streaming.store import compact

    store = str(tmp_path / "store")
    run_in_two_sittings(spark, tmp_path, lambda s, c: stream_calls.start_load_calls(s, store, c))
    target = str(tmp_path / "compacted")
    compact(stream_calls.read_calls(spark, store), target)
    batch = call_ops.load_calls(feed(spark, FIRST + SECOND))
    assert spark_rows(spark.read.parquet(target)) == spark_rows(batch)


def brute_force_silences(rows, days):
    span = datetime.timedelta(days=days)
    zone = datetime.timezone(datetime.timedelta(hours=8))
    now = max(datetime.datetime.fromisoformat(r[-1] + "+00:00") for r in rows)
    out = set()
    for pnum in {r[1] for r in rows}:
        times = sorted({datetime.datetime.strptime(r[3], "%Y%m%d%H%M%S").replace(tzinfo=zone) for r in rows if r[1] == pnum})
        for a, b in zip(times, [*times[1:], None]):
            if (b or now) - a > span:
                out.add((pnum, a.strftime("%Y%m%d%H%M%S"), b and b.strftime("%Y%m%d%H%M%S")))
    return out


def test_silences_are_reported_in_time_and_corrected(spark, tmp_path):
    store, landing, checkpoint = (str(tmp_path / name) for name in ("store", "landing", "checkpoint"))

    # Made-up deliveries: a subscriber falls silent while another calls on, calls again, and a late call splits the silence.
    def delivery(seq, pnum, date, arrived):
        return (seq, pnum, "177", date, "1", "1", arrived)

    batches = [
        [delivery(1, "a", "20250101080000", "2025-01-01 00:00:00"), delivery(2, "b", "20250120080000", "2025-01-20 00:00:00")],
        [delivery(3, "b", "20250131080000", "2025-01-31 00:00:00")],  # exactly 30 days after a's call
        [delivery(4, "b", "20250131080001", "2025-01-31 00:00:01")],
        [delivery(5, "a", "20250401080000", "2025-04-01 00:00:00"), delivery(1, "a", "20250101080000", "2025-04-01 00:00:00")],
        [delivery(6, "a", "20250210080000", "2025-04-02 00:00:00")],
        [delivery(7, "a", "20250125080000", "2025-04-02 00:00:00"), delivery(8, "a", "20250305080000", "2025-04-02 00:00:00")],
        [delivery(9, "b", "20250228080000", "2024-01-01 00:00:00")],
    ]
    counts = []
    for i, rows in enumerate(batches):
        feed(spark, rows).coalesce(1).write.parquet(f"{landing}/part-{i}")
        silence.start_watch(stream_calls.call_feed(spark, f"{landing}/*/*.parquet"), store, checkpoint).awaitTermination()
        got = [tuple(r) for r in silence.read_silences(spark, store).collect()]
        assert len(got) == len(set(got)) and set(got) == brute_force_silences(sum(batches[:i + 1], []), 30)
        counts.append(len(got))
    assert counts[:3] == [0, 0, 1]


def test_a_repeated_batch_changes_no_silence(spark, tmp_path):
    store = str(tmp_path / "store")
    for rows in (FIRST[:2], FIRST[:2], SECOND[1:2]):
        silence.watch_batch(feed(spark, rows), store, days=1)
    assert [tuple(r) for r in silence.read_silences(spark, store).collect()] == [("18600000001", "20250101090000", None)]
