"""One odd value must neither end a job nor make rows vanish; expected rows are worked out by hand."""

from cellar.functions.keys import MAX_LONG
from cellar.operators.bundles import bundle_calls_by_day, explode_calls, parse_bundles
from cellar.operators.calls import load_calls, subscriber_day_summary

PHONE = "rowkey string, name string, age string, dnum string, date string, length string, type string, dayPhone binary"
FEED = "seq long, pnum string, dnum string, date string, length string, type string, arrived_at timestamp"


def test_summary_with_long_lengths_and_stray_keys(spark):
    noon = MAX_LONG - 1_740_801_600_000  # 2025-03-01 12:00 at UTC+08:00
    rows = [(f"1\n2_{noon}", None, None, "177", None, "9" * 19, "1", None), (f"1\n2_{noon - 1}", None, None, "177", None, "x", "0", None),
            ("1_1000000000000000000", None, None, "177", None, "5", "1", None)]
    got = [tuple(r) for r in subscriber_day_summary(spark.createDataFrame(rows, PHONE)).collect()]
    assert got == [("1\n2", "20250301", 2, 1, 1, int("9" * 19), 1)]


def test_bundle_with_bytes_that_are_no_text(spark):
    call = b"\x0a\x01\xff\x12\x01d\x1a\x01l\x22\x01t"
    phone = spark.createDataFrame([("k", b"\x0a" + bytes([len(call)]) + call)], "rowkey string, dayPhone binary")
    assert [r.dnum for r in explode_calls(parse_bundles(phone), ["rowkey"]).collect()] == ["�"]


def test_calls_on_the_first_day(spark):
    feed = spark.createDataFrame([(1, p, "177", "19700101090000", "5", "1", None) for p in ("1", "2")], FEED)
    assert sorted(r.rowkey for r in bundle_calls_by_day(feed).select("rowkey").distinct().collect()) == [
        f"{p}_{MAX_LONG + 28_800_000}" for p in ("1", "2")]


def test_repeated_deliveries_load_once_without_a_shuffle_of_their_own(spark):
    feed = spark.createDataFrame([(1, "1", "a", "20250301120000", None, "1", None)] * 2 + [(2, "1", "b", "20250301120000", "7", None, None)], FEED)
    loaded = load_calls(feed)
    assert [tuple(r) for r in loaded.collect()] == [(f"1_{MAX_LONG - 1_740_801_600_000}", "b", "20250301120000", "7", "1")]
    assert loaded._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2
