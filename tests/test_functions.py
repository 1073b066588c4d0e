"""Column functions: field splitting, compact times, keys, text layouts and the varint encoder."""

import pytest
from pyspark.sql import functions as F

from cellar.functions import keys, text, times, wire


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "line, fields",
    [
        ("1001,ann,18,170", ["1001", "ann", "18", "170"]),
        ("1002,bob,20", ["1002", "bob", "20"]),
        ("1004,di,22,", ["1004", "di", "22"]),
        ("1005,ed,23,175,,", ["1005", "ed", "23", "175"]),
        ("1006,,24,160", ["1006", "", "24", "160"]),
        (",flo,25,165", ["", "flo", "25", "165"]),
        ('1007,"g,h",26,150', ["1007", '"g', 'h"', "26", "150"]),
        ("", [""]),
        (",,,", []),
        ("a,,b", ["a", "", "b"]),
        ("k,n,a,h\r", ["k", "n", "a", "h\r"]),
        ("k,n,a,\r", ["k", "n", "a", "\r"]),
        ("﻿k,n,a,h", ["﻿k", "n", "a", "h"]),
        (" 1008, io ,x,y", [" 1008", " io ", "x", "y"]),
    ],
)
def test_split_fields_drops_only_trailing_empty_fields(spark, line, fields):
    assert one(spark, text.split_fields("s"), line) == fields


def test_join_fields_prints_absent_cells_as_null(spark):
    df = spark.createDataFrame([("ann", None, "170"), ("", "", None)], "a string, b string, c string")
    assert [r[0] for r in df.select(text.join_fields("a", "b", "c")).collect()] == ["ann,null,170", ",,null"]


@pytest.mark.parametrize(
    "value, ms",
    [
        ("20250101000000", 1735660800000),
        ("19700101080000", 0),
        ("20240229120000", 1709179200000),
        ("20250230000000", None),
        ("20251301000000", None),
        ("20250101240000", None),
        ("20250101006000", None),
        ("20250101000060", None),
        ("19700101075959", None),
        ("2025010100000", None),
        ("202501010000000", None),
        ("2025-01-01 000", None),
        ("2O250101000000", None),
        ("２０２５０１０１０００００", None),
        ("", None),
        (None, None),
    ],
)
def test_compact_time_to_millis_is_strict(spark, value, ms):
    assert one(spark, times.compact_time_to_millis("s", "+08:00"), value) == ms


def test_compact_time_zone_is_a_parameter(spark):
    assert one(spark, times.compact_time_to_millis("s", "UTC"), "20250101000000") == 1735689600000


def test_example_call_key(spark):
    assert one(spark, keys.call_key(F.lit("18655501234"), "s"), "20250101000000") == "18655501234_9223370301193975807"


def test_midnight_key_of_a_known_day(spark):
    assert one(spark, keys.day_key(F.lit("18698125885"), "s"), "20171214") == "18698125885_9223370523673975807"


def test_later_call_sorts_first(spark):
    df = spark.createDataFrame([("20250101000000",), ("20250101000001",), ("20251231235959",)], "s string")
    got = [r[0] for r in df.select(keys.call_key(F.lit("186"), "s").alias("k")).orderBy("k").collect()]
    assert got == sorted(got)
    assert got[0].endswith(str(9223372036854775807 - 1767196799000))


def test_key_parts_round_trip(spark):
    k = "18655501234_9223370301193975807"
    assert one(spark, keys.key_subscriber("s"), k) == "18655501234"
    assert one(spark, keys.key_millis("s"), k) == 1735660800000
    assert one(spark, keys.key_millis("s"), "1000000000") is None


def test_local_day_and_render(spark):
    assert one(spark, times.local_day("s"), 1735660800000, "s bigint") == "20250101"
    assert one(spark, times.local_day("s"), 1735660799999, "s bigint") == "20241231"
    ts = spark.createDataFrame([(1,)], "x int").select(
        F.to_timestamp(F.lit("2024-12-31 16:13:10.800627")).alias("t")
    )
    assert ts.select(times.render_compact_time("t")).first()[0] == "20250101001310"


def test_padded_number(spark):
    assert one(spark, text.padded_number("177", "s"), 173566159080062700, "s bigint") == "17780062700"
    assert one(spark, text.padded_number("177", "s"), 5, "s bigint") == "17700000005"


@pytest.mark.parametrize("n", [0, 1, 127, 128, 300, 16383, 16384, 2097151, 2097152, 268435455, 268435456])
def test_varint_hex_matches_reference_encoding(spark, n):
    def varint(v):
        out = bytearray()
        while True:
            if v < 0x80:
                out.append(v)
                return bytes(out).hex().upper()
            out.append((v & 0x7F) | 0x80)
            v >>= 7

    assert one(spark, wire.varint_hex("s"), n, "s bigint") == varint(n)


def test_encode_calls_matches_known_bytes(spark):
    # One call of 38 bytes, as a protocol-buffer library writes it.
    golden = bytes.fromhex("0a240a0b3137373030303030303031120e32303137313231343038333030301a023432220131")
    df = spark.createDataFrame(
        [([("17700000001", "20171214083000", "42", "1")],)],
        "calls array<struct<dnum:string,date:string,length:string,type:string>>",
    )
    assert bytes(df.select(wire.encode_calls("calls")).first()[0]) == golden
    assert wire.encode_bundle([("17700000001", "20171214083000", "42", "1")]) == golden


def test_encode_calls_null_field_gives_null_and_empty_list_gives_empty_bytes(spark):
    df = spark.createDataFrame(
        [([("1", None, "2", "3")],), ([],)],
        "calls array<struct<dnum:string,date:string,length:string,type:string>>",
    )
    got = [r[0] for r in df.select(wire.encode_calls("calls")).collect()]
    assert got[0] is None and bytes(got[1]) == b""
