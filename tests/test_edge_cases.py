"""Small hand-built tables for the semantics that are easy to get wrong."""

import pytest
from pyspark.sql import functions as F

from cellar.functions import keys
from cellar.operators import calls, cells, delimited, scan
from cellar.operators.ordering import with_position
from cellar.sources.storage import refuse_overwrite_of_source
from cellar.sources.tables import write_keyed_table

LINES = "file_name string, line_no bigint, value string"
PEOPLE = "rowkey string, name string, age string, height string"
PHONE = "rowkey string, name string, age string, dnum string, date string, length string, type string, dayPhone binary"


def test_import_keeps_last_line_and_sorted_import_keeps_greatest(spark):
    # Made-up landed lines covering each way a line can be rejected.
    lines = [
        "1001,ann,18,170", "1002,bob,20", "1003,cy,21,180,x", "1004,di,22,", "1005,ed,23,175,,",
        "1006,,24,160", ",flo,25,165", '1007,"g,h",26,150', "", "1001,al,19,171", "1008, io ,x,y",
    ]
    df = spark.createDataFrame([("f1", i + 1, v) for i, v in enumerate(lines)], LINES)
    last = {r["rowkey"]: tuple(r)[1:] for r in delimited.import_lines(df).collect()}
    assert last == {"1001": ("al", "19", "171"), "1005": ("ed", "23", "175"), "1006": ("", "24", "160"),
                    "1008": (" io ", "x", "y")}
    greatest = {r["rowkey"]: tuple(r)[1:] for r in delimited.import_lines_sorted(df).collect()}
    assert greatest["1001"] == ("ann", "18", "170")
    faulty = {r["rowkey"]: tuple(r)[1:] for r in delimited.import_lines_sorted(df, (2, 2, 3)).collect()}
    assert faulty["1001"] == ("ann", "ann", "18")
    reasons = {r["line_no"]: r["reason"] for r in delimited.rejected_lines(df).collect()}
    assert reasons == {2: "field_count", 3: "field_count", 4: "field_count", 7: "empty_key",
                       8: "field_count", 9: "field_count"}


def test_later_file_wins_over_line_number(spark):
    df = spark.createDataFrame([("b", 1, "k,old,1,1"), ("a", 9, "k,new,2,2")], LINES)
    assert delimited.import_lines(df).first()["name"] == "old"


def test_absent_cells(spark):
    people = spark.createDataFrame([("2001", "ann", None, "170")], PEOPLE)
    assert tuple(cells.fill_absent(people, ["name", "age", "height"]).first()) == ("2001", "ann", "", "170")
    assert delimited.export_lines(people).first()["value"] == "ann,null,170"
    puts = spark.createDataFrame(
        [("2001", 1, None, "19", None), ("2001", 2, "al", None, None)], "rowkey string, seq bigint, name string, age string, height string"
    )
    up = cells.upsert_cells(people, puts, ["name", "age", "height"]).first()
    assert tuple(up) == ("2001", "al", "19", "170")


def test_newest_write_wins_per_column_and_ties_take_greatest_value(spark):
    puts = spark.createDataFrame(
        [("k", 5, "b", None, None), ("k", 5, "a", None, None), ("k", 9, None, "", None), ("k", 1, "z", "1", "2"),
         ("n", 3, None, None, None)],
        "rowkey string, seq bigint, name string, age string, height string",
    )
    got = {r["rowkey"]: tuple(r)[1:] for r in cells.latest_cells(puts, ["name", "age", "height"]).collect()}
    assert got == {"k": ("b", "", "2")}


def test_period_bounds_exclude_from_and_include_to(spark):
    dates = ["20170601000001", "20170601000000", "20170520120000", "20170510090000", "20170501000001", "20170501000000"]
    types = ["1", "1", "0", None, "1", "1"]
    rows = spark.createDataFrame([("18692952699", d, t) for d, t in zip(dates, types)], "pnum string, date string, type string")
    phone = rows.select(
        keys.call_key("pnum", "date").alias("rowkey"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("age"),
        F.lit("17700000000").alias("dnum"), "date", F.lit("1").alias("length"), "type",
        F.lit(None).cast("binary").alias("dayPhone"),
    )
    bundle_only = spark.createDataFrame([("18692952699_9223370542000000000", None, None, None, None, None, None, b"")], PHONE)
    phone = phone.unionByName(bundle_only)
    f8 = calls.calls_in_period(phone, "18692952699", "20170501000000", "20170601000000")
    assert [r["date"] for r in f8.orderBy("pos").collect()] == dates[1:5]
    f9 = calls.calls_in_period(phone, "18692952699", "20170501000000", "20170601000000", type_="1")
    assert [r["date"] for r in f9.orderBy("pos").collect()] == ["20170601000000", "20170510090000", "20170501000001"]
    strict = calls.calls_in_period(phone, "18692952699", "20170501000000", "20170601000000", type_="1",
                                   keep_missing_type=False)
    assert strict.count() == 2
    assert calls.calls_in_period(phone, "18692952699", "20170230000000", "20170601000000").count() == 0
    assert calls.calls_in_period(phone, "18692952699", "20170601000000", "20170501000000").count() == 0


def test_lookups_are_exact_bytes(spark):
    phone = spark.createDataFrame(
        [("k", "a", None, None, None, None, None, None), ("k2", None, None, None, None, None, " 1", None),
         ("9", None, None, None, None, None, "1", None), ("10", None, None, None, None, None, None, None)], PHONE
    )
    req = spark.createDataFrame([(1, "k"), (2, "k "), (3, ""), (4, "k"), (5, "missing")], "request_id bigint, rowkey string")
    assert sorted(r["request_id"] for r in scan.get_rows(phone, req).collect()) == [1, 4]
    assert sorted(r["rowkey"] for r in scan.key_range(phone, "10", "9").collect()) == ["10"]
    assert scan.key_range(phone, "", "").count() == 4
    assert sorted(r["rowkey"] for r in scan.key_prefix(phone, "k").collect()) == ["k", "k2"]
    assert sorted(r["rowkey"] for r in scan.column_value(phone, "type", "1").collect()) == ["10", "9", "k"]
    assert sorted(r["rowkey"] for r in scan.column_value(phone, "type", "1", keep_missing=False).collect()) == ["9"]
    ranked = {r["rowkey"]: r["pos"] for r in scan.scan_in_key_order(phone).collect()}
    assert ranked == {"10": 1, "9": 2, "k": 3, "k2": 4}


def test_refuses_to_write_over_an_input(spark, tmp_path):
    src = str(tmp_path / "t")
    with pytest.raises(ValueError):
        refuse_overwrite_of_source(src + "/", [src])
    df = spark.createDataFrame([("a", "b", "c", "d")], PEOPLE)
    write_keyed_table(df, src)
    with pytest.raises(Exception):
        write_keyed_table(df, src)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_positions_match_row_number_whatever_the_partitioning(spark, partitions):
    rows = [(g, f"v{(i * 7919) % 50:03d}") for g in range(4) for i in range(g * 40)]
    df = spark.createDataFrame(rows, "g int, v string").repartition(partitions)
    got = sorted((r["g"], r["v"], r["pos"]) for r in with_position(df, ["v"], group=["g"]).collect())
    want = []
    for g in range(4):
        vs = sorted(v for gg, v in rows if gg == g)
        want += [(g, v, i + 1) for i, v in enumerate(vs)]
    assert got == sorted(want)
    flat = sorted(r["pos"] for r in with_position(df, ["v"]).collect())
    assert flat == list(range(1, len(rows) + 1))


def test_keyed_table_files_are_sorted_key_runs(spark, tmp_path):
    import pyarrow.parquet as pq
    import glob

    df = spark.createDataFrame([(f"k{i:05d}", str(i)) for i in range(5000)], "rowkey string, v string")
    target = str(tmp_path / "keyed")
    write_keyed_table(df.repartition(7), target, partitions=3, max_rows_per_file=700)
    runs = []
    for f in sorted(glob.glob(target + "/*.parquet")):
        keys = pq.read_table(f).column("rowkey").to_pylist()
        assert keys == sorted(keys) and len(keys) <= 700
        runs.append((keys[0], keys[-1]))
    runs.sort()
    assert all(a[1] < b[0] for a, b in zip(runs, runs[1:]))
    assert spark.read.parquet(target).count() == 5000


def test_reconcile_keeps_a_bundle_whose_key_has_no_day(spark):
    from cellar.functions.wire import encode_bundle
    from cellar.operators.bundles import parse_bundles, reconcile_bundles_with_calls

    # Made-up rows: a bundle under a key without the time suffix, and a call row it cannot be matched to.
    blob = encode_bundle([("177", "20250101000000", "1", "1")])
    phone = spark.createDataFrame(
        [("oddkey", None, None, None, None, None, None, bytearray(blob)),
         ("186_9223370301193975807", None, None, "177", "20250101000000", "1", "1", None)], PHONE
    )
    assert [tuple(r) for r in reconcile_bundles_with_calls(phone, parse_bundles(phone)).collect()] == [("oddkey", 1, 0, 1, 0)]


def test_running_values_go_on_across_partitions(spark):
    import random

    from pyspark.sql import functions as F

    from cellar.operators.ordering import with_running

    rng = random.Random(1)
    # One group holds most rows, so that it spreads over many partitions.
    rows = [(rng.choice("aaaaaaaaab"), at, rng.choice([None, None, rng.randrange(9)])) for at in rng.sample(range(10_000), 3_000)]
    frame = spark.createDataFrame(rows, "name string, at long, value long").repartition(5)
    swept = with_running(frame, ["at"], ["name"], sums={"total": F.coalesce("value", F.lit(0))}, lasts={"latest": F.col("value")})
    want, total, latest = set(), {}, {}
    for name, at, value in sorted(rows, key=lambda r: r[:2]):
        total[name] = total.get(name, 0) + (value or 0)
        latest[name] = latest.get(name) if value is None else value
        want.add((name, at, value, total[name], latest[name]))
    assert {tuple(r) for r in swept.select("name", "at", "value", "total", "latest").collect()} == want
    assert frame.limit(0).transform(lambda f: with_running(f, ["at"], ["name"], lasts={"latest": F.col("value")})).isEmpty()
