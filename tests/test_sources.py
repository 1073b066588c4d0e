"""Sources: landed text numbered line by line across file splits, and table re-creation."""

import pytest

from cellar.sources.tables import described_table, recreate_table
from cellar.sources.text import read_landed_text, read_lines, write_lines


def test_line_numbers_survive_split_files(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up landed files: one big enough to be split, one with odd line endings and a byte-order mark.
    big = [f"{i},name{i},{i % 90},{150 + i % 40}" for i in range(1, 20001)]
    (folder / "people-1.csv").write_text("\n".join(big) + "\n", encoding="utf-8")
    odd = ["﻿k,n,1,2", "k2,n,1,2\r", "", "  spaced , x ,1,2", "last"]
    (folder / "people-2.csv").write_text("\n".join(odd), encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_landed_text(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"].rsplit("/", 1)[-1], []).append((r["line_no"], r["value"]))
    assert sorted(by_file["people-1.csv"]) == list(enumerate(big, start=1))
    # The line reader drops a byte-order mark at the very start of a file and keeps every other byte.
    assert sorted(by_file["people-2.csv"]) == list(enumerate(["k,n,1,2"] + odd[1:], start=1))


def test_lines_round_trip_byte_for_byte(spark, tmp_path):
    values = ["ann,null,170", ",,", "name\rwith return", "名字,18,"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    write_lines(df, str(tmp_path / "out"))
    assert sorted(r["value"] for r in read_lines(spark, str(tmp_path / "out")).collect()) == sorted(values)


def test_recreate_table_starts_empty(spark, tmp_path):
    location = str(tmp_path / "people_table")
    first = recreate_table(spark, "people_recreated", "rowkey string, name string", location)
    spark.createDataFrame([("1", "a")], "rowkey string, name string").write.insertInto("people_recreated")
    assert spark.table("people_recreated").count() == 1
    again = recreate_table(spark, "people_recreated", "rowkey string, name string", str(tmp_path / "people_table2"))
    assert again.count() == 0 and first.columns == again.columns == ["rowkey", "name"]


def test_recreated_table_forgets_rows_and_columns(spark, tmp_path):
    for location in (None, str(tmp_path / "again"), None):
        recreate_table(spark, "recreated", "rowkey string, dayPhone binary", location)
        got = [tuple(r) for r in described_table(spark, "recreated").orderBy("pos").collect()]
        assert got == [(1, "rowkey", "string", 0), (2, "dayPhone", "binary", 0)]
        recreate_table(spark, "recreated", "rowkey string, height string")
        spark.createDataFrame([("1", "a")], "rowkey string, height string").write.insertInto("recreated")
        assert described_table(spark, "recreated").first()["n_rows"] == 1


def test_recreate_refuses_what_it_would_delete_or_fill(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("a_view")
    with pytest.raises(ValueError):
        recreate_table(spark, "a_view", "rowkey string")
    full = str(tmp_path / "full")
    spark.range(3).write.parquet(full)
    recreate_table(spark, "kept", "id long")
    with pytest.raises(ValueError):
        recreate_table(spark, "kept", "id long", full)
    assert spark.catalog.tableExists("kept") and spark.read.parquet(full).count() == 3
