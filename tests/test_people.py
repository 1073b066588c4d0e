"""People-table jobs against their reference SQL over the sf0.01 tables."""

import pytest

from cellar.plans import people as jobs
from cellar.operators.cells import cells_as_of
from cellar.sources.tables import read_table
from tests.oracle import  spark_rows

JOBS = {
    "text_scan": jobs.text_scan,
    "split_fields": jobs.split_fields_job,
    "field_count_filter": jobs.field_count_filter,
    "import_delimited": jobs.import_delimited,
    "import_delimited_sorted": jobs.import_delimited_sorted,
    "quarantine_bad_lines": jobs.quarantine_bad_lines,
    "merge_import_into_table": jobs.merge_import_into_table,
    "sort_lines": jobs.sort_lines,
    "export_delimited": jobs.export_delimited,
    "join_fields": jobs.join_fields,
    "cast_cells": jobs.cast_cells,
    "copy_table": jobs.copy_table,
    "copy_table_grouped": jobs.copy_table_grouped,
    "latest_cells": jobs.latest_cells,
    "write_table": jobs.write_table,
    "upsert_cells": jobs.upsert_cells,
    "group_by_key": jobs.group_by_key,
    "people_cell_history": jobs.people_cell_history,
    "compact_stream_store": jobs.compact_stream_store,
    "cells_as_of": jobs.cells_as_of,
}


def test_a_filled_target_holds_the_merged_table(spark, sf001, tmp_path):
    target = str(tmp_path / "people")
    people = read_table(spark, sf001, "people")
    people.write.parquet(target)
    want = spark_rows(jobs.upsert_cells(spark, sf001))
    assert spark_rows(jobs.write_table(spark, sf001, target=target)) == want
    assert spark_rows(spark.read.parquet(target)) == want
    # The table that was there is kept beside it; a second run changes nothing.
    before = [p for p in tmp_path.iterdir() if p.name.startswith("people-before-")]
    assert len(before) == 1 and spark_rows(spark.read.parquet(str(before[0]))) == spark_rows(people)
    assert spark_rows(jobs.write_table(spark, sf001, target=target)) == want


def test_write_refuses_to_replace_its_source(spark, tmp_path):
    puts = spark.createDataFrame([("1", 1, "a", None, None)], "rowkey string, seq long, name string, age string, height string")
    puts.write.parquet(str(tmp_path / "people_updates.parquet"))
    with pytest.raises(ValueError):
        jobs.write_table(spark, str(tmp_path), target=str(tmp_path / "people_updates.parquet"))


def test_cells_as_of_a_version(spark):
    puts = spark.createDataFrame([("k", 5, "a", None), ("k", 5, "b", None), ("k", 7, None, "x"), ("k", 9, "", None), ("j", 1, "z", None)],
                                 "rowkey string, seq long, name string, age string")
    log = spark.createDataFrame([("k", "name", 4, "a"), ("k", "name", 5, "a"), ("k", "name", 8, "b"), ("k", "name", 8, "b"), ("k", "name", 9, ""),
                                 ("k", "age", 6, None), ("k", "age", 7, "x"), ("i", "name", 7, "y"), (None, "name", 7, "y")],
                                "rowkey string, column_name string, seq long, value string")
    got = {tuple(r) for r in cells_as_of(log, puts, ["name", "age"]).collect()}
    assert got == {("k", "name", 4, "a", None, None), ("k", "name", 5, "a", "b", 5), ("k", "name", 8, "b", "b", 5), ("k", "name", 9, "", "", 9),
                   ("k", "age", 6, None, None, None), ("k", "age", 7, "x", "x", 7), ("i", "name", 7, "y", None, None)}
