"""Properties of the jobs: idempotent upserts, equal copies, partition-independent results, and
column functions against plain-Python versions on random input."""

import datetime
import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cellar.functions import text, times
from cellar.operators import cells, delimited
from cellar.operators.delimited import PEOPLE_CELLS
from cellar.plans import people
from tests.oracle import spark_rows


def test_reapplying_puts_changes_nothing(spark, sf001):
    base = spark.read.parquet(os.path.join(sf001, "people.parquet"))
    puts = spark.read.parquet(os.path.join(sf001, "people_updates.parquet"))
    once = cells.upsert_cells(base, puts, PEOPLE_CELLS)
    twice = cells.upsert_cells(once, puts, PEOPLE_CELLS)
    assert spark_rows(once) == spark_rows(twice)


def test_copy_and_grouped_copy_are_equal(spark, sf001, tmp_path):
    a = people.copy_table(spark, sf001, target=str(tmp_path / "a"))
    b = people.copy_table_grouped(spark, sf001, target=str(tmp_path / "b"))
    assert spark_rows(a) == spark_rows(b)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "people_lines.parquet"))
    puts = spark.read.parquet(os.path.join(sf001, "people_updates.parquet"))
    for op, df in ((delimited.import_lines, lines), (lambda d: cells.latest_cells(d, PEOPLE_CELLS), puts)):
        results = {frozenset(spark_rows(op(df.repartition(n))).items()) for n in (1, 3, 11)}
        assert len(results) == 1


def java_split(line: str) -> list[str]:
    """What splitting at commas and dropping trailing empty fields gives, in plain Python."""
    if line == "":
        return [""]
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def test_split_fields_against_python_on_random_lines(spark):
    rng = random.Random(7)
    alphabet = [",", ",", ",", "a", "b", " ", "\r", "\n", "﻿", "é", "名", '"', "1"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = {r["s"]: r["f"] for r in df.select("s", text.split_fields("s").alias("f")).collect()}
    assert all(got[s] == java_split(s) for s in lines)


def python_millis(s, offset_hours=8):
    if s is None or len(s) != 14 or not (s.isascii() and s.isdigit()):
        return None
    try:
        t = datetime.datetime.strptime(s, "%Y%m%d%H%M%S")
    except ValueError:
        return None
    if int(s[12:14]) > 59:
        return None
    ms = int(t.replace(tzinfo=datetime.timezone(datetime.timedelta(hours=offset_hours))).timestamp() * 1000)
    return ms if ms >= 0 else None


digits = st.text(alphabet="0123456789", min_size=14, max_size=14)
near = st.builds(
    lambda y, m, d, h, mi, s: f"{y:04d}{m:02d}{d:02d}{h:02d}{mi:02d}{s:02d}",
    st.integers(1960, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(digits, near, st.text(max_size=16)), min_size=200, max_size=400))
def test_compact_time_against_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r["ms"] for r in df.select(times.compact_time_to_millis("s", "+08:00").alias("ms")).collect()]
    assert got == [python_millis(v) for v in values]
