"""Physical plans: key predicates reach the Parquet scan, unread columns are pruned, and only
bundle decoding leaves the JVM."""

import contextlib
import io
import os

import pytest

from cellar.operators import calls, scan
from cellar.plans import bundles, calls as call_jobs, people, phone as phone_jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def phone(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "phone.parquet"))


def test_key_range_is_pushed(phone):
    plan = plan_of(scan.key_range(phone, "18600000000", "18600000010"))
    assert "PushedFilters: [IsNotNull(rowkey), GreaterThanOrEqual(rowkey,18600000000), LessThan(rowkey,18600000010)]" in plan


def test_prefix_and_point_lookups_are_pushed(phone):
    assert "StringStartsWith(rowkey,18655501234)" in plan_of(scan.key_prefix(phone, "18655501234"))
    assert "EqualTo(rowkey,x)" in plan_of(phone.where(phone.rowkey == "x"))


def test_period_bounds_fold_to_pushed_literals(phone):
    plan = plan_of(calls.period_rows(phone, "18655501234", "20250501000000", "20250601000000"))
    assert "GreaterThanOrEqual(rowkey,18655501234_9223370288147575807)" in plan
    assert "LessThan(rowkey,18655501234_9223370290825975807)" in plan
    assert "ReadSchema: struct<rowkey:string,dnum:string,date:string,length:string,type:string>" in plan


def test_invalid_period_is_empty_without_reading(phone):
    plan = plan_of(calls.period_rows(phone, "18655501234", "20250230000000", "20250601000000"))
    assert "LocalTableScan" in plan or "Scan parquet" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(phone_jobs.select_columns(spark, sf001))
    assert "dayPhone" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = plan_of(people.join_fields(spark, sf001))
    assert "ReadSchema: struct<rowkey:string,name:string,age:string,height:string>" in plan


PYTHON_NODES = ("PythonMapInArrow", "MapInArrow", "ArrowEvalPython", "BatchEvalPython", "MapInPandas")


@pytest.mark.parametrize(
    "job",
    [call_jobs.overlapping_calls, call_jobs.number_spellings, people.cells_as_of, call_jobs.period_statements, call_jobs.dedupe_call_deliveries, call_jobs.lost_call_collisions,
     bundles.bundle_calls_by_day, bundles.encode_bundles, people.latest_cells, people.sort_lines,
     phone_jobs.get_rows],
)
def test_no_python_outside_bundle_decoding(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_bundle_decoding_is_the_python_step(spark, sf001):
    assert any(node in plan_of(bundles.decode_bundles(spark, sf001)) for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [bundles.unbundle_to_call_rows, bundles.all_stored_calls, bundles.reconcile_bundles_with_calls])
def test_bundles_are_parsed_once(spark, sf0001, job, monkeypatch):
    parsed = []
    parse = bundles.ops.parse_bundles
    monkeypatch.setattr(bundles.ops, "parse_bundles", lambda phone, **more: parsed.append(1) or parse(phone, **more))
    plan = plan_of(job(spark, sf0001))
    assert len(parsed) == 1 and not any(node in plan for node in PYTHON_NODES)


def test_pseudonymized_bundles_are_encoded_once(phone):
    plan = plan_of(bundles.ops.pseudonymized_calls(phone, bundles.ops.parse_bundles(phone, keep=("rowkey", *bundles.ops.CALL_CELLS)), "s"))
    assert plan.count("unhex(") == 1 and plan.count("encode(") == 4
