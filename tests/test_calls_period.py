from cellar.plans import calls as jobs
from cellar.plans import reference_sql
from tests.oracle import assert_same_rows, duckdb_over


def test_calls_in_period_matches_sql(spark, sf001):
    n = assert_same_rows(jobs.calls_in_period(spark, sf001), duckdb_over(sf001), reference_sql("calls_in_period"))
    assert n > 0
