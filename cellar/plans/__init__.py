"""Whole jobs over a folder of tables.

Every public job takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds
one ``<name>.parquet`` per table, and returns a DataFrame.  Jobs that write a
table write it to the path they are given (or to a fresh folder under the
session's checkpoint directory) and return what they read back.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL (DuckDB dialect, one view per table) stating what query ``name`` returns.

    Each ``<name>.sql`` file beside the job modules restates a job's result
    declaratively over the input tables; the test suite runs it in DuckDB and
    compares its rows with the Spark job's.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
