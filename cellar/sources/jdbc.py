"""Export of keyed tables to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def people_rows_for_jdbc(people: DataFrame) -> DataFrame:
    """The relational row of each people row: ``id`` (the key), ``name``, ``age``; height is not exported."""
    return people.select(F.col("rowkey").alias("id"), "name", "age")


def export_jdbc(people: DataFrame, url: str, table: str, user: str | None = None,
                password: str | None = None, driver: str | None = None, batchsize: int = 1000) -> None:
    """Append ``id, name, age`` rows to ``table`` at ``url``.

    A plain insert: rows already in the target stay and a rerun inserts again.
    Absent cells are SQL NULL.  Each task writes its partition in batches of
    ``batchsize`` rows over its own connection.
    """
    props = {"batchsize": str(batchsize)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    people_rows_for_jdbc(people).write.jdbc(url, table, mode="append", properties=props)
