"""Keyed tables stored as Parquet.

A keyed table is written range-partitioned and sorted by ``rowkey``.  Each
file then covers a narrow key range, so a key, prefix or range lookup reads
only the row groups whose min/max statistics overlap the pushed-down bounds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.sources.storage import refuse_overwrite_of_source, scratch_path


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read every row and column of table ``name`` from ``tables_dir`` in parallel."""
    return spark.read.parquet(table_path(tables_dir, name))


def holds_table(spark: SparkSession, path: str) -> bool:
    """Whether there is a Parquet table at ``path``."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


# Rows per output file of a keyed table: a range partition larger than this is written as several
# files, each still one sorted run of consecutive keys.
MAX_ROWS_PER_FILE = 5_000_000


def sorted_by_key(df: DataFrame, key: str = "rowkey", partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by key: the layout a keyed table is stored in.

    ``partitions`` defaults to ``spark.sql.shuffle.partitions``.
    """
    ranged = df.repartitionByRange(partitions, key) if partitions else df.repartitionByRange(key)
    return ranged.sortWithinPartitions(key)


def write_keyed_table(df: DataFrame, path: str, *, key: str = "rowkey", sources=(),
                      mode: str = "errorifexists", partitions: int | None = None,
                      max_rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
    """Write ``df`` as a keyed table at ``path``, sorted by ``key``.

    Refuses a ``path`` that is one of ``sources``: Parquet files are immutable,
    and replacing a table while reading it would destroy it.  Files hold at most
    ``max_rows_per_file`` rows.
    """
    refuse_overwrite_of_source(path, sources)
    writer = sorted_by_key(df, key, partitions).write.mode(mode).option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(path)


def recreate_table(spark: SparkSession, name: str, schema: str, path: str | None = None) -> DataFrame:
    """Drop catalog table ``name`` if it exists and create it again, empty, with ``schema``.

    The new table keeps its files at ``path``, which must not hold a table, or in a fresh folder.  Dropping such a table
    removes it from the catalog with its rows, while its old files stay where they are.  Views and tables whose files the
    catalog would delete are refused.
    """
    if path is not None and holds_table(spark, path):
        raise ValueError(f"{path!r} already holds a table")
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is a {kind.lower()} table; drop it first if its files can go")
        spark.sql(f"DROP TABLE {name}")
    location = path or scratch_path(spark, "table")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def described_table(spark: SparkSession, name: str) -> DataFrame:
    """The columns of catalog table ``name`` and the rows that it holds: ``pos, column_name, data_type, n_rows``."""
    table = spark.table(name)
    columns = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
                        for i, f in enumerate(table.schema, 1)])
    return table.agg(F.count("*").alias("n_rows")).select(F.inline(columns), "n_rows")
