"""Jobs over the people table: landed-line imports, copies, exports and upserts.

``people_lines`` holds landed delimited text as ``(file_name, line_no, value)``;
``people`` is the keyed table ``(rowkey, name, age, height)``;
``people_updates`` is a log of partial puts ``(rowkey, seq, name, age, height)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.text import join_fields as join_cells
from cellar.functions.text import split_fields, utf8_bytes
from cellar.operators import cells, delimited
from cellar.operators.delimited import PEOPLE_CELLS
from cellar.sources.storage import refuse_overwrite_of_source, scratch_path, set_in_place
from cellar.sources.tables import holds_table, read_table, table_path, write_keyed_table
from cellar.sources.text import read_delimited_files, read_lines, write_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people_lines")


def text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with their file and line number, exactly as landed."""
    return _lines(spark, tables_dir).select("file_name", "line_no", "value")


def split_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed line split the way the import splits it: ``file_name, line_no, fields, n_fields``."""
    fields = split_fields("value")
    return _lines(spark, tables_dir).select(
        "file_name", "line_no", fields.alias("fields"), F.size(fields).cast("int").alias("n_fields")
    )


def field_count_filter(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Landed lines with exactly ``n`` fields."""
    return delimited.field_count_filter(_lines(spark, tables_dir), n)


def import_delimited(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load landed lines into a new keyed people table; the last line in file order wins a key.

    Rejected lines are dropped here (see :func:`quarantine_bad_lines`).  The
    result depends only on the set of lines, so a rerun writes the same table.
    """
    target = target or scratch_path(spark, "people-import")
    write_keyed_table(delimited.import_lines(_lines(spark, tables_dir)), target,
                      sources=[table_path(tables_dir, "people_lines")])
    return spark.read.parquet(target)


def import_text_files(spark: SparkSession, files: str, target: str | None = None) -> DataFrame:
    """Load the delimited text files in ``files`` into a new keyed people table; the last line of a key wins it.

    Files count in byte order of their names.
    """
    target = target or scratch_path(spark, "people-files")
    write_keyed_table(delimited.import_lines(read_delimited_files(spark, files)), target, sources=[files])
    return spark.read.parquet(target)


def import_delimited_sorted(spark: SparkSession, tables_dir: str, mapping=(2, 3, 4),
                            target: str | None = None) -> DataFrame:
    """Load landed lines where the bytewise greatest valid line of a key wins it.

    ``mapping`` names the fields that fill name, age and height; ``(2, 2, 3)``
    reproduces the historical variant that stored the name in age and the age in
    height.
    """
    target = target or scratch_path(spark, "people-import-sorted")
    write_keyed_table(delimited.import_lines_sorted(_lines(spark, tables_dir), mapping), target,
                      sources=[table_path(tables_dir, "people_lines")])
    return spark.read.parquet(target)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write every rejected landed line with its reason to a quarantine folder and return it."""
    target = target or scratch_path(spark, "line-quarantine")
    delimited.rejected_lines(_lines(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def merge_import_into_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Import landed lines into the existing people table, written to a new location.

    An imported key overwrites all three cells; other rows stay as they are and
    new keys are added.
    """
    people = read_table(spark, tables_dir, "people")
    imported = delimited.import_lines(_lines(spark, tables_dir))
    target = target or scratch_path(spark, "people-merged")
    merged = cells.overwrite_rows(people, imported, PEOPLE_CELLS)
    write_keyed_table(merged, target, sources=[table_path(tables_dir, t) for t in ("people", "people_lines")])
    return spark.read.parquet(target)


def sort_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed lines ranked in byte order (``pos, value``), duplicates kept."""
    return delimited.sort_lines(_lines(spark, tables_dir))


def export_delimited(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the people table as ``name,age,height`` text lines into a new folder; return the lines."""
    target = target or scratch_path(spark, "people-export")
    refuse_overwrite_of_source(target, [table_path(tables_dir, "people")])
    lines = delimited.export_lines(read_table(spark, tables_dir, "people"))
    write_lines(lines, target)
    return lines


def join_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each people row as one comma-joined line next to its key: ``rowkey, line``."""
    people = read_table(spark, tables_dir, "people")
    return people.select("rowkey", join_cells(*PEOPLE_CELLS).alias("line"))


def cast_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people cells as the UTF-8 bytes a raw-bytes store holds."""
    people = read_table(spark, tables_dir, "people")
    return people.select("rowkey", *[utf8_bytes(c).alias(c) for c in PEOPLE_CELLS])


def copy_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Copy key and cells into a new table, absent cells becoming ``''``."""
    source = table_path(tables_dir, "people")
    target = target or scratch_path(spark, "people-copy")
    copied = cells.fill_absent(read_table(spark, tables_dir, "people"), PEOPLE_CELLS)
    write_keyed_table(copied, target, sources=[source])
    return spark.read.parquet(target)


def copy_table_grouped(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The same copy as :func:`copy_table`, with each key's rows brought together first."""
    source = table_path(tables_dir, "people")
    target = target or scratch_path(spark, "people-copy-grouped")
    grouped = cells.group_by_key(read_table(spark, tables_dir, "people"))
    refuse_overwrite_of_source(target, [source])
    # Already range-partitioned and sorted by key: write it as it stands.
    cells.fill_absent(grouped, PEOPLE_CELLS).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def group_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The put log with each key's records together and in version order, every record unchanged."""
    return cells.group_by_key(read_table(spark, tables_dir, "people_updates"), order=["seq"])


def latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The put log collapsed to current rows, column by column."""
    return cells.latest_cells(read_table(spark, tables_dir, "people_updates"), PEOPLE_CELLS)


def upsert_cells(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Apply the put log to the people table cell by cell, written to a new location."""
    people = read_table(spark, tables_dir, "people")
    puts = read_table(spark, tables_dir, "people_updates")
    target = target or scratch_path(spark, "people-upserted")
    merged = cells.upsert_cells(people, puts, PEOPLE_CELLS)
    write_keyed_table(merged, target, sources=[table_path(tables_dir, t) for t in ("people", "people_updates")])
    return spark.read.parquet(target)


def write_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Bulk-write the put log as a keyed table at ``target``, a repeated key overwriting cell by cell.

    When ``target`` already holds a table, the puts are merged into its rows as :func:`upsert_cells` does.  The merged
    table is written beside it and then takes its place; the old one stays in a folder ``<target>-before-<id>``.
    """
    puts = read_table(spark, tables_dir, "people_updates")
    sources = [table_path(tables_dir, "people_updates")]
    target = target or scratch_path(spark, "people-written")
    if not holds_table(spark, target):
        write_keyed_table(cells.latest_cells(puts, PEOPLE_CELLS), target, sources=sources)
        return spark.read.parquet(target)
    refuse_overwrite_of_source(target, sources)
    merged = f"{target.rstrip('/')}-{uuid.uuid4().hex[:12]}"
    write_keyed_table(cells.upsert_cells(spark.read.parquet(target), puts, PEOPLE_CELLS), merged, sources=sources)
    set_in_place(spark, merged, target)
    return spark.read.parquet(target)


def cells_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every cell that the log says was written, the cell that the put log held at that version."""
    log, puts = read_table(spark, tables_dir, "people_log"), read_table(spark, tables_dir, "people_updates")
    return cells.cells_as_of(log, puts, PEOPLE_CELLS)


def people_cell_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that each people cell has had, with the versions between which it was current."""
    return cells.cell_history(read_table(spark, tables_dir, "people"), read_table(spark, tables_dir, "people_updates"), PEOPLE_CELLS)


def compact_stream_store(spark: SparkSession, tables_dir: str, target: str | None = None,
                         disagreements: str | None = None) -> DataFrame:
    """Fold a stream's cell log into a plain keyed people table, and compare that with the batch job's table.

    The folded table is written to ``target``; how many keys have each status goes to ``disagreements`` (fresh folders
    when not given).  Returns the folded cells and the status of every key: ``same``, ``differs``, ``only_log`` or
    ``only_batch``.
    """
    people, log = read_table(spark, tables_dir, "people"), read_table(spark, tables_dir, "people_log")
    written = log.select("rowkey", "seq", *[F.when(F.col("column_name") == c, F.col("value")).alias(c) for c in PEOPLE_CELLS])
    target = target or scratch_path(spark, "people-compacted")
    write_keyed_table(cells.upsert_cells(people, written, PEOPLE_CELLS), target,
                      sources=[table_path(tables_dir, t) for t in ("people", "people_log", "people_updates")])
    batch = cells.upsert_cells(people, read_table(spark, tables_dir, "people_updates"), PEOPLE_CELLS)
    compared = cells.compared_rows(spark.read.parquet(target), batch, PEOPLE_CELLS, "only_log", "only_batch")
    compared.groupBy("status").count().write.mode("errorifexists").parquet(disagreements or scratch_path(spark, "people-compared"))
    return compared
