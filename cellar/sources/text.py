"""Landed delimited text: reading lines with their origin, writing lines out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name, line_no, value``, one row per line.

    Lines end at ``\\n`` only, so a carriage return before it stays part of the
    line.  Hadoop's line reader drops a UTF-8 byte-order mark at the very start
    of a file; one anywhere else stays.  A file may be split over several tasks;
    see :func:`number_lines`.
    """
    return number_lines(raw_lines(spark.read.option("lineSep", "\n").text(path)))


def read_delimited_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name, line_no, value`` where lines end at LF, CR or CR LF.

    Files in folders below ``path`` are read, too; there has to be at least one.
    A byte-order mark that opens a file is dropped.  ``file_name`` is the plain
    path: Spark gives it as a URI, whose escapes sort differently.
    """
    text = spark.read.option("recursiveFileLookup", True).text(path)
    if not text.inputFiles():
        raise FileNotFoundError(f"no files in {path!r}")
    plain = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    return number_lines(raw_lines(text)).withColumn("file_name", plain)


def raw_lines(text: DataFrame) -> DataFrame:
    """Tag lines read by the text source with their file and the start of their split."""
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        "value",
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of each file from 1, for lines tagged by :func:`raw_lines`.

    Each split numbers its own lines and adds the count of lines in the earlier
    splits of its file (one small row per split), so no file is read by a
    single task just to number it.  ``raw`` must come straight from a file scan,
    whose partitions hold whole splits in file order.
    """
    tagged = raw.withColumn("idx", F.monotonically_increasing_id())
    splits = tagged.groupBy("file_name", "split").agg(F.count(F.lit(1)).alias("n"), F.min("idx").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "split", "first",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = tagged.join(splits, on=["file_name", "split"])
    line_no = F.col("before") + F.col("idx") - F.col("first") + F.lit(1)
    return numbered.select("file_name", line_no.cast("bigint").alias("line_no"), "value")


def landed_text_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Text files landing in ``landing`` as a stream of tagged lines (see :func:`raw_lines`).

    Each micro-batch holds whole files; number them with :func:`number_lines`
    inside ``foreachBatch``.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return raw_lines(reader.text(landing))


def write_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one UTF-8 line per row into a folder that must not exist yet."""
    df.select(column).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back lines written by :func:`write_lines` (``value``)."""
    return spark.read.option("lineSep", "\n").text(path)
