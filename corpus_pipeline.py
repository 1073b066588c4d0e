"""From raw documents to token ids: each stage is written as Parquet and read again by the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import bpe, contamination, lines, quality, similar
from cellar.llm.common import stored
from cellar.llm.queries import trusted_documents
from cellar.sources.tables import read_table


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity under a model of trusted text is within the limit of their language."""
    return quality.judged_documents(docs, trusted_documents(spark, sf_dir)).where("NOT rejected").select(docs.columns)


def without_notices(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat; ``n_chars`` follows the text."""
    return lines.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and documents without an id."""
    first = similar.similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .unionAll(docs.where("doc_id IS NULL")).select(docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = contamination.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hits") == 0).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality classifier", good_text),
    ("line dedup", without_notices),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
