"""Whole-table jobs of the training-data operators, each ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import bpe, contamination, edits, embeddings, language, lines, nearest, pages, passages, quality, similar
from cellar.sources.tables import read_table


def sha256_of(text: Column) -> Column:
    """Lowercase hex digest of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return similar.similar_documents(read_table(spark, tables_dir, "documents"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its lines, how many were dropped as repeated, and a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs).select(
        "doc_id", F.col("lines_before").cast("long").alias("n_lines"), F.col("lines_dropped").cast("long").alias("n_dropped"),
        sha256_of(F.col("text")).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.decode_documents(bpe.encode_documents(docs).drop("text"))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        sha256_of(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        sha256_of(F.col("decoded")).alias("decoded_sha256"))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that were labelled as good and not toxic."""
    return read_table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether its language's limit keeps it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality.judged_documents(docs, trusted_documents(spark, tables_dir)).select(
        "doc_id", "lang", "perplexity", "perplexity_limit", (~F.col("rejected")).alias("kept"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many words lie in benchmark passages, and in how many items' passages."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["first"])
    return found.select(
        "doc_id", F.col("word_count").alias("n_words"), n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        sha256_of(F.array_join("items", ",")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a hash of the id, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language.identified_documents(docs.select("doc_id", "text"), docs.where(~held_out)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors with their number of near duplicates under the same label, and the one of each group to keep."""
    return embeddings.linked_vectors(read_table(spark, tables_dir, "embeddings"))


def highest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector the twenty others with the highest inner product of whole-number components."""
    return nearest.highest_scores(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extracted_pages(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_counts_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document before and after its personal data are replaced."""
    return edits.edited_token_counts(read_table(spark, tables_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many bytes lie in passages that occur more than once, and a digest of the others."""
    return passages.without_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
