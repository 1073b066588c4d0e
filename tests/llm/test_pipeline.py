"""The corpus pipeline from documents to token ids."""

import os

import corpus_pipeline


def test_stages(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = first = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, tables)
        assert docs.columns == first.columns and first.count() * 0.6 < docs.count() <= before, name
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == [*first.columns, "token_ids"] and out.count() == docs.count()
    assert out.where("size(token_ids) = 0 AND text != ''").count() == 0


def test_odd_rows(spark, data_root):
    tables = os.path.join(data_root, "odd")
    assert corpus_pipeline.run(spark, tables).where("token_ids IS NULL").count() == 0


def test_no_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        assert docs.count() == 0, name
