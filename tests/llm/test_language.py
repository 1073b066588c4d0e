"""Held-out accuracy of language identification, and odd rows."""

import os

from pyspark.sql import functions as F

from cellar.llm import language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    out = language.identified_documents(docs, docs.where("doc_id % 4 != 2")).where("doc_id % 4 = 2")
    assert out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_codewords_correct_errors():
    for n in (2, 4, 30):
        code = language.codewords(n)
        assert min((code[i] != code[j]).sum() for i in range(n) for j in range(i)) >= 3


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 !?", None), (5, "", "de"),
            (6, "the dog " * 90_000, None), (7, "漢", None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, score int")
    out = {r.doc_id: r for r in language.identified_documents(docs, docs).collect()}
    assert [out[i].lang_pred for i in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert out[7].lang_pred in ("en", "de") and out[7].ambiguous and all(0 <= r.score <= 1 for r in out.values())
    assert {r.lang_pred for r in language.identified_documents(docs, docs.limit(0)).collect()} == {"und"}
    assert {r.lang_pred for r in language.identified_documents(docs, docs.where("lang = 'de'")).collect()} == {"und", "de"}
    assert language.identified_documents(docs.limit(0), docs).collect() == []
    twice = language.identified_documents(docs.unionAll(docs), docs).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in twice) == sorted((r.doc_id, r.lang_pred) for r in out.values() for _ in range(2))
