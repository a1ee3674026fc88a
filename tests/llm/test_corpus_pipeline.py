"""The whole pipeline on tables with nulls, repeated rows and repeated keys."""

import os

import corpus_pipeline
from eventfold.llm import decontaminate, personal_data


def test_stages_take_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.unionByName(docs.limit(20)).selectExpr("*", "'extra' AS score", "1 AS taken")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        docs = kept.checkpoint()
    assert 0 < docs.count()
    items = decontaminate.split_items(spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert decontaminate.find_leaks(docs, items).filter("size(leaks) > 0").isEmpty()
    assert personal_data.with_spans(docs).filter("exists(spans, s -> s.signature IS NULL)").isEmpty()
    assert docs.filter("n_chars <> length(text) OR score <> 'extra' OR taken <> 1").isEmpty()


def test_one_copy_stays_of_each_group(spark, documents):
    a, b, c = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(None, a), (None, a), (None, b), (1, b), (2, c), (2, b), (3, c), (3, c)]
    kept = corpus_pipeline.keep_first_copies(spark, documents([(i, t, None) for i, t in rows]), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, a), (1, b), (2, c)]


def test_empty_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
