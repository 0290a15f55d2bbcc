"""Stages of the corpus pipeline on small rows, made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from mercato.llm import jobs, quality


def test_pipeline_drops_what_the_quality_job_rejects(spark, monkeypatch):
    chances = {1: 0.4, 2: 0.6, 3: 0.69, 4: 0.7, 5: 0.9}
    documents = spark.createDataFrame(list(chances.items()), "doc_id long, chance double")
    monkeypatch.setattr(jobs, "read_table", lambda *_: documents)
    monkeypatch.setattr(jobs, "quality_weights", lambda *_: None)
    monkeypatch.setattr(quality, "with_score", lambda docs, weights, columns=None, name="score":
                        docs.withColumn(name, F.col("chance")))
    passed = {r.doc_id for r in jobs.document_quality(spark, "").where("predicted = 1").collect()}
    assert {r.doc_id for r in corpus_pipeline.keep_good(spark, documents, "").collect()} == passed == {4, 5}


def test_documents_without_an_id_stay(spark):
    text = "one two three four five six"
    documents = spark.createDataFrame([(1, text), (2, text), (None, text), (None, text)], "doc_id long, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 0, 1]
