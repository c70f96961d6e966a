"""The stages of the corpus pipeline one after another."""

import os

import corpus_pipeline


def test_stages(spark, tiny):
    assert corpus_pipeline.run(spark, tiny).count() > 0


def test_documents_keep_their_columns(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
