"""The whole pipeline over a small copy of the tables."""

import os

import corpus_pipeline


def test_every_stage_works_on_what_the_last_one_kept(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns and 0 < docs.count() <= kept, name
        kept = docs.count()
    assert 0 < corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count()
