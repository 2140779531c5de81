"""The pipeline's stages on documents written for the test."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, sf_small, scratch):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    sizes = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, docs, sf_small).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        sizes.append(docs.count())
        if number < 4:
            assert docs.schema == before.schema
    assert 0 < sizes[2] < sizes[1] <= sizes[0] < spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert {"doc_id", "sequence_id", "offset"} <= set(docs.columns) and sizes[4] >= sizes[3]
