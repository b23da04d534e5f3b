"""The corpus pipeline from end to end on the given documents."""

from __future__ import annotations

import corpus_pipeline
from chainyard.llm.tables import stored


def test_each_stage_keeps_what_it_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf001), "test")
        if name != "packing":
            assert docs.columns == columns
            sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0]
    filled = [r["sum(length)"] for r in docs.groupBy("sequence_id").sum("length").collect()]
    assert max(filled) <= 2048 and len(filled) <= 1.02 * -(-sum(filled) // 2048) + 1
    assert docs.select("doc_id").distinct().count() == sizes[-1]
