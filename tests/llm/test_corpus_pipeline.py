from __future__ import annotations

import corpus_pipeline
from tests.llm.odd_rows import odd_documents


def test_run_over_all_documents(spark, sf0001):
    got = corpus_pipeline.run(spark, sf0001)
    assert got.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"] and got.count() > 50


def test_stages_keep_the_columns_of_odd_rows(spark, sf0001):
    docs = odd_documents(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).schema.names == docs.columns
