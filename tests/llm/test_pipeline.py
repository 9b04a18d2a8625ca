"""The whole corpus pipeline on the smallest tables."""

import corpus_pipeline
from shiftwise.llm import jobs


def test_stages_pass_on_documents(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = jobs.table(spark, base, "documents")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == columns, name
        assert 0.5 * n < docs.count() < 1.5 * n, name
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert tokens.count() == docs.count()
