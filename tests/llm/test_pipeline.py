import os

import corpus_pipeline
from tripwright.llm.common import read_corpus


def test_stages_keep_the_columns_and_clean_documents(spark, sf_small):
    docs = read_corpus(spark, sf_small)
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sf_small)
        assert result.columns == docs.columns, name
        docs = result.persist()
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and 0.7 * sizes[0] < sizes[-1] < sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_odd_and_empty_tables(spark, odd_dir, sf_small):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    docs = read_corpus(spark, sf_small).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, os.fspath(sf_small)).count() == 0
