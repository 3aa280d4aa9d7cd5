from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf_mid, prose):
    made = [(-1, "12345 !!!", "en", "src0", 9), (-2, "The words  are the same.", "en", "src0", 24), (-3, "The words are the same.", "en", "src0", 23)]
    docs = prose.unionByName(spark.createDataFrame(made, prose.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf_mid).persist()
        assert out.schema.names == prose.schema.names and out.dtypes == prose.dtypes
        assert 0 < out.count() and out.count() != docs.count(), name
        docs = out
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf_mid)
    assert tokens.count() == docs.count() and tokens.where(F.size("ids") > 0).count() > 0


def test_clean_documents_pass_the_filter(spark, sf_mid, prose):
    kept = dict(corpus_pipeline.STAGES)["language_id"](spark, prose, sf_mid)
    assert kept.count() > 0.97 * prose.where("text RLIKE '\\\\p{L}'").count()


def test_odd_and_empty_tables(spark, sf_mid, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, sf_mid)
        docs.collect()
