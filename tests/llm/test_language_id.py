import numpy as np
from pyspark.sql import functions as F

from wattlake.llm import language_id
from wattlake.llm.language_id import drop_unidentified, identify_language, ngram_counts, train_language_model


def test_held_out_accuracy(prose):
    held_out = F.col("doc_id") % 4 == 2
    model = train_language_model(prose.where(~held_out), sample_rows=400)
    found = prose.where(held_out).select("lang", identify_language(F.col("text"), model).alias("f")).collect()
    assert np.mean([r.lang == r.f.lang for r in found]) > 0.97
    assert all(0 <= r.f.score <= 1 for r in found)
    assert (model.weights == 0).mean() > 0.5


def test_long_texts_are_counted_whole(monkeypatch):
    text = "Abcdé fgh" * 50
    whole = ngram_counts(text)
    monkeypatch.setattr(language_id, "CHUNK", 7)
    assert (ngram_counts(text) == whole).all() and whole.sum() == 3 * len(text) - 3


def test_odd_rows(odd_docs, no_docs):
    model = train_language_model(odd_docs)
    found = odd_docs.select("text", identify_language(F.col("text"), model).alias("f")).collect()
    assert model.languages == ["en", "fr"]
    assert all((r.f.lang == "und") == (r.text is None or not any(c.isalpha() for c in r.text)) for r in found)
    kept = drop_unidentified(odd_docs, model, least_score=0.0)
    assert kept.columns == odd_docs.columns and kept.count() == sum(r.f.lang != "und" for r in found)
    nothing = train_language_model(no_docs)
    assert odd_docs.select(identify_language(F.col("text"), nothing).alias("f")).where("f.lang <> 'und'").count() == 0
    assert drop_unidentified(no_docs, model).count() == 0


def test_unlabelled_documents_with_letters_are_kept(odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = drop_unidentified(unlabelled, train_language_model(unlabelled))
    letters = [r.text for r in odd_docs.collect() if r.text and any(c.isalpha() for c in r.text)]
    assert sorted(r.text for r in kept.collect()) == sorted(letters)


def test_a_much_copied_text_does_not_fill_the_sample(spark, prose):
    """The copied text is labelled wrongly on purpose, to show how much it counts."""
    copied = spark.range(3000).selectExpr("'the water and the stone of the house are old' AS text", "'fr' AS lang")
    model = train_language_model(prose.select("text", "lang").unionByName(copied), sample_rows=400)
    found = prose.select("lang", identify_language(F.col("text"), model).alias("f")).collect()
    assert np.mean([r.lang == r.f.lang for r in found]) > 0.9
