"""Small documents made up for these tests, odd rows included."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, text_key string, value string, digest string"
LONG = " ".join(f"word{i} and more" for i in range(30_000))


def rows():
    texts = [
        (1, "The cat sat on the mat by the door", "en", "a"), (2, "the CAT sat on the mat by the door", "en", "b"),
        (3, "Le chat est sur le tapis près de la porte", "fr", None), (3, "Le chat est sur le tapis près de la porte", "fr", None),
        (4, "", None, "a"), (5, None, "en", "b"), (None, None, None, None), (None, "no id here", "en", "c"), (None, "no id here", "en", "c"),
        (6, LONG, "en", "a"), (7, " \t\n ", "fr", "c"), (8, "12345 !!! ???", "en", "a"), (9, "Ünïcode ΑΣ 你好 🎉", None, "b"),
    ]
    return [(i, t, lang, source, None if t is None else len(t), 7, "k", "v", None) for i, t, lang, source in texts]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def prose(spark, sf_mid):
    return spark.read.parquet(f"{sf_mid}/documents.parquet")
