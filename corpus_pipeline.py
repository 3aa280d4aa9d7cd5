"""Prepares a training corpus from the `documents` table, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns what it keeps; `run` writes every
stage's result as Parquet in the shared working folder and reads it back for the next.
All stages but the last return the columns of `documents`.

Every stage takes empty tables, which stay empty, very long texts, which are read whole,
and columns beyond those it needs, which pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattlake.llm import exact_dedup, language_id, mixing, simhash, word_bpe
from wattlake.session import discard, read_table, saved_in


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language the model recognises.

    Null and empty texts and those without a letter go.  Repeated rows are judged alike.  Without
    any labelled document there is nothing to learn from, and all others stay.
    """
    return language_id.drop_unidentified(docs, language_id.train_language_model(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of texts that are equal but for the case of A-Z.

    The largest id stays, one of the rows if several have it, and a null id only without any other.
    Null and empty texts are one group.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints lie within two bits of each other.

    The smallest id stays, and one row if several have it.  Texts without words are one group.
    """
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source until sources have their target sizes.

    Null sources are one source.  Null and empty texts have no size and follow their source's rate.
    Rows that repeat an id and a text are drawn alike.
    """
    return mixing.mix_sources(docs)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to; null and empty texts have none."""
    found = word_bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.withColumnRenamed("row_id", "doc_id")


STAGES = [
    ("language_id", identified_language),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed_to_weights),
    ("word_tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of `sf_dir`.

    What a stage kept is deleted once the next stage is written.
    """
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        docs, folder = saved_in(stage(spark, docs, sf_dir), name)
        if before:
            discard(spark, before)
        before = folder
    return STAGES[-1][1](spark, docs, sf_dir)
