"""The corpus jobs over a folder of tables: (spark, tables_dir) -> DataFrame.

Each applies one operator with its production settings to every row of its table
and derives compact digests from the operator's output.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.llm import (
    embedding_dedup, exact_dedup, kneser_ney, language_id, license_scan, mixing, secret_scan, simhash, substring_dedup, token_alignment,
    token_orc, word_bpe,
)
from wattlake.llm.word_bpe import ragged
from wattlake.session import read_table, work_dir


def _tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_remainder(doc_id: Column, modulus: int) -> Column:
    """Splits documents repeatably: crc32 of the id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays, for every document."""
    found = exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("row_id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: 3-word shingles, two bits."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, distance=2)
    return found.select(
        F.col("row_id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "kept"
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target."""
    planned = mixing.mixing_plan(read_table(spark, tables_dir, "documents"))
    return planned.select(
        F.col("doc.doc_id").alias("doc_id"), F.col("doc.source").alias("source"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies",
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw a quarter of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _id_remainder(F.col("doc_id"), 4) == 2
    model = language_id.train_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.identify_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the word vocabulary and decoded again, as digests."""
    found = word_bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return found.select(
        F.col("row_id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document, by a model counted on nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _id_remainder(F.col("doc_id"), 10) == 0
    model = kneser_ney.train_ngram_model(docs.where(~held_out))
    return kneser_ney.score_texts(docs, model).select(
        F.col("row_id").alias("doc_id"), (_id_remainder(F.col("row_id"), 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity",
    )


@F.arrow_udf(T.LongType())
def _ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    token_orc.forget_encoders()  # workers are used again, and the files are written by now
    flat, ends = np.asarray(ids.flatten()).astype("<u4"), np.cumsum(np.asarray(ids.value_lengths().fill_null(0)))
    return pa.array([zlib.crc32(part.tobytes()) for part in np.split(flat, ends[:-1])], pa.int64())


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded, written to ORC files and read back: its place, length and checksum."""
    path = work_dir(spark, "token-files")
    token_orc.write_token_files(read_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_orc.read_token_files(spark, path).select("doc_id", "start", "n_tokens", _ids_crc32("ids").alias("ids_crc32"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings that share a label and have a cosine of 0.93 or more."""
    found = embedding_dedup.near_duplicate_embeddings(read_table(spark, tables_dir, "embeddings"), least_cosine=0.93)
    return found.select(
        F.col("row_id").alias("vec_id"), "n_links", "component_id", F.col("row_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences whose text or notice every document holds."""
    found = license_scan.find_licenses(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("row_id").alias("doc_id"), F.array_join("licenses", ",").alias("licenses"), F.size("licenses").alias("n_licenses"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of known forms of secrets and of random strings in every document."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    names = F.array(*[F.lit(k) for k in secret_scan.KINDS])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(secret_scan.PATTERNS)]
    return found.select(
        F.col("row_id").alias("doc_id"), *counts, F.sha2(listed("known").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words that repeat, and what is left."""
    found = substring_dedup.drop_repeated_passages(read_table(spark, tables_dir, "documents"), window=35)
    return found.select(F.col("row_id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


@lru_cache(maxsize=1)
def _marked_numbers(most: int = 1 << 16) -> pa.Array:
    """Every token id as text, with each of the three marks that can follow it."""
    return pa.array([f"{i}{mark}" for i in range(most) for mark in ",|;"], pa.string())


def _groups_sha256(batch: pa.RecordBatch) -> pa.Array:
    """SHA-256 of the groups' token ids as text, `a1,a2|b1;a3|b2`; an empty string without tokens."""
    a, b, a_sizes, b_sizes = (batch.column(c) for c in ("a", "b", "a_sizes", "b_sizes"))
    ids = np.concatenate([np.asarray(x.flatten()) for x in (a, b)]).astype(np.int64)
    runs = np.stack([np.asarray(x.flatten()).astype(np.int64) for x in (a_sizes, b_sizes)], axis=1)
    starts = np.cumsum(runs, axis=0) - runs + [0, len(a.flatten())]
    ids, ends = ids[ragged(starts.ravel(), runs.ravel())], np.cumsum(runs.ravel())
    marks = np.zeros(len(ids), np.int64)
    marks[ends - 1] = np.tile([1, 2], len(runs))
    groups = np.concatenate([[0], np.cumsum(np.asarray(a_sizes.value_lengths()))])
    tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends])[2 * groups], pa.int32()), _marked_numbers().take(pa.array(ids * 3 + marks)))
    return pa.array([hashlib.sha256(t[:-1]).hexdigest() if t else "" for t in pc.binary_join(tokens, "").cast(pa.binary()).to_pylist()], pa.string())


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies share the bytes of every document."""
    paths = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    aligned = token_alignment.written(token_alignment.align_tokens(read_table(spark, tables_dir, "documents"), *paths), "aligned-tokens")
    return token_alignment.link_statistics(aligned, *paths, digest=_groups_sha256).select(
        F.col("row_id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("digest").alias("groups_sha256"))
