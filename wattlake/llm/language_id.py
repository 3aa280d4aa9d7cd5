"""Language identification with sparse multinomial logistic regression.

Features are hashed character 1- to 3-grams, weighed by TF-IDF and scaled to unit
length.  Document frequencies are counted over all labelled documents.  The weights
are fitted on a bounded sample of them with follow-the-regularised-leader updates
under an elastic-net penalty, and a temperature fitted on a fifth of the sample
turns scores into probabilities.  Prediction reads each document once, in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"
CHUNK = 1 << 20
_LETTER = regex.compile(r"\p{L}")
_MIX = np.uint32(2654435761)


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's lower-cased character 1-, 2- and 3-grams by hash bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), CHUNK):
        part = text[max(0, at - 2) : at + CHUNK].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        grams, old = codes, min(at, 2)  # n-grams that end in the characters carried over are counted already
        for n in (1, 2, 3):
            if n > 1:
                grams = grams[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
            new = grams[max(0, old - n + 1) :]
            counts += np.bincount((new * _MIX + np.uint32(n)) * _MIX >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray  # BUCKETS
    weights: np.ndarray  # BUCKETS x languages
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its probability; `und` and 0 without a letter."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        where, values = unit_features(ngram_counts(text), self.idf)
        chances = softmax(values @ self.weights[where] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def unit_features(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    where = np.flatnonzero(counts)
    values = counts[where] * idf[where]
    return where, values / max(np.linalg.norm(values), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
    l1: float = 1e-3, l2: float = 1e-3, rate: float = 1.0, epochs: int = 4,
) -> np.ndarray:
    """Multinomial logistic weights by FTRL-proximal updates; l1 keeps most of them at zero."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))
    order = np.random.default_rng(0)

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - l1, 0)
        return -shrunk / ((1 + np.sqrt(ns)) / rate + l2)

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            where, values = rows[i]
            w = weights(z[where], n[where])
            error = softmax(values @ w)
            error[labels[i]] -= 1
            g = np.outer(values, error)
            step = (np.sqrt(n[where] + g * g) - np.sqrt(n[where])) / rate
            z[where] += g - step * w
            n[where] += g * g
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the labels most likely, from 1/20 to 20."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def train_language_model(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = 1500
) -> LanguageModel:
    """Learn to tell the languages in `lang_col` apart.

    Rows with a null text or language are not used.  Document frequencies cover every
    labelled row; weights are fitted on about `sample_rows` of them, spread evenly over
    the languages, and never on more than twice as many.  Without labelled rows the
    model answers `und`.
    """
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).dropna()
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), 1.0)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen += ngram_counts(text.as_py()) > 0
        where = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": where.astype(np.int32), "n": seen[where]})

    found = rows.select("text").mapInArrow(frequencies, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(BUCKETS)
    seen[found["bucket"]] = found["n"]
    idf = np.log((1 + sum(sizes.values())) / (1 + seen)) + 1

    @F.arrow_udf("struct<where: array<int>, counts: array<int>>")
    def features(texts: pa.Array) -> pa.Array:
        found = [ngram_counts(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([np.flatnonzero(c).astype(np.int32) for c in found], pa.list_(pa.int32())),
             pa.array([c[c > 0].astype(np.int32) for c in found], pa.list_(pa.int32()))], ["where", "counts"])

    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample_rows / len(languages) / sizes[lang])])
    draw = F.xxhash64("text", F.lit(1))
    picked = (
        rows.where(F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53)) < share[F.col("lang")])
        .dropDuplicates(["lang", "text"])  # copies draw alike, and would fill the sample
        .orderBy(draw, "lang").limit(2 * sample_rows)
        .select("lang", features("text").alias("f"))
        .collect()
    )
    examples = []
    for r in picked:
        counts = np.zeros(BUCKETS, np.int64)
        counts[r.f.where] = r.f.counts
        examples.append(unit_features(counts, idf))
    labels = np.array([languages.index(r.lang) for r in picked], np.int64)
    check = np.arange(len(examples)) % 5 == 4
    fit = np.flatnonzero(~check)
    weights = fit_ftrl([examples[i] for i in fit], labels[fit], len(languages))
    scores = np.array([examples[i][1] @ weights[examples[i][0]] for i in np.flatnonzero(check)])
    return LanguageModel(languages, idf, weights, fit_temperature(scores, labels[check]))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score): the predicted language and its probability, from the text alone."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return predict(text)


def drop_unidentified(docs: DataFrame, model: LanguageModel, text_col: str = "text", least_score: float = 0.5) -> DataFrame:
    """`docs` without the rows whose language is unknown or less probable than `least_score`.

    A model without languages cannot judge, so only rows without a letter go.
    """
    if not model.languages:
        return docs.where(F.col(f"`{text_col}`").rlike(r"\p{L}"))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(f"`{text_col}`").alias("text"))
    found = packed.withColumn("found", identify_language(F.col("text"), model))
    return found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= least_score)).select("doc.*")
