"""Interpolated modified Kneser-Ney language model, counted in Spark and memory-mapped for scoring.

Three shuffles build the model, each of rows (shard, key, n) that are summed before
and after: word counts, word pair counts, and per word the numbers that smoothing
needs.  The task that owns a shard writes it as sorted arrays to the shared working
folder.  Words are numbered by their place in the sorted hashes, which makes a pair
one 64-bit key.  Pairs are dealt by their first word, except after very frequent
words, whose pairs are dealt over all shards.

Scoring maps these files into memory and looks up each batch's distinct words and
pairs, so a worker loads only the pages that its documents touch.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.word_bpe import text_slices
from wattlake.llm.words import distinct_words
from wattlake.session import default_partitions, work_dir

END = xxhash.xxh64_intdigest(b"")  # the end of a text; no word is empty
ROWS = "shard int, key bigint, n bigint"
# What is kept per word: tokens after it; distinct words seen after it once, twice and more often; distinct words before it.
FIELDS = 5
HELD = 3_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(32)


def _deal(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Spread 64-bit hashes evenly over the shards, in hash order."""
    return ((hashes >> _LOW) * np.uint64(shards) >> _LOW).astype(np.int32)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of `n` for each."""
    if not len(keys):
        return keys, n
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(n, first)


def _rows(shard: np.ndarray, key: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(shard.astype(np.int32)), pa.array(np.ascontiguousarray(key).view(np.int64)), pa.array(n.astype(np.int64))], ["shard", "key", "n"])


def _save(path: str, array: np.ndarray) -> None:
    """Write whole files only, so that a repeated task replaces its own earlier result."""
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        np.save(f, array)
    os.replace(part, path)


@lru_cache(maxsize=2000)
def _mapped(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


def _small_counts(n: np.ndarray) -> np.ndarray:
    """How many values are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(n, 5), minlength=6)[1:5]


def discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and above, from the numbers of 1s to 4s."""
    n1, n2, n3, n4 = (float(max(c, 1)) for c in counts)
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.1), most) for d, most in zip(found, (0.9, 1.8, 2.7)))])


@dataclass(frozen=True)
class NgramModel:
    """Where the model's files lie, and the few numbers that hold for all of it."""

    folder: str
    shards: int
    starts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))  # number of the first word in each shard
    tokens: int = 0
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # words whose pairs are dealt over all shards
    pairs: int = 0
    pair_files: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))  # shards that hold pairs
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    word_kinds: np.ndarray | None = None  # words with 1, 2 and more distinct predecessors

    @property
    def words(self) -> int:
        return int(self.starts[-1])

    def _file(self, kind: str, shard: int) -> str:
        return os.path.join(self.folder, f"{kind}-{shard:06d}.npy")

    def _has(self, kind: str, shard: int) -> bool:
        """Whether any key fell to the shard; if so, its files must be there."""
        return bool(self.starts[shard + 1] > self.starts[shard] if kind == "word" else self.pair_files[shard])

    def _find(self, kind: str, shard: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key its place in its shard and its count; count 0 if it isn't there."""
        place, count = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order])) + 1
        for mine in np.split(order, cuts) if len(keys) else []:
            if not self._has(kind, shard[mine[0]]):
                continue
            known = _mapped(self._file(f"{kind}-keys", shard[mine[0]]))
            at = np.minimum(np.searchsorted(known, keys[mine]), len(known) - 1)
            hit = known[at] == keys[mine]
            place[mine] = at
            count[mine] = np.where(hit, _mapped(self._file(f"{kind}-counts", shard[mine[0]]))[at], 0)
        return place, count

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word; number -1 and count 0 if it is unknown."""
        shard = _deal(hashes, self.shards)
        place, count = self._find("word", shard, hashes)
        return np.where(count > 0, place + self.starts[shard], -1), count

    def pair_shards(self, pairs: np.ndarray) -> np.ndarray:
        first = pairs >> 32
        hot = np.isin(first, self.frequent)
        return _deal(np.where(hot, pairs, first).astype(np.uint64) * _ODD, self.shards)

    def word_numbers(self, words: np.ndarray) -> np.ndarray:
        """The smoothing numbers of each word, one row of FIELDS per word."""
        found = np.zeros((len(words), FIELDS))
        shard = words * self.shards // (self.words + 1)
        order = np.argsort(shard, kind="stable")
        for mine in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(words) and self.words else []:
            low = -(-int(shard[mine[0]]) * (self.words + 1) // self.shards)
            found[mine] = _mapped(self._file("numbers", shard[mine[0]]))[words[mine] - low]
        return found

    def log10(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """log10 probability of each word after another; -1 is an unknown word."""
        distinct, back = np.unique(np.concatenate([first, second]), return_inverse=True)
        numbers = np.zeros((len(distinct), FIELDS))
        numbers[distinct >= 0] = self.word_numbers(distinct[distinct >= 0])
        before, after = numbers[back[: len(first)]], numbers[back[len(first) :]][:, 4]
        spare = (self.word_discounts[1:] @ self.word_kinds + (self.pairs == 0)) / max(self.pairs, 1)
        kept = np.maximum(after - self.word_discounts[np.minimum(after, 3).astype(int)], 0) / max(self.pairs, 1)
        alone = kept + spare / (self.words + 1)
        pairs = (first << 32) | second
        count = np.zeros(len(pairs), np.int64)
        known = (first >= 0) & (second >= 0)
        count[known] = self._find("pair", self.pair_shards(pairs[known]), pairs[known])[1]
        seen, total = np.maximum(count - self.pair_discounts[np.minimum(count, 3)], 0), before[:, 0]
        mixed = (seen + before[:, 1:4] @ self.pair_discounts[1:] * alone) / np.maximum(total, 1)
        return np.log10(np.where(total > 0, mixed, alone))


def _batch_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a batch's distinct words, each token's place among them, and the tokens per text.

    A-Z is lower-cased, and every text has its end as its last token.
    """
    words, places, lengths = distinct_words(pc.ascii_lower(texts))
    used = np.bincount(places, minlength=len(words)) > 0
    hashes = np.array([*(xxhash.xxh64_intdigest(w) for w, u in zip(words, used) if u), END], np.uint64)
    places = np.insert((np.cumsum(used) - 1)[places], np.cumsum(lengths), len(hashes) - 1)
    return hashes, places, lengths + 1


def _pair_keys(words: np.ndarray, lengths: np.ndarray, start: int) -> np.ndarray:
    """Key of each token and the one before it; `start` stands before the first of a text."""
    before = np.roll(words, 1)
    before[np.cumsum(lengths) - lengths] = start
    return (before << 32) | words


def _emit(count: Callable[[pa.Array], pa.RecordBatch]) -> Callable:
    """Count something in slices of the texts, and sum the counts of up to HELD rows before they are sent."""

    def summed(found: list[pa.RecordBatch]) -> pa.RecordBatch:
        shard, key, n = (np.concatenate([f.column(c).to_numpy() for f in found]) for c in range(3))
        order = np.argsort(key)
        first = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
        return _rows(shard[order][first], key[order][first], np.add.reduceat(n[order], first))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for part in text_slices(batch, 0):
                held.append(count(part.column(0)))
                if sum(h.num_rows for h in held) > HELD:
                    yield summed(held)
                    held = []
        if held:
            yield summed(held)

    return run


def _gather(own: Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch]) -> Callable:
    """Sum the rows of a task's shards by key and hand each shard to `own`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if found:
            shard, key, n = map(np.concatenate, zip(*found))
            for s in np.unique(shard):
                yield own(int(s), *_summed(key[shard == s], n[shard == s]))

    return run


def _shard(rows: DataFrame, shards: int, own: Callable) -> DataFrame:
    return rows.repartitionById(shards, F.col("shard")).mapInArrow(_gather(own), ROWS)


def _local(path: str) -> str:
    """A path that workers can map into memory."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"the model's files are memory-mapped: {path} must be on a mounted shared file system")
    return unquote(url.path)


def train_ngram_model(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> NgramModel:
    """Count all texts of `docs` and write the model below `folder`.

    `folder` must be reachable as files by the driver and all workers; it defaults to a new
    one in the shared working folder.  Null and blank texts count as their end alone.
    """
    spark = docs.sparkSession
    shards = default_partitions(spark)
    model = NgramModel(_local(folder or work_dir(spark, "ngram-model")), shards)
    os.makedirs(model.folder, exist_ok=True)
    texts = docs.select(F.col(f"`{text_col}`"))

    def words(batch: pa.Array) -> pa.RecordBatch:
        distinct, places, _ = _batch_words(batch)
        return _rows(_deal(distinct, shards), distinct, np.bincount(places))

    def own_words(shard: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(keys.view(np.uint64))
        _save(model._file("word-keys", shard), keys.view(np.uint64)[order])
        _save(model._file("word-counts", shard), n[order])
        return _rows(np.array([shard, shard]), np.array([0, 1]), np.array([len(n), n.sum()]))

    sizes, tokens = np.zeros(shards, np.int64), 0
    for r in _shard(texts.mapInArrow(_emit(words), ROWS), shards, own_words).collect():
        if r.key:
            tokens += r.n
        else:
            sizes[r.shard] = r.n
    model = replace(model, starts=np.concatenate([[0], np.cumsum(sizes)]), tokens=tokens)
    if model.words >= 1 << 31:
        raise ValueError("more than 2^31 distinct words")
    least = tokens / (4 * shards)  # a word's pairs may fill a quarter of a shard

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                if sizes[shard]:
                    at = np.flatnonzero(_mapped(model._file("word-counts", shard)) > least)
                    yield pa.RecordBatch.from_pydict({"word": at + model.starts[shard]})

    found = spark.range(shards).mapInArrow(frequent, "word bigint").collect()
    start = model.words  # stands before the first word of a text
    model = replace(model, frequent=np.array([*(r.word for r in found), start], np.int64))

    def pairs(batch: pa.Array) -> pa.RecordBatch:
        distinct, places, lengths = _batch_words(batch)
        keys, n = np.unique(_pair_keys(model.find_words(distinct)[0][places], lengths, start), return_counts=True)
        return _rows(model.pair_shards(keys), keys, n)

    def own_pairs(shard: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        _save(model._file("pair-keys", shard), keys)
        _save(model._file("pair-counts", shard), n.astype(np.uint32 if n.max() > 65535 else np.uint16 if n.max() > 255 else np.uint8))
        first, second = (keys >> 32) * FIELDS, (keys & 0xFFFFFFFF) * FIELDS
        ones = np.ones(len(keys), np.int64)
        found, value = _summed(np.concatenate([first, first + np.minimum(n, 3), second + 4]), np.concatenate([n, ones, ones]))
        # Negative keys pass on how many pairs there are, how many occur 1 to 4 times, and which shard holds them.
        found, value = np.concatenate([found, -1 - np.arange(5), [-6 - shard]]), np.concatenate([value, [len(keys)], _small_counts(n), [1]])
        return _rows(np.where(found < 0, 0, found // FIELDS * shards // (start + 1)), found, value)

    def own_numbers(shard: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        low, high = (-(-s * (start + 1) // shards) for s in (shard, shard + 1))
        table = np.zeros((high - low, FIELDS), np.float32)
        mine = keys >= 0
        table.reshape(-1)[keys[mine] - low * FIELDS] = n[mine]
        _save(model._file("numbers", shard), table)
        before = table[:, 4].astype(np.int64)
        kinds = np.concatenate([_small_counts(before), [(before > 2).sum()]])
        return _rows(np.full(5 + (~mine).sum(), shard), np.concatenate([np.arange(5), keys[~mine]]), np.concatenate([kinds, n[~mine]]))

    summed = np.zeros(10, np.int64)  # places 0 to 4 of the words, -1 to -5 of the pairs
    pair_files = np.zeros(shards, bool)
    counted = _shard(texts.mapInArrow(_emit(pairs), ROWS), shards, own_pairs)
    for r in _shard(counted, shards, own_numbers).collect():
        if r.key < -5:
            pair_files[-6 - r.key] = True
        else:
            summed[r.key] += r.n
    return replace(
        model, pair_files=pair_files, pairs=int(summed[-1]), pair_discounts=discounts(summed[[-2, -3, -4, -5]]), word_discounts=discounts(summed[:4]),
        word_kinds=summed[[0, 1, 4]],
    )


def score_texts(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: `row_id`, `n_tokens`, `n_known`, `base_score`, `score`, `perplexity`.

    A text's tokens are its words and its end, so null and blank texts have one.  `score` is the
    text's log10 probability; `base_score` that of additively smoothed word counts.  A missing file
    of the model is an error.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            distinct, places, lengths = _batch_words(batch.column(1))
            word, count = model.find_words(distinct)
            base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
            words = word[places]
            before = np.roll(words, 1)
            firsts = np.cumsum(lengths) - lengths
            before[firsts] = model.words
            total = np.add.reduceat(model.log10(before, words), firsts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths), pa.array(np.add.reduceat((words >= 0).astype(np.int64), firsts)),
                 pa.array(np.add.reduceat(base[places], firsts)), pa.array(total), pa.array(10 ** np.minimum(-total / lengths, 300))],
                ["row_id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    rows = docs.select(F.col(f"`{id_col}`").alias("row_id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["row_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"row_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double, perplexity double")
