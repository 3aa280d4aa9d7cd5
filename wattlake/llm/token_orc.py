"""Token ids of a corpus as ORC files, in ascending order of document id.

ORC stores the ids in stripes with integer run-length encoding, so files are read in
parallel by stripe.  Row indexes and Bloom filters on `doc_id` let a reader that wants
a few documents skip all other stripes.

Texts are encoded by the `tokenizers` library.  A byte-level vocabulary never joins
characters across a space that follows another character, nor letters with punctuation
after them, so texts are cut there and each distinct word is encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.rows import text_key
from wattlake.llm.word_bpe import ragged, text_slices
from wattlake.session import default_partitions

_CUT = re.compile(r"(?<=\S) ")
_SPACE = re.compile(r"\s")
_SPACES = r"[\s\x0b\x1c-\x1f\x85\p{Z}] "
# Marks that may follow a word; the apostrophe can belong to it.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# How byte-level vocabularies write a space.
_SPACE_BYTE = "\u0120"
# Stands before marks that have no space before them; no text holds this byte.
_BARE = b"\xff"


def _listed(strings: pa.Array) -> list[bytes]:
    """The values as a list, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


class PieceEncoder:
    """Encodes texts with a byte-level vocabulary file and keeps the ids of words met before."""

    def __init__(self, path: str, cached_pieces: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith(_SPACE_BYTE)]] = True
        self.cached_pieces = cached_pieces
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.met = np.zeros(0, np.int32)

    def _forget_rare(self) -> None:
        """Keep only words that were met in several batches, or none if those are many too."""
        kept = np.flatnonzero(self.met > 1)
        if 2 * len(kept) > self.cached_pieces:
            return self._forget()
        often = (self.met > 1).tolist()
        self.known = {w: i for i, w in enumerate(compress(self.known, often))}
        self.ids = self.ids[ragged(self.starts[kept], self.lengths[kept])]
        self.lengths, self.met = self.lengths[kept], np.zeros(len(kept), np.int32)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _encoded_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without white space, each with a space before it, and how many each has.

        They are encoded a hundred at a time.  The space before a word belongs to its first
        token, and no other token of the word starts with one.
        """
        lines = [(b" " + b" ".join(words[at : at + 100])).decode() for at in range(0, len(words), 100)]
        ids = np.fromiter(chain.from_iterable(self._encoded(lines)), np.int32)
        return ids, np.diff(np.flatnonzero(self.spaced[ids]), append=len(ids))

    def _learn(self, words: list[bytes]) -> None:
        """Encode distinct words not seen before; marks and those with white space by themselves."""
        odd = {w for w in words if not w.isalpha() and (not w or w.startswith(_BARE) or _SPACE.search(w.decode()))}
        plain, apart = [w for w in words if w not in odd], list(odd)
        ids, lengths = self._encoded_words(plain)
        others = self._encoded([w[1:].decode() if w.startswith(_BARE) else " " + w.decode() for w in apart])
        lengths = np.concatenate([lengths, np.fromiter(map(len, others), np.int64, len(others))])
        self.known.update(zip(plain + apart, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(others), np.int32)])
        self.met = np.concatenate([self.met, np.zeros(len(words), np.int32)])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the ids of each word are kept; new words are encoded first."""
        coded = words.dictionary_encode()
        distinct = _listed(coded.dictionary)
        new = [w for w in distinct if w not in self.known]
        if new:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        self.met[at] += 1
        return at[np.asarray(coded.indices)]

    def _encoded_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces, each with a space before it, and how many each has: words and the marks after them apart."""
        words = pc.ascii_rtrim(pieces, _MARKS)
        words = pc.if_else(pc.utf8_is_alpha(words), words, pieces)
        tails = np.asarray(pc.subtract(pc.binary_length(pieces), pc.binary_length(words)))
        marked = np.flatnonzero(tails)
        marks = [_BARE + p[-n:] for p, n in zip(_listed(pieces.take(pa.array(marked)).cast(pa.binary())), tails[marked].tolist())]
        at = self._places(words.cast(pa.binary()))
        after = self._places(pa.array(marks, pa.binary()))
        # The marks of a piece come right after its word.
        parts = np.insert(at, marked + 1, after)
        lengths = self.lengths[at]
        lengths[marked] += self.lengths[after]
        return self.ids[ragged(self.starts[parts], self.lengths[parts])], lengths

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces, each with a space before it, and how many each has; earlier words are forgotten."""
        self._forget()
        return self._encoded_pieces(pa.array(pieces, pa.binary()).cast(pa.string()))

    def encode_batch(self, texts: pa.Array, end: tuple[int, ...] = ()) -> pa.ListArray:
        """Ids of each whole text, followed by those of `end`; null and empty texts have no others."""
        texts = pc.fill_null(texts, "")
        # A space after white space is not a place to cut; those texts are cut by pattern.
        spaced = np.flatnonzero(np.asarray(pc.match_substring_regex(texts, _SPACES)))
        lists = pc.split_pattern(texts, " ")
        if len(spaced):
            found = lists.to_pylist()
            for i in spaced:
                found[i] = _CUT.split(texts[i].as_py())
            lists = pa.array(found, pa.list_(pa.string()))
        coded, lengths = lists.flatten().dictionary_encode(), np.asarray(lists.value_lengths()).astype(np.int64)
        places = np.asarray(coded.indices)
        if len(self.known) > self.cached_pieces:
            self._forget_rare()
        ids, counts = self._encoded_pieces(coded.dictionary)
        starts, counts = (np.cumsum(counts) - counts)[places], counts[places]
        # The first piece of a text has no space before it.
        heads = np.cumsum(lengths) - lengths
        first = self._encoded(coded.dictionary.take(pa.array(places[heads])).to_pylist())
        head_lengths = np.fromiter(map(len, first), np.int64, len(first))
        table = np.concatenate([ids, np.fromiter(chain.from_iterable(first), np.int32), np.array(end, np.int32)])
        starts[heads], counts[heads] = len(ids) + np.cumsum(head_lengths) - head_lengths, head_lengths
        if end:
            after = np.cumsum(lengths)
            starts, counts = np.insert(starts, after, len(table) - len(end)), np.insert(counts, after, len(end))
            lengths = lengths + 1
        ends = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(lengths)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(table[ragged(starts, counts)]))


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return PieceEncoder(path)


def forget_encoders() -> None:
    """Free the encoders that this Python worker keeps; the next text to encode loads one again."""
    _encoder.cache_clear()


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text of `docs`, append `end_id`, and write the ids to ORC files in `path`.

    Rows are in ascending order of id over all files, null ids first, and rows that share
    an id in an order that depends on their text alone.  Null and empty texts are the end id
    alone.  An empty table writes no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = _encoder(vocabulary), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in text_slices(whole, 1):
                ids = encoder.encode_batch(batch.column(1), (end_id,))
                lengths = np.asarray(ids.value_lengths()).astype(np.int64)
                firsts = first + np.cumsum(lengths) - lengths
                first += int(lengths.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(firsts), pa.array(lengths), ids],
                    ["doc_id", "part", "first", "n_tokens", "ids"])

    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).withColumn("key", text_key(F.col("text")))
    kind = rows.schema["doc_id"].dataType.simpleString()
    ordered = rows.repartitionByRange(default_partitions(docs.sparkSession), "doc_id", "key").sortWithinPartitions("doc_id", "key")
    (
        ordered.select("doc_id", "text")
        .mapInArrow(encode, f"doc_id {kind}, part int, first bigint, n_tokens bigint, ids array<int>")
        .write.option("compression", "zstd").option("orc.row.index.stride", "1000")
        .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01").orc(path)
    )


def read_token_files(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """The documents written by `write_token_files`: `doc_id`, `start`, `n_tokens`, `ids`.

    `start` is the number of ids in all documents before it.  Filters on `doc_id` reach
    the files' indexes.
    """
    rows = spark.read.schema(f"doc_id {id_type}, part int, first bigint, n_tokens bigint, ids array<int>").orc(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so it is small enough to order in one task and to broadcast.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        F.col("part").alias("p"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(parts), F.col("part") == F.col("p")).select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")
