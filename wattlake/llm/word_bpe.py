"""BPE encoding and decoding with a word-level vocabulary file.

Text is normalised (NFC, lower case), cut into words, and each distinct word is
encoded once.  Short words are encoded together, one word per row of a matrix that
holds its parts and, beside it, the merge rank of each pair of neighbours: find the
smallest rank, join the two parts, close the gap, and look up the two ranks that
changed.  Long words use the same merge order with a heap, so that a text without
spaces takes no quadratic time.
"""

from __future__ import annotations

import heapq
import json
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.words import distinct_words

SHORT = 32  # bytes of a word that is encoded in the matrix
NO_RANK = np.int32(2**31 - 1)
# Contractions, runs of letters, single digits, and runs of other characters.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+"
# The same for words with characters that became letters after the vocabulary's library was made.
_PARTS_OLD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}--NEW]+|[\p{N}--NEW]|[[^\p{White_Space}\p{L}\p{N}]||NEW]+"


@lru_cache(maxsize=1)
def _newer_letters() -> str:
    """The letters and digits that Python's own Unicode tables don't know yet."""
    unassigned = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn")
    return "".join(regex.findall(r"[\p{L}\p{N}]", unassigned))


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of consecutive runs: start, start + 1, ... for each run in turn."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Strings:
    """A table of byte strings that joins many of them at once."""

    def __init__(self, strings: list[bytes]):
        self.lengths = np.array([len(s) + 1 for s in strings], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(s + b" " for s in strings), np.uint8)

    def joined(self, ids: np.ndarray) -> bytes:
        """The strings of `ids`, separated by a space."""
        return self.data[ragged(self.starts[ids], self.lengths[ids])].tobytes()[:-1]


class WordBPE:
    """Encoder and decoder for a vocabulary file whose tokens mark word ends."""

    def __init__(self, path: str, cached_words: int = 400_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int32)
        self.last = np.array([vocab[c + end] for c in characters], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._words = regex.compile(_PARTS)
        self._newer = frozenset(_newer_letters())
        self._words_old = regex.compile("(?V1)" + _PARTS_OLD.replace("NEW", f"[{_newer_letters()}]"))
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.tokens = Strings([names.get(i, "").encode() for i in range(max(names) + 1)])
        self.cached_words = cached_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = (a.astype(np.int64) << 32) | b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (b >= 0), self.ranks[at], NO_RANK)

    def _merge_short(self, words: list[bytes]) -> list[np.ndarray]:
        """Encode words of at most SHORT bytes; row by row the smallest, leftmost rank is merged first."""
        lengths = np.array([len(w) for w in words])
        width, n = int(lengths.max()), len(words)
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        columns = np.arange(width)
        parts = np.where(columns < lengths[:, None], self.inner[text], -1)
        parts[np.arange(n), lengths - 1] = self.last[text[np.arange(n), lengths - 1]]
        parts = np.concatenate([parts, np.full((n, 1), -1)], axis=1).astype(np.int32)
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        rows, out = np.arange(n), [None] * n
        while len(rows):
            at = ranks.argmin(axis=1)
            here = np.arange(len(rows))
            best = ranks[here, at]
            done = best == NO_RANK
            if done.any():
                for i, p in zip(rows[done], parts[done]):
                    out[i] = p[p >= 0]
                rows, parts, ranks, at, best = (x[~done] for x in (rows, parts, ranks, at, best))
                here = np.arange(len(rows))
                if not len(rows):
                    break
            parts[here, at] = self.merged[best]
            gone = columns >= at[:, None]  # close the gap right of the joined part
            ranks = np.where(gone, np.concatenate([ranks[:, 1:], np.full((len(rows), 1), NO_RANK)], axis=1), ranks)
            moved = np.concatenate([parts[:, 1:], np.full((len(rows), 1), -1, np.int32)], axis=1)
            parts = np.where(np.arange(width + 1) > at[:, None], moved, parts)
            ranks[here, at] = self._rank(parts[here, at], parts[here, at + 1])
            left = np.maximum(at - 1, 0)
            ranks[here, left] = np.where(at > 0, self._rank(parts[here, left], parts[here, at]), ranks[here, left])
        return out

    def _merge_long(self, word: bytes) -> np.ndarray:
        data = np.frombuffer(word, np.uint8)
        parts = self.inner[data]
        parts[-1] = self.last[data[-1]]
        first = self._rank(parts[:-1], parts[1:])
        parts, n = parts.tolist(), len(parts)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(first.tolist()) if r != NO_RANK]
        heapq.heapify(heap)

        def push(i: int, j: int) -> None:
            key = (parts[i] << 32) | parts[j]
            at = int(np.searchsorted(self.pairs, key))
            if at < len(self.pairs) and self.pairs[at] == key:
                heapq.heappush(heap, (int(self.ranks[at]), i, parts[i], parts[j]))

        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = right[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            right[i] = right[j]
            if right[i] < n:
                left[right[i]] = i
                push(i, right[i])
            if left[i] >= 0:
                push(left[i], i)
        return np.array([p for p in parts if p >= 0], np.int32)

    def _pieces(self, word: bytes) -> list[bytes | int]:
        """A word between spaces as the pieces that are encoded apart, and special tokens as ids."""
        if word.isalpha():  # ASCII letters alone
            return [word.lower()]
        text = word.decode("utf-8", "replace")
        found: list[bytes | int] = []
        for part in self._split.split(text) if self._split else [text]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                # Lower-cased character by character: sigma has no final form here.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                pattern = self._words if plain.isascii() or self._newer.isdisjoint(plain) else self._words_old
                found += [p.encode() for p in pattern.findall(plain)]
        return found

    def _learn(self, words: list[bytes]) -> None:
        """Encode words not seen before and keep their ids."""
        pieces = [self._pieces(w) for w in words]
        distinct = list({p for found in pieces for p in found if isinstance(p, bytes)})
        ids: dict[bytes | int, np.ndarray] = {p: self._merge_long(p) for p in distinct if len(p) > SHORT}
        low = 0
        for high in (4, 8, 12, 18, SHORT):
            some = [p for p in distinct if low < len(p) <= high]
            for at in range(0, len(some), 20_000):
                part = some[at : at + 20_000]
                ids.update(zip(part, self._merge_short(part)))
            low = high
        ids.update({i: np.array([i], np.int32) for i in self.special.values()})
        runs = [ids[p] for found in pieces for p in found]
        counts = np.array([sum(len(ids[p]) for p in found) for found in pieces], np.int64)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.lengths = np.concatenate([self.lengths, counts])
        self.ids = np.concatenate([self.ids, *runs], dtype=np.int32)

    def encode_batch(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each whole text; null and blank texts have none."""
        words, places, lengths = distinct_words(texts)
        if len(self.known) > self.cached_words:
            self._forget()
        new = [w for w in words if w not in self.known]
        if new:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[places]
        ids = self.ids[ragged(self.starts[at], self.lengths[at])]
        ends = np.concatenate([[0], np.cumsum(self.lengths[at])])[np.cumsum(lengths)]
        return np.split(ids, ends[:-1])

    def encode(self, text: str | None) -> np.ndarray:
        return self.encode_batch(pa.array([text], pa.string()))[0]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings, separated by spaces, as the vocabulary's own library decodes them."""
        return self.tokens.joined(ids).decode()


@lru_cache(maxsize=2)
def _codec(path: str) -> WordBPE:
    """One codec for all tasks that a Python worker runs."""
    return WordBPE(path)


def text_slices(batch: pa.RecordBatch, column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about `size` bytes of text; a longer text is a slice of its own."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        most = (ends[at - 1] if at else 0) + size
        end = max(at + 1, int(np.searchsorted(ends, most, side="right")))
        yield batch.slice(at, end - at)
        at = end


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: `row_id`, its token `ids`, and `decoded`, the text they decode to.

    Null, empty and blank texts have no ids and decode to an empty text.  Strings of
    special tokens in a text become those tokens.  An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for whole in batches:
            for batch in text_slices(whole, 1):
                ids = codec.encode_batch(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array([codec.decode(i) for i in ids], pa.string())],
                    ["row_id", "ids", "decoded"])

    rows = docs.select(F.col(f"`{id_col}`").alias("row_id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(run, f"row_id {rows.schema['row_id'].dataType.simpleString()}, ids array<int>, decoded string")
