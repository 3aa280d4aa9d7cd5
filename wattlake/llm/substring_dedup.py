"""Removal of passages that repeat anywhere in a corpus, exact for any number of documents.

A passage is a window of consecutive words.  Every window is named by its minimiser: of
the short word sequences in it, the one with the smallest hash.  Consecutive windows
mostly share it, so they travel together as one packed string of words to the bucket of
that minimiser, where sorting shows which of them occur more than once.  Equal windows
have equal minimisers, so no window is compared outside its bucket.

Sequences that are frequent in the whole corpus sort behind all others.  Windows that
merely overlap a popular passage are then named by their rarer words and spread over many
buckets; those wholly inside it are equal strings, which are merged before they are sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.groups import group_starts, whole_groups
from wattlake.llm.word_bpe import ragged, text_slices
from wattlake.llm.words import distinct_words
from wattlake.session import saved

SEQUENCE = 3  # words in a minimiser
LONGEST = 63 + SEQUENCE - 1  # words in a window; a string's windows are marked in 63 bits
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_LAST = np.uint64(1 << 63)


def _powers(base: int, n: int) -> np.ndarray:
    """base to the power of 0, 1, ..., n - 1, modulo 2^64."""
    found = np.full(n, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found)


def _rolling(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` values from each place on; the last places, without so many, hold no use."""
    found, have, at, total = values, 1, 0, np.zeros(len(values), np.uint64)
    while size:  # joins hashes of 1, 2, 4, ... values
        if size & 1:
            total = total + np.roll(found, -at) * np.uint64(pow(_BASE, at, 1 << 64))
            at += have
        found = found + np.roll(found, -have) * np.uint64(pow(_BASE, have, 1 << 64))
        have, size = have * 2, size >> 1
    return total


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Place of the smallest of the `size` values from each place on, the first of equal ones."""
    places, have = np.arange(len(values)), 1
    while have < size:
        step = min(have, size - have)
        other = np.roll(places, -step)
        places = np.where(values[other] < values[places], other, places)
        have += step
    return places


class Passages:
    """The words of a batch of texts, and the strings of windows that share a minimiser."""

    def __init__(self, texts: pa.Array, window: int, frequent: np.ndarray):
        self.words, self.places, self.lengths = distinct_words(texts)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        values = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))[self.places]
        sequences = self.sequences(values)
        windows = np.maximum(self.lengths - window + 1, 0)
        starts = ragged(self.firsts, windows)
        if len(frequent) and len(starts):
            at = np.minimum(np.searchsorted(frequent, sequences), len(frequent) - 1)
            sequences = np.where(frequent[at] == sequences, sequences | _LAST, sequences)
        least = _least(sequences, window - SEQUENCE + 1)[starts]
        heads = np.flatnonzero(np.diff(least, prepend=-1))
        self.starts = starts[heads]
        self.counts = np.diff(heads, append=len(starts))
        self.ends = self.starts + self.counts + window - 1
        self.minimisers = sequences[least[heads]].view(np.int64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(values)))])
        self.keys = ((sums[self.ends] - sums[self.starts]) * _powers(_INVERSE, len(values) + 1)[self.starts]).view(np.int64)
        self.texts = np.repeat(np.arange(len(windows)), windows)[heads]

    @staticmethod
    def sequences(values: np.ndarray) -> np.ndarray:
        """63-bit hash of each word and those after it."""
        found = _rolling(values, SEQUENCE)
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (found ^ (found >> np.uint64(32))) >> np.uint64(1)


def _summary(values: np.ndarray, n: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """Misra-Gries summary: sums by value, less the count of the first value that has no counter."""
    values, back = np.unique(values, return_inverse=True)
    n = np.bincount(back, n, len(values)).astype(np.int64)
    if len(n) > counters:
        n = n - np.partition(n, len(n) - counters - 1)[len(n) - counters - 1]
    return values[n > 0], n[n > 0]


def frequent_sequences(texts: DataFrame, counters: int) -> np.ndarray:
    """At most `counters` + 1 word sequences, among them all above 2 / (counters + 1) of the corpus, in order."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, n, total = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for batch in (part for whole in batches for part in text_slices(whole, 0)):
            words, places, lengths = distinct_words(batch.column(0))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))[places]
            firsts = np.cumsum(lengths) - lengths
            new = Passages.sequences(hashes)[ragged(firsts, np.maximum(lengths - SEQUENCE + 1, 0))]
            total += len(new)
            values, n = _summary(np.concatenate([values, new]), np.concatenate([n, np.ones(len(new), np.int64)]), counters)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *values.view(np.int64).tolist()], pa.int64()), pa.array([total, *n.tolist()], pa.int64())], ["value", "n"])

    found = saved(texts.mapInArrow(summarise, "value bigint, n bigint").groupBy("value").agg(F.sum("n").alias("n")), "frequent-sequences")
    total = (found.where("value IS NULL").first() or (None, 0))[1]
    rows = found.where(F.col("value").isNotNull() & (F.col("n") >= total / (counters + 1))).collect()
    return np.sort(np.array([r.value for r in rows], np.int64).view(np.uint64))


def _dictionary(texts: DataFrame, rows: int = 1000) -> bytes:
    """Learnt from a few texts to pack short strings more tightly; packing loses nothing with any dictionary."""
    words = [w for r in texts.limit(rows).collect() for w in [(r[0] or "")[:20_000].encode().split()]]
    samples = [b" ".join(some[at : at + 50]) for some in words for at in range(0, len(some), 50)]
    try:
        return zstandard.train_dictionary(1 << 16, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to learn from
        return b""


def repeated_windows(strings: list[bytes], window: int) -> list[np.ndarray]:
    """For each string of words, which of its windows also start anywhere else in the strings."""
    words, places, lengths = distinct_words(pa.array(strings, pa.string()))
    counts = lengths - window + 1
    starts = ragged(np.cumsum(lengths) - lengths, counts)
    repeated, seed = np.zeros(len(starts), bool), 0
    while len(starts):
        draw = np.random.default_rng(seed).integers(0, 1 << 64, len(words), np.uint64, endpoint=False) if len(words) else None
        hashes = _rolling(draw[places], window)[starts]
        order = np.argsort(hashes, kind="stable")
        same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
        one, other = starts[order[same]], starts[order[same + 1]]
        if all((places[one + i] == places[other + i]).all() for i in range(window)):
            repeated[order[same]] = repeated[order[same + 1]] = True
            break
        seed += 1  # two different windows share a hash: draw new ones
    return np.split(repeated, np.cumsum(counts)[:-1])


def _merged(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Rows in order of minimiser and key, one per string; 2 stands for any higher number of copies."""
    if not rows.num_rows:
        return rows
    minimiser, key, n, words = rows.columns
    at = np.flatnonzero(group_starts(minimiser.to_numpy(), key.to_numpy()))
    copies = pa.array(np.minimum(np.add.reduceat(n.to_numpy(), at), 2), pa.int32())
    return pa.RecordBatch.from_arrays([minimiser.take(at), key.take(at), copies, words.take(at)], rows.schema.names)


def _repeats(strings: DataFrame, window: int, dictionary: bytes) -> DataFrame:
    """The strings with repeated windows, and a bit for each of these."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for rows in map(_merged, whole_groups(map(_merged, batches), "minimiser")):
            starts = group_starts(rows.column("minimiser").to_numpy())
            # Windows of one string differ, so one that is alone in its bucket and came once repeats nothing.
            rows = rows.filter(pa.array(~(starts & np.append(starts[1:], True)) | (rows.column("n").to_numpy() > 1)))
            found = repeated_windows([unpack(s) for s in rows.column("words").to_pylist()], window)
            marks = np.array([int.from_bytes(np.packbits(f | (n > 1), bitorder="little").tobytes(), "little")
                              for f, n in zip(found, rows.column("n").to_pylist())], np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("minimiser"), rows.column("key"), pa.array(marks)], ["minimiser", "key", "marks"]).filter(
                pa.array(marks > 0))

    dealt = strings.repartition("minimiser").sortWithinPartitions("minimiser", "key")
    return dealt.mapInArrow(count, "minimiser bigint, key bigint, marks bigint")


def _text_keys(text: Column) -> list[Column]:
    """Two hashes that together tell texts apart."""
    return [F.xxhash64(text).alias("text_key"), F.xxhash64(F.lit(1), text).alias("text_key2")]


def find_repeats(docs: DataFrame, window: int = 35, text_col: str = "text", counters: int = 100_000) -> DataFrame:
    """Where windows of `window` words lie that also start anywhere else in `docs`.

    Returns one row per distinct text that has any: `text_key`, `text_key2` and `repeats`, an
    array of (start, marks): bit i of `marks` stands for the window at word start + i.
    `counters` bounds the share of the corpus that one bucket can get: 2 / counters.
    """
    if not SEQUENCE <= window <= LONGEST:
        raise ValueError(f"a window has {SEQUENCE} to {LONGEST} words")
    texts = docs.select(F.col(f"`{text_col}`").alias("text"))
    frequent, dictionary = frequent_sequences(texts, counters), _dictionary(texts)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        for batch in (part for whole in batches for part in text_slices(whole, 0)):
            found = Passages(batch.column(0), window, frequent)
            _, at, n = np.unique(found.keys, return_index=True, return_counts=True)
            words = list(map(found.words.__getitem__, found.places.tolist()))
            packed = [pack(b" ".join(words[s:e])) for s, e in zip(found.starts[at].tolist(), found.ends[at].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.minimisers[at]), pa.array(found.keys[at]), pa.array(np.minimum(n, 2), pa.int32()), pa.array(packed, pa.binary())],
                ["minimiser", "key", "n", "words"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 0)):
            found = Passages(batch.column(0), window, frequent)
            keys = [batch.column(i).take(pa.array(found.texts)) for i in (1, 2)]
            start = pa.array(found.starts - found.firsts[found.texts], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*keys, start, pa.array(found.minimisers), pa.array(found.keys)], ["text_key", "text_key2", "start", "minimiser", "key"])

    sent = texts.mapInArrow(strings, "minimiser bigint, key bigint, n int, words binary")
    repeats = saved(_repeats(sent, window, dictionary), "repeated-windows")
    placed = texts.select("text", *_text_keys(F.col("text"))).mapInArrow(
        places, "text_key bigint, text_key2 bigint, start int, minimiser bigint, key bigint")
    # A set, so that copies of a text are one before they are sent.
    return placed.join(repeats, ["minimiser", "key"]).groupBy("text_key", "text_key2").agg(F.collect_set(F.struct("start", "marks")).alias("repeats"))


def drop_repeated_passages(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text", counters: int = 100_000
) -> DataFrame:
    """One row per row of `docs`: `row_id`, `n_words`, `n_removed`, and `kept`, the text without repeated passages.

    Words are separated by ASCII white space and compared as they are.  A word goes if a window
    of `window` words around it also starts anywhere else in the corpus, the same text included;
    so all copies go.  The words that stay are joined by single spaces.  Texts with fewer words
    stay whole; null and blank texts have no words, and rows may repeat or lack an id.  An empty
    table gives an empty result.
    """
    repeats = saved(find_repeats(docs, window, text_col, counters), "repeats")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            lists = pc.ascii_split_whitespace(pc.fill_null(batch.column(1), ""))
            words, lengths = lists.flatten(), np.asarray(lists.value_lengths()).astype(np.int64)
            blank = np.asarray(pc.equal(words, ""))  # where a text starts or ends with white space
            firsts = np.cumsum(lengths) - lengths
            firsts += np.concatenate([blank, [False]])[firsts]
            runs = batch.column(2)
            marks = runs.flatten().field("marks").to_numpy(zero_copy_only=False).astype(np.int64)
            starts = np.repeat(firsts, np.asarray(pc.fill_null(runs.value_lengths(), 0))) + runs.flatten().field("start").to_numpy(zero_copy_only=False)
            covered = np.zeros(len(words) + 1, np.int64)
            for bit in range(int(marks.max(initial=0)).bit_length()):
                at = starts[marks >> bit & 1 == 1] + bit
                np.add.at(covered, at, 1)
                np.add.at(covered, at + window, -1)
            gone = np.cumsum(covered)[:-1] > 0
            text = np.repeat(np.arange(len(lengths)), lengths)
            n, stay = (np.bincount(text[~flags], minlength=len(lengths)) for flags in (blank, blank | gone))
            kept = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(stay)]), pa.int32()), words.filter(pa.array(~(blank | gone))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(n - stay), pc.binary_join(kept, " ")], ["row_id", "n_words", "n_removed", "kept"])

    text = F.col(f"`{text_col}`")
    rows = docs.select(F.col(f"`{id_col}`").alias("row_id"), text.alias("text"), *_text_keys(text))
    kind = rows.schema["row_id"].dataType.simpleString()
    return rows.join(repeats, ["text_key", "text_key2"], "left").select("row_id", "text", "repeats").mapInArrow(
        remove, f"row_id {kind}, n_words bigint, n_removed bigint, kept string")
