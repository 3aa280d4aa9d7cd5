"""Aligns the tokens that two vocabularies cut the same text into.

Byte offsets where tokens of both end cut a text into groups, the smallest pieces that both
cover with whole tokens.  A byte range of a text gives a fragment: the tokens before the
first such offset, whose group may have begun earlier; closed groups; and the tokens after
the last one, whose group goes on.  Two neighbouring fragments join into one, and the order
of joining doesn't matter.  So a very long text is dealt in ranges over tasks and its
fragments are joined along a tree, while a short text is a single range.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.llm.token_orc import PieceEncoder
from wattlake.llm.word_bpe import byte_characters, ragged, text_slices
from wattlake.llm.words import distinct_pieces
from wattlake.session import saved, setting

# A space after anything but white space: both vocabularies begin a token with it.
_CUT = re.compile(r"(?<=\S) ")
_SPACES = r"[\s\x0b\x1c-\x1f\x85\p{Z}] "
FRAGMENT = "a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>"
JOINED = 16  # fragments that one step of the tree joins


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For token ends in two rising lists of offsets, the places in each where both end."""
    at = np.minimum(np.searchsorted(b, a), max(len(b) - 1, 0))
    both = np.flatnonzero(b[at] == a) if len(b) else np.zeros(0, int)
    return both, at[both]


def token_bytes(a_path: str, b_path: str) -> tuple[list[bytes], list[bytes]]:
    """The bytes that each token stands for, in both vocabularies."""
    from tokenizers import Tokenizer

    byte = {c: i for i, c in enumerate(byte_characters())}
    names = Tokenizer.from_file(a_path).get_vocab()
    a = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        a[i] = bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode()
    pieces = sentencepiece.SentencePieceProcessor(model_file=b_path)
    return a, [
        bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())]


def token_lengths(a_path: str, b_path: str) -> tuple[np.ndarray, np.ndarray]:
    a, b = (np.fromiter(map(len, some), np.uint16) for some in token_bytes(a_path, b_path))
    return a, b


class TokenPairs:
    """Encodes texts with a byte-level vocabulary (a) and a piece vocabulary (b), and keeps the pieces of texts met before."""

    def __init__(self, a_path: str, b_path: str, cached_pieces: int = 200_000):
        self.a = PieceEncoder(a_path)
        self.a.tokenizer.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.a_bytes, self.b_bytes = token_bytes(a_path, b_path)
        self.a_lengths, self.b_lengths = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        self.cached_pieces = cached_pieces
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        # For each kind of value: where those of each piece start, how many there are, and the values.
        self.tables = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)) for _ in range(4)]
        self.whole = np.zeros(0, bool)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode pieces with a space before them, and cut each into groups."""
        a_ids, a_counts = self.a.encode_pieces(pieces)
        # The library puts the space before a text itself, but not before an empty one.
        found = [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode([p.decode() for p in pieces], num_threads=1)]
        b_ids, b_counts = np.array([i for ids in found for i in ids], np.int32), np.array(list(map(len, found)), np.int64)
        sizes = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1)
        sides = [(a_ids, a_counts, self.a_bytes, self.a_lengths), (b_ids, b_counts, self.b_bytes, self.b_lengths)]
        text = b" " + b" ".join(pieces)
        if all(
            (np.append(0, np.cumsum(lengths[ids]))[np.cumsum(counts)] == sizes).all() and b"".join(map(spelt.__getitem__, ids.tolist())) == text
            for ids, counts, spelt, lengths in sides
        ):
            whole = np.ones(len(pieces), bool)
        else:  # some piece is changed: look at each
            whole = np.ones(len(pieces), bool)
            for ids, counts, spelt, _ in sides:
                split = np.split(ids, np.cumsum(counts)[:-1])
                whole &= [b"".join(map(spelt.__getitem__, x.tolist())) == b" " + p for x, p in zip(split, pieces)]
        # Pieces that either vocabulary changes have no tokens.
        a_ids, b_ids = a_ids[np.repeat(whole, a_counts)], b_ids[np.repeat(whole, b_counts)]
        a_counts, b_counts = a_counts * whole, b_counts * whole
        a_at, b_at = common_ends(np.cumsum(self.a_lengths[a_ids]), np.cumsum(self.b_lengths[b_ids]))
        groups = np.diff(np.searchsorted(a_at, np.cumsum(a_counts)), prepend=0)
        new = [(a_ids, a_counts), (b_ids, b_counts), (np.diff(a_at, prepend=-1), groups), (np.diff(b_at, prepend=-1), groups)]
        self.tables = [
            (np.concatenate([starts, len(values) + np.cumsum(n) - n]), np.concatenate([counts, n]), np.concatenate([values, v.astype(np.int32)]))
            for (starts, counts, values), (v, n) in zip(self.tables, new)]
        self.whole = np.concatenate([self.whole, whole])
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Token ids of each text with a space before it, and the sizes of its groups, as in FRAGMENT.

        Null for a text whose tokens don't spell it; empty for a null or empty text.
        """
        texts = pc.fill_null(texts, "")
        lists = pc.split_pattern(texts, " ")
        spaced = np.flatnonzero(np.asarray(pc.or_(pc.match_substring_regex(texts, _SPACES), pc.starts_with(texts, " "))))
        if len(spaced):
            found = lists.to_pylist()
            for i in spaced:
                found[i] = _CUT.split(texts[i].as_py())
            lists = pa.array(found, pa.list_(pa.string()))
        pieces, places, lengths = distinct_pieces(lists)
        if len(self.known) > self.cached_pieces:
            self._forget()
        new = [p for p in pieces if p not in self.known]
        for some in range(0, len(new), 10_000):  # the libraries' results take much memory
            self._learn(new[some : some + 10_000])
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[places]
        ends, firsts = np.cumsum(lengths), np.cumsum(lengths) - lengths
        changed = np.add.reduceat(~self.whole[at], firsts).astype(bool) if len(at) else np.zeros(0, bool)
        empty = np.asarray(pc.equal(texts, ""))
        at = at[np.repeat(~(changed | empty), lengths)]
        ends = np.cumsum(np.where(changed | empty, 0, lengths))
        out = []
        for starts, counts, values in self.tables:
            offsets = np.concatenate([[0], np.cumsum(counts[at])])[np.concatenate([[0], ends])]
            flat = pa.array(values[ragged(starts[at], counts[at])])
            out.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat, mask=pa.array(changed)))
        return out


@lru_cache(maxsize=2)
def _token_pairs(a_path: str, b_path: str) -> TokenPairs:
    """One encoder for all tasks that a Python worker runs."""
    return TokenPairs(a_path, b_path)


def byte_ranges(text: str, size: int) -> list[str]:
    """A text in ranges of about `size` characters, without the space between one range and the next."""
    found, start = [], 0
    while (cut := _CUT.search(text, start + size)) and cut.end() < len(text):
        found.append(text[start : cut.start()])
        start = cut.end()
    return [*found, text[start:]]


def join_fragments(fragments: Column) -> Column:
    """One fragment from an ordered array of them.

    A fragment's sizes are those of the group it begins in, of its closed groups, and of the group
    it ends in; with no common end all its tokens are in one group.  Where two fragments meet,
    the last group of one and the first of the next are the same.
    """

    def sizes(name: str) -> Column:
        def join(done: Column, more: Column) -> Column:
            last = F.element_at(done, -1) + F.element_at(more, 1)
            return F.concat(F.slice(done, 1, F.size(done) - 1), F.array(last), F.slice(more, F.lit(2), F.size(more) - 1))

        return F.aggregate(fragments.getField(name), F.array(F.lit(0)), join)

    return F.struct(
        *[F.flatten(fragments.getField(c)).alias(c) for c in ("a", "b")],
        *[sizes(c).alias(c) for c in ("a_sizes", "b_sizes")])


def written(rows: DataFrame, name: str) -> DataFrame:
    """Rows written to the working folder in small batches, as one row can hold thousands of tokens."""
    spark = rows.sparkSession
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"), setting(spark, "spark.sql.parquet.columnarReaderBatchSize", "1000"):
        return saved(rows, name)


def align_tokens(
    docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text", range_size: int = 1 << 16
) -> DataFrame:
    """One row per row of `docs`: `row_id`, the token ids `a` and `b`, and `a_sizes` and `b_sizes`.

    Both vocabularies encode the text with a space before it; strings of special tokens are plain
    text.  The sizes say how many tokens each group has on either side.  Texts above `range_size`
    characters are dealt over tasks.  Null and empty texts, and those that either vocabulary
    changes, have no tokens.  Rows may repeat or lack an id; an empty table gives an empty result.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("row_id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["row_id"].dataType.simpleString()
    long = F.coalesce(F.length("text") > range_size, F.lit(False))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _token_pairs(a_path, b_path)
        for batch in (part for whole in batches for part in text_slices(whole, whole.num_columns - 1, 1 << 20)):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *encoder.align(batch.columns[-1])], [*batch.schema.names[:-1], "a", "b", "a_sizes", "b_sizes"])

    @F.arrow_udf("array<string>")
    def ranges(texts: pa.Array) -> pa.Array:
        return pa.array([byte_ranges(t, range_size) for t in texts.to_pylist()], pa.list_(pa.string()))

    numbered = rows.where(long).select(F.monotonically_increasing_id().alias("row"), "row_id", ranges("text").alias("texts"))
    dealt = saved(numbered.select("row", "row_id", F.posexplode("texts").alias("at", "text")), "text-ranges")
    parts = dealt.repartition("row", "at").mapInArrow(align, f"row bigint, row_id {kind}, at int, {FRAGMENT}")
    closed = [F.concat(c, F.array(F.lit(0))).alias(c) for c in ("a_sizes", "b_sizes")]  # no range ends within a group
    parts = parts.select("row", "row_id", "at", "a", "b", *closed)
    left = dealt.agg(F.max("at")).first()[0] or 0
    while True:
        fragments = F.array_sort(F.collect_list(F.struct("at", "a", "b", "a_sizes", "b_sizes")))
        parts = parts.groupBy("row", "row_id", F.floor(F.col("at") / JOINED).alias("at")).agg(fragments.alias("parts"))
        parts = parts.select("row", "row_id", "at", join_fragments(F.col("parts")).alias("f")).select("row", "row_id", "at", "f.*")
        left //= JOINED
        if not left:
            break
    ended = [F.slice(c, F.lit(1), F.size(c) - 1).alias(c) for c in ("a_sizes", "b_sizes")]  # nothing follows the last group
    short = rows.where(~long).mapInArrow(align, f"row_id {kind}, {FRAGMENT}")
    found = short.unionByName(parts.select("row_id", "a", "b", *ended))
    return found.select("row_id", *[F.coalesce(c, F.array().cast("array<int>")).alias(c) for c in ("a", "b", "a_sizes", "b_sizes")])


def token_slices(batch: pa.RecordBatch, size: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about `size` tokens of each kind; a longer text is a slice of its own."""
    ends, at = np.cumsum(np.asarray(batch.column("a").value_lengths()), dtype=np.int64), 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
        yield batch.slice(at, end - at)
        at = end


def links(batch: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of tokens that share bytes, a's id in the upper half of each number, and how many each text has.

    Every stretch of bytes between two neighbouring token ends, of either kind, belongs to one pair.
    """
    a, b = (np.asarray(batch.column(c).flatten()) for c in "ab")
    a_ends, b_ends = (np.cumsum(n[ids], dtype=np.int64) for n, ids in zip(lengths, (a, b)))
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    ends = ends[np.diff(ends, prepend=0) > 0]
    pairs = (a[np.searchsorted(a_ends, ends)].astype(np.int64) << 32) | b[np.searchsorted(b_ends, ends)]
    texts = np.concatenate([[0], a_ends])[np.cumsum(np.asarray(batch.column("a").value_lengths()), dtype=np.int64)]
    return pairs, np.diff(np.searchsorted(ends, texts, side="right"), prepend=0)


def count_links(aligned: DataFrame, lengths: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """How often each pair of tokens shares bytes: `pair`, `n`, and whether no other pair of its b token has more (`best`)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _token_pairs.cache_clear()  # workers are used again, and the encoders have done their work
        for batch in (part for whole in batches for part in token_slices(whole)):
            pairs, n = np.unique(links(batch, lengths)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    found = aligned.select("a", "b").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    return found.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(b)))  # at most one row per token of a


def link_statistics(
    aligned: DataFrame, a_path: str, b_path: str, digest: Callable[[pa.RecordBatch], pa.Array] | None = None, most_pairs: int = 4_000_000
) -> DataFrame:
    """Per row of `aligned`, counts instead of token lists; all its other columns stay.

    `n_a`, `n_b` and `n_groups` count tokens and groups, `n_links` the pairs of tokens that share
    bytes, `n_best` those that are the most frequent of their b token in the corpus; `count_sum` adds
    up how frequent each is.  `digest`, if given, makes one string per text from batches with the
    columns of FRAGMENT.  `aligned` is read twice, so it should be a written table.

    Distinct pairs are limited by the vocabularies, not by the corpus.  At most `most_pairs` of
    them are sent to the workers at a time; if there are more, the tokens are gone through again
    for each further part, and its sums are added.
    """
    spark, lengths = aligned.sparkSession, token_lengths(a_path, b_path)
    pairs = written(count_links(aligned, lengths), "token-links")
    parts = max(1, -(-pairs.count() // most_pairs))
    lists = ["a", "b", "a_sizes", "b_sizes"]
    counts = [F.size(c).cast("bigint").alias(n) for c, n in (("a", "n_a"), ("b", "n_b"), ("a_sizes", "n_groups"))]
    sums = [F.lit(0).cast("bigint").alias(c) for c in ("n_links", "n_best", "count_sum")]
    rows = aligned.select(*lists, *[c for c in aligned.columns if c not in lists], *counts, F.lit("").alias("digest"), *sums)

    def add(table: Broadcast, last: bool) -> Callable:
        first = len(lists) if last else 0

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _token_pairs.cache_clear()
            known, n, best = table.value
            for batch in (part for whole in batches for part in token_slices(whole)):
                found, links_each = links(batch, lengths)
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                hit = known[at] == found
                ends = np.cumsum(np.concatenate([[0], links_each]))
                more = [np.diff(np.concatenate([[0], np.cumsum(np.where(hit, v[at], 0), dtype=np.int64)])[ends]) for v in (best, n)]
                texts = digest(batch) if digest and last else batch.column("digest")
                columns = [*batch.columns[:-4], texts, pa.array(links_each), *[pc.add(c, pa.array(m)) for c, m in zip(batch.columns[-2:], more)]]
                yield pa.RecordBatch.from_arrays(columns[first:], batch.schema.names[first:])

        return run

    for part in range(parts):
        some = pairs.where(F.col("pair") % parts == part).orderBy("pair").toArrow()
        # An entry that no pair has, so that the table is never empty.
        table = spark.sparkContext.broadcast(tuple(np.append(some[c].to_numpy(), last) for c, last in (("pair", 1 << 62), ("n", 0), ("best", False))))
        last = part + 1 == parts
        rows = rows.mapInArrow(add(table, last), T.StructType(rows.schema.fields[len(lists) if last else 0 :]))
        rows = written(rows, "link-sums")
    return rows if digest else rows.drop("digest")
