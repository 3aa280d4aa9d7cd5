"""Groups spelling variants: rare words that are one letter away from a much more frequent one.

Words one edit apart agree on all letters but those of one quarter of the word, so they are
dealt by the other three quarters, once for each quarter left out.  Each bucket is then
searched with a position index: for every position and letter, a set of bits says which of
the bucket's words have that letter there.  Working along the letters of all words at once,
two families of sets are carried on: words that agree so far, and words that agree but for
one replaced or one additional letter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.groups import group_starts, whole_groups
from wattlake.session import saved

PARTS = 4
BLOCK = 512  # words searched together
CELLS = 1 << 20  # 64-bit cells in one set of a search


def text_words(docs: DataFrame, least_length: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of at least `least_length` Latin letters in the texts: `row_id`, `word` with A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}"), F.lit(0))
    return docs.select(F.col(f"`{id_col}`").alias("row_id"), F.explode(runs).alias("word")).select(
        "row_id", F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word"))


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit sets."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0)] * (flags.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def one_edit_apart(queries: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) that differ by one replaced letter, or by one more letter in the word.

    Both are letter codes, one word per row; all queries have as many letters as `queries` has
    columns, and `words` has one column more, with 0 where a word has ended.
    """
    letters = np.unique(queries)
    lookup = np.searchsorted(letters, queries)
    n, size = queries.shape
    longer = _bits(words[:, size] > 0)

    def having(position: int, letter_of: int) -> np.ndarray:
        """For each query, the words that have its letter `letter_of` at `position`."""
        return _bits(words[:, position] == letters[:, None])[lookup[:, letter_of]]

    equal = np.broadcast_to(_bits(np.ones(len(words), bool)), (n, longer.shape[-1]))
    replaced = added = np.zeros_like(equal)
    for i in range(size):
        here = having(i, i)
        replaced = (replaced & here) | (equal & ~here)
        added = (added | equal) & having(i + 1, i)
        equal = equal & here
    found = (replaced & ~longer) | ((added | equal) & longer)
    return np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, count=len(words), bitorder="little"))


def _codes(words: list[str], size: int) -> np.ndarray:
    return np.array(words, f"U{size}").view(np.uint32).reshape(len(words), size)


def _blocks(rows: np.ndarray, size: np.ndarray, key: np.ndarray) -> Iterator[np.ndarray]:
    """Rows in blocks of one size and at least BLOCK rows, if there are so many, without splitting a key."""
    for some in np.split(rows, np.flatnonzero(np.diff(size[rows])) + 1) if len(rows) else []:
        ends = np.append(np.flatnonzero(np.diff(key[some])) + 1, len(some))
        at = 0
        while at < len(some):
            end = int(ends[np.searchsorted(ends, min(at + BLOCK, len(some)))])
            yield some[at:end]
            at = end


def near_pairs(key: np.ndarray, part: np.ndarray, size: int, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all near words of `size` and `size` or one more letters within each key's run of rows, in both directions.

    A pair that agrees on several choices of three quarters is given in the first of them only.
    """
    codes = _codes(words, size + 1)
    short = np.flatnonzero(codes[:, size] == 0)
    one, other = [], []
    step = max(1, CELLS * 64 // len(words))
    for at in range(0, len(short), step):
        rows = short[at : at + step]
        a, b = one_edit_apart(codes[rows, :size], codes)
        a = rows[a]
        same = key[a] == key[b]
        a, b = a[same], b[same]
        # The additional letter can stand where this quarter starts, so the quarter before finds it too.
        start = (part[a] * size // PARTS)[:, None]
        again = ((codes[a, :size] == codes[b, 1:]) | (np.arange(size) < start)).all(axis=1) & (codes[b, size] > 0) & (part[a] > 0)
        a, b = a[~again], b[~again]
        back = codes[b, size] > 0
        one += [a, b[back]]
        other += [b, a[back]]
    return np.concatenate([np.zeros(0, int), *one]), np.concatenate([np.zeros(0, int), *other])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For words dealt by three quarters of their letters: how many near words each has, and the most frequent."""
    for rows in whole_groups(batches, "key"):
        size, key, part, n = (rows.column(c).to_numpy() for c in ("size", "key", "part", "n"))
        words = rows.column("word").to_pylist()
        count, form = np.zeros(len(words), np.int64), [None] * len(words)
        starts = group_starts(key)
        shared = np.flatnonzero(~(starts & np.append(starts[1:], True)))
        for some in _blocks(shared, size, key):
            one, other = near_pairs(key[some], part[some], int(size[some[0]]), [words[i] for i in some])
            for i, j in zip(some[one].tolist(), some[other].tolist()):
                count[i] += 1
                if form[i] is None or (-n[j], words[j]) < (-n[form[i]], words[form[i]]):
                    form[i] = j
        # Each word is told at least once: under its own length and the first quarter.
        told = np.flatnonzero((count > 0) | ((part == 0) & (np.fromiter(map(len, words), int, len(words)) == size)))
        best = [form[i] for i in told]
        yield pa.RecordBatch.from_arrays(
            [pa.array([words[i] for i in told], pa.string()), pa.array(n[told]), pa.array(count[told]),
             pa.array([None if j is None else int(n[j]) for j in best], pa.int64()), pa.array([None if j is None else words[j] for j in best], pa.string())],
            ["word", "n", "n_near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """For distinct words and their counts `n`: `word`, `n`, `n_near` and the most frequent near word, `form` and `form_n`."""
    length = F.length("word")
    dealt = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    dealt = dealt.select("*", F.explode(F.array(*[F.lit(i) for i in range(PARTS)])).alias("part"))
    start, end = (F.floor(F.col("size") * (F.col("part") + i) / PARTS).cast("int") for i in (0, 1))
    left, right = F.substring("word", F.lit(1), start), F.substring("word", end + 1 + length - F.col("size"), length)
    keyed = dealt.select("size", F.xxhash64("size", "part", left, right).alias("key"), "part", "word", "n")
    found = keyed.repartition("key").sortWithinPartitions("size", "key").mapInArrow(
        _search, "word string, n bigint, n_near bigint, form_n bigint, form string")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct(-F.col("form_n"), "form")))
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.col1")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word's forms lead to, doubling the steps taken until none is left."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = roots.join(further, "root", "left")
        ahead = saved(ahead.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        roots = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, word_col: str = "word", least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Which words look like misspellings of which, from one row of `words` per word met.

    Returns one row per distinct word with `least_length` letters and `least_count` rows or more:
    `word`, `root`, `form`, `n` (its rows), `n_near` and `form_n`.  Near words differ by one letter
    added, left out or replaced.  `form` is the most frequent near word, the first in code-point
    order of equally frequent ones, if it has at least `ratio` times the word's rows, else null;
    `root` is where forms of forms end, the word itself if it has none.  Nulls are left out, and an
    empty table gives an empty result.
    """
    if least_length < PARTS or ratio < 2:
        raise ValueError(f"words have at least {PARTS} letters, and the ratio is at least 2")
    word = F.col(f"`{word_col}`")
    counted = words.where(F.length(word) >= least_length).groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))
    near = near_words(saved(counted.where(F.col("n") >= least_count), "word-counts"))
    is_form = F.col("form_n") >= ratio * F.col("n")
    found = saved(near.select("word", "n", "n_near", *[F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n")]), "near-words")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", F.coalesce("root", "word").alias("root"), "form", "n", "n_near", "form_n")
