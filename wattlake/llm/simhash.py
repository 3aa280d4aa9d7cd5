"""SimHash near-duplicates with covering locality-sensitive hashing.

The 64 bits are dealt over the seven non-zero 3-bit vectors.  Table v (1 to 7)
keeps the bits whose vector has an odd number of bits in common with v, and groups
fingerprints that agree on them.  Any two differing bits are both left out by some
table, so every pair within two bits meets there; no pair is missed by chance.

Fingerprints that share a table entry are then linked exactly, without comparing
them pair by pair: two fingerprints differ in at most two bits if and only if one
bit flip (or none) takes each of them to a common value.  Each fingerprint is sent
to the values it can reach by flipping one of the bits its tables left out.  At
most 65 fingerprints meet at one value, whatever the size of a table entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.components import connected_components
from wattlake.llm.rows import keep_decided, text_key
from wattlake.session import checkpoint_root

BITS = 64
MAX_DISTANCE = 2
# Words handled at a time, which bounds memory on very long texts.
CHUNK = 1_000_000


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of a text's word shingles; 0 for a text without words.

    A-Z is lower-cased and words are separated by ASCII white space.  A bit is set
    if it is set in over half of the shingles' XXH64 hashes (seed 42), repeats
    included.  A text with fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    ones, total = np.zeros(BITS, np.int64), len(words) - size + 1
    for at in range(0, total, CHUNK):
        part = words[at : at + CHUNK + size - 1]
        joined = b" ".join(part)
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths).tolist()
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts, ends[size - 1 :].tolist())], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def _fingerprint(text: Column, shingle: int) -> Column:
    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = np.array([simhash(t.as_py(), shingle) for t in texts], np.uint64)
            yield pa.array(values.view(np.int64))

    return fingerprints(text)


def covering_masks() -> list[int]:
    """The kept bits of each table, as signed 64-bit integers."""
    masks = [sum(1 << i for i in range(BITS) if (v & (i % 7 + 1)).bit_count() % 2) for v in range(1, 8)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect the distinct values of `fp` exactly as all pairs within `distance` bits would."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")
    entries = fingerprints.select(
        "fp",
        F.explode(F.array(*[F.struct(F.lit(m).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                            for m in covering_masks()])).alias("e"),
    ).select("fp", "e.mask", "e.key")
    shared = entries.groupBy("mask", "key").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo <> hi")
    met = (
        entries.join(shared.select("mask", "key"), ["mask", "key"])
        .groupBy("fp")
        .agg(F.bit_or(F.bitwise_not("mask")).alias("free"))
    )
    flips = F.array(*[F.lit(1 << i if i < BITS - 1 else -(1 << i)) for i in range(BITS)])
    free = F.filter(flips, lambda bit: F.col("free").bitwiseAND(bit) != 0)
    if distance == 2:
        sent = F.concat(F.array(F.col("fp")), F.transform(free, lambda bit: F.col("fp").bitwiseXOR(bit)))
        sent = F.transform(sent, lambda value: F.struct(value.alias("value"), F.lit(0).cast("long").alias("bit")))
    else:  # differing in one named bit: clear it in both
        sent = F.transform(free, lambda bit: F.struct(F.col("fp").bitwiseAND(F.bitwise_not(bit)).alias("value"), bit.alias("bit")))
        sent = sent if distance else F.slice(sent, 1, 0)
    return (
        met.select("fp", F.explode(sent).alias("s"))
        .groupBy("s")
        .agg(F.min("fp").alias("b"), F.collect_set("fp").alias("all"))
        .where(F.size("all") > 1)
        .select(F.explode("all").alias("a"), "b")
        .where("a <> b")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per row of `docs` with its fingerprint and component.

    Returns `row_id`, `text_key`, `fp` (signed 64-bit), `component_id` (smallest id
    reachable over links within `distance` bits, its own included) and `kept`
    (exactly one row per component: the smallest id; null ids only where there is
    no other).  Null and blank texts have fingerprint 0 and are linked like any
    other.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    rows = docs.select(
        F.col(f"`{id_col}`").alias("row_id"), text_key(text).alias("text_key"), _fingerprint(text, shingle).alias("fp"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    # Order rows by id with nulls last, then by row, so that one row is first in each component.
    first = F.min(F.struct(F.isnull("row_id").alias("no_id"), "row_id", "row"))
    classes = rows.groupBy("fp").agg(first.alias("first")).checkpoint()
    roots = connected_components(near_links(classes, distance))
    rooted = classes.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first")).withColumnRenamed("root", "r")
    named = rooted.join(firsts, F.col("root") == F.col("r")).select(F.col("fp").alias("f"), firsts["first"])
    return rows.join(named, F.col("fp") == F.col("f")).select(
        "row_id", "text_key", "fp", F.col("first.row_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = MAX_DISTANCE
) -> DataFrame:
    """`docs` with one row of each component, all columns kept."""
    return keep_decided(docs, near_duplicates(docs, id_col, text_col, shingle, distance), id_col, text_col)
