"""Exact deduplication with a separate way for very frequent texts.

Rows are grouped by the SHA-256 digest of their text.  A text that makes up a
large share of the corpus would send that share to one task, so frequent digests
are found first with Misra-Gries counters, counted exactly, and their winners are
broadcast: their rows are settled where they are.  All other digests are shuffled,
and none of them can hold more than the share that the counters guarantee.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.rows import ascii_lower, keep_decided, text_key
from wattlake.session import checkpoint_root


def misra_gries(counts: Counter, batch: Iterable, counters: int) -> Counter:
    """Add a batch to a Misra-Gries summary of at most `counters` values.

    A value's count is at most (values seen / (counters + 1)) too low, never too high.
    """
    counts.update(batch)
    if len(counts) > counters:
        cut = sorted(counts.values(), reverse=True)[counters]
        counts = Counter({k: n - cut for k, n in counts.items() if n > cut})
    return counts


def frequent_values(df: DataFrame, column: str, counters: int) -> DataFrame:
    """At most `counters` + 1 values, among them all that hold over 2 / (counters + 1) of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts = misra_gries(counts, batch.column(0).to_pylist(), counters)
        yield pa.RecordBatch.from_pydict(
            {"value": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())}
        )

    least = df.count() / (counters + 1)
    found = df.select(column).mapInArrow(summarise, "value binary, n bigint")
    return found.groupBy("value").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("value")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 4096
) -> DataFrame:
    """One row per row of `docs`: which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z.  Returns `row_id`,
    `text_key`, `keep_id` (id of the row that stays), `group_size`, `kept` and
    `digest` (SHA-256).  The largest id stays; a null id stays only where the group
    has no other; of rows that repeat an id, exactly one stays.  A null text counts
    as empty.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    rows = docs.select(
        F.col(f"`{id_col}`").alias("row_id"),
        text_key(text).alias("text_key"),
        F.unhex(F.sha2(ascii_lower(text).cast("binary"), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    hot = F.broadcast(frequent_values(rows, "digest", counters))
    winners = (
        rows.join(hot, F.col("digest") == F.col("value"))
        .groupBy("value")
        .agg(F.max(F.struct("row_id", "row")).alias("top"), F.count(F.lit(1)).alias("size"))
        .checkpoint()
    )
    looked_up = rows.join(F.broadcast(winners), F.col("digest") == F.col("value"), "left")
    settled = looked_up.where("value IS NOT NULL").select(
        "row_id", "text_key", F.col("top.row_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("top.row")).alias("kept"), "digest",
    )
    group = Window.partitionBy("digest")
    best_first = group.orderBy(F.col("row_id").desc_nulls_last(), F.col("row").desc())
    shuffled = looked_up.where("value IS NULL").select(
        "row_id", "text_key", F.first("row_id").over(best_first).alias("keep_id"),
        F.count(F.lit(1)).over(group).alias("group_size"),
        (F.row_number().over(best_first) == 1).alias("kept"), "digest",
    )
    return settled.unionByName(shuffled)


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 4096
) -> DataFrame:
    """`docs` with one row of each group of equal texts, all columns kept."""
    return keep_decided(docs, exact_duplicates(docs, id_col, text_col, counters), id_col, text_col)
