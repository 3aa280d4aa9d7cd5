"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine checks.

Normalised vectors are projected on random directions, and the quantised projections
name a bucket in each of several tables.  Vectors close to each other share a bucket in
some table with high probability.  Equal vectors are one class from the start, so copies
are never compared.  Each bucket is dealt into blocks of bounded size, pairs of blocks
are compared with one matrix product, and a pair counts only in the first table that
brings it together.  What leaves a comparison is one row per vector with links, not one
per link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.components import connected_components
from wattlake.session import checkpoint_root


def bucket_keys(vectors: np.ndarray, tables: int, projections: int, width: float, seed: int = 0) -> np.ndarray:
    """One 64-bit bucket key per unit vector and table."""
    draw = np.random.default_rng([seed, vectors.shape[1]])
    directions = draw.standard_normal((vectors.shape[1], tables * projections))
    cells = np.floor((vectors @ directions + draw.uniform(0, width, tables * projections)) / width).astype(np.int64)
    mix = draw.integers(1, 1 << 62, projections, np.int64) * 2 + 1
    return (cells.reshape(-1, tables, projections) * mix).sum(axis=2)


def _bucket_keys(vector: Column, tables: int, projections: int, width: float) -> Column:
    @F.arrow_udf("array<bigint>")
    def keys(batch: pa.Array) -> pa.Array:
        lengths = np.asarray(batch.value_lengths())
        found = np.zeros((len(batch), tables), np.int64)
        for size in np.unique(lengths):
            mine = np.flatnonzero(lengths == size)
            rows = np.asarray(batch.take(pa.array(mine)).flatten()).astype(np.float64).reshape(-1, size)
            found[mine] = bucket_keys(rows / np.linalg.norm(rows, axis=1, keepdims=True), tables, projections, width)
        return pa.array(list(found), pa.list_(pa.int64()))

    return keys(vector)


def linked_in_blocks(a: dict, b: dict, table: int, least: float, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare two blocks: ids with links, vectors linked to each, and the smallest id that these links reach.

    A block has arrays `id`, `copies`, `keys` (per table) and `unit` (vectors).
    """
    x, y = np.nonzero(a["unit"] @ b["unit"].T >= least)
    if same:
        x, y = x[x < y], y[x < y]
    new = ~(a["keys"][x, :table] == b["keys"][y, :table]).any(axis=1)  # not met in an earlier table
    ids, back = np.unique(np.concatenate([a["id"][x[new]], b["id"][y[new]]]), return_inverse=True)
    left, right = back[: new.sum()], back[new.sum() :]
    links = np.bincount(left, b["copies"][y[new]], len(ids)) + np.bincount(right, a["copies"][x[new]], len(ids))
    root, before = np.arange(len(ids)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, left, before[right])
        np.minimum.at(root, right, before[left])
    return ids, links.astype(np.int64), ids[root]


def _compare(least: float):
    def block(rows: pa.Array) -> dict:
        rows = rows.flatten() if isinstance(rows, (pa.ListArray, pa.LargeListArray)) else rows
        n = len(rows)
        unit = np.asarray(rows.field("vector").flatten()).astype(np.float64).reshape(n, -1)
        return {
            "id": np.asarray(rows.field("id")), "copies": np.asarray(rows.field("copies")),
            "keys": np.asarray(rows.field("keys").flatten()).reshape(n, -1), "unit": unit / np.linalg.norm(unit, axis=1, keepdims=True),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                table, same, a, b = (batch.column(c).slice(i, 1) for c in range(4))
                found = linked_in_blocks(block(a), block(b), table[0].as_py(), least, same[0].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["id", "links", "root"])

    return run


def near_duplicate_embeddings(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least_cosine: float = 0.93,
    tables: int = 20, projections: int = 10, width: float = 2.0, block_rows: int = 512,
) -> DataFrame:
    """One row per row of `vectors`: `row_id`, `n_links` and `component_id`.

    Vectors are linked if their labels are equal and their cosine is at least `least_cosine`.
    `n_links` counts the other vectors linked directly; `component_id` is the smallest id
    reachable, its own included.  Rows with a null label, and vectors that are null, empty, all
    zero or hold a null or non-finite number, have no links.  Only vectors of equal length are
    compared.  The defaults find over 98% of pairs at cosine 0.93 and nearly all closer ones.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(
        F.col(f"`{id_col}`").alias("row_id"), F.col(f"`{vector_col}`").alias("vector"), F.col(f"`{label_col}`").alias("label"),
        F.monotonically_increasing_id().alias("row"),
    )
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    # Equal vectors are one class, named by its first row; a vector without links is its own class.
    keyed = rows.withColumn("usable", usable).withColumn("digest", F.when(F.col("usable"), F.sha2(F.to_json(F.struct("label", "vector")).cast("binary"), 256)).otherwise(F.col("row").cast("string"))).checkpoint()
    classes = keyed.groupBy("digest").agg(
        F.min("row").alias("id"), F.count(F.lit(1)).alias("copies"), F.min("row_id").alias("least_id"), F.first("usable").alias("usable"),
    ).checkpoint()
    members = (
        keyed.where("usable").join(classes.select("id", "copies"), F.col("row") == F.col("id"))
        .select("id", "copies", "label", "vector", F.size("vector").alias("length"), _bucket_keys(F.col("vector"), tables, projections, width).alias("keys"))
        .checkpoint()
    )
    entries = members.select("id", "label", "length", F.posexplode("keys").alias("table", "key"))
    place = ["table", "label", "length", "key"]
    shared = entries.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = (
        members.select("*", F.posexplode("keys").alias("table", "key")).join(shared, place)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / block_rows)).cast("int"))
        .groupBy(*place, "block").agg(F.collect_list(F.struct("id", "copies", "keys", "vector")).alias("rows"))
        .checkpoint()
    )
    other = blocks.select(*place, F.col("block").alias("other"), F.col("rows").alias("others"))
    found = (
        blocks.join(other, place).where("block <= other")
        .select("table", (F.col("block") == F.col("other")).alias("same"), "rows", "others")
        .mapInArrow(_compare(least_cosine), "id bigint, links bigint, root bigint").checkpoint()
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "linked")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    rooted = classes.join(links, F.col("id") == F.col("linked"), "left").join(roots, F.col("id") == F.col("node"), "left").select(
        F.col("digest").alias("d"), "least_id", F.coalesce("root", "id").alias("root"),
        F.when(F.col("usable"), F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
    ).checkpoint()
    names = rooted.groupBy("root").agg(F.min("least_id").alias("component_id")).withColumnRenamed("root", "r")
    named = rooted.join(names, F.col("root") == F.col("r")).select("d", "n_links", "component_id")
    return keyed.join(named, F.col("digest") == F.col("d")).select("row_id", "n_links", "component_id")
