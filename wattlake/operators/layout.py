"""Placement of readings in shards, contiguous splits and the sharded relation.

The store holds readings in N shards (five by default).  Random
placement, as in the original store, makes an id unique only within its shard;
placement by `md5_shard` makes it unique in the whole store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.hashing import md5_shard, random_shard
from wattlake.operators.ranking import rank_within
from wattlake.schema import NUM_SHARDS, READING_FIELDS
from wattlake.session import saved


def assign_shards(readings: DataFrame, shards: int = NUM_SHARDS) -> DataFrame:
    """(id, shard) for every distinct id, placed by the MD5 hash of the id."""
    return readings.select("id").distinct().select("id", md5_shard("id", shards).alias("shard"))


def place_by_hash(readings: DataFrame, shards: int = NUM_SHARDS) -> DataFrame:
    """Readings with a `shard` column derived from the id hash (replacing any old one)."""
    cols = [c for c in readings.columns if c != "shard"]
    return readings.select(*cols, md5_shard("id", shards).alias("shard"))


def place_randomly(readings: DataFrame, shards: int = NUM_SHARDS, seed: int | None = None) -> DataFrame:
    """Readings with a uniformly random `shard`, as the original store placed them.

    With random placement an id is unique only within its shard; see
    `cross_shard_duplicates` and `reshard_by_hash`.
    """
    cols = [c for c in readings.columns if c != "shard"]
    return readings.select(*cols, random_shard(shards, seed).alias("shard"))


def union_shards(shard_frames: list[DataFrame]) -> DataFrame:
    """All rows of the per-shard relations, matched by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), shard_frames)


def shard_tables(store: DataFrame, shards: int = NUM_SHARDS) -> list[DataFrame]:
    """The per-shard relations of a store: the reading columns of shard 0 .. N-1.

    Each is a filter on the `shard` partition column, so a partitioned store is
    pruned to one folder per relation.
    """
    return [store.where(F.col("shard") == i).select(*READING_FIELDS) for i in range(shards)]


def label_shards(store: DataFrame, shards: int = NUM_SHARDS) -> DataFrame:
    """The rows of shard 0 .. N-1 as one relation, each labelled with its shard number."""
    return store.where(F.col("shard").between(0, shards - 1)).select(*READING_FIELDS, F.col("shard").cast("int").alias("shard"))


def with_parallelism(df: DataFrame, input_partitions: int | None) -> DataFrame:
    """The input in M partitions before an analysis; rows unchanged.

    Splits of the input are read together, so that no row is shuffled.  Only an input in fewer
    than M splits is dealt out anew; see `input_splits` for reading a table in more of them.
    """
    if not input_partitions:
        return df
    m = int(input_partitions)
    # A new frame, since a frame keeps the splits of its first plan.
    return df.coalesce(m) if df.select("*").rdd.getNumPartitions() >= m else df.repartition(m)


def split_contiguous(
    df: DataFrame,
    order_cols: list[str | Column],
    parts: int = NUM_SHARDS,
    group_cols: list[str] | None = None,
    part_col: str = "part",
    position_col: str | None = None,
) -> DataFrame:
    """Cut ordered rows into `parts` contiguous parts; the last takes the remainder.

    With n rows, size = n div parts and the row at 0-based position p goes to part
    min(p div size, parts - 1) + 1; when size is 0 every row goes to the last part.
    With `group_cols` each group is cut separately.  Positions come from
    `rank_within`, so no single task holds a whole group.  `position_col` adds the
    0-based position within the part.
    """
    ranked = rank_within(df, group_cols or [], order_cols, rank_col="_rank", size_col="_rows")
    size = F.floor(F.col("_rows") / F.lit(parts))
    part = F.when(size == 0, F.lit(parts)).otherwise(
        F.least(F.floor((F.col("_rank") - 1) / size), F.lit(parts - 1)) + 1
    )
    ranked = ranked.withColumn(part_col, part.cast("int"))
    if position_col:
        ranked = ranked.withColumn(position_col, F.col("_rank") - 1 - (F.col(part_col) - 1) * size)
    return ranked.drop("_rank", "_rows")


def first_per_key(df: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """The row with the smallest `order_cols` for every key (ties: smallest row).

    A min over a struct is a partial aggregate, so a key with very many rows is
    reduced inside every scan task before the shuffle.
    """
    rest = [c for c in df.columns if c not in key_cols and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols + rest])
    return (
        df.groupBy(*key_cols)
        .agg(F.min(packed).alias("_first"))
        .select(*key_cols, *[F.col(f"_first.{c}").alias(c) for c in order_cols + rest])
        .select(*df.columns)
    )


def cross_shard_duplicates(store: DataFrame) -> DataFrame:
    """Ids stored in more than one row: copies, the shards holding them, same content.

    Repeated ids are found from the id column alone, so the content of all other rows
    is never shuffled.  `same_content` holds when every content field is either null in
    all copies or non-null in all copies with equal minimum and maximum.
    """
    content = [c for c in READING_FIELDS if c != "id"]
    repeated = store.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(F.col("id").alias("_id"))
    copies = store.join(saved(repeated, "repeated-ids"), F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    agree = [
        (F.count(c) == 0) | ((F.count(c) == F.count(F.lit(1))) & F.min(c).eqNullSafe(F.max(c)))
        for c in content
    ]
    return copies.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("shard")).alias("shards"),
        reduce(lambda a, b: a & b, agree).alias("same_content"),
    )


def reshard_by_hash(store: DataFrame, shards: int = NUM_SHARDS) -> DataFrame:
    """One row per id (the copy in the lowest shard), placed by the id hash.

    An id has at most one row per shard, so a window over the id holds a few rows.
    """
    content = [c for c in READING_FIELDS if c != "id"]
    copies = Window.partitionBy("id").orderBy("shard", *content)
    kept = store.select(*READING_FIELDS, "shard", F.lag(F.lit(1)).over(copies).alias("_copy")).where("_copy IS NULL")
    return place_by_hash(kept, shards).select(*READING_FIELDS, "shard")
