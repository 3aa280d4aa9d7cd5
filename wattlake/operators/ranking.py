"""Exact positions of rows within ordered groups, without a per-group task.

`Window.partitionBy(g).orderBy(x)` sends every row of a group to one task, so a
group that holds a third of the data would be sorted by a single task.  Here the
rows are instead range-partitioned on (group, order) keys, which lets Spark's
sampled range bounds cut a large group across many tasks, and sorted within each
task.  A small table with one row per (task, group) pair gives, for every group,
how many of its rows lie in earlier tasks; the position of a row is that offset
plus its place inside the task.  The per-(task, group) table has at most
(tasks + groups) rows.

Positions are computed from `monotonically_increasing_id`, whose upper bits are the
task index.  The sorted rows are checkpointed to the session's checkpoint folder
before they are used twice: two separate range exchanges would sample their bounds
independently and could place a row in different tasks.  The checkpoint also cuts
the lineage, so a lost executor re-reads files instead of re-sorting.

The per-(task, group) table is written before the join, so that Spark broadcasts it
if it is small; otherwise it is joined with a shuffle on (task, group), which spreads
a large group over its tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.session import checkpoint_root, default_partitions, saved


def _null_safe_on(left: str, right: str, cols: list[str]) -> Column:
    return reduce(
        lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    )


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    partitions: int | None = None,
    rank_col: str = "rank",
    size_col: str = "group_rows",
) -> DataFrame:
    """Add `rank` (1-based, consecutive, ties broken arbitrarily) and `group_rows`.

    Rows are ordered by `order_cols` within each group of `group_cols`.  With no
    group columns the whole frame is one group.  Null group keys are groups of
    their own.  The order should make rows unique where row identity matters;
    rows that tie on every key are interchangeable.
    """
    n = partitions or default_partitions(df.sparkSession)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + [
        c if isinstance(c, Column) else c for c in order
    ]
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_task", F.shiftright(F.col("_pos"), 33))
    )
    checkpoint_root(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    per_task = ordered.groupBy("_task", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    per_task = per_task.select(
        "_task",
        *group_cols,
        "_first",
        F.coalesce(
            F.sum("_n").over(by_group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
        F.sum("_n").over(by_group).alias(size_col),
    )
    per_task = saved(per_task, "task-offsets")
    cond = F.col("_o._task") == F.col("_p._task")
    if group_cols:
        cond = cond & _null_safe_on("_o", "_p", group_cols)
    joined = ordered.alias("_o").join(per_task.alias("_p"), cond, "inner")
    rank = (F.col("_o._pos") - F.col("_p._first") + F.col("_p._before") + 1).cast("long")
    return joined.select(
        *[F.col(f"_o.`{c}`").alias(c) for c in df.columns],
        rank.alias(rank_col),
        F.col(f"_p.{size_col}").alias(size_col),
    )


def count_before(
    df: DataFrame, group_cols: list[str], order_cols: list[str], count_col: str, before_col: str = "before", total_col: str = "group_rows"
) -> DataFrame:
    """Add the sum of `count_col` over earlier rows of the group, and over the whole group.

    For rows that stand for several equal ones, this is where the first of them ranks,
    counted from 0.  Like `rank_within`, it sorts a large group in many tasks.
    """
    keys = [F.col(c).asc_nulls_first() for c in group_cols + order_cols]
    checkpoint_root(df.sparkSession)
    ordered = (
        df.repartitionByRange(default_partitions(df.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_task", F.shiftright(F.col("_pos"), 33))
        .checkpoint()
    )
    earlier = (Window.unboundedPreceding, -1)
    group = Window.partitionBy(*group_cols)
    per_task = ordered.groupBy("_task", *group_cols).agg(F.sum(count_col).alias("_n")).select(
        "_task", *group_cols, F.sum("_n").over(group).alias("_total"),
        F.coalesce(F.sum("_n").over(group.orderBy("_task").rowsBetween(*earlier)), F.lit(0)).alias("_offset"),
    )
    in_task = F.sum(count_col).over(Window.partitionBy("_task", *group_cols).orderBy("_pos").rowsBetween(*earlier))
    placed = ordered.withColumn("_within", F.coalesce(in_task, F.lit(0)))
    on = (F.col("_o._task") == F.col("_p._task")) & _null_safe_on("_o", "_p", group_cols)
    return placed.alias("_o").join(saved(per_task, "task-offsets").alias("_p"), on).select(
        *[F.col(f"_o.`{c}`").alias(c) for c in df.columns],
        (F.col("_offset") + F.col("_within")).alias(before_col), F.col("_total").alias(total_col),
    )
