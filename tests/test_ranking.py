"""Positions within ordered groups agree with a window, also for a very large group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from wattlake.operators.layout import split_contiguous
from wattlake.operators.ranking import rank_within


def _skewed(spark):
    base = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 != 0, F.lit("hot")).otherwise((F.col("id") % 17).cast("string")).alias("g"),
        (F.col("id") * 7919 % 1000).alias("x"),
        "id",
    )
    nulls = spark.createDataFrame([(None, 5, 10**6), (None, 1, 10**6 + 1)], base.schema)
    return base.unionByName(nulls).groupBy("g", "x", "id").count().drop("count")


def test_rank_matches_window_with_a_hot_group(spark):
    df = _skewed(spark)
    got = rank_within(df, ["g"], ["x", "id"], partitions=16).select("g", "x", "id", "rank", "group_rows")
    w = Window.partitionBy("g").orderBy("x", "id")
    want = df.select("g", "x", "id", F.row_number().over(w).alias("rank"), F.count("*").over(Window.partitionBy("g")).alias("group_rows"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_hot_group_is_spread_over_tasks(spark):
    df = _skewed(spark)
    ranked = rank_within(df, ["g"], ["x", "id"], partitions=16)
    tasks = ranked.where(F.col("g") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1


def test_split_sizes_follow_the_remainder_rule(spark):
    def sizes(n):
        df = spark.range(n).select(F.col("id"))
        parts = {r.part: r["count"] for r in split_contiguous(df, ["id"], 5).groupBy("part").count().collect()}
        return [parts.get(k, 0) for k in range(1, 6)]

    assert sizes(10) == [2, 2, 2, 2, 2]
    assert sizes(13) == [2, 2, 2, 2, 5]
    assert sizes(3) == [0, 0, 0, 0, 3]


def test_split_parts_are_contiguous(spark):
    df = spark.range(1003).select((F.col("id") * 37 % 1003).alias("id"))
    parts = split_contiguous(df, ["id"], 5).groupBy("part").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    bounds = sorted((r.part, r.lo, r.hi) for r in parts.collect())
    assert [b[0] for b in bounds] == [1, 2, 3, 4, 5]
    assert all(bounds[i][2] + 1 == bounds[i + 1][1] for i in range(4))


def test_shuffle_path_beyond_the_broadcast_limit(spark):
    from wattlake.operators import joins

    df = _skewed(spark)
    small = spark.createDataFrame([("hot", 1), ("3", 2)], "g string, w int")
    want = {tuple(r) for r in rank_within(df, ["g"], ["x", "id"], partitions=16).select("g", "x", "id", "rank").collect()}
    counts = sorted(map(tuple, joins.lookup_join(df, small, ["g"]).groupBy("w").count().collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        ranked = rank_within(df, ["g"], ["x", "id"], partitions=16)
        assert "SortMergeJoin" in ranked._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in ranked.select("g", "x", "id", "rank").collect()} == want
        assert sorted(map(tuple, joins.lookup_join(df, small, ["g"]).groupBy("w").count().collect())) == counts
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
