"""Storage statistics, placement, duplicates and the store sinks."""

from __future__ import annotations

import pytest
from helpers import duckdb_rows, same_rows, spark_rows
from pyspark.sql import functions as F
from wattlake.operators import layout
from wattlake.plans import storage as jobs
from wattlake.schema import STORE_SCHEMA
from wattlake.session import input_splits

# Made-up store rows: id 1 in two shards with equal content, id 2 in two shards with
# different values, a null house, and shard 3 left empty.
ROWS = [
    (1, 10, 1.0, 1, 0, 0, 0, 0),
    (1, 10, 1.0, 1, 0, 0, 0, 2),
    (2, 11, 2.0, 0, 0, 0, 1, 1),
    (2, 11, 9.0, 0, 0, 0, 1, 4),
    (3, 12, None, 1, 0, 0, None, 0),
    (4, 13, 4.0, 0, 1, 0, 0, 0),
]


@pytest.fixture()
def store(spark):
    return spark.createDataFrame(ROWS, STORE_SCHEMA)


def test_cross_shard_duplicates(store):
    got = sorted((r.id, r.copies, r.shards, r.same_content) for r in layout.cross_shard_duplicates(store).collect())
    assert got == [(1, 2, [0, 2], True), (2, 2, [1, 4], False)]


@pytest.mark.parametrize(
    "name",
    ["storage_statistics", "shard_statistics", "house_distribution", "table_statistics", "labelled_counts",
     "cross_shard_duplicates", "assign_shards", "reshard_by_hash", "split_contiguous", "read_shards", "union_shards"],
)
def test_matches_reference_sql(spark, sf_mid, name):
    got = spark_rows(getattr(jobs, name)(spark, sf_mid))
    want = duckdb_rows(getattr(jobs, name.upper() + "_SQL"), sf_mid, ["shard_readings"])
    assert same_rows(got, want)


def test_read_shards_with_input_partitions_keeps_the_rows(spark, sf_mid):
    plain = jobs.read_shards(spark, sf_mid)
    spread_out = jobs.read_shards(spark, sf_mid, input_partitions=7)
    assert spread_out.rdd.getNumPartitions() == 7
    assert spread_out.exceptAll(plain).count() == 0 and plain.exceptAll(spread_out).count() == 0


def test_duplicates_name_every_shard(spark):

    rows = [(1, 1, 1.0, 1, 0, 0, 0, s) for s in (63, 3)] + [(2, 1, float(s), 1, 0, 0, 0, s) for s in (70, 64)] + [(3, 1, None, 1, 0, 0, 0, 0)]
    got = {r.id: (r.copies, r.shards, r.same_content) for r in layout.cross_shard_duplicates(spark.createDataFrame(rows, STORE_SCHEMA)).collect()}
    assert got == {1: (2, [3, 63], True), 2: (2, [64, 70], False)}


def test_an_empty_store_can_be_split_and_resharded(spark, tmp_out):

    spark.createDataFrame([], STORE_SCHEMA).write.parquet(f"{tmp_out}/shard_readings.parquet")
    assert jobs.split_contiguous(spark, tmp_out, f"{tmp_out}/a").count() == jobs.reshard_by_hash(spark, tmp_out, f"{tmp_out}/b").count() == 0


def test_input_partitions_shuffle_only_inputs_with_fewer_splits(spark):
    rows = spark.range(0, 100, 1, 8)
    for m, shuffled in ((4, False), (20, True)):
        frame = layout.with_parallelism(rows, m)
        assert frame.rdd.getNumPartitions() == m
        assert ("Exchange" in frame._jdf.queryExecution().executedPlan().toString()) == shuffled
        assert sorted(r.id for r in frame.collect()) == list(range(100))


def test_large_tables_are_read_in_the_splits_asked_for(spark, tmp_out):
    spark.range(0, 3_000_000, 1, 1).select(F.rand(1).alias("x")).write.parquet(f"{tmp_out}/rows")
    with input_splits(spark, 12):
        frame = layout.with_parallelism(spark.read.parquet(f"{tmp_out}/rows"), 12)
        assert frame.rdd.getNumPartitions() == 12
        assert "Exchange" not in frame._jdf.queryExecution().executedPlan().toString()
        assert frame.count() == 3_000_000
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
