"""Physical plans: pushed filters, pruned scans, no Python in the analytics."""

from __future__ import annotations

import os

import pytest

from wattlake.operators import energy, layout


@pytest.fixture()
def readings(spark, sf_mid):
    return spark.read.parquet(os.path.join(sf_mid, "shard_readings.parquet"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_filter_and_columns_reach_the_scan(readings):
    plan = _plan(energy.average_load_per_plug(readings))
    assert "EqualTo(property,1)" in plan
    assert "ReadSchema: struct<value:double,property:int,plug_id:bigint,household_id:bigint,house_id:bigint>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_work_scan_reads_no_timestamp(readings):
    plan = _plan(energy.total_work_per_house(readings))
    assert "EqualTo(property,0)" in plan and "timestamp" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_only_repeated_ids_are_compared(readings):
    plan = _plan(layout.cross_shard_duplicates(readings))
    assert "LeftSemi" in plan and plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_resharding_shuffles_and_sorts_once(readings):
    plan = _plan(layout.reshard_by_hash(readings))
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("+- Sort [") == 1


def test_split_reads_checkpointed_ranges_and_broadcasts_offsets(readings):
    # The rows come from the checkpoint of the range-partitioned sort; the only
    # window runs over the per-task table on the broadcast side of the join.
    plan = _plan(layout.split_contiguous(readings, ["id", "shard"]))
    assert "ExistingRDD" in plan and "BroadcastHashJoin" in plan
    data_side = plan.split("BroadcastExchange")[0]
    assert "Window" not in data_side
