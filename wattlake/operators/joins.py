"""Joins against per-group tables that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattlake.session import saved


def lookup_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join `big` to a per-key table that is written first, so that its size is known.

    Spark broadcasts it below `spark.sql.autoBroadcastJoinThreshold`.  Above, the join is a
    shuffle join, where adaptive execution splits a key that holds a large share of `big`.
    """
    return big.join(saved(small, "lookup"), on, how)
