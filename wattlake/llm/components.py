"""Connected components of a link table, by alternating star contractions.

Each round links every node's larger neighbours to its smallest neighbour, then
every node's smaller neighbours to the smallest of them, until each component is
a star around its smallest node.  A round is two minimum aggregations, reduced
before their shuffle, and two joins.  The minima are written before they are joined:
few of them are broadcast, and many are shuffled in a join that adaptive execution can
split, so a node with very many links never gathers in one task.  The number of rounds
grows with the logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.session import checkpoint_root, saved


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    least = saved(least, "least-neighbours")
    return both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _link_smaller(links: DataFrame) -> DataFrame:
    links = links.checkpoint()
    least = saved(links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), "m"), "least-neighbours")
    others = links.join(least, F.col("a") == F.col("n")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For `links` (a, b), one row (node, root) per linked node; root is the smallest node reachable.

    Links may repeat, point either way or join a node to itself.  Rows with a null
    are left out.  No links give an empty result.
    """
    checkpoint_root(links.sparkSession)
    links = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        links = _link_smaller(_link_larger(links)).checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
