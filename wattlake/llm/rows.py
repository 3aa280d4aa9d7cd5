"""Text normalisation shared by the operators, and applying decisions to whole rows."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.session import checkpoint_root


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def text_key(text: Column) -> Column:
    """64-bit hash that, with the id, tells the rows of a corpus apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_decided(docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of `docs` whose decision has `kept` set, with all their columns.

    `decisions` holds one row per row of `docs`: `row_id`, `text_key` and `kept`.
    Ids may be null or repeated, so rows are matched on id and text; where several
    rows share both and one of them is kept, one row comes back.  The texts are
    shuffled once; the decisions carry no text.
    """
    checkpoint_root(docs.sparkSession)
    keys = (
        decisions.groupBy("row_id", "text_key")
        .agg(F.count_if("kept").alias("stay"), F.count(F.lit(1)).alias("rows"))
        .where("stay > 0")
        .checkpoint()
    )
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(f"`{id_col}`").alias("row_id"),
        text_key(F.col(f"`{text_col}`")).alias("text_key"),
    )

    def matched(some: DataFrame) -> DataFrame:
        k = some.select(F.col("row_id").alias("k_id"), F.col("text_key").alias("k_text"))
        return packed.join(k, (F.col("text_key") == F.col("k_text")) & F.col("row_id").eqNullSafe(F.col("k_id")))

    kept = matched(keys.where("rows = stay")).select("doc")
    partly = keys.where("rows > stay")
    if not partly.isEmpty():
        kept = kept.unionByName(matched(partly).dropDuplicates(["row_id", "text_key"]).select("doc"))
    return kept.select("doc.*")
