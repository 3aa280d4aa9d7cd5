"""Mix sources to target weights by repeating or thinning their documents.

Sizes are summed per source, each source gets a target and a repetition rate, and
every document is emitted floor(rate) times, plus once more with the remaining
fraction as probability.  The draw comes from a hash of the document, so reruns
agree.  Only one row per source is joined to the documents; everything runs as
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.rows import text_key
from wattlake.operators.ranking import rank_within
from wattlake.session import saved

SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    start = F.ltrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.length(F.regexp_replace(start, f"[^{SPACE}]++[{SPACE}]*+", "w")).cast("long")


def cyclic_weights(sources: DataFrame, weights: int = 3) -> DataFrame:
    """Weigh sources 1, 2, ... `weights`, repeating, in code point order with null last."""
    ranked = rank_within(sources, [], [F.isnull("source"), F.col("source")])
    return ranked.withColumn("weight", ((F.col("rank") - 1) % weights + 1).cast("double")).drop("rank", "group_rows")


def source_targets(sources: DataFrame, max_rate: float = 3.0) -> DataFrame:
    """Add `target` and `rate` to one row per source with `source_size` and `weight`.

    Targets are in proportion to the weights and add up to the total size.  No target
    exceeds `max_rate` times its source's size; the excess goes to the other sources by
    weight, until none is above.  A source without words has target and rate 0.
    """
    limit = F.col("source_size") * F.lit(float(max_rate))
    share, capped = 0.0, None
    while True:
        over = F.col("weight") * F.lit(share) >= limit
        total, fixed, weight, n = sources.agg(
            F.sum("source_size"), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight"))), F.count_if(over)
        ).first()
        if n == capped or not weight:
            break
        capped, share = n, (float(total) - (fixed or 0.0)) / weight
    target = F.least(F.col("weight") * F.lit(share), limit)
    rate = F.when(F.col("source_size") > 0, F.least(target / F.col("source_size"), F.lit(float(max_rate)))).otherwise(0.0)
    return sources.withColumn("target", target).withColumn("rate", rate)


def copies_to_take(rate: Column, row_id: Column, text: Column, seed: int = 0) -> Column:
    """floor(rate) copies, and one more with the fraction as probability, drawn by hash."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id, text_key(text)), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def mixing_plan(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: int = 3, max_rate: float = 3.0, seed: int = 0,
) -> DataFrame:
    """One row per row of `docs`: `doc` (the row), `size`, `source_size`, `target`, `rate`, `copies`.

    Null texts have size 0.  Null sources form one source.  Rows that repeat id and
    text draw alike.  An empty table gives an empty result.
    """
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(f"`{id_col}`").alias("row_id"), F.col(f"`{text_col}`").alias("text"), F.col(f"`{source_col}`").alias("source"),
        word_count(F.col(f"`{text_col}`")).alias("size"),
    )
    sources = packed.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = saved(cyclic_weights(sources, weights), "source-sizes")
    # Written first, so that its true size decides whether the join is a broadcast.
    rates = saved(source_targets(sources, max_rate).withColumnRenamed("source", "name"), "source-rates")
    return packed.join(rates, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "doc", "size", "source_size", "target", "rate", copies_to_take(F.col("rate"), F.col("row_id"), F.col("text"), seed).alias("copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """`docs` with each row repeated or left out as `mixing_plan` says, all columns kept."""
    planned = mixing_plan(docs, **options).where("copies > 0")
    return planned.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
