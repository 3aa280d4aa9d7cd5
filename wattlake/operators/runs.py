"""Statistics of benchmark run timings.

A run is one timed iteration of an experiment (one partition setting).  Only
successful runs with a time enter the statistics.  Every statistic is computed
per group (the experiment by default) over a value column, with:

* population standard deviation (divide by n);
* percentiles by linear interpolation between closest ranks: with sorted values
  x_0 .. x_{n-1} and h = (n - 1) * p / 100, x_floor(h) + (h - floor(h)) * (x_ceil(h) - x_floor(h));
* empirical CDF points i / n with distinct ranks for tied values.

Exact percentiles need the value at a given rank.  Equal values are counted first, so
that ties, however many, are one row; `count_before` then ranks the distinct values in
many tasks, and the values at the wanted ranks are picked by a partial aggregation.  No
group is ever held by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.joins import lookup_join
from wattlake.operators.ranking import count_before
from wattlake.schema import RUN_SCHEMA, SUMMARY_FIELDS
from wattlake.session import default_partitions

SUMMARY_PERCENTILES = (90, 95, 99)
BOX_PERCENTILES = (25, 50, 75)
TIE_ROWS = 10_000


def successful_runs(runs: DataFrame) -> DataFrame:
    """Runs whose `success` is true; repeated rows stay."""
    return runs.where(F.col("success"))


def timings(runs: DataFrame, group: str = "experiment", value: str = "execution_time") -> DataFrame:
    """(group, value) of successful runs that have a time."""
    return successful_runs(runs).where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias(value))


def _counted(values: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value, _c, _before, _n): each distinct value, how often it occurs, and how many are smaller."""
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    return count_before(counts, [group], [value], "_c", "_before", "_n")


def _at_rank_exprs(percentiles, value: str) -> list[Column]:
    """Aggregates picking the values at floor(h) and ceil(h) for each percentile."""
    out = []
    for p in percentiles:
        h = (F.col("_n") - 1) * F.lit(p) / F.lit(100.0)
        for name, at in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            here = (F.col("_before") <= at) & (at < F.col("_before") + F.col("_c"))
            out.append(F.max(F.when(here, F.col(value))).alias(f"_{name}{p}"))
        out.append(F.max(h - F.floor(h)).alias(f"_fr{p}"))
    return out


def _interpolated(p: int) -> Column:
    lo, hi, fr = F.col(f"_lo{p}"), F.col(f"_hi{p}"), F.col(f"_fr{p}")
    return lo + fr * (hi - lo)


def percentiles(values: DataFrame, group: str, value: str, ps: tuple[int, ...], prefix: str = "p") -> DataFrame:
    """(group, n, prefix<p> ...) exact linear-interpolation percentiles per group."""
    agg = _counted(values, group, value).groupBy(group).agg(F.max("_n").alias("n"), *_at_rank_exprs(ps, value))
    return agg.select(group, "n", *[_interpolated(p).alias(f"{prefix}{p}") for p in ps])


def summary_statistics(values: DataFrame, group: str = "experiment", value: str = "execution_time") -> DataFrame:
    """(group, runs, mean, std_dev, min, max, p90, p95, p99) over the given values."""
    x = F.col(value)
    moments = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("runs"), F.avg(x).alias("mean"), F.stddev_pop(x).alias("std_dev"), F.min(x).alias("min"), F.max(x).alias("max")
    )
    ranked = percentiles(values, group, value, SUMMARY_PERCENTILES).withColumnRenamed(group, "_group").drop("n")
    return moments.join(ranked, F.col(group).eqNullSafe(F.col("_group"))).select(
        group, F.col("runs").cast("long"), "mean", "std_dev", "min", "max", *[f"p{p}" for p in SUMMARY_PERCENTILES]
    )


def run_summary(runs: DataFrame, group: str = "experiment", value: str = "execution_time") -> DataFrame:
    """Per experiment with timings: runs, mean, std_dev, min, max, p90, p95, p99."""
    return summary_statistics(timings(runs, group, value), group, value)


def box_statistics_of(values: DataFrame, group: str = "experiment", value: str = "execution_time") -> DataFrame:
    """(group, q1, median, q3, whisker_low, whisker_high, outliers).

    Whiskers reach the furthest values within 1.5 IQR of the box; outliers are the
    values outside those fences.
    """
    counted = _counted(values, group, value)
    quart = counted.groupBy(group).agg(*_at_rank_exprs(BOX_PERCENTILES, value)).select(
        group,
        _interpolated(25).alias("q1"),
        _interpolated(50).alias("median"),
        _interpolated(75).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("*", (F.col("q1") - 1.5 * iqr).alias("_low"), (F.col("q3") + 1.5 * iqr).alias("_high"))
    x = F.col(value)
    inside = (x >= F.col("_low")) & (x <= F.col("_high"))
    return (
        lookup_join(counted.select(group, value, "_c"), fences, [group])
        .groupBy(group, "q1", "median", "q3")
        .agg(
            F.min(F.when(x >= F.col("_low"), x)).alias("whisker_low"),
            F.max(F.when(x <= F.col("_high"), x)).alias("whisker_high"),
            F.sum(F.when(inside, 0).otherwise(F.col("_c"))).cast("long").alias("outliers"),
        )
    )


def box_statistics(runs: DataFrame, group: str = "experiment", value: str = "execution_time") -> DataFrame:
    return box_statistics_of(timings(runs, group, value), group, value)


def empirical_cdf_of(values: DataFrame, group: str = "experiment", value: str = "execution_time") -> DataFrame:
    """(group, rank, value, cdf): the i-th smallest of n values gets i / n.

    A value that occurs very often is written out by many tasks, TIE_ROWS ranks at a time.
    """
    start, last = F.col("_start"), F.col("_before") + F.col("_c")
    stretches = _counted(values, group, value).select("*", F.explode(F.sequence(F.col("_before") + 1, last, F.lit(TIE_ROWS))).alias("_start"))
    ranks = F.sequence(start, F.least(start + TIE_ROWS - 1, last))
    return stretches.repartition(default_partitions(values.sparkSession)).select(group, F.explode(ranks).alias("rank"), value, "_n").select(
        group, "rank", value, (F.col("rank") / F.col("_n")).cast("double").alias("cdf")
    )


def empirical_cdf(runs: DataFrame, group: str = "experiment", value: str = "execution_time") -> DataFrame:
    return empirical_cdf_of(timings(runs, group, value), group, value)


def run_history(timings: DataFrame) -> DataFrame:
    """Per result file its run times, and how their mean changed since the experiment's previous session.

    `timings` has file_name, experiment, execution_time, M and R.  A session is the file's
    folder; sessions follow each other in text order.
    """
    files = timings.groupBy("file_name", "experiment", "M", "R").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("execution_time").alias("mean_s")
    )
    p95 = percentiles(timings, "file_name", "execution_time", (95,)).select("file_name", F.col("p95").alias("p95_s"))
    sessions = files.join(p95, "file_name").withColumn("session", F.regexp_extract("file_name", "^(.*)/[^/]*$", 1))
    before = Window.partitionBy("experiment").orderBy("session")
    return sessions.select(
        "experiment", "session", "M", "R", "runs", "mean_s", "p95_s", F.lag("session").over(before).alias("previous_session"),
        F.try_divide("mean_s", F.lag("mean_s").over(before)).alias("ratio"),
    )


def metric_comparison(summary: DataFrame, group: str = "experiment") -> DataFrame:
    """Long form (group, metric, seconds) of mean, p90, p95 and p99."""
    return summary.unpivot([group], ["mean", "p90", "p95", "p99"], "metric", "seconds")


def two_decimals(col: Column) -> Column:
    """Text with exactly two decimals, half up from the shortest decimal form."""
    return F.format_string("%.2f", col)


def partition_setting(runs: DataFrame, group: str = "experiment") -> DataFrame:
    """(group, M, R): the smallest M and R among the successful runs of each group."""
    return successful_runs(runs).groupBy(group).agg(F.min("M").alias("M"), F.min("R").alias("R"))


def summary_report(runs: DataFrame, group: str = "experiment") -> DataFrame:
    """The printable table: configuration, M, R and seven statistics as text."""
    summary = run_summary(runs, group)
    return format_report(summary.join(partition_setting(runs, group), group, "left"), group)


def format_report(stats: DataFrame, group: str) -> DataFrame:
    """configuration, M, R, mean_s, std_dev_s, p90_s, p95_s, p99_s, min_s, max_s as text."""
    order = ["mean", "std_dev", "p90", "p95", "p99", "min", "max"]
    return stats.select(
        F.col(group).alias("configuration"),
        F.col("M").cast("int"),
        F.col("R").cast("int"),
        *[two_decimals(F.col(c)).alias(f"{c}_s") for c in order],
    )


REPORT_HEADER = ["Configuration", "M", "R", "Mean (s)", "Std Dev (s)", "P90 (s)", "P95 (s)", "P99 (s)", "Min (s)", "Max (s)"]


def approx_percentiles(
    runs: DataFrame, group: str = "experiment", value: str = "execution_time", accuracy: int = 10000
) -> DataFrame:
    """(group, runs, p50, p90, p95, p99) from a mergeable quantile sketch.

    Each value is one of the group's timings whose rank is within n / accuracy of
    the exact rank; memory per group is bounded by the sketch, not by n.
    """
    t = timings(runs, group, value)
    q = F.percentile_approx(F.col(value), [0.5, 0.9, 0.95, 0.99], accuracy)
    return t.groupBy(group).agg(F.count(F.lit(1)).alias("runs"), q.alias("_q")).select(
        group,
        F.col("runs").cast("long"),
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p95", "p99"])],
    )


_RUN_FIELDS = [f.name for f in RUN_SCHEMA.fields]


def run_documents(runs: DataFrame, group: str = "experiment") -> DataFrame:
    """One document row per experiment: config, execution_times, detailed_results, summary.

    Runs are ordered by iteration, then execution_time (nulls last), then error.
    Experiments whose runs all failed get a null summary and null M and R.
    """
    keyed = F.struct(
        F.col("iteration").alias("_k1"),
        F.col("execution_time").isNull().alias("_k2"),
        F.col("execution_time").alias("_k3"),
        F.col("error").alias("_k4"),
        *[F.col(c) for c in _RUN_FIELDS],
    )
    nested = runs.groupBy(group).agg(
        F.sort_array(F.collect_list(keyed)).alias("_runs"),
        F.min(F.when(F.col("success"), F.col("M"))).alias("_M"),
        F.min(F.when(F.col("success"), F.col("R"))).alias("_R"),
    )
    docs = nested.select(
        F.col(group).alias("experiment"),
        F.struct(F.col("_M").alias("M"), F.col("_R").alias("R"), F.col(group).alias("name")).alias("config"),
        F.transform(
            F.filter("_runs", lambda r: r["success"] & r["execution_time"].isNotNull()),
            lambda r: r["execution_time"],
        ).alias("execution_times"),
        F.transform("_runs", lambda r: F.struct(*[r[c].alias(c) for c in _RUN_FIELDS])).alias("detailed_results"),
    )
    summary = run_summary(runs, group).select(
        F.col(group).alias("experiment"), F.struct(*[F.col(c) for c in SUMMARY_FIELDS]).alias("summary")
    )
    return docs.join(summary, "experiment", "left")
