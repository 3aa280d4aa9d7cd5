"""Jobs over experiment run records and saved result documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import runs
from wattlake.session import read_table, work_dir
from wattlake.sources import documents
from wattlake.sources.files import write_csv

RUNS = "experiment_runs"
DOCUMENTS = "result_documents"


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RUNS)


def successful_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful runs only."""
    return runs.successful_runs(_runs(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment: runs, mean, population std_dev, min, max, p90, p95, p99."""
    return runs.run_summary(_runs(spark, tables_dir))


def box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whisker ends and outlier count per experiment."""
    return runs.box_statistics(_runs(spark, tables_dir))


def empirical_cdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CDF points of successful run times per experiment."""
    return runs.empirical_cdf(_runs(spark, tables_dir))


def metric_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and tail percentiles per experiment in long form."""
    return runs.metric_comparison(runs.run_summary(_runs(spark, tables_dir)))


def summary_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The printable performance table, also written as CSV with display headings."""
    out = out_dir or work_dir(spark, "summary_report")
    table = runs.summary_report(_runs(spark, tables_dir)).orderBy("configuration")
    write_csv(table, out, runs.REPORT_HEADER)
    return table


def approx_run_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p95, p99 per experiment from a bounded sketch."""
    return runs.approx_percentiles(_runs(spark, tables_dir))


def run_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested result document per experiment."""
    return runs.run_documents(_runs(spark, tables_dir))


def write_run_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the result documents, one per experiment, and read them back."""
    out = out_dir or work_dir(spark, "run_documents")
    documents.write_run_documents(runs.run_documents(_runs(spark, tables_dir)), out)
    return documents.read_run_documents(spark, out)


def _document_timings(spark: SparkSession, tables_dir: str, setting_first: str = "config") -> DataFrame:
    return documents.document_timings(read_table(spark, tables_dir, DOCUMENTS), setting_first)


def read_run_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timings listed in saved result files, one row per list element."""
    return _document_timings(spark, tables_dir)


def document_cdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CDF points per experiment from saved result files."""
    t = _document_timings(spark, tables_dir).select("experiment", "execution_time")
    return runs.empirical_cdf_of(t)


SUMMARY_HEADER = ["Experiment", "Mean (s)", "Std Dev (s)", "P90 (s)", "P95 (s)", "P99 (s)", "Min (s)", "Max (s)"]


def run_analysis_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report over saved result files: summary CSV, CDF points and box-plot numbers.

    The CDF points are sorted by experiment, so that a reader of one skips the others' row
    groups; a folder for each would make as many files as there are experiments, or more.
    """
    out = out_dir or work_dir(spark, "analysis_report")
    t = _document_timings(spark, tables_dir).select("experiment", "execution_time")
    stats = runs.summary_statistics(t).select(
        "experiment",
        *[F.col(c).alias(f"{c}_s") for c in ["mean", "std_dev", "p90", "p95", "p99", "min", "max"]],
    ).orderBy("experiment")
    write_csv(stats, f"{out}/summary", SUMMARY_HEADER)
    runs.empirical_cdf_of(t).orderBy("experiment", "rank").write.mode("overwrite").parquet(f"{out}/cdf")
    runs.box_statistics_of(t).write.mode("overwrite").parquet(f"{out}/box")
    return stats


def run_history_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run times per experiment and session, next to the session before, written as CSV."""
    history = runs.run_history(_document_timings(spark, tables_dir)).orderBy("experiment", "session")
    write_csv(history, out_dir or work_dir(spark, "run_history"))
    return history


def document_performance_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chart script's performance table from saved result files, as text."""
    out = out_dir or work_dir(spark, "performance_table")
    t = _document_timings(spark, tables_dir, setting_first="parameters")
    stats = runs.summary_statistics(t.select("experiment", "execution_time"))
    setting = t.groupBy("experiment").agg(F.min("M").alias("M"), F.min("R").alias("R"))
    table = runs.format_report(stats.join(setting, "experiment", "left"), "experiment").orderBy("configuration")
    write_csv(table, out, runs.REPORT_HEADER)
    return table


# Reference SQL (DuckDB dialect) over the same tables registered as views.
_TIMINGS = "SELECT experiment, execution_time AS x FROM experiment_runs WHERE success AND execution_time IS NOT NULL"

_STATS = """count(*) AS runs, avg(x) AS mean, stddev_pop(x) AS std_dev, min(x) AS min, max(x) AS max,
  quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99"""

SUCCESSFUL_RUNS_SQL = "SELECT * FROM experiment_runs WHERE success"

RUN_SUMMARY_SQL = f"SELECT experiment, {_STATS} FROM ({_TIMINGS}) GROUP BY experiment"

BOX_STATISTICS_SQL = f"""
WITH t AS ({_TIMINGS}),
q AS (SELECT experiment, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM t GROUP BY experiment)
SELECT experiment, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM t JOIN q USING (experiment) GROUP BY experiment, q1, median, q3
"""

EMPIRICAL_CDF_SQL = f"""
SELECT experiment, row_number() OVER w AS rank, x AS execution_time,
       row_number() OVER w / count(*) OVER (PARTITION BY experiment) AS cdf
FROM ({_TIMINGS}) WINDOW w AS (PARTITION BY experiment ORDER BY x)
"""

METRIC_COMPARISON_SQL = f"""
UNPIVOT (SELECT experiment, mean, p90, p95, p99 FROM (SELECT experiment, {_STATS} FROM ({_TIMINGS}) GROUP BY experiment))
ON mean, p90, p95, p99 INTO NAME metric VALUE seconds
"""

# Two decimals, half up from the shortest decimal text of the double.
_TEXT2 = "CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2))::VARCHAR"

_REPORT_COLUMNS = ", ".join(
    _TEXT2.format(c=c) + f" AS {c}_s" for c in ["mean", "std_dev", "p90", "p95", "p99", "min", "max"]
)

SUMMARY_REPORT_SQL = f"""
SELECT s.experiment AS configuration, m.M, m.R, {_REPORT_COLUMNS}
FROM (SELECT experiment, {_STATS} FROM ({_TIMINGS}) GROUP BY experiment) s
LEFT JOIN (SELECT experiment, min(M) AS M, min(R) AS R FROM experiment_runs WHERE success GROUP BY experiment) m
USING (experiment)
"""

_DOCUMENT_TIMINGS = r"""
WITH d AS (
  SELECT file_name, regexp_extract(file_name, '([^/]*)$', 1) AS base,
         CAST(json_extract(body, '$.execution_times') AS DOUBLE[]) AS times,
         json_extract(body, '$.config.M')::INT AS cm, json_extract(body, '$.config.R')::INT AS cr,
         json_extract(body, '$.parameters.M')::INT AS pm, json_extract(body, '$.parameters.R')::INT AS pr
  FROM result_documents),
timings AS (
  SELECT file_name, regexp_extract(base, '^(.*)_results\.json$', 1) AS experiment, (i - 1)::INT AS position,
         times[i] AS execution_time, cm, cr, pm, pr
  FROM (SELECT *, unnest(generate_series(1, len(times))) AS i FROM d
        WHERE base LIKE '%_results.json' AND base <> 'all_experiments_results.json' AND times IS NOT NULL))
"""

READ_RUN_DOCUMENTS_SQL = (
    _DOCUMENT_TIMINGS
    + "SELECT file_name, experiment, position, execution_time, coalesce(cm, pm) AS M, coalesce(cr, pr) AS R FROM timings"
)

RUN_HISTORY_REPORT_SQL = (
    _DOCUMENT_TIMINGS
    + """, f AS (SELECT experiment, regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS session, coalesce(cm, pm) AS M, coalesce(cr, pr) AS R,
                count(*) AS runs, avg(execution_time) AS mean_s, quantile_cont(execution_time, 0.95) AS p95_s
         FROM timings GROUP BY ALL)
SELECT *, lag(session) OVER w AS previous_session, mean_s / nullif(lag(mean_s) OVER w, 0) AS ratio
FROM f WINDOW w AS (PARTITION BY experiment ORDER BY session)"""
)

DOCUMENT_CDF_SQL = (
    _DOCUMENT_TIMINGS
    + """SELECT experiment, row_number() OVER w AS rank, execution_time,
       row_number() OVER w / count(*) OVER (PARTITION BY experiment) AS cdf
FROM timings WINDOW w AS (PARTITION BY experiment ORDER BY execution_time)"""
)

RUN_ANALYSIS_REPORT_SQL = (
    _DOCUMENT_TIMINGS
    + """SELECT experiment, avg(execution_time) AS mean_s, stddev_pop(execution_time) AS std_dev_s,
       quantile_cont(execution_time, 0.9) AS p90_s, quantile_cont(execution_time, 0.95) AS p95_s,
       quantile_cont(execution_time, 0.99) AS p99_s, min(execution_time) AS min_s, max(execution_time) AS max_s
FROM timings GROUP BY experiment"""
)

DOCUMENT_PERFORMANCE_TABLE_SQL = (
    _DOCUMENT_TIMINGS
    + f"""SELECT experiment AS configuration, M, R, {_REPORT_COLUMNS} FROM (
  SELECT experiment, min(coalesce(pm, cm)) AS M, min(coalesce(pr, cr)) AS R, {_STATS}
  FROM (SELECT *, execution_time AS x FROM timings) GROUP BY experiment)"""
)
