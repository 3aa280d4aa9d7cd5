"""Run statistics on a small made-up timing table and against reference SQL."""

from __future__ import annotations

import json
import pathlib

import pytest
from helpers import duckdb_rows, same_rows, spark_rows
from pyspark.sql import functions as F

from wattlake.operators import runs
from wattlake.plans import runs as jobs
from wattlake.schema import RUN_SCHEMA

TIMES = [1, 2, 2, 3, 4, 5, 6, 7, 8, 30]


@pytest.fixture()
def timing_runs(spark):
    ok = [("a", i + 1, float(t), 15, 1, 10, 2, True, None) for i, t in enumerate(TIMES)]
    failed = [("a", 11, None, None, None, None, None, False, "boom"), ("b", 1, None, None, None, None, None, False, "x")]
    return spark.createDataFrame(ok + failed, RUN_SCHEMA)


def test_run_summary(timing_runs):
    rows = runs.run_summary(timing_runs).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.experiment, r.runs, r.min, r.max) == ("a", 10, 1.0, 30.0)
    assert r.mean == pytest.approx(6.8) and r.std_dev == pytest.approx(8.034924, abs=1e-6)
    assert (r.p90, r.p95, r.p99) == (pytest.approx(10.2), pytest.approx(20.1), pytest.approx(28.02))


def test_box_statistics(timing_runs):
    r = runs.box_statistics(timing_runs).collect()[0]
    assert (r.q1, r.median, r.q3) == (pytest.approx(2.25), pytest.approx(4.5), pytest.approx(6.75))
    assert (r.whisker_low, r.whisker_high, r.outliers) == (1.0, 8.0, 1)


def test_empirical_cdf_gives_ties_distinct_ranks(timing_runs):
    rows = sorted((r.rank, r.execution_time, r.cdf) for r in runs.empirical_cdf(timing_runs).collect())
    assert [round(c, 6) for _, _, c in rows] == [round(0.1 * i, 6) for i in range(1, 11)]
    assert rows[1][1] == rows[2][1] == 2.0


def test_summary_report_text(timing_runs):
    r = runs.summary_report(timing_runs).collect()[0]
    assert (r.configuration, r.M, r.R, r.mean_s, r.p99_s, r.max_s) == ("a", 10, 2, "6.80", "28.02", "30.00")
    assert runs.two_decimals is not None


def test_two_decimals_round_half_up(spark):
    from pyspark.sql import functions as F

    got = spark.createDataFrame([(0.125,), (2.675,), (1234.5,)], "x double").select(runs.two_decimals(F.col("x")))
    assert [r[0] for r in got.collect()] == ["0.13", "2.68", "1234.50"]


def test_run_documents(timing_runs):
    docs = {r.experiment: r for r in runs.run_documents(timing_runs).collect()}
    assert docs["a"].execution_times == [float(t) for t in TIMES]
    assert len(docs["a"].detailed_results) == 11 and docs["a"].config.M == 10
    assert docs["b"].summary is None and docs["b"].config.M is None and docs["b"].execution_times == []


def test_write_and_read_documents(spark, timing_runs, tmp_out):
    from wattlake.sources.documents import read_combined_documents, read_run_documents, write_run_documents

    docs = runs.run_documents(timing_runs)
    write_run_documents(docs, f"{tmp_out}/docs")
    write_run_documents(docs, f"{tmp_out}/docs")
    for back in (read_run_documents(spark, f"{tmp_out}/docs"), read_combined_documents(spark, f"{tmp_out}/docs")):
        assert back.select(*docs.columns).exceptAll(docs).count() == 0 and back.count() == 2


def test_approx_percentiles_within_rank_error(spark):
    from pyspark.sql import functions as F

    n = 20000
    df = spark.range(n).select(
        F.lit("big").alias("experiment"), F.lit(1).alias("iteration"), (F.col("id") * 7 % n).cast("double").alias("execution_time"),
        F.lit(None).cast("long").alias("load_count"), F.lit(None).cast("long").alias("work_count"),
        F.lit(1).alias("M"), F.lit(1).alias("R"), F.lit(True).alias("success"), F.lit(None).cast("string").alias("error"),
    )
    r = runs.approx_percentiles(df).collect()[0]
    assert r.runs == n
    for p, v in [(50, r.p50), (90, r.p90), (95, r.p95), (99, r.p99)]:
        import math

        assert abs((v + 1) - math.ceil(p / 100 * n)) <= 0.001 * n + 1


@pytest.mark.parametrize(
    "name",
    ["successful_runs", "run_summary", "box_statistics", "empirical_cdf", "metric_comparison", "summary_report",
     "read_run_documents", "document_cdf", "run_analysis_report", "document_performance_table"],
)
def test_matches_reference_sql(spark, sf_mid, name):
    got = spark_rows(getattr(jobs, name)(spark, sf_mid))
    want = duckdb_rows(getattr(jobs, name.upper() + "_SQL"), sf_mid, ["experiment_runs", "result_documents"])
    assert same_rows(got, want)


def test_ties_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(runs, "TIE_ROWS", 100)
    same = spark.range(5000).selectExpr("'hot' AS experiment", "0.25D AS execution_time")
    cdf = runs.empirical_cdf_of(same)
    assert cdf.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(r.rank for r in cdf.collect()) == list(range(1, 5001))
    got = runs.summary_statistics(same).first()
    assert (got.runs, got.mean, got.p90, got.p99) == (5000, 0.25, 0.25, 0.25)
    assert runs.box_statistics_of(same).first().outliers == 0


def test_cdf_files_do_not_grow_with_experiments(spark, tmp_out):
    # Made-up result documents of 60 experiments.
    docs = [(f"results/a/e{i:02d}_results.json", json.dumps({"config": {"M": 1, "R": 1}, "execution_times": [2.0, 1.0 + i]})) for i in range(60)]
    spark.createDataFrame(docs, "file_name string, body string").write.parquet(f"{tmp_out}/result_documents.parquet")
    jobs.run_analysis_report(spark, tmp_out, f"{tmp_out}/report")
    files = list(pathlib.Path(tmp_out, "report", "cdf").rglob("*.parquet"))
    assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = spark.read.parquet(f"{tmp_out}/report/cdf").select("experiment", "rank", "execution_time", "cdf")
    want = jobs.document_cdf(spark, tmp_out).select(*found.columns)
    assert found.count() == 120 and found.exceptAll(want).count() == 0
