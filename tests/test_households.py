"""Forecasts, unusual load and meter health against reference SQL and small cases."""

from __future__ import annotations

import os

import pytest
from helpers import duckdb_rows, first_difference, same_rows, spark_rows

from wattlake.operators import households
from wattlake.plans import households as jobs
from wattlake.schema import READING_SCHEMA


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["load_forecast", "load_outliers", "plug_health_report"])
def test_job_matches_reference_sql(spark, data_root, scale, job):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    got = spark_rows(getattr(jobs, job)(spark, tables))
    want = duckdb_rows(getattr(jobs, f"{job.upper()}_SQL"), tables, ["shard_readings"])
    assert same_rows(got, want), first_difference(got, want)


def readings(spark, rows):
    """Rows of (timestamp, value, property, plug_id) in one household."""
    return spark.createDataFrame([(i, t, v, p, plug, 0, 0) for i, (t, v, p, plug) in enumerate(rows)], READING_SCHEMA)


def test_health_across_midnight_and_without_times(spark):
    day = 86400
    rows = [(day - 10, 5.0, 0, 1), (day + 10, 2.0, 0, 1), (day + 10, None, 0, 1), (day + 30, 3.0, 1, 1), (3 * day, 1.0, 0, 1), (None, 9.0, 0, 1),
            (None, 1.0, 0, 2), (3 * day + 7, 1.0, 1, None)]
    got = {r.plug_id: tuple(r)[3:] for r in households.plug_health(readings(spark, rows)).collect()}
    assert got == {
        1: (6, 1, day - 10, 3 * day, 7, 2 * day - 30, day + 30, 2), 2: (1, 0, None, None, None, None, None, 0),
        None: (1, 0, 3 * day + 7, 3 * day + 7, 0, None, None, 0)}


def test_forecast_uses_the_same_hour_of_earlier_days(spark):
    day, hour = 86400, 3600
    rows = [(2 * hour, 10.0, 1, 1), (2 * hour + 5, 30.0, 1, 1), (day + 2 * hour, 40.0, 1, 1), (2 * day, 6.0, 1, 1), (2 * day, 2.0, 1, 2)]
    got = {r.hour_start: tuple(r)[2:] for r in households.load_forecast(readings(spark, rows)).collect()}
    assert got == {4 * hour: (None, 20.0, None), day + 4 * hour: (None, 40.0, None), 2 * day + 2 * hour: (30.0, 19.0, None)}


def test_no_readings(spark):
    none = spark.createDataFrame([], READING_SCHEMA)
    for analysis in (households.load_forecast, households.load_outliers, households.plug_health):
        assert analysis(none).count() == 0
