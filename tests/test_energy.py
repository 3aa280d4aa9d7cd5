"""Energy analytics: hand-made edge readings and DuckDB reference SQL."""

from __future__ import annotations

import pytest
from helpers import duckdb_rows, same_rows, spark_rows

from wattlake.operators import energy
from wattlake.plans import energy as energy_jobs
from wattlake.schema import READING_SCHEMA

# Small readings that cover nulls, a counter reset, a shared plug number in two
# households, a house with load only, an unknown property and an all-null group.
EDGE_ROWS = [
    (1, 100, 10.0, 1, 0, 0, 0),
    (2, 101, 20.0, 1, 0, 0, 0),
    (3, 102, None, 1, 0, 0, 0),
    (4, 100, 40.0, 1, 0, 1, 0),
    (5, 100, 5.0, 0, 0, 0, 0),
    (6, 200, 7.0, 0, 0, 0, 0),
    (7, 300, 1.0, 0, 0, 0, 0),
    (8, 100, 2.5, 0, 0, 1, 0),
    (9, 100, 60.0, 1, 0, 0, 1),
    (10, 100, 99.0, 2, 0, 0, 1),
    (11, 100, None, 0, 0, 0, 2),
    (12, 100, 3.0, 1, None, 0, None),
    (13, 100, 4.0, 0, None, None, None),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, READING_SCHEMA)


def test_average_load(edge):
    got = set(spark_rows(energy.average_load_per_plug(edge)))
    assert got == {(0, 0, 0, 15.0), (0, 1, 0, 40.0), (1, 0, 0, 60.0), (None, 0, None, 3.0)}


def test_latest_work(edge):
    got = set(spark_rows(energy.latest_work_per_plug(edge)))
    assert got == {(0, 0, 0, 7.0, 300), (0, 1, 0, 2.5, 100), (2, 0, 0, None, 100), (None, None, None, 4.0, 100)}


def test_total_work(edge):
    got = set(spark_rows(energy.total_work_per_house(edge)))
    assert got == {(0, 9.5), (2, None), (None, 4.0)}


def test_dataset_counts(edge):
    assert spark_rows(energy.dataset_counts(edge)) == [(13, 4, 3)]


def test_filter_measurement(edge):
    ids = sorted(r.id for r in energy.filter_measurement(edge, 0).collect())
    assert ids == [5, 6, 7, 8, 11, 13]


@pytest.mark.parametrize(
    "job,sql",
    [
        (energy_jobs.average_load_per_plug, energy_jobs.AVERAGE_LOAD_PER_PLUG_SQL),
        (energy_jobs.latest_work_per_plug, energy_jobs.LATEST_WORK_PER_PLUG_SQL),
        (energy_jobs.total_work_per_house, energy_jobs.TOTAL_WORK_PER_HOUSE_SQL),
        (energy_jobs.dataset_counts, energy_jobs.DATASET_COUNTS_SQL),
        (energy_jobs.filter_measurement, energy_jobs.FILTER_MEASUREMENT_SQL),
    ],
)
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert same_rows(spark_rows(job(spark, sf_mid)), duckdb_rows(sql, sf_mid, ["shard_readings"]))


def test_reports_are_sorted_and_round_trip(spark, sf_mid, tmp_out):
    out = f"{tmp_out}/load"
    got = energy_jobs.average_load_report(spark, sf_mid, out)
    rows = got.collect()
    keys = [tuple(-1 if v is None else v for v in (r.house_id, r.household_id, r.plug_id)) for r in rows]
    assert keys == sorted(keys)
    assert same_rows(spark_rows(got), duckdb_rows(energy_jobs.AVERAGE_LOAD_PER_PLUG_SQL, sf_mid, ["shard_readings"]))
    import glob

    for path in glob.glob(f"{out}/part-*.csv"):
        with open(path, encoding="utf-8") as fh:
            assert fh.readline().strip() == "house_id,household_id,plug_id,average_load"


def test_daily_energy_across_days_resets_and_copies(spark):
    # Made-up counters of one plug: 5, 7, a reset to 1, then 4; the next day 6.
    day = 86400
    rows = [(i, t, v, 0, 1, 1, 1) for i, (t, v) in enumerate([(1, 5.0), (2, 7.0), (3, 1.0), (3, 1.0), (4, 4.0), (day + 1, 6.0)])]
    rows += [(9, 5, None, 0, 1, 1, 1), (10, 5, 3.0, 1, 1, 1, 1), (11, 5, 3.0, 0, None, 1, 1)]
    got = energy.daily_energy(spark.createDataFrame(rows, READING_SCHEMA)).orderBy("day").collect()
    assert [(r.house_id, str(r.day), r.energy_kwh) for r in got] == [(1, "1970-01-01", 6.0), (1, "1970-01-02", 2.0)]
