"""Energy analytics jobs over the stored readings."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.observation import Observation

from wattlake.operators import energy
from wattlake.operators.layout import with_parallelism as repartition_input
from wattlake.operators.runs import run_documents
from wattlake.schema import LOAD, PLUG_KEY, RUN_SCHEMA
from wattlake.session import input_splits, read_table, shuffle_partitions, work_dir
from wattlake.sources.documents import write_run_documents
from wattlake.sources.files import read_csv, write_csv

READINGS = "shard_readings"

AVERAGE_LOAD_SCHEMA = T.StructType(
    [
        T.StructField("house_id", T.LongType()),
        T.StructField("household_id", T.LongType()),
        T.StructField("plug_id", T.LongType()),
        T.StructField("average_load", T.DoubleType()),
    ]
)
TOTAL_WORK_SCHEMA = T.StructType(
    [T.StructField("house_id", T.LongType()), T.StructField("total_work", T.DoubleType())]
)
DAILY_ENERGY_SCHEMA = T.StructType(
    [T.StructField("house_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("energy_kwh", T.DoubleType())]
)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, READINGS)


def average_load_per_plug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean load of every plug over all stored rows."""
    return energy.average_load_per_plug(_readings(spark, tables_dir))


def latest_work_per_plug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest work counter value and latest work timestamp of every plug."""
    return energy.latest_work_per_plug(_readings(spark, tables_dir))


def total_work_per_house(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum per house of its plugs' highest work counter values."""
    return energy.total_work_per_house(_readings(spark, tables_dir))


def filter_measurement(spark: SparkSession, tables_dir: str, kind: int = LOAD) -> DataFrame:
    """Stored rows of one measurement kind (load by default)."""
    return energy.filter_measurement(_readings(spark, tables_dir), kind)


def dataset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, plugs that report load and houses that report work."""
    return energy.dataset_counts(_readings(spark, tables_dir))


def average_load_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The load analysis job: average load per plug written as sorted CSV.

    Returns the written folder read back, in key order.
    """
    out = out_dir or work_dir(spark, "average_load")
    result = energy.sort_by_key(energy.average_load_per_plug(_readings(spark, tables_dir)), PLUG_KEY)
    write_csv(result, out)
    return energy.sort_by_key(read_csv(spark, out, AVERAGE_LOAD_SCHEMA), PLUG_KEY)


def total_work_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The work analysis job: total work per house written as sorted CSV."""
    out = out_dir or work_dir(spark, "total_work")
    result = energy.sort_by_key(energy.total_work_per_house(_readings(spark, tables_dir)), ["house_id"])
    write_csv(result, out)
    return energy.sort_by_key(read_csv(spark, out, TOTAL_WORK_SCHEMA), ["house_id"])


# Reference SQL (DuckDB dialect) over the same tables registered as views.
def daily_energy_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Energy used per house and day, written as CSV in that order."""
    out = out_dir or work_dir(spark, "daily_energy")
    write_csv(energy.sort_by_key(energy.daily_energy(_readings(spark, tables_dir)), ["house_id", "day"]), out)
    return energy.sort_by_key(read_csv(spark, out, DAILY_ENERGY_SCHEMA), ["house_id", "day"])


DAILY_ENERGY_REPORT_SQL = """
WITH w AS (SELECT *, lag(value) OVER (PARTITION BY house_id, household_id, plug_id ORDER BY timestamp, value) AS before
           FROM shard_readings WHERE property = 0 AND timestamp IS NOT NULL AND value IS NOT NULL
             AND house_id IS NOT NULL AND household_id IS NOT NULL AND plug_id IS NOT NULL)
SELECT house_id, DATE '1970-01-01' + (timestamp // 86400)::INT AS day,
       sum(CASE WHEN before IS NULL THEN 0 WHEN value < before THEN value ELSE value - before END) AS energy_kwh
FROM w GROUP BY ALL
"""

AVERAGE_LOAD_PER_PLUG_SQL = """
SELECT house_id, household_id, plug_id, sum(value) / count(value) AS average_load
FROM shard_readings WHERE property = 1
GROUP BY house_id, household_id, plug_id
"""

LATEST_WORK_PER_PLUG_SQL = """
SELECT house_id, household_id, plug_id, max(value) AS latest_work, max(timestamp) AS latest_timestamp
FROM shard_readings WHERE property = 0
GROUP BY house_id, household_id, plug_id
"""

TOTAL_WORK_PER_HOUSE_SQL = """
SELECT house_id, sum(latest_work) AS total_work FROM (
  SELECT house_id, household_id, plug_id, max(value) AS latest_work
  FROM shard_readings WHERE property = 0
  GROUP BY house_id, household_id, plug_id
) GROUP BY house_id
"""

FILTER_MEASUREMENT_SQL = "SELECT * FROM shard_readings WHERE property = 1"

DATASET_COUNTS_SQL = """
SELECT count(*) AS readings,
  (SELECT count(*) FROM (SELECT DISTINCT house_id, household_id, plug_id
                         FROM shard_readings WHERE property = 1)) AS load_plugs,
  (SELECT count(*) FROM (SELECT DISTINCT house_id FROM shard_readings WHERE property = 0)) AS work_houses
FROM shard_readings
"""

AVERAGE_LOAD_REPORT_SQL = AVERAGE_LOAD_PER_PLUG_SQL + " ORDER BY house_id NULLS FIRST, household_id NULLS FIRST, plug_id NULLS FIRST"
TOTAL_WORK_REPORT_SQL = TOTAL_WORK_PER_HOUSE_SQL + " ORDER BY house_id NULLS FIRST"


CONFIGS = "experiment_configs"


def _configs(spark: SparkSession, tables_dir: str) -> list:
    """The partition settings (a small configuration table) in name order."""
    return read_table(spark, tables_dir, CONFIGS).orderBy("name").collect()


def _run_analyses(spark: SparkSession, readings: DataFrame, m: int | None, r: int | None):
    """Both analyses under M input and R shuffle partitions, every column computed.

    Returns (seconds, load rows, work rows).  The row counts are observed on the
    written frames, so each analysis runs once.
    """
    load_seen, work_seen = Observation("load"), Observation("work")
    with shuffle_partitions(spark, r), input_splits(spark, m):
        start = time.perf_counter()
        source = repartition_input(readings, m)
        energy.average_load_per_plug(source).observe(load_seen, F.count(F.lit(1)).alias("n")).write.format(
            "noop"
        ).mode("overwrite").save()
        energy.total_work_per_house(source).observe(work_seen, F.count(F.lit(1)).alias("n")).write.format(
            "noop"
        ).mode("overwrite").save()
        seconds = time.perf_counter() - start
    return seconds, int(load_seen.get["n"]), int(work_seen.get["n"])


def with_parallelism(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average load per plug under every standard partition setting.

    Each setting's result is computed with M input partitions and R shuffle
    partitions and written to `<out>/experiment=<name>`; the session's shuffle
    setting is restored after each.  The answer is the same for every setting.
    """
    out = out_dir or work_dir(spark, "with_parallelism")
    readings = _readings(spark, tables_dir)
    for cfg in _configs(spark, tables_dir):
        with shuffle_partitions(spark, cfg["R"]), input_splits(spark, cfg["M"]):
            energy.average_load_per_plug(repartition_input(readings, cfg["M"])).write.mode("overwrite").parquet(
                f"{out}/experiment={cfg['name']}"
            )
    schema = T.StructType(AVERAGE_LOAD_SCHEMA.fields + [T.StructField("experiment", T.StringType())])
    result = spark.read.schema(schema).parquet(out)
    return result.select("experiment", *PLUG_KEY, "average_load")


def partition_sweep(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The experiment job: time both analyses `iterations` times per setting.

    One run record per setting and iteration; a failing iteration is recorded with
    its error instead of stopping the sweep.  The records, nested per experiment,
    are written as result documents below `<out>/documents`.
    """
    out = out_dir or work_dir(spark, "partition_sweep")
    readings = _readings(spark, tables_dir)
    records = []
    for cfg in _configs(spark, tables_dir):
        for iteration in range(1, int(cfg["iterations"]) + 1):
            try:
                seconds, load_rows, work_rows = _run_analyses(spark, readings, cfg["M"], cfg["R"])
                records.append((cfg["name"], iteration, seconds, load_rows, work_rows, cfg["M"], cfg["R"], True, None))
            except Exception as exc:  # the sweep records a failed run and goes on
                records.append((cfg["name"], iteration, None, None, None, None, None, False, str(exc)))
    runs_df = spark.createDataFrame(records, RUN_SCHEMA)
    write_run_documents(run_documents(runs_df), f"{out}/documents")
    return runs_df


WITH_PARALLELISM_SQL = """
SELECT c.name AS experiment, a.* FROM experiment_configs c,
  (SELECT house_id, household_id, plug_id, sum(value) / count(value) AS average_load
   FROM shard_readings WHERE property = 1 GROUP BY house_id, household_id, plug_id) a
"""
