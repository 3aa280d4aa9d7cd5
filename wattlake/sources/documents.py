"""Saved experiment result documents.

Per-experiment documents are JSON files named `<experiment>_results.json`, in one
of three shapes: `{config: {M, R, name}, execution_times}`, the same with
`detailed_results`, or `{experiment_name, parameters: {M, R}, execution_times,
timestamp}`.  A folder may also hold `all_experiments_results.json`, a map from
experiment name to document, which is not a per-experiment file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.schema import DOCUMENT_SCHEMA

RESULTS_SUFFIX = "_results.json"
COMBINED_NAME = "all_experiments_results.json"

# The fields the timing readers need; the parser skips everything else.
TIMING_SCHEMA = T.StructType(
    [
        T.StructField("config", T.StructType([T.StructField("M", T.IntegerType()), T.StructField("R", T.IntegerType())])),
        T.StructField("parameters", T.StructType([T.StructField("M", T.IntegerType()), T.StructField("R", T.IntegerType())])),
        T.StructField("execution_times", T.ArrayType(T.DoubleType())),
    ]
)


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def experiment_from_file(path: Column) -> Column:
    """Experiment name: the file's base name without `_results.json`."""
    return F.regexp_extract(base_name(path), r"^(.*)_results\.json$", 1)


def document_timings(docs: DataFrame, setting_first: str = "config") -> DataFrame:
    """(file_name, experiment, position, execution_time, M, R) from (file_name, body).

    Only per-experiment files count; documents without an `execution_times` list
    are skipped and an empty list gives no rows.  M and R come from `config`, else
    `parameters` (or the other way round with setting_first="parameters").
    """
    name = base_name(F.col("file_name"))
    per_experiment = docs.where(name.endswith(RESULTS_SUFFIX) & (name != COMBINED_NAME))
    parsed = per_experiment.select("file_name", F.from_json("body", TIMING_SCHEMA).alias("d"))
    first, second = ("config", "parameters") if setting_first == "config" else ("parameters", "config")
    return parsed.where(F.col("d.execution_times").isNotNull()).select(
        "file_name",
        experiment_from_file(F.col("file_name")).alias("experiment"),
        F.posexplode("d.execution_times").alias("position", "execution_time"),
        F.coalesce(F.col(f"d.{first}.M"), F.col(f"d.{second}.M")).alias("M"),
        F.coalesce(F.col(f"d.{first}.R"), F.col(f"d.{second}.R")).alias("R"),
    ).select("file_name", "experiment", F.col("position").cast("int"), "execution_time", "M", "R")


def read_document_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, body) of every JSON file below `root`, one row per file."""
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json")
    return files.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))


DOCUMENT_FIELDS = ["config", "execution_times", "detailed_results", "summary"]


def write_run_documents(docs: DataFrame, root: str) -> None:
    """Replace `root` with the result documents, per experiment and combined.

    `<root>/experiments/experiment=<name>/` holds that experiment's document, and
    `<root>/combined/` holds every document, one JSON object per line with its
    experiment name, from which all experiments can be read at once.  Both are
    written in parallel by experiment; no task holds more than its documents.
    """
    out = docs.select("experiment", *DOCUMENT_FIELDS)
    out.repartition("experiment").write.mode("overwrite").partitionBy("experiment").json(f"{root}/experiments")
    out.write.mode("overwrite").json(f"{root}/combined")


def _document_schema() -> T.StructType:
    fields = [f for f in DOCUMENT_SCHEMA.fields if f.name in DOCUMENT_FIELDS]
    return T.StructType(fields + [T.StructField("experiment", T.StringType())])


def read_run_documents(spark: SparkSession, root: str) -> DataFrame:
    """The per-experiment documents written by `write_run_documents`."""
    return spark.read.schema(_document_schema()).json(f"{root}/experiments").select("experiment", *DOCUMENT_FIELDS)


def read_combined_documents(spark: SparkSession, root: str) -> DataFrame:
    """The combined form written by `write_run_documents`."""
    return spark.read.schema(_document_schema()).json(f"{root}/combined").select("experiment", *DOCUMENT_FIELDS)
