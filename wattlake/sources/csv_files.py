"""Exported CSV files on disk as a table of physical lines.

`spark.read.text` splits large files into blocks and packs small files into one
task, and it does not number lines.  Every row carries its file path and block
start (`_metadata`), and rows of one block keep their order inside a task, so
(file, block start, position in task) orders the lines of each file; the line
number is the row's rank in that order, computed by `rank_within` without
sending a whole file to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators.ranking import rank_within


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_name, line_no, line) for every physical line; line 0 is the header.

    `file_name` is the whole path, so files of the same name in two folders stay apart.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    ranked = rank_within(raw, ["file_path"], ["_block", "_seq"], rank_col="_rank", size_col="_lines")
    return ranked.select(
        F.col("file_path").alias("file_name"),
        (F.col("_rank") - 1).alias("line_no"),
        "line",
    )
