"""Schemas, column names and constants of the reading data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Measurement kinds held in the `property` column.
WORK = 0  # cumulative work counter, kWh
LOAD = 1  # instantaneous load, W

# A plug is identified by all three numbers; plug and household numbers are local.
PLUG_KEY = ["house_id", "household_id", "plug_id"]

# The seven fields of one reading, in the order the receiving service checks them.
READING_FIELDS = ["id", "timestamp", "value", "property", "plug_id", "household_id", "house_id"]
INTEGER_FIELDS = ["id", "timestamp", "property", "plug_id", "household_id", "house_id"]
# Columns stored as unsigned 32-bit integers.
UNSIGNED_FIELDS = ["id", "timestamp", "plug_id", "household_id", "house_id"]

UNSIGNED_MAX = 4294967295
PROPERTY_MIN, PROPERTY_MAX = -128, 127

NUM_SHARDS = 5
STORE_COLUMNS = READING_FIELDS + ["shard"]

READING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("property", T.IntegerType()),
        T.StructField("plug_id", T.LongType()),
        T.StructField("household_id", T.LongType()),
        T.StructField("house_id", T.LongType()),
    ]
)

STORE_SCHEMA = T.StructType(READING_SCHEMA.fields + [T.StructField("shard", T.IntegerType())])

RUN_SCHEMA = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("iteration", T.IntegerType()),
        T.StructField("execution_time", T.DoubleType()),
        T.StructField("load_count", T.LongType()),
        T.StructField("work_count", T.LongType()),
        T.StructField("M", T.IntegerType()),
        T.StructField("R", T.IntegerType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)

SUMMARY_FIELDS = ["mean", "std_dev", "min", "max", "p90", "p95", "p99"]
SUMMARY_SCHEMA = T.StructType([T.StructField(n, T.DoubleType()) for n in SUMMARY_FIELDS])

CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("M", T.IntegerType()),
        T.StructField("R", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

# Superset of every shape a saved result document takes.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("experiment_name", T.StringType()),
        T.StructField("config", CONFIG_SCHEMA),
        T.StructField(
            "parameters",
            T.StructType([T.StructField("M", T.IntegerType()), T.StructField("R", T.IntegerType())]),
        ),
        T.StructField("execution_times", T.ArrayType(T.DoubleType())),
        T.StructField("detailed_results", T.ArrayType(RUN_SCHEMA)),
        T.StructField("summary", SUMMARY_SCHEMA),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("publisher", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Arrival order of messages on the topic.
ARRIVAL_ORDER = ["sent_at", "topic_partition", "topic_offset"]
MESSAGE_KEY = ["topic_partition", "topic_offset"]


def shard_table_name(shard: int) -> str:
    """Name of one shard table in the reading database."""
    return f"sensor_data_shard_{shard}"
