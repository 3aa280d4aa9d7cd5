"""Shard tables in a reading database, read over JDBC.

The database stores ids, timestamps and plug numbers as unsigned 32-bit integers,
the value as a 32-bit float and the property as a small integer or boolean.  Reads
are split into parallel slices of `id`, and every column is widened to the
reading schema: unsigned integers to BIGINT without loss, the value to DOUBLE and
the property to INT (true 1, false 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.schema import NUM_SHARDS, READING_FIELDS, READING_SCHEMA, UNSIGNED_MAX, shard_table_name
from wattlake.operators.layout import union_shards


def widen_readings(df: DataFrame) -> DataFrame:
    """Cast a database-typed reading frame to the reading schema."""
    out = []
    for field in READING_SCHEMA.fields:
        col = F.col(field.name)
        if field.name == "property" and isinstance(df.schema[field.name].dataType, T.BooleanType):
            out.append(F.when(col, F.lit(1)).when(~col, F.lit(0)).alias("property"))
        else:
            out.append(col.cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    slices: int | None = None,
    column: str = "id",
    lower: int = 0,
    upper: int = UNSIGNED_MAX,
) -> DataFrame:
    """One table, read in `slices` parallel ranges of `column` when given."""
    props = dict(properties or {})
    if slices and slices > 1:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=int(slices), properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_jdbc_shard(spark: SparkSession, url: str, shard: int, properties: dict[str, str] | None = None,
                    slices: int | None = None) -> DataFrame:
    """Shard table `sensor_data_shard_<shard>` widened to the reading schema."""
    return widen_readings(read_jdbc_table(spark, url, shard_table_name(shard), properties, slices))


def read_jdbc_shards(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                     shards: int = NUM_SHARDS, slices: int | None = None) -> DataFrame:
    """All shard tables as one relation labelled by shard; copies of an id kept."""
    tables = [read_jdbc_shard(spark, url, i, properties, slices) for i in range(shards)]
    return union_shards([table.withColumn("shard", F.lit(i)) for i, table in enumerate(tables)])


def write_jdbc_shards(readings: DataFrame, url: str, properties: dict[str, str] | None = None,
                      shards: int = NUM_SHARDS) -> None:
    """Append readings (with `shard`) to the shard tables of a reading database.

    Each shard's rows go to `sensor_data_shard_<i>` in one batched JDBC append per
    task; the tables' primary key on `id` rejects a second copy of an id.
    """
    for i in range(shards):
        readings.where(F.col("shard") == i).select(*READING_FIELDS).write.jdbc(
            url, shard_table_name(i), mode="append", properties=dict(properties or {})
        )
