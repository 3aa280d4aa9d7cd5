"""Jobs over the sharded store: statistics, placement, splits and migrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import layout, storage
from wattlake.schema import NUM_SHARDS, READING_FIELDS, STORE_COLUMNS
from wattlake.session import read_table, work_dir
from wattlake.sources.store import read_store, write_partitioned

READINGS = "shard_readings"


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, READINGS)


def storage_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total stored readings, rows per shard table and the number of shards."""
    return storage.storage_statistics(_store(spark, tables_dir), NUM_SHARDS)


def shard_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per shard, every shard listed, with the total."""
    return storage.shard_statistics(_store(spark, tables_dir), NUM_SHARDS)


def house_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per house in each shard with the shard's total."""
    return storage.house_distribution(_store(spark, tables_dir))


def table_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard table its row count and a map from house to rows."""
    return storage.table_statistics(_store(spark, tables_dir), NUM_SHARDS)


def labelled_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled row count per shard table."""
    return storage.labelled_counts(_store(spark, tables_dir), NUM_SHARDS)


def cross_shard_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored more than once, with their copies, shards and whether they agree."""
    return layout.cross_shard_duplicates(_store(spark, tables_dir))


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash placement of every distinct stored id."""
    return layout.assign_shards(_store(spark, tables_dir), NUM_SHARDS)


def read_shards(spark: SparkSession, tables_dir: str, input_partitions: int | None = None) -> DataFrame:
    """The shard tables read as one relation labelled by shard, copies kept."""
    return layout.with_parallelism(layout.label_shards(_store(spark, tables_dir), NUM_SHARDS), input_partitions)


def union_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-shard relations concatenated by column name, duplicates kept."""
    return layout.union_shards(layout.shard_tables(_store(spark, tables_dir), NUM_SHARDS))


def reshard_by_hash(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Migrate the store to hash placement with one row per id.

    The new store is written to its own folder; the old one is only read.  The
    result is the new store read back.
    """
    out = out_dir or work_dir(spark, "resharded")
    write_partitioned(layout.reshard_by_hash(_store(spark, tables_dir), NUM_SHARDS), out, ["shard"])
    return read_store(spark, out).select(*STORE_COLUMNS)


def split_contiguous(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cut the store, ordered by (id, shard), into five parts, one folder per part."""
    out = out_dir or work_dir(spark, "parts")
    parts = layout.split_contiguous(_store(spark, tables_dir), ["id", "shard"], NUM_SHARDS)
    write_partitioned(parts.select(*READING_FIELDS, "shard", "part"), out, ["part"])
    return spark.read.schema("id bigint, shard int, part int").parquet(out)


STORAGE_STATISTICS_SQL = """
SELECT sum(n)::BIGINT AS total_records,
       map_from_entries(list(struct_pack(k := 'sensor_data_shard_' || s::VARCHAR, v := n))) AS shard_distribution,
       5 AS num_shards
FROM (SELECT s.range::INT AS s, count(r.shard) AS n FROM range(5) s
      LEFT JOIN shard_readings r ON r.shard = s.range GROUP BY s.range)
"""

SHARD_STATISTICS_SQL = """
SELECT s, n, sum(n) OVER () FROM (
  SELECT s.range::INT AS s, count(r.shard) AS n FROM range(5) s
  LEFT JOIN shard_readings r ON r.shard = s.range GROUP BY s.range)
"""

HOUSE_DISTRIBUTION_SQL = """
SELECT shard, house_id, count(*) AS records, sum(count(*)) OVER (PARTITION BY shard) AS shard_records
FROM shard_readings GROUP BY shard, house_id
ORDER BY shard NULLS FIRST, house_id NULLS FIRST
"""

TABLE_STATISTICS_SQL = """
SELECT 'sensor_data_shard_' || s.range::VARCHAR AS table_name,
       (SELECT count(*) FROM shard_readings r WHERE r.shard = s.range) AS row_count,
       COALESCE((SELECT map_from_entries(list(struct_pack(k := house_id, v := n)))
                 FROM (SELECT house_id, count(*) AS n FROM shard_readings r
                       WHERE r.shard = s.range AND house_id IS NOT NULL GROUP BY house_id)), MAP {}) AS house_distribution
FROM range(5) s
"""

LABELLED_COUNTS_SQL = """
SELECT 'shard_' || s.range::VARCHAR AS shard, count(r.shard) AS count
FROM range(5) s LEFT JOIN shard_readings r ON r.shard = s.range GROUP BY s.range
"""

CROSS_SHARD_DUPLICATES_SQL = """
SELECT id, count(*) AS copies, list_sort(list(DISTINCT shard)) AS shards,
       count(DISTINCT (timestamp, value, property, plug_id, household_id, house_id)::VARCHAR) = 1 AS same_content
FROM shard_readings GROUP BY id HAVING count(*) > 1
"""

ASSIGN_SHARDS_SQL = """
SELECT DISTINCT id, (('0x' || substr(md5(id::VARCHAR), 1, 8))::BIGINT % 5)::INT AS shard FROM shard_readings
"""

RESHARD_BY_HASH_SQL = """
SELECT id, timestamp, value, property, plug_id, household_id, house_id,
       (('0x' || substr(md5(id::VARCHAR), 1, 8))::BIGINT % 5)::INT AS shard
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY shard) AS rn FROM shard_readings) WHERE rn = 1
"""

SPLIT_CONTIGUOUS_SQL = """
SELECT id, shard,
       CASE WHEN n // 5 = 0 THEN 5 ELSE least(p // (n // 5), 4) + 1 END::INT AS part
FROM (SELECT id, shard, row_number() OVER (ORDER BY id, shard) - 1 AS p, count(*) OVER () AS n
      FROM shard_readings)
"""

READ_SHARDS_SQL = "SELECT * FROM shard_readings WHERE shard BETWEEN 0 AND 4"
UNION_SHARDS_SQL = (
    "SELECT id, timestamp, value, property, plug_id, household_id, house_id FROM shard_readings "
    "WHERE shard BETWEEN 0 AND 4"
)
