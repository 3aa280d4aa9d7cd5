"""Jobs over the reading message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.json_codec import encode_reading
from wattlake.operators import energy, messages
from wattlake.schema import ARRIVAL_ORDER, MESSAGE_KEY, NUM_SHARDS, READING_FIELDS, STORE_COLUMNS
from wattlake.session import read_table, work_dir
from wattlake.sources import topic
from wattlake.sources.files import write_csv
from wattlake.sources.store import append_batch, create_store, new_batch_id, read_other_batches, read_store

MESSAGES = "plug_messages"
READINGS = "shard_readings"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MESSAGES)


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, READINGS)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message split into its seven fields as text, with malformed and missing."""
    return messages.decode_messages(_messages(spark, tables_dir))


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First absent required key of each well-formed message."""
    return messages.validate_required(messages.decode_messages(_messages(spark, tables_dir)))


def validate_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the storage columns can hold each complete message."""
    return messages.validate_domain(messages.decode_messages(_messages(spark, tables_dir), booleans=True))


def ingest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and reason of every message."""
    return messages.ingest_outcomes(_messages(spark, tables_dir), keep=ARRIVAL_ORDER).select(*MESSAGE_KEY, "status", "reason")


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per ingest status, all five listed."""
    return messages.reconciliation(messages.ingest_outcomes(_messages(spark, tables_dir), keep=ARRIVAL_ORDER))


def deduplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First valid message per id whose id the store does not hold yet."""
    return messages.deduplicate_ids(_messages(spark, tables_dir), _store(spark, tables_dir))


def ingest_into_store(
    outcomes: DataFrame, store_root: str, rejects_root: str, batch_id: str, shards: int = NUM_SHARDS,
    also: DataFrame | None = None,
) -> None:
    """Append the new readings of `outcomes` as one batch and quarantine everything else.

    Readings whose id another batch of the store holds, or the table `also`, are refused as
    duplicates.
    """
    spark = outcomes.sparkSession
    create_store(spark, store_root, shards)
    held = read_other_batches(spark, store_root, batch_id).select("id")
    outcomes = messages.refuse_stored(outcomes, held if also is None else held.unionByName(also.select("id")))
    append_batch(messages.accepted(outcomes, shards), store_root, batch_id)
    (
        messages.rejected(outcomes)
        .withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch", "status")
        .parquet(rejects_root)
    )


def ingest_messages(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Batch ingest of the topic into the shard store `<out>/store`; returns the store read back.

    Messages that are not stored go to `<out>/rejects`.  Each run appends a batch of its own
    and skips ids that are stored already, so the same messages add nothing.  A run that is
    given the `batch_id` of a failed run replaces what that run left.
    """
    out, batch = out_dir or work_dir(spark, "ingest"), batch_id or new_batch_id("topic")
    outcomes = messages.ingest_outcomes(_messages(spark, tables_dir))
    ingest_into_store(outcomes, f"{out}/store", f"{out}/rejects", batch)
    return read_store(spark, f"{out}/store").select(*STORE_COLUMNS)


def merge_new_readings(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """The store after adding first valid messages whose ids it does not hold.

    Existing rows are only read; the new readings are appended as one batch to the
    store folder `<out>/store`, and messages that are not added, those refused as already
    stored included, are written to `<out>/rejects`.  The result is the existing rows plus
    all appended ones.
    """
    out, batch = out_dir or work_dir(spark, "merge"), batch_id or new_batch_id("merge")
    existing = _store(spark, tables_dir)
    outcomes = messages.ingest_outcomes(_messages(spark, tables_dir))
    ingest_into_store(outcomes, f"{out}/store", f"{out}/rejects", batch, also=existing)
    added = read_store(spark, f"{out}/store").select(*STORE_COLUMNS)
    return existing.select(*STORE_COLUMNS).unionByName(added)


def messages_to_total_work(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge new messages into the store, then total work per house, written as CSV."""
    out = out_dir or work_dir(spark, "merged_work")
    merged = merge_new_readings(spark, tables_dir, f"{out}/merge")
    result = energy.sort_by_key(energy.total_work_per_house(merged), ["house_id"])
    write_csv(result, f"{out}/total_work")
    return result


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row as one JSON message payload, nulls kept."""
    return _store(spark, tables_dir).select("shard", "id", encode_reading(READING_FIELDS).alias("payload"))


def publish_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Send every stored row as one message to a topic folder; report how many were sent."""
    out = out_dir or work_dir(spark, "published")
    return topic.publish(_store(spark, tables_dir).select(*READING_FIELDS), out)


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer, percentiles of how far broker time trails event time."""
    return messages.arrival_lag(_messages(spark, tables_dir))
