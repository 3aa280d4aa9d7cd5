"""Archive the topic as it is consumed: every message once, unchanged.

A file sink with a checkpoint is exactly-once: after a restart it resumes from
the last committed offsets, and its commit log hides files of unfinished batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

ARCHIVE_COLUMNS = ["topic_partition", "topic_offset", "sent_at", "payload"]


def archive_topic(messages_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each message's position, broker time and payload text to Parquet at `out`."""
    writer = (
        messages_stream.select(*ARCHIVE_COLUMNS)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
