"""Forward a change topic, message by message, to an outside collector."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import send_by_value
from tidemark.sinks.batched import deliver_stream
from tidemark.streaming.copies import first_copies

EVENT = "topic_partition int, topic_offset long, msg_key string, msg_value string"
POSITION = ["topic_partition", "topic_offset"]


def forward_changes(messages: DataFrame, connect: Callable, checkpoint: str, batch_size: int = 100, retries: int = 3,
                    wait_s: float = 1.0, trigger: dict | None = None):
    """Send every message that has a value once, key and value as they are; returns the StreamingQuery.

    Redelivered copies and tombstones stay behind.  See
    :func:`tidemark.sinks.batched.deliver_stream` for what a stop can repeat.
    """
    once = first_copies(messages, *POSITION).where(F.col("msg_value").isNotNull())
    return deliver_stream(once.select(*POSITION, "msg_key", "msg_value"), connect, lambda r: r.asDict(), checkpoint, batch_size,
                          retries, wait_s, trigger)


def read_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Events that a :class:`~tidemark.sinks.batched.FolderCollector` holds, those sent again counted once."""
    return spark.read.schema(EVENT).json(folder).dropDuplicates(POSITION)


send_by_value(__name__)
