"""Messages for an output topic: a key and a comma-separated value per row.

Where a broker is configured the messages go through Spark's writer for that
format (for example ``kafka`` with its options); otherwise they are written as
files with the same ``key, value`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_messages(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """``key`` and ``value`` = the fields rendered as CSV (no quoting of plain values)."""
    value = F.to_csv(F.struct(*[F.col(f).cast("string").alias(f) for f in fields]))
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"))


def write_messages(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append messages to a topic (``fmt='kafka'`` with ``topic`` in options) or to files."""
    w = messages.write.mode("append").format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if fmt == "kafka":
        w.save()
    else:
        w.save(target)


def read_messages(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema("key string, value string").load(target)
