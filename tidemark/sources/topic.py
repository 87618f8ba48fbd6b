"""Reading a topic as a stream from a chosen position.

A topic's messages carry their partition, offset and append time.  Here they lie
in files of any format that Spark streams from; a broker's own connector takes
the same choices as options.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import new_work_dir


def offsets_at(messages: DataFrame, time: dt.datetime, partition: str = "src_partition", offset: str = "src_offset",
               appended: str = "ingest_ts") -> dict[int, int]:
    """Per topic partition, the first offset appended at or after ``time`` (one entry per partition that has one)."""
    later = messages.where(F.col(appended) >= F.lit(time))
    return {r[0]: r[1] for r in later.groupBy(partition).agg(F.min(offset)).collect()}


def read_topic(spark: SparkSession, path: str, schema: T.StructType, start: str | dict[int, int] | dt.datetime = "earliest",
               file_format: str = "parquet", partition: str = "src_partition", offset: str = "src_offset",
               appended: str = "ingest_ts", options: dict | None = None) -> DataFrame:
    """Stream the messages of a topic.

    ``start`` is "earliest", "latest" (only messages beyond those there now),
    offsets by partition (inclusive), or a time with its zone; partitions that
    the offsets or the time leave out give nothing, except with "latest".
    ``options`` go to the reader.
    """
    options = options or {}
    # Spark streams a plain path only if it is a folder, but a pattern may also fit a single file.
    pattern = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    stream = spark.readStream.schema(schema).format(file_format).options(**options).load(pattern)
    if start == "earliest":
        return stream
    there = spark.read.schema(schema).format(file_format).options(**options).load(path)
    if start == "latest":
        ends = {r[0]: r[1] + 1 for r in there.groupBy(partition).agg(F.max(offset)).collect()}
        first = _by_partition(ends, partition)
        return stream.where(first.isNull() | (F.col(offset) >= first))
    offsets = offsets_at(there, start, partition, offset, appended) if isinstance(start, dt.datetime) else start
    return stream.where(F.col(offset) >= _by_partition(offsets, partition))


def _by_partition(offsets: dict[int, int], partition: str):
    if not offsets:
        return F.lit(None).cast("long")
    entries = F.create_map(*[F.lit(x) for k, v in offsets.items() for x in (int(k), int(v))])
    return F.try_element_at(entries, F.col(partition))


@dataclass(frozen=True)
class Topic:
    """A topic with read options of its own, which a single run can override."""

    path: str
    schema: T.StructType
    partition: str
    offset: str
    appended: str
    file_format: str = "parquet"
    options: dict = field(default_factory=dict)

    def options_of(self, run: dict) -> dict:
        """The topic's options with those of one run over them; case doesn't matter, and None removes one."""
        merged = {k.lower(): v for k, v in self.options.items()} | {k.lower(): v for k, v in run.items()}
        return {k: v for k, v in merged.items() if v is not None}

    def read(self, spark: SparkSession, start: str | dict[int, int] | dt.datetime = "earliest", **options) -> DataFrame:
        """Stream the topic from ``start`` (see :func:`read_topic`)."""
        return read_topic(spark, self.path, self.schema, start, self.file_format, self.partition, self.offset, self.appended,
                          self.options_of(options))


def taken_in(stream: DataFrame, name: str) -> DataFrame:
    """All rows that ``stream`` has now, written to a table by a streaming query that ends with them."""
    spark = stream.sparkSession
    folder = new_work_dir(spark, name)
    (stream.writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
     .start(f"{folder}/rows").awaitTermination())
    return spark.read.schema(stream.schema).parquet(f"{folder}/rows")
