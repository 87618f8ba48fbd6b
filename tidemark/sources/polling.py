"""Poll JSON endpoints on a schedule, as a stream whose offset is the number of the poll.

Poll ``n`` is due ``n * every_ms`` after the first.  Spark's checkpoint records
which polls are done, so a job that was stopped catches up on those it missed and
repeats none.  A poll is one task; one that fails gives an error row.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import send_by_value, ship_package
from tidemark.sources.http import http_get

POLLS = "url string, polled_ms long, body string, error string"


def _polling_format(urls: list[str], first_ms: int, every_ms: int, last_ms: int | None, fetch: Callable, timeout_s: float) -> type:
    from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

    class Poll(InputPartition):
        def __init__(self, url: str, at: int):
            self.url, self.at = url, at

    class Reader(DataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {"poll": 0}

        def latestOffset(self) -> dict:
            now = int(time.time() * 1000)
            upto = now if last_ms is None else min(now, last_ms)
            return {"poll": max(0, (upto - first_ms) // every_ms + 1)}

        def partitions(self, start: dict, end: dict) -> list:
            return [Poll(u, first_ms + n * every_ms) for n in range(start["poll"], end["poll"]) for u in urls]

        def read(self, partition):
            url = partition.url.replace("{ms}", str(partition.at))
            try:
                yield url, partition.at, fetch(url, None, timeout_s), None
            except Exception as e:
                yield url, partition.at, None, type(e).__name__

    class Polling(DataSource):
        @classmethod
        def name(cls) -> str:
            return "tidemark_polling"

        def schema(self) -> str:
            return POLLS

        def streamReader(self, schema):
            return Reader()

    return Polling


def poll_stream(spark: SparkSession, urls: list[str], first_ms: int, every_ms: int, last_ms: int | None = None,
                fetch: Callable = http_get, timeout_s: float = 60.0) -> DataFrame:
    """A stream with one row per poll of each url: ``url``, ``polled_ms``, and ``body`` or ``error``.

    ``{ms}`` in a url stands for the time of the poll in epoch milliseconds.
    Polls go on for ever, or up to ``last_ms``.  All polls due are made at once,
    also those of the past, so ``first_ms`` shouldn't lie further back than the
    service can answer for.
    """
    ship_package(spark)
    spark.dataSource.register(_polling_format(urls, first_ms, every_ms, last_ms, fetch, timeout_s))
    return spark.readStream.format("tidemark_polling").load()


def start_polling(polls: DataFrame, schema: T.StructType, out: str, errors: str, checkpoint: str, trigger: dict | None = None):
    """Decode the answers of :func:`poll_stream`, an object or an array of objects each, and append typed rows to ``out``.

    The folder ``errors`` gets polls that failed or whose answer is no such JSON.
    Both have a subfolder for each micro-batch, which a repeated one overwrites.
    """
    text = F.when(F.ltrim("body").startswith("{"), F.concat(F.lit("["), "body", F.lit("]"))).otherwise(F.col("body"))

    def write(batch: DataFrame, batch_id: int) -> None:
        got = batch.withColumn("rows", F.from_json(text, T.ArrayType(schema))).persist()  # each poll is made once
        problem = F.coalesce("error", F.when(F.col("rows").isNull(), "InvalidBody"))
        got.where(problem.isNotNull()).select("url", "polled_ms", problem.alias("error")).write.mode("overwrite").parquet(
            f"{errors}/batch={batch_id}")
        got.where(problem.isNull()).select("polled_ms", F.inline("rows")).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        got.unpersist()

    w = polls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_polled(spark: SparkSession, out: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """Decoded rows, each ``key`` once: as the first poll that held it gave it."""
    names = schema.fieldNames()
    rows = spark.read.schema(T.StructType([T.StructField("polled_ms", T.LongType()), *schema.fields])).parquet(out)
    first = rows.groupBy(*key).agg(F.min_by(F.struct("polled_ms", *names), "polled_ms").alias("r"))
    return first.select(*[F.col(f"r.{c}").alias(c) for c in [*names, "polled_ms"]])


send_by_value(__name__)
