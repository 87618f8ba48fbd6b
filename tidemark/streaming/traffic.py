"""Streaming page views and exact distinct visitors per 5-minute window.

Each micro-batch writes its (window, user) row counts under its batch id
(overwritten on replay); the result sums them and counts distinct users over
all batches, so late rows and restarts neither lose nor repeat anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import floor_to, ms_to_ts
from tidemark.sources.feeds import behavior_once_streaming

SIZE_MS = 300_000


def start_pv_uv(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    once = behavior_once_streaming(stream).where(F.col("ts_ms").isNotNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        per_user = (batch.select(floor_to("ts_ms", SIZE_MS).alias("ws"), "user_id")
                         .groupBy("ws", "user_id").agg(F.count(F.lit(1)).alias("n")))
        per_user.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    w = once.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_pv_uv(spark: SparkSession, out_dir: str) -> DataFrame:
    p = spark.read.schema("ws bigint, user_id bigint, n bigint, batch_id long").parquet(out_dir)
    per_user = p.groupBy("ws", "user_id").agg(F.sum("n").alias("n"))
    g = per_user.groupBy("ws").agg(F.sum("n").alias("pv"), F.count("user_id").alias("uv"))
    return g.select(ms_to_ts("ws").alias("window_start"), ms_to_ts(F.col("ws") + SIZE_MS).alias("window_end"),
                    F.col("pv").cast("long"), "uv")
