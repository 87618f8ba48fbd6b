"""Streaming web sessions per logged-in user, with late lines in an output of their own.

State holds the users' open sessions, many users in a bucket.  A session is written once, when the
watermark has passed its last hit by more than the gap.  A line that is older than
the watermark might belong to a written session, so it goes to the late lines:
sessions and late lines together account for every line.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ms_to_ts
from tidemark.session import send_by_value, ship_package
from tidemark.streaming.frames import OpenRows, bucket_of
from tidemark.streaming.state import ROCKSDB

TAGGED = "user_id long, first_ms long, last_ms long, hits long, pages long, late_url string"
SESSIONS = "user_id bigint, session_start timestamp, session_end timestamp, hits bigint, pages bigint"
LATE = "user_id bigint, event_time bigint, url string"


def number_sessions(hits: pd.DataFrame, gap_ms: int) -> pd.DataFrame:
    """Hits of some users with a number for each session, sums of hits of the same page in a session put together.

    ``hits`` has ``user_id``, ``url`` and the first and last time and number of ``hits`` of such a sum.
    """
    h = hits.sort_values(["user_id", "first_ms"], ignore_index=True)
    before = h.groupby("user_id")["last_ms"].cummax().shift()  # sessions are at most a gap apart from the latest hit so far
    new = (h["user_id"] != h["user_id"].shift()) | (h["first_ms"] - before > gap_ms)
    return h.assign(session=new.cumsum()).groupby(["session", "user_id", "url"], as_index=False, dropna=False).agg(
        first_ms=("first_ms", "min"), last_ms=("last_ms", "max"), hits=("hits", "sum"))


def _processor(gap_ms: int):
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor

    names = [c.split()[0] for c in TAGGED.split(", ")]

    class Sessions(StatefulProcessor):
        def init(self, handle) -> None:
            self.open = OpenRows(handle)

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            new = pd.concat(list(rows))
            late = new["ms"] < timerValues.getCurrentWatermarkInMs()
            held, fresh = self.open.get(), new[~late]
            fresh = pd.DataFrame({"user_id": fresh["user_id"], "url": fresh["url"], "first_ms": fresh["ms"], "last_ms": fresh["ms"], "hits": 1})
            if len(fresh):
                held = number_sessions(fresh if held is None else pd.concat([held, fresh]), gap_ms)
                self.open.put(held.drop(columns="session"), held.groupby("session")["last_ms"].max() + gap_ms + 1)
            lines = new[late]
            yield pd.DataFrame({"user_id": lines["user_id"], "first_ms": lines["ms"], "last_ms": None, "hits": None, "pages": None,
                                "late_url": lines["url"]}, columns=names)

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            held = self.open.get()
            if held is None:
                return
            held = number_sessions(held, gap_ms)
            end = held.groupby("session")["last_ms"].transform("max") + gap_ms + 1
            due = (end < timerValues.getCurrentWatermarkInMs()) | (end <= expiredTimerInfo.getExpiryTimeInMs())
            self.open.put(held[~due].drop(columns="session"), end[~due])
            done = held[due].groupby(["session", "user_id"], as_index=False).agg(
                first_ms=("first_ms", "min"), last_ms=("last_ms", "max"), hits=("hits", "sum"), pages=("hits", "size"))
            yield done.assign(late_url=None)[names]

        def close(self) -> None:
            pass

    return Sessions()


def start_user_sessions(logs: DataFrame, out_dir: str, checkpoint: str, gap_ms: int = 1_800_000, delay: str = "10 minutes",
                        trigger: dict | None = None):
    """Write closed sessions to ``<out_dir>/sessions`` and late lines to ``<out_dir>/late``; returns the StreamingQuery."""
    spark = logs.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Without the watermarked column Spark filters no late rows, and the state sees them.
    hits = (logs.where(F.col("user_id").isNotNull())
            .select(bucket_of("user_id").alias("bucket"), "user_id", "url", F.col("event_time").alias("ms"), F.timestamp_millis("event_time").alias("at"))
            .withWatermark("at", delay).drop("at"))
    tagged = hits.groupBy("bucket").transformWithStateInPandas(
        statefulProcessor=_processor(gap_ms), outputStructType=TAGGED, outputMode="Append", timeMode="EventTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # the keyed state is worked through once for both outputs
        closed = batch.where(F.col("hits").isNotNull()).select(
            "user_id", ms_to_ts("first_ms").alias("session_start"), ms_to_ts(F.col("last_ms") + gap_ms).alias("session_end"), "hits", "pages")
        late = batch.where(F.col("hits").isNull()).select("user_id", F.col("first_ms").alias("event_time"), F.col("late_url").alias("url"))
        for name, rows in (("sessions", closed), ("late", late)):
            rows.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"batch_id={batch_id}"))
        batch.unpersist()

    w = tagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(SESSIONS).parquet(os.path.join(out_dir, "sessions")).drop("batch_id")


def read_late_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(LATE).parquet(os.path.join(out_dir, "late")).drop("batch_id")


send_by_value(__name__)
