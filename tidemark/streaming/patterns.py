"""Streaming payment-timeout detection with keyed state and event-time timers.

Creates and pays are kept in state, orders sharing buckets.  When the watermark
passes a create's deadline (create time + ``within``), the first later pay decides the outcome: paid when it came within the
limit, otherwise a timeout.  Deciding at the deadline rather than on the first
pay seen keeps the result exact when lines arrive out of order within the
watermark delay.  Pays are dropped once no create can still use them.

A line whose deadline has passed when it comes is late: its create can't be
decided any more, or every create that its pay could settle already is.  Late
lines get an output of their own, so no line is lost without a record.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import lower_trim
from tidemark.session import send_by_value, ship_package
from tidemark.streaming.frames import OpenRows, bucket_of
from tidemark.streaming.state import ROCKSDB

OUTCOMES = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("create_seq", T.LongType()),
    T.StructField("create_ms", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("pay_ms", T.LongType()), T.StructField("tx_id", T.StringType()),
    T.StructField("deadline_ms", T.LongType())])

_COLS = ["order_id", "status", "ts_ms", "recv_seq", "tx_id", "user_id", "amount", "currency"]
LATE = "order_id string, status string, recv_seq long, ts_ms long, tx_id string"


def _decided(events: pd.DataFrame, due: pd.Series, within_ms: int) -> pd.DataFrame:
    """Outcomes of the creates that are ``due``, by the first later pay of the same order."""
    e = events.assign(due=due, create=events["status"] == "create").sort_values(["order_id", "ts_ms", "recv_seq", "create"], ignore_index=True)
    pay = e[["ts_ms", "tx_id"]].where(~e["create"])
    pay["at"] = pd.Series(e.index, e.index).where(~e["create"])
    pay["at"] = pay.groupby(e["order_id"])["at"].bfill()
    c = e[e["create"] & e["due"]]
    at = pay.loc[c.index, "at"]
    found = e[["ts_ms", "tx_id"]].reindex(at.fillna(-1).astype("int64")).set_axis(c.index)
    paid = found["ts_ms"] - c["ts_ms"] < within_ms
    return pd.DataFrame({
        "order_id": c["order_id"], "create_seq": c["recv_seq"], "create_ms": c["ts_ms"], "outcome": paid.map({True: "paid", False: "timeout"}),
        "pay_ms": found["ts_ms"].where(paid).astype("Int64"), "tx_id": found["tx_id"].where(paid, None), "deadline_ms": c["ts_ms"] + within_ms})


def _processor(within_ms: int):
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor

    class PaymentTimeouts(StatefulProcessor):
        def init(self, handle) -> None:
            self.open = OpenRows(handle)

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            new = pd.concat(list(rows))
            late = new["ts_ms"] + within_ms <= timerValues.getCurrentWatermarkInMs()
            lines = new[late]
            tagged = pd.DataFrame({"order_id": lines["order_id"], "create_seq": lines["recv_seq"], "create_ms": lines["ts_ms"],
                                   "outcome": "late " + lines["status"], "pay_ms": None, "tx_id": lines["tx_id"], "deadline_ms": None})
            events = pd.concat([e for e in (self.open.get(), new.loc[~late, _COLS]) if e is not None and len(e)] or [new.loc[~late, _COLS]])
            # Equal but for recv_seq: one event, smallest seq.
            events = events.sort_values("recv_seq").drop_duplicates([c for c in _COLS if c != "recv_seq"])
            self.open.put(events, events["ts_ms"] + within_ms)
            yield tagged

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            events = self.open.get()
            if events is None:
                return
            # A create is decided at its deadline; a pay is dropped once it can match no create.
            deadline = events["ts_ms"] + within_ms
            due = (deadline < timerValues.getCurrentWatermarkInMs()) | (deadline <= expiredTimerInfo.getExpiryTimeInMs())
            self.open.put(events[~due], deadline[~due])
            yield _decided(events, due, within_ms)

        def close(self) -> None:
            pass

    return PaymentTimeouts()


def payment_outcomes_stream(order_events: DataFrame, within_ms: int = 30_000, delay: str = "16 minutes") -> DataFrame:
    """Streaming outcomes (paid or timeout) of every order creation, and late lines.

    Lines may arrive out of order by up to ``delay``.  A late line comes back with
    the outcome ``late create`` or ``late pay``, and its number and time as
    ``create_seq`` and ``create_ms``.
    """
    spark = order_events.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    e = (order_events.withColumn("status", lower_trim("status")).where(F.col("status").isin("create", "pay"))
         .select(bucket_of("order_id").alias("bucket"), "order_id", "status", "ts_ms", "recv_seq", "tx_id",
                 *[F.col(c).cast("string").alias(c) for c in ("user_id", "amount", "currency")], F.timestamp_millis("ts_ms").alias("event_time"))
         .withWatermark("event_time", delay).drop("event_time"))  # without that column Spark filters no late rows
    return e.groupBy("bucket").transformWithStateInPandas(
        statefulProcessor=_processor(within_ms), outputStructType=OUTCOMES, outputMode="Append", timeMode="EventTime")


def start_payment_timeouts(order_events: DataFrame, out_dir: str, checkpoint: str, within_ms: int = 30_000,
                           delay: str = "16 minutes", trigger: dict | None = None):
    """Write paid orders, timeouts and late lines to separate outputs (``paid``,
    ``timeouts``, ``late``), each micro-batch under its batch id."""
    outcomes = payment_outcomes_stream(order_events, within_ms, delay)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # the keyed state is worked through once for both outputs
        for name, outcome in (("paid", "paid"), ("timeouts", "timeout")):
            batch.where(F.col("outcome") == outcome).write.mode("overwrite").parquet(
                os.path.join(out_dir, name, f"batch_id={batch_id}"))
        late = batch.where(F.col("outcome").startswith("late ")).select(
            "order_id", F.substring("outcome", 6, 10).alias("status"), F.col("create_seq").alias("recv_seq"),
            F.col("create_ms").alias("ts_ms"), "tx_id")
        late.write.mode("overwrite").parquet(os.path.join(out_dir, "late", f"batch_id={batch_id}"))
        batch.unpersist()

    w = outcomes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_outcomes(spark, out_dir: str) -> DataFrame:
    parts = [spark.read.schema(OUTCOMES).parquet(os.path.join(out_dir, n))
             for n in ("paid", "timeouts")]
    return parts[0].unionByName(parts[1]).drop("batch_id")


def read_late_lines(spark, out_dir: str) -> DataFrame:
    """Order lines that came after their deadline had been decided."""
    return spark.read.schema(LATE).parquet(os.path.join(out_dir, "late")).drop("batch_id")


send_by_value(__name__)
