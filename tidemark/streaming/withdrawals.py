"""Payment timeouts that were reported too early, because the payment's line was late.

How far the log had got when a line arrived is known only while it arrives.  The
stream therefore notes it beside every order line and drops none, however late;
the report reads these lines whenever it is wanted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import HOUR_MS, lower_trim
from tidemark.operators.sequence import time_chunk, with_running
from tidemark.sources.tables import SCHEMAS

ARRIVALS = T.StructType([*SCHEMAS["order_events"].fields, T.StructField("seen_ms", T.LongType())])
LINES_PER_CHUNK = 100_000


def start_arrival_log(order_events: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Write every order line with ``seen_ms``, the greatest time of all lines that arrived before it.

    Micro-batches must come in the order of ``recv_seq``.  Each leaves the
    greatest time so far to the next one; a batch that is repeated after a
    failure writes the same again.
    """
    lines, marks = (os.path.join(out_dir, n) for n in ("lines", "marks"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = None
        if batch_id:
            before = spark.read.schema("seen_ms long").parquet(f"{marks}/batch_id={batch_id - 1}").first()[0]
        so_far = F.lit(before).cast("long")
        x = with_running(batch.withColumn("_all", F.lit(0)), ["_all"], ["recv_seq"], [("seen_ms", "max", "ts_ms")],
                         chunk=time_chunk("recv_seq", LINES_PER_CHUNK), exclusive=True, ties=True)
        out = f"{lines}/batch_id={batch_id}"
        x.drop("_all").withColumn("seen_ms", F.greatest("seen_ms", so_far)).write.mode("overwrite").parquet(out)
        last = spark.read.schema("ts_ms long").parquet(out).agg(F.greatest(F.max("ts_ms"), so_far).alias("seen_ms"))
        last.write.mode("overwrite").parquet(f"{marks}/batch_id={batch_id}")

    w = order_events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (w.trigger(**trigger) if trigger else w).start()


def read_arrival_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The order lines that :func:`start_arrival_log` wrote."""
    return spark.read.schema(ARRIVALS).parquet(os.path.join(out_dir, "lines")).select(*ARRIVALS.fieldNames())


def withdrawn_timeouts(arrivals: DataFrame, within_ms: int = 30_000, delay_ms: int = 5_000, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Order creations whose timeout was reported before a payment made in time arrived.

    A timeout is reported once the log is ``delay_ms`` past the deadline.  Of several
    payments in time, the first to arrive withdraws it.  Orders are searched per
    stretch of ``chunk_ms``, and payments early in a stretch also count for the one before.
    """
    lines = arrivals.withColumn("status", lower_trim("status")).where(F.col("status").isin("create", "pay"))
    same = [c for c in lines.columns if c not in ("recv_seq", "seen_ms")]
    once = lines.groupBy(*same).agg(F.min(F.struct("recv_seq", "seen_ms")).alias("_first")).select("order_id", "status", "ts_ms", "_first.*")
    size = max(chunk_ms, within_ms)
    own, before = time_chunk("ts_ms", size), time_chunk(F.col("ts_ms") - within_ms, size)
    is_pay = F.col("status") == "pay"
    placed = once.withColumn("_part", F.explode(F.when(is_pay & (before < own), F.array(before, own)).otherwise(F.array(own))))
    later = Window.partitionBy("order_id", "_part").orderBy("ts_ms").rangeBetween(1, within_ms - 1)
    at_once = Window.partitionBy("order_id", "_part", "ts_ms").orderBy("recv_seq").rowsBetween(1, Window.unboundedFollowing)
    pay = F.when(is_pay, F.struct("recv_seq", "ts_ms", "seen_ms"))
    paid = placed.withColumn("_pay", F.least(F.min(pay).over(later), F.min(pay).over(at_once))).where(F.col("status") == "create")
    deadline, watermark = F.col("ts_ms") + F.lit(within_ms), F.col("_pay.seen_ms") - F.lit(delay_ms)
    return paid.where((F.col("_pay.recv_seq") > F.col("recv_seq")) & (watermark >= deadline)).select(
        "order_id", F.col("recv_seq").alias("create_seq"), deadline.alias("deadline_ms"), F.col("_pay.recv_seq").alias("pay_seq"),
        F.col("_pay.ts_ms").alias("pay_ms"), watermark.alias("watermark_ms"))
