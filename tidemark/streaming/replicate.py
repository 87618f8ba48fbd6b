"""Streaming replication of a source table from its change topic.

Each micro-batch decodes its messages, reduces them to the latest change per
key, and merges them into the keyed target by topic offset.  The target keeps
deletes as tombstones with their offset, so replaying old messages changes
nothing.  The target is divided into buckets of keys.  Every batch writes the
buckets it changes to a new version folder and never the one it reads; readers
take the newest completed version of every bucket.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import storage_paths as paths
from tidemark.plans.changes import ORDER_COLUMNS, decoded_order_changes


def _versions(spark: SparkSession, target: str) -> list[str]:
    done = [d for d in paths.list_names(spark, target)
            if d.startswith("v=") and paths.exists(spark, os.path.join(target, d, "_SUCCESS"))]
    return sorted(done, key=lambda d: int(d[2:]))


BUCKETS = 64


def _newest(spark: SparkSession, target: str) -> dict[int, str]:
    """Folder of the newest completed version of every bucket that has rows."""
    found: dict[int, str] = {}
    for v in reversed(_versions(spark, target)):
        for name in paths.list_names(spark, os.path.join(target, v)):
            if name.startswith("bucket="):
                found.setdefault(int(name[7:]), os.path.join(target, v, name))
        if len(found) == BUCKETS:
            break
    return found


def merge_changes(spark: SparkSession, batch: DataFrame, target: str, batch_id: int, quarantine: str) -> None:
    """Apply one batch of topic messages to the target (idempotent on ``batch_id``)."""
    out = os.path.join(target, f"v={batch_id}")
    if paths.exists(spark, os.path.join(out, "_SUCCESS")):
        return
    changes, malformed = decoded_order_changes(batch)
    malformed.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch_id={batch_id}"))
    c = changes.where(F.col("op") != "-U")
    latest = c.groupBy("order_number").agg(F.max_by(F.struct("op", *ORDER_COLUMNS[1:], "topic_offset"),
                                                    F.struct("topic_offset", "change_no")).alias("r"))
    incoming = latest.select("order_number", *[F.col(f"r.{x}").alias(x) for x in ORDER_COLUMNS[1:]],
                             F.col("r.topic_offset").alias("last_offset"), (F.col("r.op") == "-D").alias("deleted"))
    incoming = incoming.persist()
    bucket = F.pmod(F.xxhash64("order_number"), F.lit(BUCKETS)).cast("int")
    changed = {r[0] for r in incoming.select(bucket.alias("bucket")).distinct().collect()}
    prior = [path for b, path in _newest(spark, target).items() if b in changed]
    merged = incoming
    if prior:
        both = spark.read.schema(incoming.schema).parquet(*prior).unionByName(incoming)
        merged = both.groupBy("order_number").agg(F.max_by(F.struct(*both.columns), "last_offset").alias("r")).select("r.*")
    merged.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(out)
    incoming.unpersist()


def start_replication(stream: DataFrame, target: str, checkpoint: str, quarantine: str,
                      trigger: dict | None = None):
    """Keep ``target`` in step with a change-topic stream; returns the StreamingQuery.

    Redelivered messages need no filter: the merge by topic offset gives the
    same table however often and late a message comes.
    """
    spark = stream.sparkSession
    w = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda b, i: merge_changes(spark, b, target, i, quarantine)))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_replica(spark: SparkSession, target: str) -> DataFrame:
    """Current rows of the replicated table (tombstones hidden)."""
    newest = _newest(spark, target)
    if not newest:
        raise FileNotFoundError(f"no completed version under {target}")
    s = spark.read.parquet(*newest.values())
    return s.where(~F.col("deleted")).drop("deleted")
