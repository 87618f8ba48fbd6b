"""Tailing a lake table's commits as a stream.

Commits land as files of the history table.  A commit may come in several files
and so in several micro-batches: each batch is reduced on its own, and reading
reduces the batches of a commit again, which gives the same rows whatever the
batches were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.lake import LakeLayout, reduce_commits, written_rows


def start_tail(stream: DataFrame, out_dir: str, checkpoint: str, after: str | None,
               value_cols: list[str], layout: LakeLayout | None = None, trigger: dict | None = None):
    """Emit the rows each commit after ``after`` wrote (deletes as identities)."""
    L = layout or LakeLayout()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = written_rows(batch, L)
        rows = rows if after is None else rows.where(F.col(L.commit) > F.lit(after))
        names = dict.fromkeys([L.commit, L.op, *L.identity, *value_cols, L.precombine, L.seq])
        c = reduce_commits(rows.select(*names), L)
        c.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_tail(spark: SparkSession, out_dir: str, value_types: dict, layout: LakeLayout | None = None) -> DataFrame:
    """Rows of every tailed commit; ``value_types`` gives the type of each value column, ``precombine`` included."""
    L = layout or LakeLayout()
    schema = ", ".join([f"{L.commit} string", f"{L.op} string", f"{L.partition} string", f"{L.key} bigint",
                        *[f"{k} {v}" for k, v in value_types.items()], f"{L.seq} bigint"])
    return reduce_commits(spark.read.schema(schema).parquet(out_dir), L).drop(L.seq, "batch_id")
