"""Keyed alerts and timers over ordered readings, in batch form.

Each operator first cuts a key's history at points where its state is known
to reset, so the sequential part runs over short, independent pieces instead
of a whole key (which may be hot):

* ``rising_alerts``: a reading that does not rise cancels any timer, so runs of
  strictly rising readings are independent; each run is folded JVM-side.
* ``debounce_firings``: a gap of at least the delay lets any timer fire, so
  segments between such gaps are independent.
* ``delta_firings``: every firing is the first row that exceeds the last fired
  value by more than the threshold, so the chain is a fold over each key's
  distinct values in order of first appearance.
* ``ttl_runs``: a gap of at least the TTL restarts a counter.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.sequence import time_chunk, with_segments
from tidemark.session import ship_package


def rising_alerts(df: DataFrame, key: str, ts: str, seq: str, value: str, delay_ms: int = 5_000,
                  chunk_ms: int = 3_600_000) -> DataFrame:
    """Alerts of a rise timer: a higher reading arms a timer at ``ts + delay`` unless
    one is pending, an equal or lower reading cancels it, and a timer due at ``t``
    fires before a reading stamped ``t``; after the last reading pending timers fire.

    Returns ``key, alert_ms, armed_seq, value`` per firing.
    """
    order = [ts, seq]
    # Runs: a reading that does not rise above the previous one starts a run.
    x = with_segments(df, [key], order, [value], lambda p, c: ~(c[value] > p[value]),
                      chunk=time_chunk(ts, chunk_ms), name="_run")
    # A run is a non-rising reading followed by rises; the next run's first reading ends it, so
    # each reading counts for one run only: a rise for its own, any other for the run it ends.
    rise = F.col("_start") == 0
    parts = x.select(key, F.when(rise, F.col("_run")).otherwise(F.col("_run") - 1).alias("_run"), F.when(~rise, F.col(ts)).alias("_end"),
                     F.when(rise, F.struct(F.col(ts).alias("t"), F.col(seq).alias("s"), F.col(value).alias("v"))).alias("_rise"))
    runs = parts.groupBy(key, "_run").agg(F.sort_array(F.collect_list("_rise")).alias("_rises"), F.min("_end").alias("_term"))
    runs = runs.where(F.size("_rises") > 0)
    arm_t = "struct<t:bigint,s:bigint,v:int,due:bigint>"
    zero = F.struct(F.lit(None).cast("bigint").alias("due"), F.array().cast(f"array<{arm_t}>").alias("arms"))

    def step(acc, r):
        arm = (acc["due"].isNull()) | (r["t"] >= acc["due"])
        new = F.struct(r["t"].cast("bigint").alias("t"), r["s"].cast("bigint").alias("s"), r["v"].cast("int").alias("v"),
                       (r["t"] + F.lit(delay_ms)).cast("bigint").alias("due"))
        return F.when(arm, F.struct((r["t"] + F.lit(delay_ms)).cast("bigint").alias("due"),
                                    F.concat(acc["arms"], F.array(new)).alias("arms"))).otherwise(acc)

    folded = runs.withColumn("_arms", F.aggregate("_rises", zero, step)["arms"])
    last_fires = F.col("_term").isNull() | (F.col("_term") >= F.element_at("_arms", -1)["due"])
    fired = F.when(last_fires, F.col("_arms")).otherwise(F.slice("_arms", 1, F.size("_arms") - 1))
    out = folded.select(key, F.explode(fired).alias("a"))
    return out.select(key, F.col("a.due").alias("alert_ms"), F.col("a.s").alias("armed_seq"),
                      F.col("a.v").alias(value))


_DEBOUNCE_OUT = T.StructType([T.StructField("key", T.StringType()), T.StructField("fire_ms", T.LongType()),
                              T.StructField("armed_seq", T.LongType()), T.StructField("rows_covered", T.LongType())])


def _debounce_stream(delay_ms: int):
    """Run the timer over rows sorted by (key, segment, ts, seq), batch by batch.

    Only the pending timer is kept between rows, so memory does not depend on
    how long a segment is.
    """
    def run(batches):
        cur = None          # (key, segment) of the pending timer
        pending = None      # [due, armed_seq, rows]
        for pdf in batches:
            keys, fires, armed, covered = [], [], [], []
            for k, s_, t, q in zip(pdf["key"].to_numpy(), pdf["_seg"].to_numpy(), pdf["ts"].to_numpy(),
                                   pdf["seq"].to_numpy()):
                t = int(t)
                if pending is not None and (cur != (k, s_) or t >= pending[0]):
                    keys.append(cur[0]); fires.append(pending[0]); armed.append(pending[1]); covered.append(pending[2])
                    pending = None
                if pending is None:
                    cur, pending = (k, s_), [t + delay_ms, int(q), 1]
                else:
                    pending[2] += 1
            if keys:
                yield pd.DataFrame({"key": keys, "fire_ms": fires, "armed_seq": armed, "rows_covered": covered})
        if pending is not None:
            yield pd.DataFrame({"key": [cur[0]], "fire_ms": [pending[0]], "armed_seq": [pending[1]],
                                "rows_covered": [pending[2]]})
    return run


def debounce_firings(df: DataFrame, key: str, ts: str, seq: str, delay_ms: int = 5_000,
                     chunk_ms: int = 3_600_000, num_partitions: int | None = None) -> DataFrame:
    """A row arms a timer at ``ts + delay`` unless one is pending; the timer fires
    before a row stamped at its due time and clears; pending timers fire at the end.

    Returns ``key, fire_ms, armed_seq, rows_covered`` per firing.  Segments start
    where the gap to the previous row is at least the delay, and no timer spans
    two segments.  Rows are hash-partitioned by (key, segment), so a hot key's
    segments spread over tasks, sorted within each partition, and streamed
    through the timer with ``mapInPandas`` (a secondary sort, bounded memory).
    """
    x = with_segments(df.select(key, ts, seq), [key], [ts, seq], [ts], lambda p, c: c[ts] - p[ts] >= delay_ms,
                      chunk=time_chunk(ts, chunk_ms), name="_seg")
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = (x.select(F.col(key).cast("string").alias("key"), "_seg", F.col(ts).alias("ts"), F.col(seq).alias("seq"))
               .repartition(n, "key", "_seg").sortWithinPartitions("key", "_seg", "ts", "seq"))
    ship_package(df.sparkSession)
    out = pieces.mapInPandas(_debounce_stream(delay_ms), _DEBOUNCE_OUT)
    return out.withColumnRenamed("key", key)


def delta_firings(df: DataFrame, key: str, ts: str, seq: str, value: str, threshold: int = 10) -> DataFrame:
    """Rows whose value exceeds the reference by more than ``threshold``; the reference
    starts at the key's first value and becomes each fired value.

    Every fired row is the first row of the key whose value passes the current
    reference (all earlier rows are lower), so only each distinct value's first
    appearance matters: those few rows per key are folded in order.  A fired
    row's value is also the key's running maximum at that row.
    """
    pos = F.struct(F.col(ts).alias("t"), F.col(seq).alias("s"))
    firsts = df.groupBy(key, value).agg(F.min(pos).alias("_p"))
    per_key = firsts.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_p.t").alias("t"), F.col("_p.s").alias("s"),
                                             F.col(value).cast("long").alias("v")))).alias("_firsts"))
    fire_t = "struct<t:bigint,s:bigint,v:bigint,ref:bigint>"
    zero = F.struct(F.lit(None).cast("bigint").alias("ref"), F.array().cast(f"array<{fire_t}>").alias("fires"))

    def step(acc, r):
        fire = acc["ref"].isNotNull() & (r["v"] - acc["ref"] > threshold)
        rec = F.struct(r["t"].alias("t"), r["s"].alias("s"), r["v"].alias("v"), acc["ref"].alias("ref"))
        return (F.when(acc["ref"].isNull(), F.struct(r["v"].alias("ref"), acc["fires"].alias("fires")))
                 .when(fire, F.struct(r["v"].alias("ref"), F.concat(acc["fires"], F.array(rec)).alias("fires")))
                 .otherwise(acc))

    out = per_key.select(key, F.explode(F.aggregate("_firsts", zero, step)["fires"]).alias("f"))
    return out.select(key, F.col("f.s").alias(seq), F.col("f.t").alias(ts), F.col("f.ref").cast("int").alias("reference"),
                      F.col("f.v").cast("int").alias(value), F.col("f.v").cast("int").alias("max_so_far"))


def ttl_runs(df: DataFrame, key: str, ts: str, ttl_ms: int, chunk_ms: int | None = 3_600_000) -> DataFrame:
    """Mark rows that start a new counter run: the first row of a key or a row at
    least ``ttl_ms`` after the key's previous row.  Adds ``_start`` (0/1) and
    ``_run`` (run number per key).  Without ``chunk_ms``, every key's rows are to fit a task."""
    x = with_segments(df, [key], [ts], [ts], lambda p, c: c[ts] - p[ts] >= ttl_ms,
                      chunk=chunk_ms and time_chunk(ts, chunk_ms), name="_run")
    return x.drop(f"{ts}_prev1")
