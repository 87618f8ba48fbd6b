"""Serving aggregates: the tables a key-value store would hold after a stream of
writes (values, expiring values, lists, sets, sketches, channels, leaderboards,
hashes and counters).

Each result holds absolute values, so shipping it twice leaves a store as
after once.  Delivery to a store is :func:`tidemark.sinks.batched.deliver_in_batches`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import col, ms_to_ts
from tidemark.operators.sequence import positions, with_running
from tidemark.session import ship_package


def latest_values(df: DataFrame, key: Sequence[str], value: Sequence[str], order: Sequence) -> DataFrame:
    """SET: the last value per key by ``order`` (partial max-by per partition, one shuffle)."""
    g = df.groupBy(*key).agg(F.max_by(F.struct(*[col(v) for v in value]), F.struct(*[col(o) for o in order]))
                             .alias("_v"))
    return g.select(*key, "_v.*")


def expiring_values(df: DataFrame, key: Sequence[str], value: Sequence[str], order: Sequence, ts_ms: str,
                    ttl_ms: int, as_of_ms: int) -> DataFrame:
    """SETEX: the last value per key with ``expires_at = last write + ttl``; keys
    expired at ``as_of`` are absent."""
    last = latest_values(df, key, list(value) + [ts_ms], order)
    exp = F.col(ts_ms) + F.lit(ttl_ms)
    return last.where(exp > F.lit(as_of_ms)).withColumn("expires_at", ms_to_ts(exp))


def ordered_lists(df: DataFrame, key: Sequence[str], value: str, order: Sequence, chunk=None,
                  name: str = "position") -> DataFrame:
    """RPUSH: list members in append order as ``(key, position, value)`` rows."""
    r = with_running(df, key, order, [(name, "count", None)], chunk=chunk)
    return r.select(*key, F.col(name).cast("int").alias(name), value)


def member_sets(df: DataFrame, key: Sequence[str], member: str) -> DataFrame:
    """SADD: distinct members per key, one row per member."""
    return df.select(*key, member).distinct()


def approx_distinct(df: DataFrame, key: Sequence[str], value: str, slices: Sequence[str] = (),
                    lg_k: int = 14, name: str = "estimate") -> DataFrame:
    """PFADD: mergeable distinct-count sketches per key.

    Sketches are built per ``(key, slice)`` and then merged per key, the way
    counters filled by separate writers are unioned; both steps are partial
    aggregates.
    """
    s = df.groupBy(*key, *slices).agg(F.hll_sketch_agg(col(value), lg_k).alias("_sk"))
    m = s.groupBy(*key).agg(F.hll_union_agg("_sk").alias("_sk"))
    return m.select(*key, F.hll_sketch_estimate("_sk").alias(name))


def channel_feed(df: DataFrame, channel: Column, message: Column, keep: Sequence[str]) -> DataFrame:
    """PUBLISH: every row as a message on its channel."""
    return df.select(channel.alias("channel"), *keep, message.alias("message"))


def leaderboard_add(df: DataFrame, board: Sequence[str], member: str, delta: Column | None = None,
                    name: str = "score") -> DataFrame:
    """ZINCRBY: summed score per board member (a count when ``delta`` is None)."""
    agg = F.count(F.lit(1)) if delta is None else F.sum(delta)
    return df.groupBy(*board, member).agg(agg.alias(name))


def leaderboard_remove(board: DataFrame, removals: DataFrame, member: str) -> DataFrame:
    """ZREM: drop members named by a removal feed from every board."""
    return board.join(removals.select(member).where(F.col(member).isNotNull()).distinct(), member, "left_anti")


def ranked(board: DataFrame, board_key: Sequence[str], order: Sequence, name: str = "rank") -> DataFrame:
    """1-based rank within each board along ``order`` without a per-board single task."""
    return positions(board, board_key, order, name=name).withColumn(name, F.col(name).cast("int"))


def field_counters(df: DataFrame, name: Sequence[str], field: str) -> DataFrame:
    """HINCRBY: an integer counter per hash field."""
    return df.groupBy(*name, field).agg(F.count(F.lit(1)).alias("value"))


def counters(df: DataFrame, key: Sequence[str], delta: Column) -> DataFrame:
    """INCRBY / DECRBY: signed sum per key."""
    return df.groupBy(*key).agg(F.sum(delta).alias("value"))


BLOCK_GROUPS = 64


def _block_intersections(group: str):
    """Popcounts of the AND of bitmap pairs: those of one block with each other, or of one block with another."""
    import numpy as np
    import pandas as pd

    def run(key: tuple, pdf: "pd.DataFrame") -> "pd.DataFrame":
        pdf = pdf.sort_values(group)
        names, block = pdf[group].to_numpy(), pdf["_own"].to_numpy()
        bits = np.stack([np.frombuffer(b, dtype=np.uint64) for b in pdf["_bm"]])
        a, b, c = [], [], []
        for i in range(len(names)):
            # With two blocks, only pairs across them count; each block has a task for its own pairs.
            later = np.arange(i + 1, len(names))
            later = later if key[1] == key[2] else later[block[i + 1:] != block[i]]
            counts = np.bitwise_count(bits[later] & bits[i]).sum(axis=1)
            hit = np.nonzero(counts)[0]
            a.extend([names[i]] * len(hit))
            b.extend(names[later[hit]])
            c.extend(counts[hit].astype("int64"))
        return pd.DataFrame({"group_a": a, "group_b": b, "_c": c})
    return run


def block_overlaps(df: DataFrame, group: str, member: str, block_groups: int = BLOCK_GROUPS) -> tuple[DataFrame, DataFrame]:
    """Bitmaps of each group's members, and how many members pairs of groups share in each bucket of members.

    Groups are dealt to blocks of about ``block_groups``, and every pair of blocks is
    a task of its own, which emits at most the pairs between its two blocks.
    """
    from pyspark.sql import types as T
    bm = (df.select(group, F.bitmap_bucket_number(member).alias("_b"), F.bitmap_bit_position(member).alias("_p"))
            .groupBy(group, "_b").agg(F.bitmap_construct_agg("_p").alias("_bm")))
    schema = T.StructType([T.StructField("group_a", df.schema[group].dataType), T.StructField("group_b", df.schema[group].dataType),
                           T.StructField("_c", T.LongType())])
    ship_package(df.sparkSession)
    blocks = -(-df.select(group).distinct().count() // block_groups) or 1
    own = F.pmod(F.xxhash64(group), F.lit(blocks)).cast("int")
    dealt = (bm.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumns({"_lo": F.least("_own", "_other"), "_hi": F.greatest("_own", "_other")}).drop("_other"))
    return bm, dealt.groupBy("_b", "_lo", "_hi").applyInPandas(_block_intersections(group), schema)


def bitmap_overlap(df: DataFrame, group: str, member: str, block_groups: int = BLOCK_GROUPS) -> DataFrame:
    """Audience overlap between groups, counted by bitmap intersection.

    Members become bit positions in 32768-wide buckets, and each (group, bucket)
    holds one bitmap, whatever the number of rows.  Pairs of bitmaps are
    intersected block by block (:func:`block_overlaps`), and the buckets' counts
    are summed per pair.
    """
    bm, per_bucket = block_overlaps(df, group, member, block_groups)
    both = per_bucket.groupBy("group_a", "group_b").agg(F.sum("_c").alias("both"))
    sizes = bm.groupBy(group).agg(F.sum(F.bitmap_count("_bm")).alias("_n"))
    sa, sb = sizes.alias("sa"), sizes.alias("sb")
    out = (both.join(sa, F.col("group_a") == F.col(f"sa.{group}"))
               .join(sb, F.col("group_b") == F.col(f"sb.{group}")))
    return out.select("group_a", "group_b", F.col("sa._n").alias("size_a"), F.col("sb._n").alias("size_b"),
                      F.col("both").cast("long").alias("both"),
                      (F.col("sa._n") + F.col("sb._n") - F.col("both")).cast("long").alias("either"))
