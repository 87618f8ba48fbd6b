"""Time-aware joins: as-of (temporal), interval, window joins and dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import col

_LOW = -(2 ** 62)


def asof_join(left: DataFrame, right: DataFrame, left_key: Sequence, right_key: Sequence,
              left_time, right_time, right_order: Sequence, right_cols: Sequence[str],
              how: str = "left", chunk: int = 3_600_000_000, prefix: str = "",
              broadcast_limit: int = 0, versions_per_key: int = 1_000) -> DataFrame:
    """As-of join; see :func:`asof_scan_join` and :func:`asof_list_join`.

    When ``broadcast_limit`` is positive the right side is counted first.  At
    most that many versions, and ``versions_per_key`` for any key, are sent to
    every task as lists (the left side is never shuffled); more take the
    chunked scan.
    """
    if broadcast_limit > 0:
        sizes = right.groupBy(*[col(k) for k in right_key]).count().agg(F.sum("count"), F.max("count")).first()
        if (sizes[0] or 0) <= broadcast_limit and (sizes[1] or 0) <= versions_per_key:
            return asof_list_join(left, right, left_key, right_key, left_time, right_time, right_order, right_cols,
                                  how=how, prefix=prefix)
    return asof_scan_join(left, right, left_key, right_key, left_time, right_time, right_order, right_cols,
                          how=how, chunk=chunk, prefix=prefix)


def asof_list_join(left: DataFrame, right: DataFrame, left_key: Sequence, right_key: Sequence,
                   left_time, right_time, right_order: Sequence, right_cols: Sequence[str],
                   how: str = "left", prefix: str = "") -> DataFrame:
    """As-of join against a version table known to be small.

    Each key's versions form one list sorted by ``(time, *order)``, which is
    broadcast; a left row takes the last version at or before its time.
    """
    rk = [col(k) for k in right_key]
    version = F.struct(col(right_time).cast("long").alias("t"),
                       F.struct(*[col(o).cast("long").alias(f"o{i}") for i, o in enumerate(list(right_order) or [F.lit(0)])]).alias("o"),
                       F.struct(*[F.col(c).alias(c) for c in right_cols]).alias("v"))
    keys = [f"_al_k{i}" for i in range(len(rk))]
    lists = (right.where(_all_not_null([*rk, col(right_time)])).groupBy(*[k.alias(n) for k, n in zip(rk, keys)])
             .agg(F.sort_array(F.collect_list(version)).alias("_al_all")))
    match = F.lit(True)
    for k, n in zip(left_key, keys):
        match = match & (col(k) == F.col(n))
    known = F.filter("_al_all", lambda x: x["t"] <= col(left_time).cast("long"))
    joined = left.join(F.broadcast(lists), match, "inner" if how == "inner" else "left").withColumn(
        "_al_v", F.try_element_at(known, F.lit(-1))["v"])
    if how == "inner":
        joined = joined.where(F.col("_al_v").isNotNull())
    return joined.select(*[F.col(c) for c in left.columns], *[F.col("_al_v")[c].alias(prefix + c) for c in right_cols])


def asof_scan_join(left: DataFrame, right: DataFrame, left_key: Sequence, right_key: Sequence,
                   left_time, right_time, right_order: Sequence, right_cols: Sequence[str],
                   how: str = "left", chunk: int | None = 3_600_000_000, prefix: str = "") -> DataFrame:
    """Attach to each left row the right row of the same key with the greatest
    ``(right_time, *right_order)`` among those with ``right_time <= left_time``.

    Times are comparable numbers (e.g. epoch microseconds).  Both sides are
    unioned and scanned in time order per ``(key, time chunk)``: within a chunk a
    running ``last(ignorenulls)`` finds the version, and left rows that precede
    every version of their chunk take the last version of the earlier chunks
    from a small per-chunk summary.  A hot key (or a key shared by all rows,
    as for a broadcast control value) is therefore split across many tasks.
    ``how`` is ``left`` (keep rows without a version, nulls attached) or ``inner``.

    With ``chunk=None``, for keys that all fit a task, each key is scanned as a whole
    and stays in its partition; ``left_key`` then names columns of ``left``.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    right_order = list(right_order) or [F.lit(0)]
    if chunk is None:
        return _asof_whole_keys(left, right, left_key, right_key, left_time, right_time, right_order, right_cols, how, prefix)
    lkeys = [col(k) for k in left_key]
    rkeys = [col(k) for k in right_key]
    lcols = left.columns
    r_payload = F.struct(*[F.col(c).alias(c) for c in right_cols])
    lside = left.select(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(lkeys)]).alias("_aj_k"),
                        col(left_time).cast("long").alias("_aj_t"), F.lit(1).alias("_aj_side"),
                        F.lit(None).cast("struct<" + ",".join(f"o{i}:bigint" for i in range(len(right_order))) + ">")
                        .alias("_aj_o"),
                        F.struct(*[F.col(c) for c in lcols]).alias("_aj_l"),
                        F.lit(None).cast(right.select(r_payload.alias("x")).schema["x"].dataType).alias("_aj_r"))
    rside = (right.where(_all_not_null(rkeys))
             .select(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(rkeys)]).alias("_aj_k"),
                     col(right_time).cast("long").alias("_aj_t"), F.lit(0).alias("_aj_side"),
                     F.struct(*[col(o).cast("long").alias(f"o{i}") for i, o in enumerate(right_order)]).alias("_aj_o"),
                     F.lit(None).cast(left.select(F.struct(*[F.col(c) for c in lcols]).alias("x"))
                                      .schema["x"].dataType).alias("_aj_l"),
                     r_payload.alias("_aj_r")))
    u = lside.unionByName(rside).withColumn(
        "_aj_c", F.coalesce(F.floor(F.col("_aj_t") / F.lit(chunk)).cast("long"), F.lit(_LOW)))
    u = u.withColumn("_aj_g", F.struct("_aj_k", "_aj_c"))
    order = [F.col("_aj_t").asc_nulls_first(), F.col("_aj_side").asc(), F.col("_aj_o").asc_nulls_first()]
    w = Window.partitionBy("_aj_g").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = u.withColumn("_aj_v", F.last("_aj_r", ignorenulls=True).over(w))
    # Last version of each chunk, carried to the later chunks of the key.
    # Every chunk of the key gets a summary row (null when it holds no version).
    is_v = F.col("_aj_side") == 0
    lasts = (scanned.groupBy("_aj_g")
                    .agg(F.max_by(F.when(is_v, F.col("_aj_r")),
                                  F.when(is_v, F.struct("_aj_t", "_aj_o"))).alias("_aj_last")))
    wc = (Window.partitionBy(F.col("_aj_g._aj_k")).orderBy(F.col("_aj_g._aj_c"))
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = lasts.select("_aj_g", F.last("_aj_last", ignorenulls=True).over(wc).alias("_aj_carry"))
    # Left rows are already partitioned by chunk, so only the small carry table moves.
    lrows = scanned.where(F.col("_aj_side") == 1)
    both = (lrows.join(carry, "_aj_g", "left")
                 .withColumn("_aj_v", F.coalesce(F.col("_aj_v"), F.col("_aj_carry"))).drop("_aj_carry"))
    if how == "inner":
        both = both.where(F.col("_aj_v").isNotNull())
    # A left row with a null key or time matches nothing.
    ok = _all_not_null([F.col(f"_aj_k.k{i}") for i in range(len(lkeys))]) & F.col("_aj_t").isNotNull()
    v = F.when(ok, F.col("_aj_v"))
    return both.select(*[F.col("_aj_l")[c].alias(c) for c in lcols],
                       *[v[c].alias(prefix + c) for c in right_cols])


def _asof_whole_keys(left: DataFrame, right: DataFrame, left_key: Sequence[str], right_key: Sequence, left_time, right_time,
                     right_order: Sequence, right_cols: Sequence[str], how: str, prefix: str) -> DataFrame:
    order = [f"_aj_o{i}" for i in range(len(right_order))]
    rows = left.withColumns({"_aj_t": col(left_time).cast("long"), "_aj_side": F.lit(1)})
    versions = right.where(_all_not_null([col(k) for k in right_key])).select(
        *[col(r).alias(k) for k, r in zip(left_key, right_key)], col(right_time).cast("long").alias("_aj_t"), F.lit(0).alias("_aj_side"),
        *[col(o).cast("long").alias(name) for o, name in zip(right_order, order)], F.struct(*right_cols).alias("_aj_r"))
    w = Window.partitionBy(*left_key).orderBy("_aj_t", "_aj_side", *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = (rows.unionByName(versions, allowMissingColumns=True)
                .withColumn("_aj_v", F.last("_aj_r", ignorenulls=True).over(w)).where("_aj_side = 1"))
    if how == "inner":
        both = both.where(F.col("_aj_v").isNotNull())
    v = F.when(F.col("_aj_t").isNotNull(), F.col("_aj_v"))
    return both.select(*left.columns, *[v[c].alias(prefix + c) for c in right_cols])


def _all_not_null(cols: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


def interval_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_time: str, right_time: str,
                  lower: int, upper: int, upper_inclusive: bool = False, bucket: int | None = None) -> DataFrame:
    """Pairs with equal keys and ``left_time + lower <= right_time < left_time + upper``
    (``<=`` at the upper end when ``upper_inclusive``).

    Right rows are assigned to time buckets and each left row to the buckets its
    interval touches, so the join is an equi-join on ``(key, bucket)``: a hot
    key is spread over its time buckets instead of pairing all its rows.
    ``left`` and ``right`` must not share column names apart from ``on``.
    """
    b = bucket or max(upper - lower, 1)
    r = right.withColumn("_ij_b", F.floor(F.col(right_time) / F.lit(b)).cast("long"))
    lo = F.floor((F.col(left_time) + F.lit(lower)) / F.lit(b)).cast("long")
    hi = F.floor((F.col(left_time) + F.lit(upper)) / F.lit(b)).cast("long")
    l_ = left.withColumn("_ij_b", F.explode(F.sequence(lo, hi)))
    joined = l_.join(r, list(on) + ["_ij_b"])
    lt, rt = F.col(left_time), F.col(right_time)
    cond = (rt >= lt + F.lit(lower)) & ((rt <= lt + F.lit(upper)) if upper_inclusive else (rt < lt + F.lit(upper)))
    return joined.where(cond).drop("_ij_b")


def lookup_join(df: DataFrame, dim: DataFrame, on: Sequence[str], default: dict | None = None,
                hit_col: str | None = None) -> DataFrame:
    """Left join to a dimension's current content; ``default`` fills misses per column.

    Spark's adaptive execution broadcasts the dimension when its measured size
    is under the broadcast threshold and otherwise keeps a shuffle join, with
    skewed keys split.
    """
    d = dim.withColumn("_lk_hit", F.lit(True))
    out = df.join(d, list(on), "left")
    for c, v in (default or {}).items():
        out = out.withColumn(c, F.when(F.col("_lk_hit").isNull(), F.lit(v)).otherwise(F.col(c)))
    if hit_col:
        out = out.withColumn(hit_col, F.coalesce(F.col("_lk_hit"), F.lit(False)))
    return out.drop("_lk_hit")
