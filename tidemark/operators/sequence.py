"""Ordered per-key computations that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key to
one task, so a key that holds a third of a feed becomes one task holding a third
of the data.  The helpers here split each key into time chunks: the window runs
per ``(key, chunk)`` and a small per-chunk summary (last rows, running totals)
carries state from one chunk to the next.  The big side is shuffled once; only
chunk summaries, a few rows per key and chunk, travel further.

``chunk`` is an expression that never decreases along ``order`` within a key,
usually ``floor(ts / width)``.  Pass ``chunk=None`` for a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import col
from tidemark.session import written

_LOW = -(2 ** 62)
_ROW_BITS = 33


def _sort_exprs(order: Sequence, reverse: bool) -> list[Column]:
    out = []
    for o in order:
        c = col(o)
        out.append(c.desc_nulls_last() if reverse else c.asc_nulls_first())
    return out


CHUNK_CONF = "tidemark.sequence.chunkMs"


def chunk_width(spark, default_ms: int) -> int:
    """Chunk width (ms of event time) for the per-key scans of a job.

    The session setting ``tidemark.sequence.chunkMs`` overrides the job's
    default; on very large feeds choose it so that the busiest key's rows in
    one chunk fit a task (minutes rather than hours).
    """
    v = spark.conf.get(CHUNK_CONF, None)
    return int(v) if v else default_ms


def time_chunk(ms, width_ms: int) -> Column:
    """Chunk number of an epoch-millisecond column: ``floor(ms / width)``."""
    return F.floor(col(ms) / F.lit(width_ms)).cast("long")


def busy_keys(table: DataFrame, key: str, tasks: int) -> list:
    """The keys with more rows than each of ``tasks`` has on average, a thousand at most.

    Every task sums up its rows in a list of fixed size, which finds all keys that
    have over a thousandth of them.
    """
    rows, top = table.agg(F.count(F.lit(1)), F.expr(f"approx_top_k(`{key}`, 1000, 2000)")).first()
    return [x["item"] for x in top if x["count"] > rows / tasks and x["item"] is not None]


def with_busy_apart(job: Callable[..., DataFrame], key: str, *tables: DataFrame, tasks: int) -> DataFrame:
    """``job(*tables, whole)`` over all keys, with the busy ones of the first table (see :func:`busy_keys`) apart.

    Most keys fit a task: for them ``whole`` is true and plain windows per key do,
    without summaries of chunks, of which keys with few rows have almost as many as rows.
    Only busy keys need their chunks.
    """
    busy = busy_keys(tables[0], key, tasks)
    if not busy:
        return job(*tables, True)
    is_busy = F.coalesce(F.col(key).isin(busy), F.lit(False))
    return job(*[t.where(~is_busy) for t in tables], True).unionByName(job(*[t.where(is_busy) for t in tables], False))


def _prepare(df: DataFrame, keys: Sequence[str], chunk) -> DataFrame:
    c = F.coalesce(col(chunk).cast("long"), F.lit(_LOW))
    return (df.withColumn("_tm_c", c)
              .withColumn("_tm_k", F.struct(*[F.col(k) for k in keys]))
              .withColumn("_tm_g", F.struct(F.col("_tm_k").alias("k"), F.col("_tm_c").alias("c"))))


def _order_struct(order: Sequence) -> Column:
    return F.struct(*[col(o).alias(f"o{i}") for i, o in enumerate(order)])


def with_lags(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str], n: int = 1,
              chunk=None, lead: bool = False, suffix: str | None = None) -> DataFrame:
    """Add ``<col><suffix><i>`` for i in 1..n: the value ``i`` rows earlier in
    ``order`` within the key (or later when ``lead``); null past the key's edge.

    The default suffix is ``_prev`` (or ``_next`` when ``lead``).
    """
    suffix = suffix or ("_next" if lead else "_prev")
    names = [(c, i, f"{c}{suffix}{i}") for i in range(1, n + 1) for c in cols]
    sort = _sort_exprs(order, reverse=lead)
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*sort)
        return df.select("*", *[F.lag(c, i).over(w).alias(name) for c, i, name in names])

    base = _prepare(df, keys, chunk)
    w = Window.partitionBy("_tm_g").orderBy(*sort)
    within = base.select("*", F.row_number().over(w).alias("_tm_rn"),
                         *[F.lag(c, i).over(w).alias(name) for c, i, name in names])
    # The last n rows of every chunk (in scan direction), newest first, one small array per chunk.
    vals = F.struct(*[F.col(c) for c in cols])
    if n == 1:
        pick = F.min_by if lead else F.max_by
        tails = base.groupBy("_tm_g").agg(F.array(pick(vals, _order_struct(order))).alias("_tm_tail"))
    else:
        cnt = F.count(F.lit(1)).over(Window.partitionBy("_tm_g"))
        tails = (within.select("_tm_g", "_tm_rn", vals.alias("v"), cnt.alias("_tm_cnt"))
                 .where(F.col("_tm_rn") > F.col("_tm_cnt") - n)
                 .groupBy("_tm_g")
                 .agg(F.sort_array(F.collect_list(F.struct("_tm_rn", "v")), asc=False).alias("_tm_tail"))
                 .select("_tm_g", F.transform("_tm_tail", lambda x: x["v"]).alias("_tm_tail")))
    wc = (Window.partitionBy(F.col("_tm_g.k"))
          .orderBy(F.col("_tm_g.c").desc() if lead else F.col("_tm_g.c").asc())
          .rowsBetween(-n, -1))
    carry = tails.select("_tm_g", F.slice(F.flatten(F.reverse(F.collect_list("_tm_tail").over(wc))), 1, n)
                         .alias("_tm_carry"))
    # The rows are already partitioned by chunk, so only the small carry table moves.
    joined = within.join(carry, "_tm_g", "left")
    fixed = []
    for c, i, name in names:
        # Row rn takes the (i - rn + 1)-th newest row of the earlier chunks when i >= rn.
        idx = F.lit(i) - F.col("_tm_rn")
        from_carry = F.when(idx < F.size("_tm_carry"), F.col("_tm_carry")[idx][c])
        fixed.append(F.when(F.col("_tm_rn") > i, F.col(name)).otherwise(from_carry).alias(name))
    keep = [c for c in df.columns]
    return joined.select(*keep, *fixed)


_AGG = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}


def with_running(df: DataFrame, keys: Sequence[str], order: Sequence, aggs: Sequence[tuple],
                 chunk=None, exclusive: bool = False, ties: bool = False) -> DataFrame:
    """Add running (cumulative) aggregates per key along ``order``.

    ``aggs`` holds ``(name, kind, column)`` with kind in sum, count, max, min;
    count with column None counts rows.  The frame includes the current row,
    or stops just before it when ``exclusive``.  With ``ties``, rows of equal
    ``order`` share one value, as in a range frame: all of them count for each, or
    none when ``exclusive``, which then takes a single number to order by.  ``chunk``
    must not part rows of equal order.
    """
    end = -1 if exclusive else Window.currentRow

    def frame(w):
        return (w.rangeBetween if ties else w.rowsBetween)(Window.unboundedPreceding, end)
    sort = _sort_exprs(order, reverse=False)

    def expr(kind, c):
        if kind == "count" and c is None:
            return F.count(F.lit(1))
        return _AGG[kind](col(c))

    if chunk is None:
        w = frame(Window.partitionBy(*keys).orderBy(*sort))
        return df.select("*", *[expr(k, c).over(w).alias(name) for name, k, c in aggs])

    base = _prepare(df, keys, chunk)
    w = frame(Window.partitionBy("_tm_g").orderBy(*sort))
    within = base.select("*", *[expr(k, c).over(w).alias(f"_tm_w_{name}") for name, k, c in aggs])
    # Chunk totals by a partial aggregate over the input, then carried over earlier chunks.
    totals = base.groupBy("_tm_g").agg(*[expr(k, c).alias(f"_tm_t_{name}") for name, k, c in aggs])
    wc = (Window.partitionBy(F.col("_tm_g.k")).orderBy(F.col("_tm_g.c"))
          .rowsBetween(Window.unboundedPreceding, -1))
    merge = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}
    carry = totals.select("_tm_g", *[merge[k](f"_tm_t_{name}").over(wc).alias(f"_tm_c_{name}")
                                     for name, k, c in aggs])
    joined = within.join(carry, "_tm_g", "left")
    types = dict(within.dtypes)
    outs = []
    for name, kind, c in aggs:
        w_, c_ = F.col(f"_tm_w_{name}"), F.col(f"_tm_c_{name}")
        if kind == "sum":
            v = F.when(w_.isNull() & c_.isNull(), F.lit(None)).otherwise(
                F.coalesce(w_, F.lit(0)) + F.coalesce(c_, F.lit(0)))
        elif kind == "count":
            v = F.coalesce(w_, F.lit(0)) + F.coalesce(c_, F.lit(0))
        elif kind == "max":
            v = F.greatest(w_, c_)
        else:
            v = F.least(w_, c_)
        outs.append(v.cast(types[f"_tm_w_{name}"]).alias(name))
    return joined.select(*df.columns, *outs)


def with_recent(df: DataFrame, keys: Sequence[str], ms: str, range_ms: int, aggs: dict[str, Column], chunk_ms: int) -> DataFrame:
    """Add aggregates over the rows of a key that are at most ``range_ms`` older than each row, or equally old.

    Rows are windowed per key and chunk of time; rows near a chunk's end also go
    to the next chunk as context, so each chunk stands alone.
    """
    width = max(chunk_ms, 2 * range_ms)
    own = df.withColumn("_tm_c", time_chunk(ms, width)).withColumn("_tm_own", F.lit(True))
    context = (own.where(F.col(ms) >= (F.col("_tm_c") + 1) * F.lit(width) - F.lit(range_ms))
               .withColumn("_tm_c", F.col("_tm_c") + 1).withColumn("_tm_own", F.lit(False)))
    w = Window.partitionBy(*keys, "_tm_c").orderBy(ms).rangeBetween(-range_ms, 0)
    x = own.unionByName(context).select("*", *[a.over(w).alias(name) for name, a in aggs.items()])
    return x.where("_tm_own").drop("_tm_own", "_tm_c")


def positions(df: DataFrame, group_cols: Sequence[str], order: Sequence, name: str = "position",
              num_partitions: int | None = None) -> DataFrame:
    """Consecutive 1-based positions per group along a total ``order``.

    Rows are range-partitioned and sorted, each partition numbers its rows
    locally, and a small table of per-partition group counts supplies the
    offsets, so no group is ever held by a single task.  The bounds of a range
    partitioning come from a sample and may differ between two runs, so the
    numbered rows are written once, and counts and rows are read from there.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(g).asc_nulls_first() for g in group_cols] + _sort_exprs(order, reverse=False)
    ordered = (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
               .withColumn("_tm_id", F.monotonically_increasing_id()))
    ordered = (ordered.withColumn("_tm_pid", F.shiftright("_tm_id", _ROW_BITS))
                      .withColumn("_tm_local", F.col("_tm_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
                      .withColumn("_tm_k", F.struct(F.lit(0).alias("all"), *[F.col(g) for g in group_cols])).drop("_tm_id"))
    ordered = written(ordered, "positions")
    counts = ordered.groupBy("_tm_k", "_tm_pid").agg(F.count(F.lit(1)).alias("_tm_n"),
                                                     F.min("_tm_local").alias("_tm_first"))
    wo = Window.partitionBy("_tm_k").orderBy("_tm_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_tm_k", "_tm_pid", "_tm_first",
                            F.coalesce(F.sum("_tm_n").over(wo), F.lit(0)).alias("_tm_off"))
    out = ordered.join(offsets, ["_tm_k", "_tm_pid"])
    pos = (F.col("_tm_local") - F.col("_tm_first") + F.col("_tm_off") + 1).alias(name)
    return out.select(*[c for c in df.columns], pos)


def with_segments(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str], starts,
                  chunk=None, name: str = "segment", flag: str = "_start") -> DataFrame:
    """Number the segments of each key: a row starts a new segment when
    ``starts(prev, cur)`` holds (``prev`` and ``cur`` map each of ``cols`` to the
    previous and current row's value); a key's first row always starts one.

    A condition that evaluates to null does not start a segment.
    Adds ``flag`` (1 on segment starts, else 0), ``name`` (1-based segment
    number per key) and ``<col>_prev1`` for each of ``cols``.  In one pass per
    (key, chunk): each chunk assumes its first row starts a segment, and a
    small per-chunk summary (first and last values, start counts) corrects
    that row and carries segment numbers across chunks.
    """
    prev_names = {c: f"{c}_prev1" for c in cols}
    sort = _sort_exprs(order, reverse=False)
    given = starts

    def starts(prev, cur):  # a condition that cannot be decided (nulls) starts nothing
        return F.coalesce(given(prev, cur), F.lit(False))

    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*sort)
        x = df.select("*", *[F.lag(c).over(w).alias(prev_names[c]) for c in cols])
        first = F.row_number().over(w) == 1
        s = F.when(first, F.lit(1)).otherwise(
            starts({c: F.col(prev_names[c]) for c in cols}, {c: F.col(c) for c in cols}).cast("int"))
        x = x.withColumn(flag, s)
        return x.withColumn(name, F.sum(flag).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    base = _prepare(df, keys, chunk)
    w = Window.partitionBy("_tm_g").orderBy(*sort)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = base.select("*", F.row_number().over(w).alias("_tm_rn"),
                    *[F.lag(c).over(w).alias(f"_tm_p_{c}") for c in cols])
    assumed = F.when(F.col("_tm_rn") == 1, F.lit(1)).otherwise(
        starts({c: F.col(f"_tm_p_{c}") for c in cols}, {c: F.col(c) for c in cols}).cast("int"))
    x = x.withColumn("_tm_f", assumed).withColumn("_tm_n", F.sum("_tm_f").over(run))
    vals, ordering = F.struct(*[F.col(c) for c in cols]), _order_struct(order)
    summary = x.groupBy("_tm_g").agg(F.min_by(vals, ordering).alias("_tm_first"),
                                     F.max_by(vals, ordering).alias("_tm_last"),
                                     F.sum("_tm_f").alias("_tm_assumed"))
    wc = Window.partitionBy(F.col("_tm_g.k")).orderBy(F.col("_tm_g.c"))
    summary = summary.withColumn("_tm_prev", F.lag("_tm_last").over(wc))
    real = F.when(F.col("_tm_prev").isNull(), F.lit(1)).otherwise(
        starts({c: F.col("_tm_prev")[c] for c in cols}, {c: F.col("_tm_first")[c] for c in cols}).cast("int"))
    summary = summary.withColumn("_tm_real", real)
    carried = summary.select(
        "_tm_g", "_tm_prev", "_tm_real",
        F.coalesce(F.sum(F.col("_tm_assumed") - 1 + F.col("_tm_real")).over(
            wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_tm_before"))
    # The rows are already partitioned by chunk, so only the small summary moves.
    j = x.join(carried, "_tm_g", "left")
    first_row = F.col("_tm_rn") == 1
    outs = [F.when(first_row, F.col("_tm_prev")[c]).otherwise(F.col(f"_tm_p_{c}")).alias(prev_names[c]) for c in cols]
    outs.append(F.when(first_row, F.col("_tm_real")).otherwise(F.col("_tm_f")).cast("int").alias(flag))
    outs.append((F.col("_tm_before") + F.col("_tm_n") - 1 + F.col("_tm_real")).cast("long").alias(name))
    return j.select(*df.columns, *outs)
