"""Sequence patterns over keyed, ordered events: adjacent steps, skipping steps
and the timeouts of partial matches.

Adjacent steps compare a row with the next rows of its key (a chunked lead, see
:mod:`tidemark.operators.sequence`).  A skipping step looks for the first later
row that meets a predicate.  A step due at exactly ``within`` is a timeout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import with_lags


def next_rows(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str], n: int = 1,
              chunk=None) -> DataFrame:
    """Add ``<col>_next<i>``: the values of the ``i``-th following row of the key."""
    return with_lags(df, keys, order, cols, n=n, chunk=chunk, lead=True)


def first_following(df: DataFrame, keys: Sequence[str], order: Sequence, predicate: Column,
                    cols: Sequence[str], name: str = "match", chunk=None) -> DataFrame:
    """Add ``name``: a struct of ``cols`` from the first later row of the key (in
    ``order``) that meets ``predicate``; null when none.

    With ``chunk`` (an expression non-decreasing along ``order``) the search runs
    per (key, chunk), and rows with no match in their own chunk take the first
    match of the later chunks from a small per-chunk summary, so one key never
    has to sit in a single task.
    """
    cand = F.when(predicate, F.struct(*[F.col(c) for c in cols]))
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
        return df.withColumn(name, F.first(cand, ignorenulls=True).over(w))
    base = (df.withColumn("_fm_c", F.coalesce(chunk.cast("long"), F.lit(-(2 ** 62))))
              .withColumn("_fm_g", F.struct(F.struct(*[F.col(k) for k in keys]).alias("k"), F.col("_fm_c").alias("c"))))
    w = Window.partitionBy("_fm_g").orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    within = base.withColumn(name, F.first(cand, ignorenulls=True).over(w))
    matched, needing = within.where(F.col(name).isNotNull()), within.where(F.col(name).isNull())
    pos = F.struct(*[(o if isinstance(o, Column) else F.col(o)).alias(f"o{i}") for i, o in enumerate(order)])
    firsts = (base.where(predicate).groupBy("_fm_g")
                  .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), pos).alias("_fm_first"))
                  .withColumn("_fm_tag", F.lit(0)))
    # Chunks holding unmatched rows look up the first match of the strictly later chunks;
    # both tables hold at most one row per (key, chunk).
    asking = (needing.select("_fm_g").distinct()
                     .withColumn("_fm_first", F.lit(None).cast(firsts.schema["_fm_first"].dataType))
                     .withColumn("_fm_tag", F.lit(1)))
    wa = (Window.partitionBy(F.col("_fm_g.k")).orderBy(F.col("_fm_g.c"), F.col("_fm_tag"))
          .rowsBetween(1, Window.unboundedFollowing))
    later = (firsts.unionByName(asking)
                   .withColumn("_fm_later", F.first("_fm_first", ignorenulls=True).over(wa))
                   .where(F.col("_fm_tag") == 1).select("_fm_g", "_fm_later"))
    fixed = needing.join(later, "_fm_g", "left").withColumn(name, F.col("_fm_later"))
    return matched.select(*df.columns, name).unionByName(fixed.select(*df.columns, name))
