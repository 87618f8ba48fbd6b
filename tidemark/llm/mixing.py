"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should appear ``target / source size`` times.  The
fractional part of that number is settled between pairs of documents: words move
from one to the other, in a random direction that keeps both expectations, until
one of the two is settled.  Leaves of bounded size are settled first, and what
they leave over, one document each, meets in a tree.  The last open document is
settled to the side that brings the source's words nearest to its target, after
at most a few others were exchanged for that.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W

from tidemark.session import ship_package

from .common import WORD, free_name, small_side, stored

SETTLED = "source string, unit long, words long, copies int, open double, leaf long"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Targets for sources (``source``, ``source_size``) that share the total size by weight.

    Sources in code point order, null last, take ``weights`` in turn.  No target
    exceeds ``most`` times its source; what that leaves over goes to the others
    by weight.  With the sources in the order of size per weight, the capped ones
    come first, so running sums give the common share of the rest: that of the
    first source which doesn't reach its cap with it.  The table
    has one row per source.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    by_need = W.orderBy("need", F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(W.unboundedPreceding, -1)
    onward = by_need.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy().rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    cap = most * F.col("source_size")
    return (sizes.withColumn("weight", weight).withColumn("need", cap / F.col("weight"))
            .withColumn("share", (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("place", F.row_number().over(by_need))
            .withColumn("share", F.min(F.when(F.col("need") >= F.col("share"), F.struct("place", "share"))).over(everything)["share"])
            .select("source", "source_size", F.least(cap, F.col("share") * F.col("weight")).alias("target")))


def settle(rows: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Settle the open fractions of one group; at most one stays open unless ``last``."""
    rows = rows.sort_values(["unit", "words"], ignore_index=True)
    rng = np.random.default_rng([seed, *(int(rows[c].iloc[0]) & 0xFFFFFFFF for c in ("unit", "leaf"))])
    p, words = rows["open"].tolist(), rows["words"].tolist()
    draws, add = rng.random(len(p) + 1).tolist(), [0] * len(p)
    held = None
    for j, q in enumerate(p):
        if q is None or q != q:
            continue
        if words[j] == 0 or q < 1e-9:
            add[j], p[j] = int(draws[j] < q), None
            continue
        if held is None:
            held = j
            continue
        i, per = held, words[j] / words[held]
        up, down = min(1 - p[i], q * per), min(p[i], (1 - q) * per)
        move = up if draws[j] * (up + down) < down else -down
        p[i], p[j] = p[i] + move, q - move / per
        held = None
        for k in (i, j):
            if p[k] < 1e-9 or p[k] > 1 - 1e-9:
                add[k], p[k] = int(p[k] > 0.5), None
            else:
                held = k
    if last and held is not None:
        p[held] = None
        add = _close(rows["open"].to_numpy(float), np.array(words, float), np.array(add), held)
    return rows.assign(copies=rows["copies"] + add, open=pd.Series(p, dtype="float64"))


def _close(wanted: np.ndarray, words: np.ndarray, add: np.ndarray, held: int, exchanges: int = 4) -> np.ndarray:
    """Settle the last open document, and turn a few others where that brings the words nearer to the target."""
    open_ = np.flatnonzero(words * (wanted >= 1e-9) > 0)
    goal = (wanted[open_] * words[open_]).sum()
    tried = []
    for one in (0, 1):
        out = add.copy()
        out[held] = one
        for _ in range(exchanges):
            short = goal - (out * words)[open_].sum()
            left = np.abs(short - (1 - 2 * out[open_]) * words[open_])
            if left.min() >= abs(short):
                break
            out[open_[left.argmin()]] ^= 1
        tried.append((abs(goal - (out * words)[open_].sum()), one, out))
    return min(tried, key=lambda t: t[:2])[2]


def _settler(seed: int, last: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return settle(rows, seed, last)
    return run


def _unit() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def choose_copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, seed: int = 7,
                  leaf_rows: int = 10_000, fan_in: int = 1_000) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (its source's), ``copies`` and ``unit`` for every row of ``docs`` (``doc_id``,
    ``text``, ``source``).  Rows equal in those three columns are one unit and get
    the same number of copies.  Null texts have no words; a null source is a
    source of its own.  The choice depends on the rows and ``seed`` alone, not on
    how they are stored.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size"), _unit().alias("unit")), "sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    per_source = stored(per_source, "sources")
    goals = source_targets(per_source.select("source", "source_size"), weights, most).withColumnRenamed("source", "s")
    goals = stored(goals.join(per_source.select(F.col("source").alias("t"), "rows"), F.col("s").eqNullSafe(F.col("t")))
                   .select("s", "source_size", "target", F.ceil(F.col("rows") / leaf_rows).alias("leaves")), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    units = (sized.groupBy("source", "unit").agg(F.sum("size").alias("words"))
             .join(small_side(goals), F.col("source").eqNullSafe(F.col("s"))).withColumn("ratio", ratio)
             .select("source", "unit", "words", F.floor("ratio").cast("int").alias("copies"),
                     (F.col("ratio") - F.floor("ratio")).alias("open"), F.pmod("unit", "leaves").alias("leaf")))
    leaves = goals.agg(F.max("leaves")).first()[0] or 1
    done, turn = None, 0
    while True:
        last = leaves <= 1
        level = stored(units.groupBy("source", "leaf").applyInPandas(_settler(seed + turn, last), SETTLED), "settled")
        closed = level.where("open IS NULL OR isnan(open)")
        done = closed if done is None else done.union(closed)
        if last:
            break
        units = level.where("NOT (open IS NULL OR isnan(open))").withColumn("leaf", F.floor(F.col("leaf") / fan_in))
        leaves, turn = -(-leaves // fan_in), turn + 1
    chosen = done.select(F.col("unit").alias("u"), F.col("source").alias("from"), "copies")
    return (sized.join(chosen, (F.col("unit") == F.col("u")) & F.col("source").eqNullSafe(F.col("from")))
            .join(small_side(goals), F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "unit"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, seed: int = 7) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, all columns kept."""
    times = choose_copies(docs, weights, most, seed).where("copies > 0").select("unit", "copies").distinct()
    unit, copies, turn = (free_name(docs, n) for n in ("unit", "copies", "turn"))
    times = times.select(F.col("unit").alias(unit), F.col("copies").alias(copies))
    return (docs.withColumn(unit, _unit()).join(times, unit)
            .withColumn(turn, F.explode(F.array_repeat(F.lit(1), F.col(copies)))).select(*(F.col(f"`{c}`") for c in docs.columns)))
