"""Rank rows by a composite integer key with a distributed radix sort."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame
from pyspark.sql import Window as W

from .common import free_name, stored

SIGN = -(1 << 63)


def radix_ranked(rows: DataFrame, keys: list[str], rank: str, digit_bits: int = 11, block_bits: int = 20) -> DataFrame:
    """``rows`` with ``rank``, their place (from 1) in ascending order of the long columns ``keys``.

    Sorts from the last digit of the last key to the first of the first.  Each
    pass is a stable counting sort: rows are counted by digit and block of
    positions; running sums over digits, then blocks, give where each count's
    rows start; and a row moves there plus its place among its like.  A block
    holds at most ``2**block_bits`` rows, whatever the keys, so no task gets all
    rows of a frequent digit.  Digits that all rows share take no pass.  Keys must
    not be null; rows with equal keys get consecutive ranks.
    """
    at, digit, block, start = (free_name(rows, n) for n in ("at_", "digit_", "block_", "start_"))
    rows = stored(rows.withColumn(at, F.monotonically_increasing_id()), "unsorted")
    bounds = rows.agg(*(f(k).alias(f"{f.__name__}{i}") for i, k in enumerate(keys) for f in (F.min, F.max))).first()
    like = W.partitionBy(block, digit)
    for i in reversed(range(len(keys))):
        lo, hi = bounds[f"min{i}"], bounds[f"max{i}"]
        # The flipped sign bit gives signed numbers the order of unsigned ones.
        unsigned = F.col(keys[i]).bitwiseXOR(F.lit(SIGN))
        bits = 0 if lo is None else ((lo ^ hi) & (1 << 64) - 1).bit_length()
        if i == len(keys) - 1:
            bits = max(bits, 1)  # one pass at least, for positions without gaps
        for shift in range(0, bits, digit_bits):
            dealt = (rows.withColumn(digit, F.shiftrightunsigned(unsigned, shift).bitwiseAND(F.lit((1 << digit_bits) - 1)))
                     .withColumn(block, F.shiftright(at, block_bits)))
            counts = dealt.groupBy(digit, block).agg(F.count("*").alias(start))
            of_digit = counts.groupBy(digit).agg(F.sum(start).alias("n"))  # one row for each digit value
            first = of_digit.select(digit, (F.sum("n").over(W.orderBy(digit)) - F.col("n")).alias("first"))
            earlier = F.sum(start).over(W.partitionBy(digit).orderBy(block)) - F.col(start)
            starts = counts.withColumn(start, earlier).join(F.broadcast(first), digit)
            starts = starts.select(digit, block, (F.col(start) + F.col("first")).alias(start))
            placed = dealt.withColumn(at, F.row_number().over(like.orderBy(at)) - 1).join(starts, [digit, block])
            rows = stored(placed.withColumn(at, F.col(at) + F.col(start)).drop(digit, block, start), "sorted")
    return rows.withColumn(rank, F.col(at) + 1).drop(at)
