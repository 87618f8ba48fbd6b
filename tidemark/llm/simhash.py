"""Near-duplicate groups by SimHash fingerprints and the generalised pigeonhole principle.

Fingerprints that differ in at most ``max_distance`` of 64 bits are linked.  The
bits are divided into partitions, and each partition i gets a threshold t_i such
that the thresholds sum to ``max_distance - partitions + 1``: two linked
fingerprints then differ in at most t_i bits of some partition i (a threshold of
-1 leaves a partition out).  Correlated bits go into the same partition, and the
thresholds are those with the fewest expected candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from tidemark.session import ship_package

from .common import free_name, stored
from .graph import connected_components

BITS = 64
SHINGLES_AT_ONCE = 65536


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer; 0 without words.

    Words are lower-cased in A-Z only and split at ASCII white space.  Repeated
    shingles count each time; a bit is set when more than half of the hashes
    (XXH64, seed 42) have it.  The text is hashed in slices of bounded size.
    """
    from itertools import repeat

    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    starts, ends = starts[: len(words) - k + 1], ends[k - 1:]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        cut = [joined[a:b] for a, b in zip(starts[i:i + SHINGLES_AT_ONCE].tolist(), ends[i:i + SHINGLES_AT_ONCE].tolist())]
        hashes = np.fromiter(map(xxh64_intdigest, cut, repeat(42)), np.uint64, len(cut))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    set_bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(set_bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` and ``document``, a key of the two input columns, for every row of ``docs`` (``doc_id``, ``text``)."""
    ship_package(docs.sparkSession)

    @pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", _document(), fp("text").alias("fp"))


def _document() -> Column:
    return F.xxhash64("doc_id", "text").alias("document")


def bit_counts(fps: DataFrame) -> np.ndarray:
    """64 x 64 matrix of how many fingerprints have both bits set, over all rows.

    Every task sends one matrix of partial sums, which Spark adds up.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for b in batches:
            x = np.unpackbits(b["fp"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").astype(np.float32)
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.ravel().astype(np.int64)})

    rows = fps.select("fp").mapInPandas(partial, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BITS * BITS)
    for r in rows:
        out[r.cell] = r.n
    return out.reshape(BITS, BITS)


def group_bits(both: np.ndarray, rows: int, partitions: int) -> list[list[int]]:
    """Divide the 64 bits into partitions of like size, correlated bits together."""
    share = np.diag(both) / max(rows, 1)
    cov = both / max(rows, 1) - np.outer(share, share)
    sd = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    corr = np.abs(cov / np.outer(sd, sd))
    np.fill_diagonal(corr, 0)
    left, groups = set(range(BITS)), []
    for i in range(partitions):
        size = len(left) // (partitions - i)
        group = [max(left, key=lambda b: (corr[b, sorted(left)].sum(), -b))]
        left.discard(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (corr[b, group].mean(), -b))
            group.append(best)
            left.discard(best)
        groups.append(sorted(group))
    return groups


def thresholds(collisions: list[float], share: np.ndarray, rows: int, groups: list[list[int]], max_distance: int) -> list[int]:
    """Per-partition thresholds from -1 to 1 with the fewest expected keys and candidates, by dynamic programming.

    ``collisions`` is the number of pairs that agree in each partition.  The
    number within one bit is estimated from it with the odds that single bits differ.
    """
    p = np.clip(share, 1e-6, 1 - 1e-6)
    odds = 2 * p * (1 - p) / (p * p + (1 - p) * (1 - p))
    cost = []
    for pairs, bits in zip(collisions, groups):
        cost.append([0.0, pairs + rows, pairs * (1 + odds[bits].sum()) + rows * (len(bits) + 1)])
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in cost:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for t in (-1, 0, 1):
                new = (total + row[t + 1], [*chosen, t])
                if used + t not in step or new < step[used + t]:
                    step[used + t] = new
        best = step
    return best[max_distance - len(groups) + 1][1]


def _part_value(bits: list[int], flipped: int | None = None):
    """The given bits of ``fp`` as a masked number, optionally with one bit inverted."""
    mask = sum(1 << b for b in bits)
    signed = mask - (1 << 64) if mask >= 1 << 63 else mask
    v = F.col("fp").bitwiseAND(F.lit(signed))
    if flipped is None:
        return v
    one = 1 << flipped
    return v.bitwiseXOR(F.lit(one - (1 << 64) if one >= 1 << 63 else one))


def _keys(groups: list[list[int]], limits: list[int]):
    """Index and probe keys: the partition's own value, and its neighbours within the threshold."""
    out = []
    for i, (bits, t) in enumerate(zip(groups, limits)):
        if t < 0:
            continue
        out.append(F.struct(F.lit(i).alias("part"), _part_value(bits).alias("value")))
        if t == 1:
            out += [F.struct(F.lit(i).alias("part"), _part_value(bits, b).alias("value")) for b in bits]
    return F.array(*out)


def _linked_in_buckets(max_distance: int):
    """Verify candidates of sorted buckets; emits at most one link for each row."""
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for b in batches:
            b = b if rest is None else pd.concat([rest, b], ignore_index=True)
            last = (b["part"] == b["part"].iloc[-1]) & (b["value"] == b["value"].iloc[-1]) if len(b) else None
            if last is None:
                continue
            rest, b = b[last], b[~last]
            if len(b):
                yield within(b)
        if rest is not None and len(rest):
            yield within(rest)

    def within(b: pd.DataFrame) -> pd.DataFrame:
        fp, part, value = (b[c].to_numpy(np.int64) for c in ("fp", "part", "value"))
        bits = fp.view(np.uint64)
        root, at, lag, found = np.arange(len(b)), np.arange(len(b)), 1, []
        while len(at):
            at = at[at + lag < len(b)]
            at = at[(value[at] == value[at + lag]) & (part[at] == part[at + lag])]
            near = at[np.bitwise_count(bits[at] ^ bits[at + lag]) <= max_distance]
            found.append(np.stack([near, near + lag]))
            lag += 1
        x, y = np.concatenate(found, axis=1)
        while True:
            low = np.minimum(root[x], root[y])
            before = root.copy()
            np.minimum.at(root, x, low)
            np.minimum.at(root, y, low)
            root = root[root]
            if (before == root).all():
                break
        own = np.flatnonzero((root != np.arange(len(b))) & (fp[root] != fp))
        return pd.DataFrame({"a": fp[own], "b": fp[root[own]]})

    return links


def _links_by_neighbourhood(fps: DataFrame, max_distance: int) -> DataFrame:
    """Links of fingerprints from crowded buckets, without comparing pairs.

    Two fingerprints differ in at most two bits exactly when some value lies
    within one bit of both, and in at most one bit when they agree once that bit
    is cleared.  So rows meet at such values, and each links to the smallest
    fingerprint there: the links grow with the rows, not with their pairs.
    """
    ones = [1 << b if b < 63 else -(1 << 63) for b in range(BITS)]
    if max_distance == 2:
        meet = [F.struct(F.lit(-1).alias("bit"), F.col("fp").alias("at"))] + [
            F.struct(F.lit(-1).alias("bit"), F.col("fp").bitwiseXOR(F.lit(o)).alias("at")) for o in ones]
    else:
        meet = [F.struct(F.lit(b).alias("bit"), F.col("fp").bitwiseAND(F.lit(~o)).alias("at")) for b, o in enumerate(ones)]
    met = fps.select("fp", F.inline(F.array(*meet)))
    least = met.groupBy("bit", "at").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return met.join(least, ["bit", "at"]).where("fp != b").select(F.col("fp").alias("a"), "b").distinct()


def near_links(fps: DataFrame, max_distance: int = 2, partitions: int = 4, crowded: int = 512) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` within ``max_distance`` bits.

    The links span the same components as all such pairs would.  Buckets of up
    to ``crowded`` fingerprints are compared directly; the fingerprints of
    larger ones meet at their common neighbours instead, which is exact too.
    """
    if not 0 <= max_distance <= 2 or partitions < 2:
        raise ValueError("max_distance must be 0, 1 or 2, and partitions at least 2")
    both = bit_counts(fps)
    rows = fps.count()
    groups = group_bits(both, rows, partitions)
    sizes = (fps.select(F.inline(_keys(groups, [0] * partitions))).groupBy("part", "value").count()
             .groupBy("part").agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2).alias("pairs")).collect())
    pairs = {r.part: r.pairs for r in sizes}
    limits = thresholds([pairs.get(i, 0.0) for i in range(partitions)], np.diag(both) / max(rows, 1), rows, groups, max_distance)
    keyed = fps.select("fp", F.inline(_keys(groups, limits)))
    full = stored(keyed.groupBy("part", "value").count().where(F.col("count") > crowded).select("part", "value"), "crowded")
    small = keyed.join(full, ["part", "value"], "left_anti")
    direct = (small.repartition("part", "value").sortWithinPartitions("part", "value", "fp")
              .mapInPandas(_linked_in_buckets(max_distance), "a long, b long"))
    if max_distance == 0:
        return direct
    dense = keyed.join(full, ["part", "value"], "left_semi").select("fp").distinct()
    return direct.union(_links_by_neighbourhood(dense, max_distance))


def _grouped(docs: DataFrame, shingle: int, max_distance: int, partitions: int) -> DataFrame:
    """Fingerprints of all rows with ``root``, the same for all of a group, and the group's smallest ``doc_id``."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "classes")
    roots = connected_components(near_links(classes.select("fp"), max_distance, partitions))
    labelled = classes.join(roots, classes.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(labelled.join(least, "root").select("fp", "root", "component_id"), "fp")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2, partitions: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of
    at most ``max_distance`` differing bits.  Texts without words share the
    fingerprint zero and are linked like any other.  Rows with a null ``doc_id``
    keep it and take part in links; a group of only such rows has a null
    ``component_id``.  Other columns of ``docs`` are ignored; an empty table
    gives an empty result.
    """
    return _grouped(docs, shingle, max_distance, partitions).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns stay.  Rows equal in ``doc_id`` and ``text`` are one document.
    """
    first = (_grouped(docs, shingle, max_distance, 4).groupBy("root")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "document"))["document"].alias("document")))
    key = free_name(docs, "document")
    kept = first.select(F.col("document").alias(key)).distinct()
    return docs.withColumn(key, _document()).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
