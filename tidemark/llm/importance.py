"""Choose documents that resemble a target collection, by importance resampling.

Words (and runs of them) are hashed into buckets.  A bucket's gain is the
logarithm of how much more often the target uses it than all documents do, and a
document weighs the sum of its features' gains.  Random noise on the weights
(Gumbel's) turns taking the best into drawing without replacement in proportion
to importance; a distributed radix sort ranks the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from tidemark.session import ship_package

from .common import free_name, stored
from .radix import radix_ranked

# Lower-cases A-Z and turns all other ASCII but digits and a-z into spaces; bytes of longer characters stay.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
KEPT_WORDS = 1_000_000  # whose buckets a worker remembers


class Buckets(dict):
    """Bucket of each feature."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[feature] = found = crc32(feature) % self.buckets
        return found


def _features(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """Rows of ``texts`` (``doc_id``, ``text``) with their number of words and the packed buckets of their features."""
    kind = np.dtype("<u2" if buckets <= 1 << 16 else "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = Buckets(buckets).__getitem__
        for b in batches:
            n_words, packed = [], []
            for text in b.column(2):
                words = (text.as_py() or b"").translate(PLAIN).split()
                n_words.append(len(words))
                runs = words + [b" ".join(words[i:i + k]) for k in range(2, longest + 1) for i in range(len(words) - k + 1)]
                packed.append(np.fromiter(map(bucket, runs), kind, len(runs)).tobytes())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(n_words, pa.int64()), pa.array(packed, pa.binary())],
                                             names=["key", "doc_id", "n_words", "features"])

    rows = texts.select(_row_key(), F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return stored(rows.mapInArrow(run, "key long, doc_id long, n_words long, features binary"), "features")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("key")


def _bucket_counts(features: DataFrame, buckets: int) -> list[int]:
    """How many features each bucket holds; every task adds up its own first."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for packed in b.column(0):
                total += np.bincount(np.frombuffer(packed.as_buffer(), kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = features.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = [0] * buckets
    for r in found:
        counts[r.bucket] = r.n
    return counts


def score_documents(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Weight and noisy score of ``docs`` (``doc_id``, ``text``) by how much they resemble ``target`` (``text``).

    Returns ``key`` (which identifies the row), ``doc_id``, ``n_words``,
    ``n_features`` (runs of up to ``longest`` words), ``weight`` and ``score``, in
    thousandths of a nat.  Only counts by bucket meet on Spark's driver.
    """
    ship_package(docs.sparkSession)
    features = _features(docs, buckets, longest)
    own = _bucket_counts(features, buckets)
    wanted = _bucket_counts(_features(target.select(F.lit(0).alias("doc_id"), "text"), buckets, longest), buckets)
    size, wanted_size = sum(own), sum(wanted)
    gain = np.array([math.floor(1000 * math.log((t + 1) * (size + buckets) / ((s + 1) * (wanted_size + buckets))))
                     for s, t in zip(own, wanted)], np.int64)
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [gain[np.frombuffer(packed.as_buffer(), kind)] for packed in b.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:3], pa.array([len(f) for f in found], pa.int64()), pa.array([int(f.sum()) for f in found], pa.int64())],
                names=["key", "doc_id", "n_words", "n_features", "weight"])

    weighed = features.mapInArrow(weigh, "key long, doc_id long, n_words long, n_features long, weight long")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(drawn, 1, 8), 16, 10).cast("long")
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000, longest: int = 1,
             seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, in proportion to their likeness to ``target``.

    Returns ``score_documents``' row for every document, with its ``rank`` among
    those drawn, or null.  Ties go to the smaller ``doc_id``, a null one last;
    rows equal in both are ranked one after the other.  Null and empty texts have
    no features and weigh 0.
    """
    scored = stored(score_documents(docs, target, buckets, longest, seed), "scored")
    fit = scored.where(F.col("n_words") >= least_words)
    # Counts by coarse score show which documents can't be drawn; these needn't be sorted.
    span = fit.agg(F.min("score").alias("lo"), F.max("score").alias("hi"), F.count("*").alias("n")).first()
    draw = span.n * percent // 100
    if not draw:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    step = (span.hi - span.lo) // 65536 + 1
    level, left = span.hi, draw
    for r in fit.groupBy(F.floor((F.col("score") - span.lo) / step).alias("bin")).count().orderBy(F.desc("bin")).collect():
        level, left = span.lo + r["bin"] * step, left - r["count"]
        if left <= 0:
            break
    best = (F.col("n_words") >= least_words) & (F.col("score") >= level)
    keyed = scored.where(best).withColumns({"falling": -F.col("score"), "id": F.coalesce("doc_id", F.lit((1 << 63) - 1))})
    ranked = radix_ranked(keyed, ["falling", "id"], "rank").drop("falling", "id")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
    return ranked.unionByName(scored.where(~best).withColumn("rank", F.lit(None).cast("long")))


def drawn_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``resample`` draws, with all their columns."""
    key = free_name(docs, "key")
    drawn = resample(docs, target, **options).where("rank is not null").select(F.col("key").alias(key)).distinct()
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(stored(drawn, "drawn"), key, "left_semi").drop(key)
