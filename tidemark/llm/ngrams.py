"""Stupid-backoff language model scores, with counts over the whole corpus.

N-grams are known by 64-bit hashes.  Documents are exploded into n-grams block by
block; each block's distinct n-grams go to the count table, which is partitioned
by hash, and the totals are joined back to the block, where they are summed into
document scores.  The rows of these tables hold the n-grams of one block and one
partition as packed arrays, so that an n-gram costs bytes instead of a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from tidemark.session import ship_package

from .common import stored

BLOCKS = "block long, doc_ids array<long>, doc_words array<long>, vocabulary binary, codes binary"
FLOOR = 1.0  # count given to a word that no other document has
TURN = 2_000_000  # n-grams of a partition that are added up at a time


def _blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Documents as word numbers, with the hashes of each block's words; a block holds whole documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from xxhash import xxh64_intdigest

        part, turn = TaskContext.get().partitionId(), 0
        names, sizes, codes, number, filled = [], [], [], {}, 0

        def row() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxh64_intdigest, number), np.uint64, len(number))
            return pa.RecordBatch.from_pydict({
                "block": pa.array([part << 24 | turn], pa.int64()), "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "doc_words": pa.array([sizes], pa.list_(pa.int64())), "vocabulary": pa.array([hashes.tobytes()], pa.binary()),
                "codes": pa.array([_squeezed(np.concatenate(codes))], pa.binary())})

        for b in batches:
            for name, text in zip(b.column(0).to_pylist(), b.column(1)):
                words = (text.as_py() or "").lower().encode("utf-8", "replace").split()
                codes.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.uint32, len(words)))
                names.append(name)
                sizes.append(len(words))
                filled += len(words)
                if filled >= block_words or len(names) >= 100_000:
                    yield row()
                    names, sizes, codes, number, filled, turn = [], [], [], {}, 0, turn + 1
        if names:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCKS)
    return stored(rows, "blocks")


def _squeezed(numbers: np.ndarray, width: int | None = None) -> bytes:
    """Compressed low ``width`` bytes of each number (default: as many as the largest needs), byte by byte."""
    width = width or max(1, (int(numbers.max()).bit_length() + 7) // 8 if len(numbers) else 1)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + pa.compress(np.ascontiguousarray(planes).tobytes(), "zstd", asbytes=True)


def _numbers(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``_squeezed`` packed."""
    out = np.zeros((n, 8), np.uint8)
    out[:, :data[0]] = np.frombuffer(pa.decompress(data[1:], n * data[0], "zstd", asbytes=True), np.uint8).reshape(data[0], n).T
    return out.reshape(-1).view("<u8")


def _ngrams(vocabulary: bytes, codes: bytes, doc_words: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For n = 1 to ``order``: the hash of the n-gram that ends at each word, and which words have one in their document."""
    words = np.frombuffer(vocabulary, np.uint64)[_numbers(codes, int(doc_words.sum())).astype(np.int64)]
    place = np.arange(len(words)) - np.repeat(np.cumsum(doc_words) - doc_words, doc_words)
    out, key = [(words, place >= 0)], words
    for n in range(2, order + 1):
        before = np.concatenate([np.zeros(1, np.uint64), key[:-1]])
        key = (before ^ (before >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words * np.uint64(2 * n + 1)
        out.append((key, place >= n - 1))
    return out


def _partitions(words: int, part_ngrams: int, block_words: int, row_ngrams: int) -> int:
    """How many partitions the count table of a corpus gets; beyond some size that depends on the blocks only."""
    return max(1, min(-(-words // part_ngrams), block_words // row_ngrams))


def _edges(parts: int) -> np.ndarray:
    """First hash of every partition; partitions are ranges of hashes."""
    return np.array([i * (1 << 64) // parts for i in range(parts)], np.uint64)


def _distinct(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, their counts, the partitions' bounds among them, and the place of each of ``keys``."""
    found, at, n = np.unique(keys, return_inverse=True, return_counts=True)
    return found, n, np.append(np.searchsorted(found, _edges(parts)), len(found)), at


def _exploded(blocks: DataFrame, order: int, parts: int) -> DataFrame:
    """The distinct n-grams of every block and how often it has them, by hash partition.

    A partition is small, so 48 bits of a hash's place in its range tell its n-grams apart.
    """
    first, drop = _edges(parts), np.uint64(max(0, 16 - (parts.bit_length() - 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block, sizes, vocabulary, codes in zip(*(b.column(i).to_pylist() for i in range(4))):
                for n, (keys, has) in enumerate(_ngrams(vocabulary, codes, np.array(sizes, np.int64), order), 1):
                    found, count, edge, _ = _distinct(keys[has], parts)
                    full = np.flatnonzero(edge[1:] > edge[:-1]).tolist()
                    yield pa.RecordBatch.from_pydict({
                        "n": pa.array([n] * len(full), pa.int32()), "part": pa.array(full, pa.int64()),
                        "block": pa.array([block] * len(full), pa.int64()),
                        "size": pa.array([int(edge[p + 1] - edge[p]) for p in full], pa.int32()),
                        "keys": pa.array([_squeezed((found[edge[p]:edge[p + 1]] - first[p]) >> drop, 6) for p in full], pa.binary()),
                        "counts": pa.array([_squeezed(count[edge[p]:edge[p + 1]]) for p in full], pa.binary())})

    return (blocks.select("block", "doc_words", "vocabulary", "codes")
            .mapInArrow(run, "n int, part long, block long, size int, keys binary, counts binary"))


def _total(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up one partition of the count table, and answer every block with the totals of its n-grams."""
    keys = np.concatenate([_numbers(k, n) for k, n in zip(rows["keys"], rows["size"])])
    counts = np.concatenate([_numbers(c, n) for c, n in zip(rows["counts"], rows["size"])])
    total, turns = np.empty(len(keys), np.int64), -(-len(keys) // TURN)
    turn = (keys % np.uint64(turns)).astype(np.uint32)
    for i in range(turns):
        mine = np.flatnonzero(turn == i)
        _, at = np.unique(keys[mine], return_inverse=True)
        total[mine] = np.bincount(at, counts[mine])[at]
    answers = np.split(total, np.cumsum(rows["size"])[:-1])
    return rows[["n", "part", "block", "size"]].assign(totals=[_squeezed(a) for a in answers])


def _scorer(order: int, parts: int, alpha: float, corpus_words: int):
    """Scores of one block's documents from its words and the totals of their n-grams."""
    def run(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        names, sizes = list(block["doc_ids"].iloc[0]), np.array(block["doc_words"].iloc[0], np.int64)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        others = np.maximum(corpus_words - sizes, 1)[doc].astype(float)
        score, shorter = None, others
        for n, (keys, has) in enumerate(_ngrams(block["vocabulary"].iloc[0], block["codes"].iloc[0], sizes, order), 1):
            mine = answers[answers["n"] == n].sort_values("part")
            total = np.concatenate([np.zeros(0, np.int64), *(_numbers(t, k).astype(np.int64) for t, k in zip(mine["totals"], mine["size"]))])
            found, _, _, at = _distinct(keys[has], parts)
            _, own_at, own = np.unique(doc[has] * max(len(found), 1) + at, return_inverse=True, return_counts=True)
            seen = np.zeros(len(doc))
            seen[has] = total[at] - own[own_at]
            if score is None:
                score = np.log(np.maximum(seen, FLOOR) / others)
            else:
                before = np.concatenate([[1.0], shorter[:-1]])  # the context is the n-gram before, one word shorter
                with np.errstate(divide="ignore", invalid="ignore"):
                    score = np.where(seen > 0, np.log(seen / before), np.where(has, score + np.log(alpha), score))
            shorter = seen
        sums = np.bincount(doc, score, len(sizes))
        return pd.DataFrame({"doc_id": pd.array(names, "Int64"), "n_words": sizes, "log_score": sums,
                             "mean_log_score": np.where(sizes > 0, sums / np.maximum(sizes, 1), np.nan)})

    return run


def score_documents(docs: DataFrame, order: int = 2, alpha: float = 0.4, block_words: int = 1_000_000,
                    part_ngrams: int = 500_000, row_ngrams: int = 2_000) -> DataFrame:
    """Stupid-backoff scores of all ``docs`` (``doc_id``, ``text``) under n-grams of all other documents.

    Returns ``doc_id``, ``n_words``, ``log_score`` (summed over the words) and
    ``mean_log_score``, for every row.  An n-gram that other documents have
    scores by its share of its context, else the shorter one counts, times
    ``alpha``; words nobody else uses count as seen once.  A document's own
    n-grams are taken out of the counts, so exact copies score high.  Words are
    lower-cased and split at ASCII white space.  Null and empty texts have no
    words, a sum of 0 and a null mean.

    The count table has a row for each block and partition.  Partitions hold about
    ``part_ngrams`` n-grams, and more once rows would get under ``row_ngrams``, so
    that the number of rows grows no faster than the corpus.
    """
    ship_package(docs.sparkSession)
    blocks = _blocks(docs, block_words)
    words = blocks.agg(F.sum(F.aggregate("doc_words", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    parts = _partitions(words, part_ngrams, block_words, row_ngrams)
    totals = (_exploded(blocks, order, parts).groupBy("n", "part")
              .applyInPandas(_total, "n int, part long, block long, size int, totals binary"))
    return (blocks.groupBy("block").cogroup(totals.groupBy("block"))
            .applyInPandas(_scorer(order, parts, alpha, words), "doc_id long, n_words long, log_score double, mean_log_score double"))
