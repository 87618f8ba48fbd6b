"""Find benchmark items in documents by latent semantic retrieval.

Documents are cut into overlapping passages, which TF-IDF describes by the
benchmark's own terms.  A distributed randomised SVD of all passages gives a
latent space; passages near an item there are its candidates.  A candidate is a
leak when the item's words come back in the same order (longest common
subsequence), or mostly so and with the item's answer, the words it ends with.
The space is fitted to all items and all passages, and every passage is searched.
The benchmark is taken in blocks of bounded size, each compared with all documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from tidemark.session import ship_package

from .common import free_name, small_side, stored

WORDS = re.compile(r"\w+")
STEP = 16  # words; a passage is two steps long
LEAKS = "key long, doc_id long, item_id long, similarity double, in_order double, answer double"


@dataclass
class Items:
    """A block of benchmark items as numbers of its vocabulary (from 1; 0 is any other word)."""

    ids: list[int]
    words: list[np.ndarray]
    vocabulary: dict[str, int]

    @classmethod
    def of(cls, rows: list[tuple[int, str | None]]) -> Items:
        vocabulary: dict[str, int] = {}
        split = [(i, WORDS.findall((t or "").lower())) for i, t in rows]
        split = [(i, w) for i, w in split if w]
        words = [np.array([vocabulary.setdefault(x, len(vocabulary) + 1) for x in w], np.int32) for _, w in split]
        return cls([i for i, _ in split], words, vocabulary)


def common_in_order(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, one row of the table at a time in the bits of a number."""
    at: dict[int, int] = {}
    for i, w in enumerate(item):
        at[w] = at.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in text:
        hit = row & at.get(w, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


class Passages:
    """Weighted sums of term vectors over all passages with a term, for a batch of documents."""

    def __init__(self, docs: list[np.ndarray], term: np.ndarray):
        steps = np.array([len(d) // STEP + 2 for d in docs], np.int64)
        self.first = np.concatenate([[0], np.cumsum(steps)])  # no passage spans two documents
        hits = [np.flatnonzero(term[d] >= 0) for d in docs]
        self.term = np.concatenate([term[d[h]] for d, h in zip(docs, hits)]) if docs else np.zeros(0, np.int32)
        block = np.concatenate([f + 1 + h // STEP for f, h in zip(self.first, hits)]) if docs else np.zeros(0, np.int64)
        self.blocks, self.start = np.unique(block, return_index=True)
        self.passages = np.unique(np.concatenate([self.blocks - 1, self.blocks]))
        own = np.searchsorted(self.passages, block)
        self.of_hit = own - 1, own  # the passage that ends with the hit's step, and the one that starts with it

    def rich(self, hits: int) -> np.ndarray:
        """Passages with at least ``hits`` terms."""
        n = len(self.passages)
        return np.flatnonzero(np.bincount(self.of_hit[0], minlength=n) + np.bincount(self.of_hit[1], minlength=n) >= hits)

    def sums(self, vectors: np.ndarray) -> np.ndarray:
        """One row for each passage: the sum of its terms' vectors."""
        out = np.zeros((len(self.passages), vectors.shape[1]), np.float32)
        if len(self.term):
            block = np.add.reduceat(vectors[self.term], self.start, axis=0)
            at = np.searchsorted(self.passages, self.blocks)
            out[at] += block
            out[at - 1] += block
        return out

    def pairs(self, terms: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes ``a * terms + b`` of terms that share passages and in how many; each way round counts for itself."""
        block = self.passages[self.of_hit[1]]
        codes, times = [self.term * np.int64(terms + 1)], [np.ones(len(self.term), np.int64)]  # half of its two passages
        for lag in range(1, 2 * STEP):
            apart = block[lag:] - block[:-lag]
            at = np.flatnonzero(apart <= 1)
            if not len(at):
                break
            codes.append(self.term[at] * np.int64(terms) + self.term[at + lag])
            times.append(2 - apart[at])
        code, where = np.unique(np.concatenate(codes), return_inverse=True)
        return code, np.bincount(where, np.concatenate(times), len(code)).astype(np.int64)

    def place(self, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document of each passage and the position of its first word."""
        number = self.passages[passage]
        doc = np.searchsorted(self.first, number, side="right") - 1
        return doc, (number - self.first[doc] - 1) * STEP


def _numbered(docs: DataFrame, items: Items) -> DataFrame:
    """Documents as numbers of the items' vocabulary, written once for the later passes."""
    kind = "<u2" if len(items.vocabulary) < 65535 else "<u4"
    vocabulary = items.vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = vocabulary.get
        for b in batches:
            out = []
            for t in b.column(2):
                words = WORDS.findall((t.as_py() or "").lower())
                out.append(np.fromiter((get(w, 0) for w in words), kind, len(words)).tobytes())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(out, pa.binary())], names=["key", "doc_id", "words"])

    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), "text")
    return stored(rows.mapInArrow(run, "key long, doc_id long, words binary"), "numbered")


def _batches(batches: Iterator[pa.RecordBatch], kind: str, most: int = 1 << 17) -> Iterator[tuple[list, list, list[np.ndarray]]]:
    """Keys, ids and word numbers of documents, about ``most`` words at a time."""
    keys, ids, docs, n = [], [], [], 0
    for b in batches:
        for k, i, w in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
            docs.append(np.frombuffer(w.as_py(), kind).astype(np.int32))
            keys.append(k)
            ids.append(i)
            n += len(docs[-1])
            if n >= most:
                yield keys, ids, docs
                keys, ids, docs, n = [], [], [], 0
    if docs:
        yield keys, ids, docs


def _term_sums(numbered: DataFrame, kind: str, width: int, part: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Add up per-term rows over all tasks; ``part`` gives (terms, rows) for a batch of documents.

    The sums are made in Spark, by term; the driver gets one row for each term.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for _, _, docs in _batches(batches, kind):
            for t, row in zip(*part(docs)):
                total[int(t)] = total[int(t)] + row if int(t) in total else row.astype(np.float64)
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(total), pa.int32()),
                                          "row": pa.array([r.tobytes() for r in total.values()], pa.binary())})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        terms, at = np.unique(rows["term"], return_inverse=True)
        total = np.zeros((len(terms), width))
        for i, row in zip(at.tolist(), rows["row"]):
            total[i] += np.frombuffer(row, np.float64)
        return pd.DataFrame({"term": terms, "row": [r.tobytes() for r in total]})

    summed = (numbered.mapInArrow(run, "term int, row binary").groupBy(F.pmod("term", F.lit(128)))
              .applyInPandas(add, "term int, row binary").collect())
    return (np.array([r.term for r in summed], np.int64),
            np.array([np.frombuffer(r.row, np.float64) for r in summed]).reshape(len(summed), width))


def _shared_passages(numbered: DataFrame, kind: str, term: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of term pairs and the number of passages, of all documents, that hold both; summed in Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, docs in _batches(batches, kind, 1 << 20):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in Passages(docs, term).pairs(terms)], names=["code", "n"])

    found = numbered.mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").toArrow()
    return found.column("code").to_numpy(), found.column("n").to_numpy()


def _latent_space(numbered: DataFrame, kind: str, items: Items, term: np.ndarray, weight: np.ndarray, rank: int,
                  seed: int) -> np.ndarray:
    """Right singular vectors of the TF-IDF passages by a randomised range finder and a Rayleigh-Ritz step.

    Both need the passages' Gram matrix only, which follows from how many passages
    each two terms share.  The items are rows of the matrix too, as heavy together
    as the passages, so that the space keeps what tells them apart.
    """
    v = len(weight)
    width = min(v, rank + 8)
    rows = np.zeros((len(items.ids), v))
    for i, w in enumerate(items.words):
        np.add.at(rows[i], term[w[term[w] >= 0]], 1)
    rows *= weight
    code, n = _shared_passages(numbered, kind, term, v)

    def squared(basis: np.ndarray) -> np.ndarray:
        """Product of the matrix's Gram matrix with ``basis``, some rows at a time."""
        weighted, out = weight[:, None] * basis, np.zeros_like(basis)
        for a in range(0, v, 1024):
            i, j = np.searchsorted(code, [a * v, (a + 1024) * v])
            part = np.zeros((min(1024, v - a), v))
            part[code[i:j] // v - a, code[i:j] % v] = n[i:j]
            out[a:a + 1024] += part @ weighted
            out += part.T @ weighted[a:a + 1024]
        out *= weight[:, None]
        own = rows.T @ (rows @ basis)
        return out + own * (np.linalg.norm(out) / max(np.linalg.norm(own), 1e-9) if len(code) else 1.0)

    basis = np.linalg.qr(squared(np.random.default_rng(seed).normal(size=(v, width))))[0]
    small = basis.T @ squared(basis)
    _, turn = np.linalg.eigh((small + small.T) / 2)
    return basis @ turn[:, ::-1][:, :rank]


def _search(docs: DataFrame, items: Items, similarity: float, in_order: float, with_answer: float, rank: int, seed: int,
            common: float, least_terms: int) -> DataFrame:
    numbered = _numbered(docs, items)
    kind = "<u2" if len(items.vocabulary) < 65535 else "<u4"

    def seen(batch: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        n = np.bincount(np.concatenate([np.unique(d) for d in batch]), minlength=1)
        return np.flatnonzero(n), n[n > 0][:, None]

    found, counts = _term_sums(numbered, kind, 1, seen)
    df = np.zeros(len(items.vocabulary) + 1)
    df[found] = counts[:, 0]
    total = numbered.count()
    # Terms are words that few documents have, and each item's rarest ones: as many as a reworded copy
    # may lack, and three more.  Words that no document has would only draw items away from their copies.
    least = min(in_order, with_answer)
    content = (df > 0) & (df <= common * total)
    for w in items.words:
        present = sorted((x for x in set(w.tolist()) if df[x]), key=lambda x: (df[x], x))
        content[present[: 3 + int((1 - least) * len(w))]] = True
    content[0] = False
    if not content.any():
        return docs.sparkSession.createDataFrame([], LEAKS)
    hits = min([least_terms, *(len(np.unique(w)) for w in items.words)])
    term = np.where(content, np.cumsum(content) - 1, -1).astype(np.int32)
    weight = np.log((total + 1) / (df[content] + 1)) + 0.1
    space = _latent_space(numbered, kind, items, term, weight, rank, seed)
    vectors = (weight[:, None] * space).astype(np.float32)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-6)
    targets = unit(np.array([vectors[term[w[term[w] >= 0]]].sum(axis=0) for w in items.words]))
    ids, words = items.ids, [w.tolist() for w in items.words]
    distinct = [set(w) for w in words]

    def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, names, docs in _batches(batches, kind):
            p, best = Passages(docs, term), {}
            rich = p.rich(hits)
            x = unit(p.sums(vectors)[rich])
            for a in range(0, len(x), 8192):
                near = x[a:a + 8192] @ targets.T
                rows, cols = np.nonzero(near >= similarity)
                at, start = p.place(rich[rows + a])
                for d, s, j, close in zip(at.tolist(), start.tolist(), cols.tolist(), near[rows, cols].tolist()):
                    item = words[j]
                    around = docs[d][max(0, s - len(item)):s + 2 * STEP + len(item)].tolist()
                    if (len(item) - len(distinct[j].difference(around))) / len(item) < least:
                        continue  # too few of its words are there in any order
                    order = common_in_order(item, around) / len(item)
                    answer = item[-max(3, len(item) // 4):]
                    told = common_in_order(answer, around) / len(answer)
                    if order >= in_order or order >= with_answer and told >= 0.8:
                        best[d, j] = max(best.get((d, j), (0.0, 0.0, 0.0)), (close, order, told))
            cols = list(zip(*((keys[d], names[d], ids[j], *found) for (d, j), found in best.items()))) or [[]] * 6
            kinds = [pa.int64()] * 3 + [pa.float64()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds)],
                                             names=["key", "doc_id", "item_id", "similarity", "in_order", "answer"])

    return numbered.mapInArrow(leaks, LEAKS)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.35, in_order: float = 0.75, with_answer: float = 0.6,
               rank: int = 256, block_items: int = 2000, seed: int = 11, common: float = 0.01,
               least_terms: int = 3) -> DataFrame:
    """Documents (``doc_id``, ``text``) that hold items of ``benchmark`` (``item_id``, ``text``).

    Returns one row per document row and item: ``doc_id``, ``item_id``, the best
    passage's ``similarity`` in the latent space, and the shares of the item's
    words that come ``in_order`` and of its ``answer``; ``key`` identifies the
    document row.  Null and empty texts match nothing; items without words are
    left out.  Equal document rows or items each give their own rows.

    Passages are found by words that at most a share ``common`` of all documents
    has and by each item's rarest ones, ``least_terms`` of them or more (fewer if
    an item has fewer words); raise ``common`` or lower ``least_terms`` to find
    copies that have hardly any rare word left.
    """
    ship_package(docs.sparkSession)
    blocks = -(-benchmark.count() // block_items)
    out = None
    for i in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).select("item_id", "text").collect()
        items = Items.of(sorted(map(tuple, rows), key=str))
        if items.ids:
            found = _search(docs, items, similarity, in_order, with_answer, rank, seed, common, least_terms)
            out = found if out is None else out.union(found)
    return docs.sparkSession.createDataFrame([], LEAKS) if out is None else out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold benchmark items."""
    key = free_name(docs, "key")
    leaked = stored(find_leaks(docs, benchmark).select(F.col("key").alias(key)).distinct(), "leaked")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(small_side(leaked), key, "left_anti").drop(key)
