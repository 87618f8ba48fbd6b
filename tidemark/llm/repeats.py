"""Remove byte strings that occur more than once in a corpus, by sorting suffixes.

Sorting every suffix of a corpus would shuffle many times its size, so only the
suffixes at anchors are sorted.  An anchor is the place in a window of ``length``
bytes whose short gram has the smallest hash; equal windows have it at the same
place, wherever they occur.  Windows can thus only be equal when their anchors'
grams are, and Spark brings those together.  There the bytes after and before the
anchors are put in suffix order (``suffixes``), which shows for every start of a
window whether its bytes occur again.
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
from .suffixes import repeated_starts

BLOCK = 1 << 20  # bytes whose anchors are found at once
BASE, MIX = 0xD1342543DE82EF95, 0x9E3779B97F4A7C15
U64 = np.uint64


class AnchorFinder:
    """Anchors of all windows of ``length`` bytes, by hashes of the ``gram`` bytes that follow them."""

    def __init__(self, length: int, gram: int):
        self.length, self.gram = length, gram
        size = BLOCK + length
        self.power = np.cumprod(np.full(size, BASE, U64))
        self.inverse = np.cumprod(np.full(size, pow(BASE, -1, 1 << 64), U64))
        self.letter = np.random.default_rng(1).integers(1, 1 << 63, 256, U64)

    def find(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """``data`` holds texts of ``sizes`` bytes in a row.

        Gives for each anchor: its gram's hash, a hash of all its windows' bytes,
        its position, and the positions of the first and last window that have it.
        """
        n = len(data)
        upto = np.concatenate([np.zeros(1, U64), np.cumsum(self.letter[data] * self.power[:n], dtype=U64)])
        gram = (upto[self.gram:] - upto[:-self.gram]) * self.inverse[:n - self.gram + 1]
        least = ((gram ^ gram >> U64(31)) * U64(MIX)) >> U64(32) << U64(32) | np.arange(len(gram), dtype=U64)
        width, wanted = 1, self.length - self.gram + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        starts = np.ones(n, bool)
        ends = np.cumsum(sizes)
        for end, size in zip(ends.tolist(), sizes.tolist()):
            starts[end - min(size, self.length - 1):end] = False
        starts = np.flatnonzero(starts)
        at = (least[starts] & U64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else at
        at, first, last = at[new], starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(starts) else starts
        whole = (upto[last + self.length] - upto[first]) * self.inverse[first]
        whole = (whole ^ whole >> U64(29)) * U64(MIX) + ((at - first) * 4096 + (last - first)).astype(U64) * U64(BASE)
        return gram[at].view(np.int64), whole.view(np.int64), at, first, last


def _anchors(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """All anchors of all texts: ``gram`` and ``piece`` are hashes; ``at``, ``first`` and ``last`` positions in the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = AnchorFinder(length, gram)
        keys, offsets, parts, held = [], [], [], 0

        def found() -> pa.RecordBatch:
            sizes = np.array([len(p) for p in parts])
            g, piece, at, first, last = finder.find(np.frombuffer(b"".join(parts), np.uint8), sizes)
            text = np.searchsorted(np.cumsum(sizes), first, side="right")
            shift = np.array(offsets)[text] - (np.cumsum(sizes) - sizes)[text]
            columns = [g, piece, np.array(keys, np.int64)[text], at + shift, first + shift, last + shift]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "piece", "key", "at", "first", "last"])

        for b in batches:
            for key, text in zip(b.column(0).to_pylist(), b.column(1)):
                text = text.as_py() or b""
                for start in range(0, len(text) - length + 1, BLOCK // 2):  # parts of very long texts share length - 1 bytes
                    part = text[start:start + BLOCK // 2 + length - 1]
                    if held + len(part) > BLOCK:
                        yield found()
                        keys, offsets, parts, held = [], [], [], 0
                    keys.append(key)
                    offsets.append(start)
                    parts.append(part)
                    held += len(part)
        if parts:
            yield found()

    return docs.select("key", "text").mapInArrow(run, "gram long, piece long, key long, at long, first long, last long")


def _texts_of(docs: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` with their ``text``, cut from one of the documents that hold them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text, wanted in zip(b.column(0), b.column(1)):
                text, rows = text.as_py(), wanted.values.flatten()
                gram, piece, times, at, first, last = rows
                cut = [text[a:z + length] for a, z in zip(first.to_pylist(), last.to_pylist())]
                at, first, last = (c.to_numpy() for c in (at, first, last))
                yield pa.RecordBatch.from_arrays([gram, piece, times, pa.array(at - first), pa.array(last - first), pa.array(cut, pa.binary())],
                                                 names=["gram", "piece", "times", "anchor", "last", "text"])

    wanted = pieces.groupBy("one.key").agg(F.collect_list(F.struct("gram", "piece", "times", "one.at", "one.first", "one.last")).alias("wanted"))
    return docs.join(wanted, "key").select("text", "wanted").mapInArrow(
        run, "gram long, piece long, times long, anchor long, last long, text binary")


STARTS = "gram long, piece long, starts array<struct<a: long, b: long>>"


def _sorted_starts(pieces: DataFrame, length: int, groups: int) -> DataFrame:
    """Ranges of repeated starts in each piece, by suffix order within groups of grams."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = repeated_starts(rows["text"].tolist(), *(rows[c].to_numpy() for c in ("anchor", "last", "times")), length)
        return pd.DataFrame({"gram": rows["gram"], "piece": rows["piece"], "starts": [[{"a": a, "b": b} for a, b in f] for f in found]})

    return pieces.groupBy(F.pmod("gram", F.lit(groups))).applyInPandas(run, STARTS)


def _counted_starts(pieces: DataFrame, length: int) -> DataFrame:
    """The same for grams with so many different surroundings that no task should hold them: count every window."""
    start = F.explode(F.sequence(F.lit(0).cast("long"), "last"))
    windows = pieces.select("gram", "piece", "times", "text", start.alias("a"))
    windows = stored(windows.select("gram", "piece", "times", "a", F.unhex(F.md5(F.substring("text", F.col("a").cast("int") + 1, F.lit(length)))).alias("w")),
                     "windows")
    again = windows.groupBy("w").agg(F.sum("times").alias("n")).where("n > 1").select("w")
    return windows.join(again, "w", "left_semi").groupBy("gram", "piece").agg(
        F.collect_list(F.struct("a", F.col("a").alias("b"))).alias("starts"))


def remove_repeats(docs: DataFrame, length: int = 200, gram: int = 32, group_pieces: int = 20_000) -> DataFrame:
    """Remove every byte of ``docs`` (``doc_id``, ``text``) that a repeated string of ``length`` bytes covers.

    A string is repeated when its bytes start at another place too, in any text.
    Returns one row per document: ``doc_id``, ``n_bytes`` and ``n_removed``, the
    number of removed runs ``n_spans``, their ``spans`` (first byte, end) and
    ``kept``, the bytes that are left.  These are bytes, as a run can end inside a
    character.  Null texts are empty; texts shorter than ``length`` stay whole;
    repeated rows count as repeats of each other.  ``group_pieces`` bounds what a
    task sorts at once: a gram with more different surroundings is counted
    window by window, with the same result.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    anchors = _anchors(docs, length, gram)
    again = anchors.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    anchors = stored(anchors.join(again, "gram", "left_semi"), "anchors")
    pieces = stored(anchors.groupBy("gram", "piece").agg(F.count("*").alias("times"), F.min(F.struct("key", "at", "first", "last")).alias("one")),
                    "pieces")
    crowded = stored(pieces.groupBy("gram").count().where(F.col("count") > group_pieces).select("gram"), "crowded")
    groups = pieces.count() // group_pieces + 1
    pieces = stored(_texts_of(docs, pieces, length), "texts")
    starts = _sorted_starts(pieces.join(crowded, "gram", "left_anti"), length, groups)
    if not crowded.isEmpty():
        starts = starts.unionByName(_counted_starts(pieces.join(crowded, "gram", "left_semi"), length))
    starts = stored(starts.where(F.size("starts") > 0), "starts")
    spans = F.transform("starts", lambda s: F.struct((F.col("first") + s["a"]).alias("a"), (F.col("first") + s["b"] + length).alias("b")))
    of_text = anchors.join(starts, ["gram", "piece"]).select("key", F.explode(spans).alias("span")).groupBy("key").agg(
        F.collect_set("span").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n, removed, spans, kept = [], [], [], []
            for text, found in zip(b.column(1), b.column(2)):
                text, runs, at, parts = text.as_py() or b"", [], 0, []
                for s in sorted((s["a"], s["b"]) for s in found.as_py() or ()):
                    if runs and s[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], s[1])
                    else:
                        runs.append(list(s))
                for a, z in runs:
                    parts.append(text[at:a])
                    at = z
                kept.append(b"".join([*parts, text[at:]]))
                n.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                spans.append([{"a": a, "b": z} for a, z in runs])
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array([len(s) for s in spans], pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "spans", "kept"])

    return docs.join(of_text, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, spans array<struct<a: long, b: long>>, kept binary")
