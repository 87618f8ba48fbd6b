"""Quality filter: fixed rules, and isolation forests over the statistics the rules use.

Random splits isolate unusual documents in few steps.  Each statistic has its own
forest, so that the others do not hide what one of them shows.  The forests are
grown on a bounded sample, as the method asks; the levels from which a document
counts as an anomaly are set on all labelled rows, good and poor.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from tidemark.session import ship_package

from .common import stored

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
LEVELS = 1000


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The ``STATISTICS`` of a whole text; all zero for null.

    Words are runs of characters other than ASCII white space.  A repeated word
    lies in a three-word window that the text has at least twice.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    repeated = 0
    if len(ids) > 2:
        pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
        _, window, count = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        twice = count[window] > 1
        inside = np.zeros(len(ids), bool)
        for k in range(3):
            inside[k:len(twice) + k] |= twice
        repeated = int(inside.sum())
    lines = Counter(line for line in text.split("\n") if line.strip(" \t\r\v\f"))
    blank = sum(map(text.count, " \t\n\r\v\f"))
    upper = sum(map(str.isupper, text))
    return (len(words), len(text) - blank, sum(map(text.count, SYMBOLS)), lines.total() - len(lines), repeated,
            upper, sum(map(text.count, ".,!?")))


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = pd.DataFrame([text_statistics(t) for t in b["text"]], columns=list(STATISTICS), dtype="int64")
            rows.insert(0, "doc_id", b["doc_id"].array)
            yield rows

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS))


def features(s: pd.DataFrame) -> np.ndarray:
    """Per-word and per-character shares of the statistics, as the forests see them.

    Neither length nor repeated lines are among them: good documents vary too much in both.
    """
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    return np.column_stack([chars / words, s["n_symbols"] / words, s["n_repeat_words"] / words, s["n_upper"] / chars,
                            s["n_marks"] / words]).astype(np.float64)


class IsolationForest:
    """Trees of random splits as arrays; leaves have feature -1."""

    def __init__(self, rows: np.ndarray, trees: int = 200, tree_rows: int = 64, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.usual = self._expected(min(tree_rows, len(rows)))
        self.trees = [self._grow(rows[rng.permutation(len(rows))[:tree_rows]], rng) for _ in range(trees)] if len(rows) else []

    @staticmethod
    def _expected(n: int) -> float:
        """Mean depth of an unsuccessful search among ``n`` rows."""
        return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        nodes: list[list[float]] = []
        todo = [(rows, 0, -1, 0)]
        limit = int(np.ceil(np.log2(max(len(rows), 2))))
        while todo:
            part, depth, parent, side = todo.pop()
            if parent >= 0:
                nodes[parent][2 + side] = len(nodes)
            open_ = np.flatnonzero(part.max(axis=0) > part.min(axis=0)) if len(part) > 1 and depth < limit else ()
            if not len(open_):
                nodes.append([-1, 0.0, 0, 0, depth + self._expected(len(part))])
                continue
            f = int(rng.choice(open_))
            cut = rng.uniform(part[:, f].min(), part[:, f].max())
            left = part[:, f] <= cut
            nodes.append([f, cut, 0, 0, 0.0])
            todo += [(part[left], depth + 1, len(nodes) - 1, 0), (part[~left], depth + 1, len(nodes) - 1, 1)]
        t = np.array(nodes)
        return t[:, 0].astype(np.int64), t[:, 1], t[:, 2:4].astype(np.int64), t[:, 4]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1; short paths give high ones."""
        depth = np.zeros(len(rows))
        for feature, cut, child, length in self.trees:
            node = np.zeros(len(rows), np.int64)
            while (inner := np.flatnonzero(feature[node] >= 0)).size:
                at = node[inner]
                node[inner] = child[at, (rows[inner, feature[at]] > cut[at]).astype(np.int64)]
            depth += length[node]
        return 2.0 ** (-depth / max(len(self.trees), 1) / max(self.usual, 1e-9))


class StatisticScore:
    """Anomaly scores of a forest over one statistic, which are constant between its cuts, as a table."""

    def __init__(self, values: np.ndarray):
        forest = IsolationForest(values[:, None])
        self.cuts = np.unique(np.concatenate([np.zeros(0), *(cut[feature >= 0] for feature, cut, _, _ in forest.trees)]))
        self.scores = forest.score(np.append(self.cuts, np.inf)[:, None])

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return self.scores[np.searchsorted(self.cuts, values)]


def anomaly_levels(scored: DataFrame, labels: DataFrame, columns: list[str], wrongly: float) -> list[float]:
    """For each score column the level from which it marks a document, over all labelled rows.

    Together the levels mark at most a share ``wrongly`` of the rows labelled
    good, unless lower ones mark more further poor rows than good ones.  Without
    good rows nothing is marked.
    """
    known = labels.where("quality IN (0, 1)").select(F.col("doc_id").alias("known"), "quality").distinct()
    levels = F.posexplode(F.array(*(F.floor(F.col(c) * LEVELS) for c in columns))).alias("statistic", "level")
    good, poor = np.zeros((2, len(columns), LEVELS + 1), np.int64)
    for r in (scored.join(known, scored.doc_id == known.known).select("quality", levels)
              .groupBy("quality", "statistic", "level").agg(F.count("*").alias("n")).collect()):
        (good if r.quality == 1 else poor)[r.statistic, r.level] = r.n
    out = []
    for g, p in zip(good, poor):
        over, gain = g[::-1].cumsum()[::-1], (p - g)[::-1].cumsum()[::-1]  # rows at each level or above
        level = int(np.argmax(np.append(over, 0) <= wrongly / len(columns) * over[0])) if over[0] else LEVELS + 1
        if over[0] and level:
            lower = level - 1 - int(np.argmax(gain[:level][::-1]))
            if gain[lower] > (gain[level] if level <= LEVELS else 0):
                level = lower
        marked = np.append(p[::-1].cumsum()[::-1], 0)
        if level <= LEVELS and marked[0]:  # halfway to the highest level that marks the same poor rows, to spare good ones
            level = (level + int(np.flatnonzero(marked == marked[level])[-1])) // 2
        out.append(level / LEVELS)
    return out


def judge_quality(docs: DataFrame, labels: DataFrame, wrongly: float = 0.005, sample: int = 20_000) -> DataFrame:
    """Rule statistics and verdict for every row of ``docs`` (``doc_id``, ``text``).

    ``base_failed``: under 50 words, or over half of them in repeated windows.
    ``kept`` is false for those, and for documents of which a statistic's anomaly
    score reaches its level set with ``labels`` (``doc_id``, ``quality`` 1 or 0);
    ``anomaly`` is the highest score.  The forests grow on about ``sample``
    documents that pass the rules, drawn by a hash.  Null and empty texts have no words and fail.
    """
    ship_package(docs.sparkSession)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stored(document_statistics(docs).withColumn("base_failed", failed), "statistics")
    passed = stats.where("NOT base_failed")
    share = min(1.0, sample / max(passed.count(), 1))
    drawn = passed.where(F.pmod(F.xxhash64(F.lit("draw"), *stats.columns), F.lit(1 << 30)) < int(share * (1 << 30)))
    scores = [StatisticScore(values) for values in features(drawn.toPandas().sort_values(list(stats.columns))).T]
    columns = [f"anomaly_{i}" for i in range(len(scores))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [score(values) for score, values in zip(scores, features(b).T)]
            yield b.assign(anomaly=np.max(found, axis=0), **dict(zip(columns, found)))

    fields = ", ".join([*(f"{c} {t}" for c, t in stats.dtypes), "anomaly double", *(f"{c} double" for c in columns)])
    scored = stored(stats.mapInPandas(run, fields), "scored")
    levels = anomaly_levels(scored.where("NOT base_failed"), labels, columns, wrongly)
    usual = [F.col(c) < level for c, level in zip(columns, levels)]
    return scored.withColumn("kept", reduce(and_, usual, ~F.col("base_failed"))).drop(*columns)
