"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed character 2- and 3-grams;
a softmax over that average gives the language.  The model is fitted with
stochastic gradient descent: short passages give it a start, then Spark's tasks
go on with the whole text of every labelled document and their models are
averaged.  Documents that the start has not seen calibrate the probabilities and
the level of rejection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from tidemark.session import ship_package

from .common import free_name

BUCKETS = 1 << 15
CHARS_AT_ONCE = 1 << 20
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every code point's lower-case letter, 0 for characters that are no letters."""
    out = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


def subwords(text: str) -> np.ndarray:
    """Hash buckets of the character 2- and 3-grams of the words in ``text``; empty without letters."""
    x = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    if not x.any():
        return np.zeros(0, np.uint32)
    x = np.concatenate([[0], x, [0]]).astype(np.uint32)
    a, b, c = x[:-2], x[1:-1], x[2:]
    two = (a * np.uint32(0x9E3779B1)) ^ (b * np.uint32(0x85EBCA77))
    three = two ^ (c * np.uint32(0xC2B2AE3D))
    inside = b != 0
    h = np.concatenate([two[inside], three[inside] + np.uint32(0x27D4EB2F)])
    return (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)


@dataclass
class LanguageModel:
    """``table`` holds each bucket's contribution to the languages' scores."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    reject_below: float = 0.0

    def scores(self, text: str) -> np.ndarray | None:
        """Softmax inputs of a whole text, summed over slices of it; None without letters."""
        total, n = np.zeros(len(self.languages)), 0
        for i in range(0, len(text), CHARS_AT_ONCE):
            h = subwords(text[i:i + CHARS_AT_ONCE])
            n += len(h)
            total += self.table[h].sum(axis=0, dtype=np.float64)
        return total / n + self.bias if n else None

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and calibrated probability; ``und`` with 0 for null or no letters."""
        s = self.scores(text) if text else None
        if s is None or not self.languages:
            return UNDETERMINED, 0.0
        e = np.exp(self.sharpness * (s - s.max()))
        return self.languages[int(e.argmax())], float(e.max() / e.sum())


def _drawn(counts: dict[str, int], per_language: int) -> Column:
    """Whether a labelled document is one of about ``per_language``, at most four fifths, of its language."""
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(0.8, per_language / n))))
    return F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1 << 30)) / float(1 << 30) < F.element_at(share, F.col("lang"))


def sample_passages(drawn: DataFrame, passage: int) -> pd.DataFrame:
    """A passage of up to about ``passage`` characters of each document, at a place that depends on its id."""
    longest = F.greatest(F.length("text") - passage, F.lit(1))
    place = F.pmod(F.xxhash64(F.lit("place"), "doc_id"), longest) + 1
    size = F.pmod(F.xxhash64(F.lit("size"), "doc_id"), F.lit(passage)) + 10
    return (drawn.select("doc_id", "lang", F.substring("text", place, size).alias("text")).toPandas()
            .sort_values(["doc_id", "lang", "text"], ignore_index=True))


@dataclass
class Weights:
    """What gradient descent changes: embeddings of the buckets, and the softmax over their average."""

    emb: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def learn(self, y: int, h: np.ndarray, n: np.ndarray, step: float) -> np.ndarray:
        """One step towards language ``y`` for a text with ``n`` subwords in buckets ``h``; returns the softmax's inputs before it."""
        w = n / n.sum()
        mean = w @ self.emb[h]
        s = mean @ self.out + self.bias
        grad = np.exp(s - s.max())
        grad /= grad.sum()
        grad[y] -= 1
        self.emb[h] -= np.outer(w * step * 20, self.out @ grad)
        self.out -= step * np.outer(mean, grad)
        self.bias -= 0.1 * step * grad
        return s

    def flat(self) -> np.ndarray:
        return np.concatenate([self.emb.ravel(), self.out.ravel(), self.bias])

    def moved(self, by: np.ndarray) -> Weights:
        """These weights with ``by``, laid out as in ``flat``, added."""
        a, b = self.emb.size, self.emb.size + self.out.size
        return Weights(self.emb + by[:a].reshape(self.emb.shape), self.out + by[a:b].reshape(self.out.shape), self.bias + by[b:])


def start(sample: pd.DataFrame, languages: list[str], size: int = 16, epochs: int = 6, rate: float = 0.4, seed: int = 3) -> Weights:
    """Weights learnt from passages (``lang``, ``text``)."""
    rows = [(languages.index(lang), *np.unique(h, return_counts=True)) for lang, t in zip(sample["lang"], sample["text"])
            if len(h := subwords(t))]
    k, rng = len(languages), np.random.default_rng(seed)
    weights = Weights(rng.normal(0, 1 / size, (BUCKETS, size)), np.zeros((size, k)), np.zeros(k))
    for epoch in range(epochs):
        for i in rng.permutation(len(rows)):
            weights.learn(*rows[i], rate * (1 - epoch / epochs))
    return weights


SHARPNESS = 0.25 * 1.3 ** np.arange(16)
LEVELS = 1000  # steps in which probabilities are counted
SLOTS = 64  # parts in which the tasks' weights are added up


def subword_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a whole text's subwords and how many each has."""
    total = np.zeros(BUCKETS, np.int64)
    for i in range(0, len(text), CHARS_AT_ONCE):
        total += np.bincount(subwords(text[i:i + CHARS_AT_ONCE]), minlength=BUCKETS)
    h = np.flatnonzero(total)
    return h, total[h]


def train(labelled: DataFrame, first: Weights, languages: list[str], rate: float = 0.1, rejected: float = 0.001) -> LanguageModel:
    """Go on from ``first`` with all documents (``lang``, ``text``, and whether ``first`` has ``seen`` them).

    Each task learns from its documents one by one; the model moves by the
    average of their moves, weighted by documents.  Those not seen set the
    sharpness of the softmax by likelihood.  The level of rejection lies midway
    between chance and the probability below which a share of ``rejected`` of
    them falls, so that known languages pass.
    """
    k = len(languages)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, docs = first.moved(np.zeros(first.flat().size)), 0
        loss, levels = np.zeros(len(SHARPNESS)), np.zeros((len(SHARPNESS), LEVELS + 1))
        for pdf in batches:
            for lang, text, seen in zip(pdf["lang"], pdf["text"], pdf["seen"]):
                h, n = subword_counts(text)
                if not len(h):
                    continue
                y, docs = languages.index(lang), docs + 1
                if not seen:
                    s = (n / n.sum()) @ first.emb[h] @ first.out + first.bias
                    e = np.exp(np.outer(SHARPNESS, s - s.max()))
                    p = e / e.sum(axis=1, keepdims=True)
                    loss -= np.log(p[:, y] + 1e-9)
                    levels[np.arange(len(SHARPNESS)), (p.max(axis=1) * LEVELS).astype(int)] += 1
                weights.learn(y, h, n, rate)
        if docs:
            found = np.concatenate([(weights.flat() - first.flat()) * docs, loss, levels.ravel(), [docs]]).astype(np.float32)
            yield pd.DataFrame({"slot": range(SLOTS), "part": [p.tobytes() for p in np.array_split(found, SLOTS)]})

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(p, np.float32) for p in pdf["part"]], axis=0, dtype=np.float64)
        return pd.DataFrame({"slot": pdf["slot"][:1], "part": [total.tobytes()]})

    kind = "slot int, part binary"
    parts = labelled.select("lang", "text", "seen").mapInPandas(learn, kind).groupBy("slot").applyInPandas(add, kind).collect()
    if not parts:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    total = np.concatenate([np.frombuffer(r.part) for r in sorted(parts, key=lambda r: r.slot)])
    moves, loss, levels, docs = np.split(total, np.cumsum([first.flat().size, len(SHARPNESS), len(SHARPNESS) * (LEVELS + 1)]))
    weights = first.moved(moves / docs)
    model = LanguageModel(languages, (weights.emb @ weights.out).astype(np.float32), weights.bias)
    chance = least = 1 / max(k, 2)
    if levels.any():
        best = int(loss.argmin())
        upto = np.cumsum(levels.reshape(len(SHARPNESS), -1)[best])
        model.sharpness, least = float(SHARPNESS[best]), int(np.searchsorted(upto, rejected * upto[-1], "right")) / LEVELS
    model.reject_below = min(0.5, (chance + max(chance, least)) / 2)
    return model


def learn_languages(labelled: DataFrame, per_language: int, passage: int) -> LanguageModel:
    """A model of all documents (``doc_id``, ``lang``, ``text``), started with passages of some."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    labelled, languages = labelled.withColumn("seen", _drawn(counts, per_language)), sorted(counts)
    return train(labelled, start(sample_passages(labelled.where("seen"), passage), languages), languages)


def known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those that ``identify_languages`` rejects, all columns as they were."""
    rejected = identify_languages(docs.select("doc_id", "text", "lang", F.struct("*").alias("row"))).where("NOT rejected")
    return rejected.select("row.*")


def identify_languages(docs: DataFrame, learn: Column | None = None, per_language: int = 1500, passage: int = 600) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected`` for every row.

    The model learns from the whole ``text`` and the ``lang`` of all rows for which
    ``learn`` holds (default: all); about ``per_language`` passages of up to
    ``passage`` characters for each language give it a start.  Predictions use the
    whole ``text`` and nothing else.  Null texts and texts without letters get
    ``und`` with score 0 and are rejected.  When no row is labelled, everything is
    ``und`` and nothing rejected.  Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    model = learn_languages((docs if learn is None else docs.where(learn)).select("doc_id", "lang", "text"), per_language, passage)

    @pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    got = free_name(docs, "predicted")
    rejected = ((F.col(f"{got}.lang") == UNDETERMINED) | (F.col(f"{got}.score") < model.reject_below)) & F.lit(bool(model.languages))
    return (docs.withColumn(got, predict("text"))
            .withColumns({"lang_pred": F.col(f"{got}.lang"), "score": F.col(f"{got}.score"),
                          "rejected": rejected})
            .drop(got))
