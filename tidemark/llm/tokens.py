"""Token ids of documents in compressed, searchable shards.

``write_shards`` tokenizes documents in ``doc_id`` order and writes shards of
token ids as wavelet matrices (``wavelet``); ``read_documents`` gets them back.
A shard is one row of a Parquet table, so that Spark commits the files of
finished tasks only, on any store it can write to.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W

from tidemark.session import ship_package

from .wavelet import WaveletMatrix, pack

SHARDS = "part int, shard int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, data binary"
KEPT_PIECES = 250_000  # word pieces whose ids a worker remembers
MARKS = ".,;:!?#$%&*()\"-"


def _is_word(piece: str) -> bool:
    """Whether a piece is one run of Latin letters or of digits, maybe after a space, which the standard rule never splits."""
    bare = piece[1:] if piece[:1] == " " else piece
    return bare.isalpha() and (bare.isascii() or max(bare) < "ɐ") or bare.isdigit() and bare.isascii()


def _cut_table() -> np.ndarray:
    """For each two bytes in a row, whether a token always ends between them."""
    marks, words = list(MARKS.encode()), [b for b in range(128) if chr(b).isalnum()]
    cut = np.zeros((256, 256), bool)
    cut[33:127, [10, 32]] = cut[128:, [10, 32]] = True  # before white space; wide spaces are sorted out later
    cut[10, 33:127] = True  # after a line break, if it stands alone
    cut[np.ix_(words, marks)] = cut[np.ix_(marks, words)] = True
    return cut.ravel()


def _wide_spaces() -> np.ndarray:
    """For each two bytes in a row, whether white space beyond ASCII may end with them."""
    wide = np.zeros(1 << 16, bool)
    wide[[int.from_bytes(c.encode()[-2:]) for c in map(chr, [*range(128, 0xD800), 0x180E]) if c.isspace() or c == "\u180e"]] = True
    return wide


CUTS, WIDE = _cut_table(), _wide_spaces()


def _pieces(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin that lie one after another as UTF-8 bytes, each from one of ``starts``, and the end."""
    pairs = text[:-1].astype(np.uint16) << 8 | text[1:]
    at = np.flatnonzero(CUTS[pairs]) + 1
    at = at[~WIDE[pairs[at - 2]]]
    at = at[(text[at - 1] != 10) | (np.diff(at, prepend=-1) == 1)]
    begins = np.zeros(len(text) + 1, bool)
    begins[at] = begins[starts] = begins[-1] = True
    return np.flatnonzero(begins)


def _splits_at_words(spec: dict) -> bool:
    """Whether a tokenizer's ids for a text are those of its words put together.

    That is so for byte-level BPE with its standard splitting rule, on text that
    no normaliser changes and whose special tokens take no white space and can't
    lie across or fill a piece.
    """
    rule, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
    return (spec["model"]["type"] == "BPE" and not any(spec["model"].get(k) for k in ("dropout", "end_of_word_suffix", "ignore_merges"))
            and rule.get("type") == "ByteLevel" and rule.get("use_regex", True) and not rule.get("add_prefix_space", True)
            and not spec.get("normalizer") and not spec.get("truncation") and not spec.get("padding")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(rf"[\s{re.escape(MARKS)}]", t["content"])
                        or t["content"].isalnum() for t in added))


class PieceEncoder:
    """Ids of whole texts by a tokenizer file, looked up piece by piece where its rules allow that.

    Standard byte-level BPE never merges across the start of a word, so a text's
    ids are those of its pieces put together, and each distinct piece is encoded
    once.  Tokenizers with other rules get whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.by_piece = _splits_at_words(json.loads(self.tokenizer.to_str()))
        self.planes = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        rest = iter(range(256, 512))
        self.letters = np.array([b if b in plain else next(rest) for b in range(256)], "<u4")  # how the model spells bytes
        self.known: dict[str, int] = {}
        self.flat, self.ends, self.used = np.zeros(1 << 16, np.uint32), np.zeros(1 << 14, np.int64), 0
        self.uses = np.zeros(1 << 14, np.int32)  # how many calls had a piece

    def _ids(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of known pieces in a row, and where each piece's begin, and the end."""
        start = self.ends[code]
        size = self.ends[code + 1] - start
        upto = np.concatenate([[0], np.cumsum(size)])
        return self.flat[np.repeat(start - upto[:-1], size) + np.arange(upto[-1])], upto

    def _forget(self) -> None:
        """Keep the pieces used most, up to half of what may be remembered; most others are rare and don't come again."""
        most = np.argsort(-self.uses[:len(self.known)], kind="stable")[:KEPT_PIECES // 2]
        sizes = self.ends[most + 1] - self.ends[most]
        keep = np.sort(most[np.cumsum(sizes) <= 4 * KEPT_PIECES])
        pieces = list(self.known)
        self.known = {pieces[i]: k for k, i in enumerate(keep.tolist())}
        self.flat, self.ends = self._ids(keep)
        self.uses, self.used = np.append(self.uses[keep] // 2, np.int32(0)), len(self.flat)

    def _learn(self, pieces: list[str]) -> None:
        """Append the ids of new pieces to the arrays, which double when they are full."""
        words, others = [], []
        for p in pieces:
            (words if _is_word(p) else others).append(p)
        spelt = self.letters[np.frombuffer("\n".join(words).encode(), np.uint8)].tobytes().decode("utf-32-le")
        ids, sizes = [], []
        for w in spelt.split(chr(self.letters[10])) if words else ():
            found = self.model.tokenize(w)
            sizes.append(len(found))
            ids += [t.id for t in found]
        for p in others:
            found = self.tokenizer.encode(p, add_special_tokens=False).ids
            sizes.append(len(found))
            ids += found
        n, used = len(self.known), self.used + len(ids)
        self.known.update(zip(words + others, range(n, n + len(sizes))))
        if used > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros(used, np.uint32)])
        if len(self.known) >= len(self.ends):
            more = len(self.known)
            self.ends = np.concatenate([self.ends, np.zeros(more, np.int64)])
            self.uses = np.concatenate([self.uses, np.zeros(more, np.int32)])
        self.flat[self.used:used] = ids
        self.ends[n + 1:len(self.known) + 1] = self.used + np.cumsum(sizes, dtype=np.int64)
        self.used = used

    def encode(self, texts: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has; a null text has none."""
        texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        texts = texts.fill_null("")
        if not self.by_piece:
            found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(f) for f in found], np.int64)
        edges = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
        if edges[0] == edges[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        data, edges = texts.buffers()[2][edges[0]:edges[-1]], edges - edges[0]
        at = _pieces(np.frombuffer(data, np.uint8), edges)
        pieces = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), data]).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        code = np.array([self.known.get(p, -1) for p in distinct], np.int64)
        new = np.flatnonzero(code < 0).tolist()
        self._learn([distinct[i] for i in new])
        code[new] = [self.known[distinct[i]] for i in new]
        self.uses[code] += 1
        ids, upto = self._ids(code[pieces.indices.to_numpy()])
        if len(self.known) > KEPT_PIECES or self.used > 8 * KEPT_PIECES:
            self._forget()
        return ids, np.diff(upto[np.searchsorted(at, edges)])


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process."""
    return PieceEncoder(path)


def write_shards(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, shard_tokens: int = 1_000_000,
                 at_once: int = 500) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order and write shards below ``path``.

    ``tokenizer`` is the file of a byte-level BPE tokenizer that all executors
    can open.  ``end_id`` follows every document; a null text counts as empty,
    so it has that id alone.  Null ``doc_id`` values come first, and rows that
    share an id are ordered by text.  A shard holds whole documents and is
    closed at ``shard_tokens`` ids.  An empty table gives an empty folder of shards.
    """
    ship_package(docs.sparkSession)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, enc = TaskContext.get().partitionId(), encoder(tokenizer)
        names, sizes, held, first, shard = [], [], [], 0, 0
        filled = 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
                "first_token": pa.array([first], pa.int64()), "n_tokens": pa.array([filled], pa.int64()),
                "doc_ids": pa.array([names], pa.list_(pa.int64())), "doc_tokens": pa.array([sizes], pa.list_(pa.int64())),
                "data": pa.array([pack(np.concatenate(held), enc.planes)], pa.binary())})

        for b in batches:
            for i in range(0, b.num_rows, at_once):
                cut = b.slice(i, at_once)
                ids, n = enc.encode(cut.column(1))
                ends = np.cumsum(n)
                held.append(np.insert(ids, ends, end_id))
                names += cut.column(0).to_pylist()
                sizes += (n + 1).tolist()
                filled += len(held[-1])
                if filled >= shard_tokens:
                    yield row()
                    first, shard = first + filled, shard + 1
                    names, sizes, held, filled = [], [], [], 0
        if names:
            yield row()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, SHARDS).write.parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Shards with ``start``, the number of ids in all shards before them.

    Only one row for each writing task is summed in order and broadcast.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    return shards.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("first_token")).drop("before")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shards: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it.  The checksum covers
    the document's ids as little-endian 32-bit integers, end id included.
    """
    ship_package(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for names, sizes, data, start in zip(*(b.column(i) for i in range(4))):
                ids = WaveletMatrix(data.as_py()).tokens().astype("<u4")
                n = np.array(sizes.as_py(), np.int64)
                ends = np.cumsum(n)
                crc = [zlib.crc32(ids[e - k:e].data) for e, k in zip(ends.tolist(), n.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(start.as_py() + ends - n, pa.int64()), pa.array(n, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (read_shards(spark, path).select("doc_ids", "doc_tokens", "data", "start")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))
