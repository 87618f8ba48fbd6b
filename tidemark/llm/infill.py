"""Rearrange documents for fill-in-the-middle training.

A text is cut at two line starts into prefix, middle and suffix, which are put
in another order behind markers.  Finding a cut takes line and character counts.
These are kept for content-defined chunks: a rolling hash ends chunks where the
text itself says so, so copies and shared passages fall into equal chunks, and a
worker counts each distinct chunk once.  Adding up the counts of a document's
chunks leads to the chunk that holds a cut, and only that one is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from tidemark.session import ship_package

MARKERS = ("<P>", "<S>", "<M>")
EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
CHUNK_BITS = 11  # chunks have about 2,000 bytes
KEPT_BYTES = 64 << 20  # of distinct chunks that a worker remembers


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions after which chunks end: where a hash of the last 32 bytes has zeros in its top bits.

    Runs of one byte have one hash throughout and end no chunk.
    """
    h = data.astype(np.uint32) + np.uint32(1)
    factor, width = 0x9E3779B1, 1
    while width < 32 and len(h) > width:
        h = h[:-width] * np.uint32(factor) + h[width:]
        factor, width = factor * factor & 0xFFFFFFFF, 2 * width
    if width < 32:
        return np.zeros(0, np.int64)
    hit = (h * np.uint32(0x85EBCA6B)) >> np.uint32(32 - CHUNK_BITS) == 0
    hit[1:] &= h[1:] != h[:-1]
    return np.flatnonzero(hit) + 32


def _chars(data: bytes) -> int:
    """Code points of UTF-8 bytes; a character cut by the end of ``data`` counts where it starts."""
    return int(np.count_nonzero(np.frombuffer(data, np.int8) >= -64))


class Chunks(dict):
    """Line breaks and characters of chunks, by their content."""

    held = 0

    def __missing__(self, chunk: bytes) -> tuple[int, int]:
        if self.held > KEPT_BYTES:
            self.clear()
            self.held = 0
        self.held += len(chunk)
        self[chunk] = found = chunk.count(b"\n"), _chars(chunk)
        return found


class Counted:
    """A text as a row of chunks whose counts are known."""

    def __init__(self, text: bytes, ends: list[int], known: Chunks):
        self.text, self.starts = text, [0, *ends]
        counts = [known[text[a:b]] for a, b in zip(self.starts, [*ends, len(text)])]
        self.breaks = np.cumsum([c[0] for c in counts])
        self.chars = np.cumsum([c[1] for c in counts])
        self.lines = int(self.breaks[-1]) + (text != b"" and not text.endswith(b"\n"))

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and characters of the first ``lines`` lines."""
        if not lines:
            return 0, 0
        if lines > self.breaks[-1]:
            return len(self.text), int(self.chars[-1])
        i = int(np.searchsorted(self.breaks, lines))
        start, end = self.starts[i], self.starts[i]
        for _ in range(lines - (int(self.breaks[i - 1]) if i else 0)):
            end = self.text.index(b"\n", end) + 1
        return end, (int(self.chars[i - 1]) if i else 0) + _chars(self.text[start:end])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Turn ``docs`` (``doc_id``, ``text``) into fill-in-the-middle examples.

    Returns one row per document: its lines ``n``, the ``form`` and ``output``
    of the example, and the characters of prefix and middle.  The cuts and the
    form follow from ``seed`` and ``doc_id`` alone.  ``percent`` of the documents
    are rearranged, ``suffix_first`` percent of those as ``spm``
    (``<S>suffix<P>prefix<M>middle``), the others as ``psm``
    (``<P>prefix<S>suffix<M>middle``).  The rest stay ``plain``, as do empty
    texts and those that hold a marker.  A null text is empty; a null ``doc_id``
    draws like an empty one.  Repeated rows give equal examples.
    """
    ship_package(docs.sparkSession)
    marks = [m.encode() for m in MARKERS]

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Chunks()
        for whole in batches:
            for b in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                rows = []
                for doc, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                    text = text or b""
                    ends = chunk_ends(np.frombuffer(text, np.uint8)).tolist()
                    counted = Counted(text, [e for e in ends if e < len(text)], known)
                    n = counted.lines
                    drawn = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
                    h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
                    if not text or h3 % 100 >= percent or any(m in text for m in marks):
                        rows.append((doc, n, "plain", None, None, text))
                        continue
                    (first, before), (second, upto) = map(counted.after, sorted((h1 % (n + 1), h2 % (n + 1))))
                    prefix, middle, suffix = text[:first], text[first:second], text[second:]
                    if h4 % 100 < suffix_first:
                        form, parts = "spm", (marks[1], suffix, marks[0], prefix, marks[2], middle)
                    else:
                        form, parts = "psm", (marks[0], prefix, marks[1], suffix, marks[2], middle)
                    rows.append((doc, n, form, before, upto - before, b"".join(parts)))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                doc, n, form, before, middle, output = (pa.array(c, k) for c, k in zip(zip(*rows), kinds))
                yield pa.RecordBatch.from_arrays([doc, n, form, before, middle, output.cast(pa.string())],
                                                 names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(examples, EXAMPLES)


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    part = F.split(output, "|".join(MARKERS), -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
