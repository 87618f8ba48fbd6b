"""Wavelet matrix over token ids: bit planes with rank directories in one block of bytes.

Plane k holds bit k of every token, highest first; after each plane the tokens
are reordered with the zeros in front.  Any token, count or occurrence is then
found with one rank or select per plane, without unpacking the rest.
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"WVM1"
BLOCK = 1024  # bits between two entries of a rank directory


def _width(planes: int):
    return np.uint16 if planes <= 16 else np.uint32


def pack(ids: np.ndarray, planes: int) -> bytes:
    """Bytes of the wavelet matrix of ``ids``, each below ``2 ** planes``."""
    kind = _width(planes)
    seq = ids.astype(kind)
    parts = [MAGIC, struct.pack("<QI", len(seq), planes)]
    for k in range(planes - 1, -1, -1):
        bit = (seq & kind(1 << k)) != 0
        ones, zeros = np.flatnonzero(bit), np.flatnonzero(~bit)
        packed = np.packbits(bit, bitorder="little")
        before = np.concatenate([[0], np.cumsum(np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK // 8),
                                                                dtype=np.int64))]) if len(packed) else np.zeros(1)
        parts += [struct.pack("<Q", len(zeros)), before.astype("<u4").tobytes(), packed.tobytes()]
        seq = np.concatenate([seq[zeros], seq[ones]])
    return b"".join(parts)


class WaveletMatrix:
    """Reads what ``pack`` wrote."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        self.n, self.planes = struct.unpack_from("<QI", data, 4)
        at, size = 16, (self.n + 7) // 8
        entries = -(-size // (BLOCK // 8)) + 1
        self.levels = []
        for k in range(self.planes - 1, -1, -1):
            zeros, = struct.unpack_from("<Q", data, at)
            before = np.frombuffer(data, "<u4", entries, at + 8)
            at += 8 + 4 * entries
            self.levels.append((k, zeros, before, np.frombuffer(data, np.uint8, size, at)))
            at += size

    def _ones(self, before: np.ndarray, packed: np.ndarray, i: int) -> int:
        """Set bits among the first ``i``."""
        block, byte = i // BLOCK, i // 8
        count = int(before[block]) + int(np.bitwise_count(packed[block * BLOCK // 8:byte]).sum())
        return count + (int(packed[byte]) & ((1 << i % 8) - 1)).bit_count() if i % 8 else count

    def token(self, i: int) -> int:
        """The token at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        out = 0
        for k, zeros, before, packed in self.levels:
            ones = self._ones(before, packed, i)
            if packed[i // 8] >> i % 8 & 1:
                out |= 1 << k
                i = zeros + ones
            else:
                i -= ones
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for k, zeros, before, packed in self.levels:
            a, b = self._ones(before, packed, start), self._ones(before, packed, end)
            start, end = (zeros + a, zeros + b) if token >> k & 1 else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end`` (default: in all)."""
        if token >> self.planes:
            return 0
        a, b = self._range(token, self.n if end is None else end)
        return b - a

    def find(self, token: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of ``token``, counted from 0."""
        if not 0 <= nth < self.count(token):
            raise IndexError(nth)
        i = self._range(token, self.n)[0] + nth
        for k, zeros, before, packed in reversed(self.levels):
            one = token >> k & 1
            want = i - zeros if one else i
            starts = before.astype(np.int64) if one else np.minimum(np.arange(len(before)) * BLOCK, self.n) - before
            block = int(np.searchsorted(starts, want, side="right")) - 1
            bits = np.unpackbits(packed[block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
            bits = bits[: self.n - block * BLOCK]
            i = block * BLOCK + int(np.flatnonzero(bits == one)[want - starts[block]])
        return i

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        kind = _width(self.planes)
        seq = np.zeros(self.n, kind)
        for k, zeros, _, packed in reversed(self.levels):
            bit = np.unpackbits(packed, count=self.n, bitorder="little").view(bool)
            up = np.empty_like(seq)
            up[np.flatnonzero(~bit)] = seq[:zeros]
            up[np.flatnonzero(bit)] = seq[zeros:] | kind(1 << k)
            seq = up
        return seq
