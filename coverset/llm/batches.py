"""Vectorised access to the words of a batch of texts inside Spark tasks.

A word is a maximal run of characters other than the ASCII space, tab, line feed, vertical tab,
form feed and carriage return.  Texts are split by Arrow kernels and every distinct word of a
batch is looked at once; per-document figures then come from array operations on word codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that one round of array operations holds at a time.  A longer text is a round of its own.
SLICE_BYTES = 2 << 20


def as_text(texts: pa.Array) -> pa.Array:
    """The texts as 64-bit string arrays, null read as empty."""
    return pc.fill_null(texts.cast(pa.large_string()), "")


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """(start, stop) row ranges that together cover ``texts``, each of about ``max_bytes`` at most."""
    return ranges(pc.binary_length(texts).to_numpy(zero_copy_only=False), max_bytes, max_rows)


def ranges(sizes: np.ndarray, most: int, max_rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """(start, stop) ranges that together cover ``sizes``, each with a sum of ``most`` at most or of one size."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + most, side="right"))
        stop = min(max(stop, start + 1), start + max_rows, len(ends))
        yield start, stop
        start = stop


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i]:offsets[i + 1]]`` for every i; 0 for an empty range."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


@dataclass
class Words:
    """The words of some texts: text i has ``codes[offsets[i]:offsets[i + 1]]`` into ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The position of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def encode_parts(lists: pa.Array, keep) -> Words:
    """Codes of the list items for which ``keep`` (an Arrow predicate on distinct items) holds."""
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    kept = keep(coded.dictionary).to_numpy(zero_copy_only=False).astype(bool)
    if not kept.all():
        mask = kept[codes]
        offsets = np.concatenate([[0], np.cumsum(mask)])[offsets]
        codes = codes[mask]
    return Words(codes, offsets, coded.dictionary)


def words_of(texts: pa.Array) -> Words:
    """The words of texts that ``as_text`` returned."""
    return encode_parts(pc.ascii_split_whitespace(texts), lambda w: pc.greater(pc.binary_length(w), 0))


def lines_of(texts: pa.Array) -> Words:
    """The lines (split at line feeds) that hold at least one word."""
    return encode_parts(
        pc.split_pattern(texts, "\n"), lambda x: pc.greater(pc.binary_length(pc.ascii_trim_whitespace(x)), 0))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of SplitMix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` neighbouring values, in order."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n].astype(np.uint64)
        out ^= out >> np.uint64(29)
    return mixed(out)
