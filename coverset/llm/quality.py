"""Quality rules on the words and lines of a document, with exact repeated passages.

Besides plain counts, a suffix array over the words of a document finds its repeated passages.
Suffixes that start alike are neighbours in the array, and the length of their common start says
how long a passage repeats; runs of such neighbours are the maximal repeated passages.  The share
of words that these passages cover and the longest of them decide.

A passage counts from ``PASSAGE`` words on.  That is less than the ``WINDOW`` words of the plain
rule, so texts that say each word or short phrase a few times and then move on are found too.  Only
documents in which some window of ``PASSAGE`` words occurs twice can hold such a passage, so only
those are sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from coverset.llm.batches import Words, as_text, lines_of, segment_sums, slices, window_hashes, words_of

WINDOW = 8
PASSAGE = 5
SYMBOLS = r"[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]


def seen_twice(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    ordered = np.sort(values)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    out = np.zeros(len(values), dtype=bool)
    if len(again):
        low = np.uint64((1 << 20) - 1)
        table = np.zeros(1 << 20, dtype=bool)
        table[again & low] = True
        maybe = np.flatnonzero(table[values & low])
        at = np.minimum(np.searchsorted(again, values[maybe]), len(again) - 1)
        out[maybe] = again[at] == values[maybe]
    return out


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any span [start, start + length)."""
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def repeat_lengths(codes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each word, the longest passage from there on that the same text also holds elsewhere.

    ``codes`` are the words of several texts one after another and ``owners`` their texts.  Ranks
    of runs of 1, 2, 4, ... words are built by prefix doubling until every run is unique; the last
    ranks order the suffixes, and the ranks of all lengths give the common starts of neighbours.
    """
    n = len(codes)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    left = np.searchsorted(owners, owners, side="right") - np.arange(n)  # words up to the text's end
    rank = np.unique(owners * (int(codes.max()) + 1) + codes, return_inverse=True)[1]
    ranks, size = [rank], 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:-size or None] = rank[size:] + 1 if size < n else 0
        after[left <= size] = 0
        order = np.argsort(rank * (n + 1) + after)
        joined = (rank * (n + 1) + after)[order]
        new = np.concatenate([[0], np.cumsum(joined[1:] != joined[:-1])])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        size *= 2
        if new[-1] == n - 1 or size > left.max():
            break
        ranks.append(rank)
    common = np.zeros(n - 1, dtype=np.int64)
    a, b = order[:-1], order[1:]
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + common, b + common
        fits = (common + (1 << level) <= np.minimum(left[a], left[b]))
        same = np.zeros(n - 1, dtype=bool)
        same[fits] = ranks[level][x[fits]] == ranks[level][y[fits]]
        common += same.astype(np.int64) << level
    out = np.zeros(n, dtype=np.int64)
    out[a] = common
    out[b] = np.maximum(out[b], common)
    return out


def in_repeated_windows(words: Words, size: int) -> np.ndarray:
    """Whether each word lies in a window of ``size`` words that its text holds twice."""
    n, owners = len(words.codes), words.owners()
    if n < size:
        return np.zeros(n, dtype=bool)
    whole = np.flatnonzero(owners[:n - size + 1] == owners[size - 1:])
    hashes = window_hashes(words.codes, size)[whole]
    starts = whole[seen_twice(hashes ^ window_hashes(owners, 1)[whole])]
    return covered(starts, np.full(len(starts), size), n)


def passage_figures(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words in windows that occur twice, words in repeated passages, the longest one."""
    n, owners = len(words.codes), words.owners()
    in_windows = segment_sums(in_repeated_windows(words, WINDOW), words.offsets)

    texts = len(words.offsets) - 1
    repeats = segment_sums(in_repeated_windows(words, PASSAGE), words.offsets) > 0
    chosen = np.flatnonzero(repeats[owners])
    lengths = repeat_lengths(words.codes[chosen], owners[chosen])
    long = lengths >= PASSAGE
    in_passages = np.zeros(n, dtype=bool)
    in_passages[chosen] = covered(np.flatnonzero(long), lengths[long], len(chosen))
    longest = np.zeros(texts, dtype=np.int64)
    np.maximum.at(longest, owners[chosen[long]], lengths[long])
    return in_windows, segment_sums(in_passages, words.offsets), longest


def text_figures(texts: pa.Array) -> pa.Array:
    """The ``COUNTS`` of each text; all 0 for null and empty texts."""
    texts = as_text(texts)
    parts: list[list[np.ndarray]] = [[np.zeros(0, dtype=np.int64)] * len(COUNTS)]
    for start, stop in slices(texts):
        own = texts[start:stop]
        words, lines = words_of(own), lines_of(own)
        chars = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
        symbols = pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy(zero_copy_only=False)
        top = len(lines.vocabulary) + 1
        distinct = np.bincount(np.unique(lines.owners() * top + lines.codes) // top, minlength=len(own))
        parts.append([
            words.counts, segment_sums(chars[words.codes], words.offsets),
            segment_sums(symbols[words.codes], words.offsets), lines.counts - distinct, *passage_figures(words)])
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)], names=COUNTS)


def quality_figures(text: Column) -> Column:
    """A struct of counts for each text: words, characters in words, symbols, repeated lines, words
    in repeated windows, words in repeated passages and the words of the longest such passage."""
    return F.arrow_udf(text_figures, ", ".join(f"{c} long" for c in COUNTS))(text)


def base_failed(figures: Column, min_words: int = 20, max_repeated: int = 30) -> Column:
    """Whether a text is too short, or over ``max_repeated`` percent of it lies in repeated windows."""
    n = figures["n_words"]
    return (n < min_words) | (100 * figures["n_repeat_words"] > max_repeated * n)


def passes(figures: Column, max_covered: int = 30, max_passage: int = 20) -> Column:
    """Whether a text passes all rules.

    Besides the base rules, repeated passages may cover at most ``max_covered`` percent of the
    words, and the longest may hold at most ``max_passage`` percent of them.  Null and empty texts
    fail.
    """
    n = figures["n_words"]
    return (
        ~base_failed(figures) & (100 * figures["n_covered_words"] <= max_covered * n)
        & (100 * figures["longest_repeat"] <= max_passage * n))
