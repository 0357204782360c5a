"""Scoring texts with a log-bilinear neural language model.

A token's score is the dot product of a vector for the token before it and one for itself, plus a
bias (Mnih and Hinton, "Three new graphical models for statistical language modelling", 2007).
Frequent words and the end of a text have symbols of their own; all other words share one for each
group of word endings, and within a group a word is as likely as it is frequent.

1. Spark counts every word of the training texts.
2. It then counts how often each symbol follows each other one.  This table is all that training
   needs; it has at most ``SYMBOLS`` squared entries, however large the corpus is.
3. The vectors are fitted by noise-contrastive estimation: they learn to tell the corpus's pairs
   from pairs with a random second token.  The noise's share is summed over all symbols rather
   than sampled.
4. One product of the two matrices gives the normalised probabilities of every symbol after every
   other, and texts are scored where they are read.  Counts of rare words are joined in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverset.llm.batches import as_text, slices, words_of
from coverset.session import stored

SYMBOLS = 1024
ENDING_GROUPS = 256
OWN_SYMBOLS = SYMBOLS - ENDING_GROUPS - 1
# Every task holds the counts of words that make up this part of all tokens or more, so there are no
# more of them than this; the counts of all others are joined.
HELD_WORDS = 1 << 20
# The end of a text among the counted words; no word can hold a line feed.
END = "\n"
# What is added to every word's count.
SMOOTHING = 0.1

DIMENSIONS = 48
NOISE_TOKENS = 10
TRAINING_STEPS = 300
LEARNING_RATE = 0.05


def ending_groups(words: pa.Array) -> np.ndarray:
    """The group of each word by its last two characters."""
    endings = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    groups = np.array([crc32(e.encode()) % ENDING_GROUPS for e in endings.dictionary.to_pylist()], dtype=np.int64)
    return groups[endings.indices.to_numpy(zero_copy_only=False)]


@dataclass
class Vocabulary:
    """The most frequent words and their counts; the first ``OWN_SYMBOLS`` have symbols of their own.

    Symbol 0 is the end of a text.  ``shares`` holds, for each symbol, what a word's smoothed count
    is divided by: the sum over its ending group, or for a symbol of its own the count itself.
    """

    words: pa.Array
    counts: np.ndarray
    ends: int
    total: int
    distinct: int
    shares: np.ndarray

    def numbered(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(place among the held words or -1, symbol) of each word."""
        place = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        own = (place >= 0) & (place < OWN_SYMBOLS)
        return place, np.where(own, place + 1, OWN_SYMBOLS + 1 + ending_groups(words))


@dataclass
class Tokens:
    """The tokens of some texts in a row, each text followed by its end.

    ``held`` is a word's place among the vocabulary's, -1 for rare words and -2 for ends; ``rare``
    are the codes of rare words and ``rare_owner`` their texts.
    """

    symbols: np.ndarray
    held: np.ndarray
    owner: np.ndarray
    rare: np.ndarray
    rare_owner: np.ndarray
    words: pa.Array

    def before(self) -> np.ndarray:
        """The symbol before each token; a text starts as if another had just ended."""
        return np.concatenate([[0], self.symbols[:-1]])


def tokens_of(texts: pa.Array, vocabulary: Vocabulary) -> Tokens:
    words = words_of(pc.ascii_lower(texts))
    place, symbol = vocabulary.numbered(words.vocabulary)
    owner = words.owners()
    n = len(texts)
    at = np.arange(len(words.codes)) + owner
    symbols, held = np.zeros(len(at) + n, dtype=np.int64), np.full(len(at) + n, -2, dtype=np.int64)
    symbols[at], held[at] = symbol[words.codes], place[words.codes]
    rare = place[words.codes] < 0
    return Tokens(symbols, held, np.repeat(np.arange(n), words.counts + 1), words.codes[rare], owner[rare], words.vocabulary)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all rows of the one text column; ``END`` counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = as_text(batch.column(0))
            for a, b in slices(whole):
                found = words_of(pc.ascii_lower(whole[a:b]))
                n = np.bincount(found.codes, minlength=len(found.vocabulary))
                some = np.flatnonzero(n)
                words = found.vocabulary.take(pa.array(some)).cast(pa.string())
                yield pa.record_batch({"word": words, "ending": pa.array(ending_groups(words).astype(np.int32)), "n": pa.array(n[some])})
                yield pa.record_batch({"word": pa.array([END]), "ending": pa.array([-1], pa.int32()), "n": pa.array([b - a])})

    counted = texts.mapInArrow(count, "word string, ending int, n long")
    return counted.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> Vocabulary:
    """The vocabulary of a ``word_counts`` table."""
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    by_ending = dict(zip(sums["ending"], zip(sums["n"], sums["words"])))
    ends = int(by_ending.get(-1, (0, 0))[0])
    total = int(sums["n"].sum())
    frequent = counts.where((F.col("word") != END) & (F.col("n") * HELD_WORDS >= total)).toPandas()
    top = frequent.sort_values(["n", "word"], ascending=[False, True])
    words, n = pa.array(top["word"].tolist(), pa.large_string()), top["n"].to_numpy(dtype=np.int64)
    own = n[:OWN_SYMBOLS]
    endings = ending_groups(words[:OWN_SYMBOLS])
    group = np.array([by_ending.get(i, (0, 0)) for i in range(ENDING_GROUPS)], dtype=np.float64)
    # One more word for all that the training texts lack.
    mass = (group[:, 0] - np.bincount(endings, own, ENDING_GROUPS)
            + SMOOTHING * (group[:, 1] - np.bincount(endings, minlength=ENDING_GROUPS) + 1))
    shares = np.ones(SYMBOLS)
    shares[0], shares[1:1 + len(own)], shares[1 + OWN_SYMBOLS:] = ends + SMOOTHING, own + SMOOTHING, mass
    return Vocabulary(words, n, ends, total, int(sums["words"].sum()), shares)


def followers(texts: DataFrame, vocabulary) -> np.ndarray:
    """How often each symbol follows each other one, over all rows of the one text column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SYMBOLS * SYMBOLS, dtype=np.int64)
        for batch in batches:
            whole = as_text(batch.column(0))
            for a, b in slices(whole):
                tokens = tokens_of(whole[a:b], vocabulary.value)
                seen += np.bincount(tokens.before() * SYMBOLS + tokens.symbols, minlength=len(seen))
        some = np.flatnonzero(seen)
        yield pa.record_batch({"pair": pa.array(some.astype(np.int32)), "n": pa.array(seen[some])})

    found = texts.mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(SYMBOLS * SYMBOLS)
    table[found["pair"].to_numpy(dtype=np.int64)] = found["n"]
    return table.reshape(SYMBOLS, SYMBOLS)


def fitted(pairs: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 0) -> np.ndarray:
    """log10 probability of each symbol (column) after each other one (row), from counts of pairs.

    Every pair of the corpus stands against ``NOISE_TOKENS`` pairs with a random second token, drawn
    by frequency.  The model's score, less the log-odds of noise, tells them apart.
    """
    m = len(pairs)
    rng = np.random.default_rng(seed)
    frequency = pairs.sum(0) + 1.0
    noise = np.log(frequency / frequency.sum()).astype(np.float32)
    total = max(pairs.sum(), 1.0)
    real = (pairs / total).astype(np.float32)
    false = (NOISE_TOKENS * pairs.sum(1, keepdims=True) / total * np.exp(noise)).astype(np.float32)
    odds = noise + np.float32(np.log(NOISE_TOKENS))
    weights = [rng.normal(0, 0.1, (m, DIMENSIONS)).astype(np.float32), rng.normal(0, 0.1, (m, DIMENSIONS)).astype(np.float32),
               noise.copy()]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        before, after, bias = weights
        is_real = 1 / (1 + np.exp(np.clip(odds - before @ after.T - bias, -30, 30)))
        slope = real * (1 - is_real) - false * is_real
        rate = LEARNING_RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, mean, square in zip(weights, (slope @ after, slope.T @ before, slope.sum(0)), means, squares):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    scores = (weights[0] @ weights[1].T + weights[2]).astype(np.float64)
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


@dataclass
class LanguageModel:
    """Log10 probabilities of symbols, the vocabulary, and the table of all word counts."""

    table: np.ndarray
    vocabulary: Vocabulary
    counts: DataFrame


def train(texts: DataFrame, text: str) -> LanguageModel:
    """A model of all texts in column ``text``; null texts count as empty ones."""
    texts = texts.select(text)
    counts = stored(word_counts(texts), "word-counts")
    vocabulary = frequent_words(counts)
    pairs = followers(texts, texts.sparkSession.sparkContext.broadcast(vocabulary))
    return LanguageModel(fitted(pairs), vocabulary, counts)


def text_scores(vocabulary: Vocabulary, table: np.ndarray, texts: pa.Array) -> dict[str, pa.Array]:
    """Per text: tokens, those known by the held words, log sums without rare words, and these."""
    tokens, n = tokens_of(texts, vocabulary), len(texts)
    # Rare words (-1) follow by a join; ends (-2) come last here.
    logs = np.log10(np.append(vocabulary.counts, vocabulary.ends) + SMOOTHING)
    count_log = np.where(tokens.held == -1, 0.0, logs[np.where(tokens.held == -2, -1, tokens.held)])
    in_symbol = count_log - np.log10(vocabulary.shares)[tokens.symbols]
    known = (tokens.held >= 0) | ((tokens.held == -2) & (vocabulary.ends > 0))
    distinct = max(len(tokens.words), 1)
    rare, times = np.unique(tokens.rare_owner * distinct + tokens.rare, return_counts=True)
    starts = np.searchsorted(rare // distinct, np.arange(n + 1)).astype(np.int32)
    words = tokens.words.take(pa.array(rare % distinct)).cast(pa.string())
    return {
        "n_tokens": pa.array(np.bincount(tokens.owner, minlength=n)),
        "n_held": pa.array(np.bincount(tokens.owner, known, n).astype(np.int64)),
        "count_log": pa.array(np.bincount(tokens.owner, count_log, n)),
        "model_log": pa.array(np.bincount(tokens.owner, table[tokens.before(), tokens.symbols] + in_symbol, n)),
        "rare": pa.ListArray.from_arrays(pa.array(starts), pa.StructArray.from_arrays(
            [words, pa.array(times)], names=["word", "n"])),
    }


SCORED = "row long, n_tokens long, n_held long, count_log double, model_log double, rare array<struct<word: string, n: long>>"


def scored(texts: DataFrame, key: Column, text: Column, model: LanguageModel) -> DataFrame:
    """(key, n_tokens, n_known, base_score, score) for every row of ``texts``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of its words by
    their smoothed frequencies alone, and ``n_known`` counts the tokens that the training texts
    have.  Null texts count as empty ones, which consist of an end; repeated rows and keys are
    scored each on their own, and an empty table gives an empty result.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast((model.vocabulary, model.table))
    rows = texts.select(key.alias("key"), text.alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, table = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            whole = as_text(batch.column(1))
            for a, b in slices(whole):
                yield pa.record_batch({"key": batch.column(0)[a:b], "row": pa.array(np.arange(row, row + b - a)),
                                       **text_scores(vocabulary, table, whole[a:b])})
                row += b - a

    kind = rows.schema["key"].dataType.simpleString()
    found = stored(rows.mapInArrow(score, f"key {kind}, {SCORED}"), "scored-texts")
    rare = found.select("row", F.explode("rare").alias("r")).select("row", "r.*")
    counts = model.counts.select("word", F.col("n").alias("count"))
    rare = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("rare_log"),
        F.sum(F.when(F.col("count").isNotNull(), F.col("n"))).alias("n_rare"))
    mass = float(np.log10(model.vocabulary.total + SMOOTHING * (model.vocabulary.distinct + 1)))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return found.drop("rare").join(rare, "row", "left").select(
        "key", "n_tokens", (F.col("n_held") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("count_log") + rare_log - F.col("n_tokens") * mass).alias("base_score"),
        (F.col("model_log") + rare_log).alias("score"))
