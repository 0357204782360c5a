"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to three letters, where
a word's edges count as a blank), most frequent first.  A text is given the same kind of list, and
its distance to a language is the sum, over the text's n-grams, of how far each lies out of place
in the language's list; an n-gram that the list lacks counts as the full length of the list.  The
nearest language wins (Cavnar and Trenkle, "N-gram-based text categorization", 1994).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverset.llm.batches import as_text, slices

PROFILE_LENGTH = 400
LETTER_BITS = 17
GRAM_BITS = 3 * LETTER_BITS
TEXTS_AT_ONCE = 1 << (63 - GRAM_BITS)
# Text bytes whose n-grams are sorted at a time; each takes about a hundred bytes of arrays meanwhile.
BYTES_AT_ONCE = 1 << 19
# Distinct n-grams that a training task gathers before it passes their counts on.
HELD_GRAMS = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """A code for every code point: 0 for anything but a letter, which is a blank in n-grams.

    Codes have 17 bits; the letters above them (rare ideographs) share codes.
    """
    points = range(sys.maxunicode + 1)
    letters = np.fromiter((chr(p).isalpha() for p in points), dtype=bool, count=len(points))
    return np.where(letters, np.maximum(np.arange(len(points)) & ((1 << LETTER_BITS) - 1), 1), 0)


def counted_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram, count) of all n-grams of a few texts, in order of text and n-gram."""
    texts = pc.utf8_lower(texts)
    joined = "".join(f"\n{text}\n" for text in texts.to_pylist())  # a blank on either side
    code = letter_codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    owner = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy(zero_copy_only=False) + 2)
    code = np.concatenate([[0], code, [0]])
    owner = np.concatenate([[0], owner, [len(texts) - 1]]) << GRAM_BITS
    first, middle, last = code[:-2], code[1:-1], code[2:]
    one, two, three = middle > 0, (middle > 0) | (last > 0), middle > 0
    grams = np.concatenate([
        (owner[1:-1] | middle)[one],
        (owner[1:-1] | (middle + 1 << LETTER_BITS) | last)[two],
        (owner[1:-1] | (first + 1 << 2 * LETTER_BITS) | (middle << LETTER_BITS) | last)[three],
    ])
    grams.sort()
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, np.int64)
    counts = np.diff(np.concatenate([starts, [len(grams)]]))
    grams = grams[starts]
    return grams >> GRAM_BITS, grams & ((1 << GRAM_BITS) - 1), counts


@dataclass
class Profiles:
    """Each language's n-gram ranks: ``ranks[i, j]`` is the rank of ``grams[j]`` in language i."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    length: int


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their summed counts."""
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def learn_profiles(labelled: DataFrame, text: str, language: str, length: int = PROFILE_LENGTH) -> Profiles:
    """Profiles of all languages in column ``language``, from all their texts.

    Rows without a language or a text are passed over, repeated rows count each time, and equally
    frequent n-grams are ordered by their code.  The profiles (``length`` n-grams for each
    language) are gathered on the driver; no text or table of counts is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[list, list]] = {}

        def passed_on():
            for name, (grams, counts) in held.items():
                distinct, totals = summed(grams, counts)
                yield pa.record_batch({"language": pa.array([name] * len(distinct), pa.string()),
                                       "gram": pa.array(distinct), "n": pa.array(totals)})
            held.clear()

        for batch in batches:
            for name in pc.unique(batch.column(1)).to_pylist():
                own = as_text(batch.column(0).filter(pc.equal(batch.column(1), name)))
                grams, counts = held.setdefault(name, ([], []))
                for a, b in slices(own, BYTES_AT_ONCE, TEXTS_AT_ONCE):
                    _, found, n = counted_grams(own[a:b])
                    for have, new in zip((grams, counts), summed([found], [n])):
                        have.append(new)
                if sum(map(len, grams)) > HELD_GRAMS:
                    distinct, totals = summed(grams, counts)
                    held[name] = ([distinct], [totals])
            if sum(len(x) for grams, _ in held.values() for x in grams) > HELD_GRAMS:
                yield from passed_on()
        yield from passed_on()

    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        text, F.col(language).cast("string"))
    counts = rows.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(
        F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram")) - 1
    top = counts.withColumn("rank", rank).where(F.col("rank") < length).select("language", "gram", "rank").toPandas()
    languages = sorted(top["language"].unique())
    grams = np.unique(top["gram"].to_numpy(dtype=np.int64))
    ranks = np.full((len(languages), len(grams) + 1), length, dtype=np.int64)
    ranks[np.searchsorted(languages, top["language"]), np.searchsorted(grams, top["gram"])] = top["rank"]
    return Profiles(languages, grams, ranks, length)


def nearest_languages(texts: pa.Array, profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
    """(position of the nearest language, likeness) per text; -1 and 0 for texts without letters."""
    n, length, known = len(texts), profiles.length, len(profiles.grams)
    owner, gram, count = counted_grams(texts)
    at = np.searchsorted(profiles.grams, gram)
    if known:
        at = np.where(profiles.grams[np.minimum(at, known - 1)] == gram, at, known)
    # Within a text: most frequent first, then those of the profiles in order, then all others.
    limit = (1 << 62 - 20 - 12) - 1
    ordered = np.sort(owner << 50 | (limit - np.minimum(count, limit)) << 20 | at)
    owner, at = ordered >> 50, ordered & ((1 << 20) - 1)
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    used = place < length
    owner, at, place = owner[used], at[used], place[used]
    if not len(profiles.languages):
        return np.full(n, -1), np.zeros(n)
    apart = np.stack([
        np.bincount(owner, np.where(ranks[at] < length, np.abs(ranks[at] - place), length), n)
        for ranks in profiles.ranks])
    most = np.bincount(owner, minlength=n) * length
    best = np.where(most > 0, apart.argmin(axis=0), -1)
    return best, np.where(most > 0, 1 - apart.min(axis=0) / np.maximum(most, 1), 0.0)


def predicted_language(text: Column, profiles: Profiles) -> Column:
    """A struct of ``language`` and ``score`` for each text.

    The score is 1 minus the distance over the largest possible one.  Null texts and texts without
    a letter have the language ``und`` and score 0; of equally near languages the first by name
    wins.
    """
    names = np.array([*profiles.languages, UNKNOWN], dtype=object)

    def predict(texts: pa.Array) -> pa.Array:
        texts = as_text(texts)
        found = [nearest_languages(texts[a:b], profiles) for a, b in slices(texts, BYTES_AT_ONCE, TEXTS_AT_ONCE)]
        best = np.concatenate([np.zeros(0, np.int64), *(x[0] for x in found)]).astype(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(np.concatenate([np.zeros(0), *(x[1] for x in found)]))],
            names=["language", "score"])

    return F.arrow_udf(predict, "language string, score double")(text)
