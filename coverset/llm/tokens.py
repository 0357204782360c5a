"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Where a tokenizer drops white space and never joins characters across it, a text's ids are the
ids of its words one after another.  Each distinct word of a batch is then encoded once, which
gives the same ids in a fraction of the time.  Other tokenizers encode every text whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from coverset.llm.batches import segment_sums, words_of

# Text bytes to encode at a time: the more, the fewer words are looked up again.
ENCODED_BYTES = 4 << 20
# Distinct words whose ids a task process remembers from batch to batch.
HELD_WORDS = 1 << 19
PROBE = "Over  the\tlazy-dog's\n\n 12,5 ÉTÉ "


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_tokenizer(spark: SparkSession, path: str):
    """The file's text as a broadcast variable (a few MB), so that executors need no such file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@lru_cache(maxsize=2)
def encoder(spec: str) -> TextEncoder:
    return TextEncoder(spec)


class TextEncoder:
    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(spec)
        parts = [i for w in PROBE.split() for i in self._encoded([w])[0]]
        self.by_words = parts == self._encoded([PROBE])[0].tolist()
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(sizes.sum())), sizes

    def _numbered(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of many words in a row, their sizes, which of those each of ``words`` is).

        New words are encoded, and remembered until ``HELD_WORDS`` are; frequent words come early.
        """
        numbers = np.array([self.known.get(w, -1) for w in words], dtype=np.int64)
        missing = np.flatnonzero(numbers < 0)
        new = [words[i] for i in missing]
        numbers[missing] = len(self.sizes) + np.arange(len(new))
        ids, sizes = self._encoded(new)
        ids, sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        if len(sizes) <= HELD_WORDS:
            self.known.update(zip(new, numbers[missing].tolist()))
            self.ids, self.sizes = ids, sizes
        return ids, sizes, numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, offsets of each text in them)."""
        if not self.by_words:
            ids, sizes = self._encoded(texts.to_pylist())
            return ids, np.concatenate([[0], np.cumsum(sizes)])
        words = words_of(texts)
        ids, each, numbers = self._numbered(words.vocabulary.to_pylist())
        numbers = numbers[words.codes]
        sizes = each[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        starts = (np.cumsum(each) - each)[numbers]
        return ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)], ends[words.offsets]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        if not self.by_words:
            return self._encoded(texts.to_pylist())[1]
        words = words_of(texts)
        _, each, numbers = self._numbered(words.vocabulary.to_pylist())
        return segment_sums(each[numbers][words.codes], words.offsets)
