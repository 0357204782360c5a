"""The language model against counts and products worked out by hand.  The texts are made up."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverset.llm import neural_lm
from coverset.llm.neural_lm import END, fitted, scored, train

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    "The cat sat. The cat ran.", "the dog sat", "le chat dort le chat", None, "", " \n ", "The the THE", "le chien dort",
    "É é x " * 40, "the cat sat on the dog",
]
SEEN = 8


def tokens(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")] + [END]


@pytest.fixture(scope="module", params=[neural_lm.HELD_WORDS, 3])
def result(spark, request):
    """Scores of all texts by a model of the first ones, with many and with few held words."""
    held, neural_lm.HELD_WORDS = neural_lm.HELD_WORDS, request.param
    try:
        rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, word string")
        model = train(rows.where(F.col("doc_id") < SEEN), "text")
        yield model, {r["key"]: r for r in scored(rows, F.col("doc_id"), F.col("text"), model).collect()}
    finally:
        neural_lm.HELD_WORDS = held


def test_base_scores_follow_from_counts(result):
    _, rows = result
    seen = Counter(w for t in TEXTS[:SEEN] for w in tokens(t))
    mass = sum(seen.values()) + 0.1 * (len(seen) + 1)
    for i, text in enumerate(TEXTS):
        words = tokens(text)
        assert rows[i]["n_tokens"] == len(words)
        assert rows[i]["n_known"] == sum(w in seen for w in words)
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10((seen[w] + 0.1) / mass) for w in words))


def test_words_after_any_token_have_probability_one_together(result):
    model, _ = result
    vocabulary = model.vocabulary
    counts = {r["word"]: r["n"] for r in model.counts.collect() if r["word"] != END}
    import pyarrow as pa

    words = pa.array(list(counts), pa.large_string())
    _, symbols = vocabulary.numbered(words)
    within = (np.array(list(counts.values())) + 0.1) / vocabulary.shares[symbols]
    table = 10 ** model.table
    assert table.sum(1) == pytest.approx(np.ones(len(table)))
    own = len(vocabulary.words[:neural_lm.OWN_SYMBOLS])
    groups = np.arange(1 + neural_lm.OWN_SYMBOLS, neural_lm.SYMBOLS)
    # Known words, the one unknown word of each ending group, the end, and symbols without a word.
    known = table[5][symbols] @ within
    unknown = (table[5][groups] * 0.1 / vocabulary.shares[groups]).sum()
    assert known + unknown + table[5][0] + table[5][1 + own:1 + neural_lm.OWN_SYMBOLS].sum() == pytest.approx(1)


def test_scores_add_up_token_by_token(result):
    model, rows = result
    import pyarrow as pa

    counts = {r["word"]: r["n"] for r in model.counts.collect()}
    for i, text in enumerate(TEXTS):
        before, total = 0, 0.0
        for word in tokens(text):
            symbol = 0 if word == END else int(model.vocabulary.numbered(pa.array([word], pa.large_string()))[1][0])
            total += model.table[before, symbol] + math.log10((counts.get(word, 0) + 0.1) / model.vocabulary.shares[symbol])
            before = symbol
        assert rows[i]["score"] == pytest.approx(total)


def test_fitted_probabilities_come_near_the_counted_shares():
    rng = np.random.default_rng(0)
    true = rng.dirichlet(np.full(12, 0.5), 12)
    table = 10 ** fitted(np.round(1e5 * true), steps=600)
    assert np.abs(table - true).max() < 0.03


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert scored(rows, F.col("doc_id"), F.col("text"), train(rows, "text")).count() == 0
