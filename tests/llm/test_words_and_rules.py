"""Brute-force checks of quality rules, languages, sharding and token counts on made-up rows."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coverset.llm.languages import learn_profiles, predicted_language
from coverset.llm.packing import hilbert_keys, packed
from coverset.llm.quality import COUNTS, base_failed, passes, quality_figures
from coverset.llm.sharding import rendezvous_shard, sharded
from coverset.llm.token_counts import length_histogram, length_quantile, truncated_totals, with_suffix_sums
from coverset.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCE = "one two three four five six seven eight nine ten "
# Made up for the tests: empty, blank, repeated, very long and non-Latin texts.
TEXTS = [None, "", " \n\t", "a", SENTENCE * 3, SENTENCE + "x y z " + SENTENCE + "tail " * 5, "a " * 500, "#$ é ü\n\n#$ é ü\nb",
         "Ünï code\x0bword 你好 \U0001F600", " ".join(f"w{i}" for i in range(30000)), "dup", "dup"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i if i != 3 else None, t, "en", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int").repartition(3)


def repeated_spans(words, least=5):
    """(covered words, longest passage) of passages of at least ``least`` words found twice."""
    n, inside, longest = len(words), set(), 0
    for i in range(n):
        for j in range(i + 1, n):
            size = 0
            while j + size < n and words[i + size] == words[j + size]:
                size += 1
            if size >= least:
                longest = max(longest, size)
                inside.update(range(i, i + size), range(j, j + size))
    return len(inside), longest


def test_quality_figures(documents):
    got = documents.select("doc_id", "text", quality_figures(F.col("text")).alias("f")).collect()
    assert len(got) == len(TEXTS)
    for row in got:
        text = row["text"] or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert [row["f"][c] for c in COUNTS[:4]] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines))]
        if len(words) < 1000:
            windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
            inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
            assert row["f"]["n_repeat_words"] == len(inside)
            assert (row["f"]["n_covered_words"], row["f"]["longest_repeat"]) == repeated_spans(words)
    kept = documents.where(passes(quality_figures(F.col("text")))).count()
    assert kept == 1  # only the very long text of distinct words


def test_short_repeats_decide(spark):
    # Made up for the test: each word seven times over, and a text with a single short repeat.
    stutter = " ".join(f"w{i // 7}" for i in range(140))
    prose = " ".join(f"w{i}" for i in range(100)) + " w1 w2 w3 w4 w5"
    rows = spark.createDataFrame([("stutter", stutter), ("prose", prose)], "name string, text string")
    f = quality_figures(F.col("text"))
    got = {r["name"]: r for r in rows.select("name", f.alias("f"), base_failed(f).alias("base"), passes(f).alias("kept")).collect()}
    assert [(got[x]["f"]["n_repeat_words"], got[x]["f"]["n_covered_words"], got[x]["f"]["longest_repeat"]) for x in ("stutter", "prose")] == [
        (0, 140, 6), (0, 10, 5)]
    assert not got["stutter"]["base"] and not got["stutter"]["kept"]
    assert got["prose"]["kept"]


def test_languages_on_held_out_words(spark):
    # Made-up words of two spellings.
    rng = np.random.default_rng(0)
    syllables = {"aa": ["ka", "ra", "ta", "ma"], "oo": ["ko", "ro", "to", "mo"]}
    rows = [(" ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(20)), lang) for lang in syllables for _ in range(40)]
    table = spark.createDataFrame(rows[:30] + rows[40:70] + [(None, "aa"), ("ka ko", None)], "text string, lang string")
    profiles = learn_profiles(table, "text", "lang")
    assert profiles.languages == ["aa", "oo"]
    test = spark.createDataFrame(rows[30:40] + rows[70:] + [(None, "und"), ("", "und"), ("12 ##", "und")], "text string, lang string")
    for row in test.select("lang", predicted_language(F.col("text"), profiles).alias("p")).collect():
        assert row["p"]["language"] == row["lang"]
        assert 0 <= row["p"]["score"] <= 1
    nothing = learn_profiles(table.where("false"), "text", "lang")
    assert test.select(predicted_language(F.col("text"), nothing)["language"]).distinct().collect()[0][0] == "und"


def test_shards_move_only_to_the_new_one(spark):
    ids = spark.range(6000).withColumn("shard", F.lit("replaced"))
    placed = sharded(ids.withColumnRenamed("shard", "other"), "id", [1.0, 1.0, 2.0]).toPandas()
    assert len(placed) == 6000
    for _, group in placed.groupby("shard"):
        assert sorted(group["slot"]) == list(range(len(group)))
    share = placed["shard"].value_counts(normalize=True)
    assert abs(share[2] - 0.5) < 0.03 and abs(share[0] - 0.25) < 0.03
    moved = ids.select(rendezvous_shard(F.col("id"), [1.0] * 3).alias("a"), rendezvous_shard(F.col("id"), [1.0] * 4).alias("b"))
    assert moved.where("a <> b and b <> 3").count() == 0
    assert sharded(spark.range(0), "id", [1.0]).count() == 0


def test_packing_gives_every_id_back(documents):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = packed(documents, "doc_id", "text", tokenizer_file(), length=64).toPandas()
    by_sequence = pieces.sort_values(["sequence_id", "offset"])
    for _, group in by_sequence.groupby("sequence_id"):
        assert list(group["offset"]) == [0, *np.cumsum(group["length"])[:-1]]
    filled = by_sequence.groupby("sequence_id")["length"].sum()
    assert (filled.iloc[:-1] == 64).all()
    whole = pieces[pieces["doc_id"].notna()].sort_values("start").groupby("doc_id")["ids"].agg(b"".join)
    for i, text in enumerate(TEXTS):
        if i != 3:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
            assert np.frombuffer(whole[i], "<u4").tolist() == ids
    assert packed(documents.where("false"), "doc_id", "text", tokenizer_file()).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_length_histogram_answers_every_limit(documents):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    lengths = np.array([len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in TEXTS])
    histogram = length_histogram(documents, "text", tokenizer_file())
    sums = with_suffix_sums(histogram)
    for row in sums.collect():
        limit = row["n_tokens"]
        assert row["documents_longer"] == (lengths > limit).sum()
        assert row["total_tokens"] == lengths[lengths <= limit].sum()
        assert row["truncated_tokens"] == np.minimum(lengths, limit).sum()
    got = {r["context"]: r["truncated_tokens"] for r in truncated_totals(histogram, [5, 77, 10**6]).collect()}
    assert got == {x: np.minimum(lengths, x).sum() for x in (5, 77, 10**6)}
    assert length_quantile(sums, 0.5).first()[0] == np.sort(lengths)[len(lengths) // 2 - 1]
    assert os.path.exists(tokenizer_file())
