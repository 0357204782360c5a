"""Near duplicates, fingerprints, URL filters, segmentations and preference pairs on made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from coverset.llm.fingerprints import containment, distinct_count, merged_by, resemblance, sketch
from coverset.llm import components
from coverset.llm.components import component_labels
from coverset.llm.near_duplicates import linked_to, near_duplicates
from coverset.llm.pieces import SPACE, PieceLattice
from coverset.llm.preferences import preference_turns
from coverset.llm.stages import keep_one_of_each_group
from coverset.llm.tokens import tokenizer_file
from coverset.llm.url_filters import Rule, filter_cascade, judged
from coverset.session import stored


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def groups(texts, size):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def made_up_texts():
    """An original, edited copies of it at all distances, exact copies, and odd rows."""
    rng = random.Random(3)
    original = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = {0: None, 1: "", 2: "One two", 3: "one  TWO", 4: " ".join(original), 5: " ".join(original).upper()}
    for i in range(6, 60):
        words = list(original)
        for _ in range(rng.randrange(1, 9)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    return texts


def test_near_duplicates_find_every_link(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, node int").repartition(4)
    got = {r["doc_id"]: r for r in near_duplicates(table, "doc_id", "text").collect()}
    want = groups(texts, 5)
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert all(r["kept"] == (want[i] == i) and r["n_shingles"] == len(shingles(texts[i], 5)) for i, r in got.items())
    kept = keep_one_of_each_group(spark, table.union(table.where("doc_id in (4, 7)")), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))
    assert near_duplicates(table.where("false"), "doc_id", "text").count() == 0


def test_every_row_is_a_document_of_its_own(spark):
    # Made-up texts: one id with two texts, one of them a copy of another document's, and copies without an id.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(1, a), (2, a), (2, b), (2, b), (3, c), (None, c), (None, d), (None, d)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = keep_one_of_each_group(spark, table, "")
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(1, a), (2, b), (3, c), (None, d)]


def test_links_join_groups_through_any_member():
    base = np.arange(100)
    sets = [base, base + 10, base + 20, np.arange(500, 520)]  # each overlaps the next by 90, the ends by 80
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    assert linked_to(np.concatenate(sets), offsets, 80).tolist() == [0, 0, 0, 3]
    assert linked_to(np.concatenate(sets), offsets, 90).tolist() == [0, 1, 2, 3]


def test_sketches_estimate_sets(spark):
    a, b = " ".join(f"a{i}" for i in range(2004)), " ".join(f"a{i}" for i in range(1000, 3004))
    rows = spark.createDataFrame([(a, b), (None, ""), ("x y", "x y"), ("one", "two")], "a string, b string")
    s = rows.select("*", sketch(F.col("a")).alias("sa"), sketch(F.col("b")).alias("sb"))
    got = s.select(resemblance(F.col("sa"), F.col("sb")), containment(F.col("sa"), F.col("sb")), distinct_count(F.col("sa"))).collect()
    assert abs(got[0][0] - 1 / 3) < 0.15 and abs(got[0][1] - 0.5) < 0.2 and abs(got[0][2] / 2000 - 1) < 0.35
    assert [tuple(r) for r in got[1:]] == [(1.0, 1.0, 0.0), (1.0, 1.0, 1.0), (0.0, 0.0, 1.0)]
    halves = spark.createDataFrame([(1, a), (1, b)], "g int, t string").select("g", sketch(F.col("t")).alias("s"))
    union = " ".join(f"a{i}" for i in range(3004))
    want = spark.createDataFrame([(union,)], "t string").select(sketch(F.col("t"))).first()[0]
    assert merged_by(halves, ["g"], "s").first()["s"] == want


def test_cascade_is_exact_for_all_keys(spark):
    keys = spark.range(5000).select(F.concat(F.lit("h/"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = filter_cascade(keys, "key", "listed")
    assert len(cascade) == 1 and len(cascade[0].levels) > 1
    urls = keys.select(F.concat(F.lit("http://"), "key", F.lit("?q")).alias("url"), "listed", F.lit("old").alias("path"), F.lit(1).alias("row"))
    rules = [Rule("allow", "b.example", "/"), Rule("block", "b.example", "/x")]
    assert judged(urls, "url", rules, cascade).where("(verdict = 'block') <> listed").count() == 0
    odd = spark.createDataFrame([(None,), ("no scheme",), ("http://A.B.example/xy#z",), ("http://b.example/y",), ("http://b.example",)], "url string")
    got = [tuple(r)[1:] for r in judged(odd, "url", rules, cascade).collect()]
    assert [r[:3] for r in got] == [("", "", None), ("", "", None), ("a.b.example", "/xy", "b.example/x"),
                                    ("b.example", "/y", "b.example/"), ("b.example", "", None)]
    assert [r[3] for r in got[2:4]] == ["block", "allow"]
    assert [c.levels for c in filter_cascade(keys.where("false"), "key", "listed")] == [[]]


def test_keys_beyond_one_cascade_are_dealt_into_parts(spark):
    keys = spark.range(3000).select(F.concat(F.lit("h/"), "id").alias("key"), (F.col("id") % 5 == 0).alias("listed"))
    cascades = filter_cascade(keys, "key", "listed", max_bytes=200)
    assert len(cascades) > 2 and all(sum(8 * len(level.words) for level in c.levels) < 300 for c in cascades)
    urls = keys.select(F.concat(F.lit("http://"), "key").alias("url"), "listed")
    got = judged(urls, "url", [], cascades)
    assert got.columns == ["url", "listed", "host", "path", "rule", "verdict"] and got.count() == 3000
    assert got.where("(verdict = 'block') <> listed").count() == 0


def all_segmentations(lattice, word):
    if not word:
        yield 0.0, ()
        return
    for j in range(1, len(word) + 1):
        if word[:j] in lattice.pieces:
            score, piece = lattice.pieces[word[:j]]
            for rest, ids in all_segmentations(lattice, word[j:]):
                yield score + rest, (piece, *ids)


def test_segmentations_are_the_best_of_all():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        lattice = PieceLattice(f.read())
    for text in ("the cat", "a  b", " x ", "hello you", "aaaa"):
        ids, ways = lattice.encode(text, 5)
        every = sorted(all_segmentations(lattice, SPACE + text.replace(" ", SPACE)), reverse=True)
        assert np.allclose([w[0] for w in ways], [e[0] for e in every[:5]])
        for score, changes in ways:
            own = list(ids)
            for start, length, new in reversed(changes):
                own[start:start + length] = new
            assert lattice.decode(own) == text
    assert lattice.encode("", 3) == ([], [(0.0, [])])
    assert lattice.decode(lattice.encode("née \U00020000\n\n1", 2)[0]) == "née \U00020000\n\n1"


def test_preference_pairs_share_their_prompt(spark):
    # Made-up conversations.
    schema = "pair long, turn long, role string, text string"
    shared = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", None)]
    chosen = spark.createDataFrame(shared + [(1, 3, "assistant", "yes"), (2, 0, "user", "same")], schema)
    rejected = spark.createDataFrame(shared + [(1, 3, "assistant", "no"), (2, 0, "user", "same"), (3, 0, "assistant", "alone")], schema)
    rows = preference_turns(chosen, rejected, "pair").orderBy("pair", "turn", "part").collect()
    assert [(r["pair"], r["part"], r["turn"]) for r in rows] == [
        (1, "prompt", 0), (1, "prompt", 1), (1, "prompt", 2), (1, "chosen", 3), (1, "rejected", 3), (2, "prompt", 0), (3, "rejected", 0)]
    assert [r["content"][r["train_from"]:r["train_to"]] for r in rows] == [
        "", "", "", "yes<|im_end|>", "no<|im_end|>", "", "alone<|im_end|>"]
    assert preference_turns(chosen.where("false"), rejected.where("false"), "pair").count() == 0


def test_long_chains_of_links_keep_small_estimates(spark):
    """A chain needs many rounds; what the planner believes of a round's size must not build up over them."""
    n = 2000
    links = spark.range(n - 1).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = component_labels(links)
    assert labels.groupBy("label").count().collect() == [(0, n)]
    assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 40


def test_tables_that_grow_with_the_corpus_are_not_broadcast(spark, monkeypatch):
    plans = []

    def noted(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, purpose)

    monkeypatch.setattr(components, "stored", noted)
    table = spark.createDataFrame(list(made_up_texts().items()), "doc_id long, text string")
    kept = keep_one_of_each_group(spark, table, "")
    plans.append(kept._jdf.queryExecution().executedPlan().toString())
    joins = [line for plan in plans for line in plan.splitlines() if "Join" in line]
    # The only small table is that of the families cut into blocks.
    assert len(joins) > 6 and all("SortMergeJoin" in line or "[family" in line for line in joins)


def test_long_chains_are_joined_in_few_rounds(spark, monkeypatch):
    rounds = []

    def counted(df, purpose):
        rounds.append(purpose)
        return stored(df, purpose)

    monkeypatch.setattr(components, "stored", counted)
    chain = random.Random(1).sample(range(300), 300)
    labels = component_labels(spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long"))
    assert labels.groupBy("label").count().collect() == [(0, 300)]
    assert len(rounds) < 14
