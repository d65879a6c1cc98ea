"""Periodic runs, term fingerprints and prefix tries.  All texts and turns are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.brute import WORD, trie_nodes, without_repeats, word_runs
from tests.llm.rows import documents, invented
from wardstats.llm import periodic_runs, prefix_trie, term_fingerprints


def looping(seed=2, count=250):
    """Word lists with planted loops, some of them broken, nested or over few words."""
    rng = random.Random(seed)
    for _ in range(count):
        n = rng.randint(1, 220)
        words = [f"w{rng.randrange(rng.choice([2, 60]))}" for _ in range(n)]
        for _ in range(rng.randint(0, 3)):
            first = rng.randrange(n)
            period = rng.randint(1, max(1, (n - first) // 3))
            for i in range(first + period, min(n, first + rng.randint(1, n))):
                words[i] = words[i - period]
            if rng.random() < 0.3:
                words[rng.randrange(n)] = "odd"
        yield words


def test_runs_equal_a_search_through_all_periods(spark):
    texts = [(i, " \n".join(words)) for i, words in enumerate(looping())]
    texts += [(900, None), (901, ""), (902, " \t\n"), (None, "a " * 30), (903, "b " * 200_000), (904, "日本 é " * 12), texts[0]]
    found = periodic_runs.collapse_runs(documents(spark, texts).repartition(3)).collect()
    assert len(found) == len(texts)
    by_id, runs = {r["doc_id"]: r for r in found}, 0
    for i, text in texts:
        words, row = WORD.findall(text or ""), by_id[i]
        assert row["n_words"] == len(words)
        if i == 903:
            assert [tuple(r) for r in row["runs"]] == [(0, 200_000, 1)] and row["collapsed"] == "b"
            continue
        expected = word_runs(words)
        runs += len(expected)
        assert [tuple(r) for r in row["runs"]] == expected
        assert row["collapsed"] == without_repeats(words, expected)
    assert runs > 100


def test_edited_copies_stay_alike_and_other_texts_do_not(spark):
    rng = random.Random(4)
    vocabulary = [f"term{i}" for i in range(8000)]
    texts = [(i, "the " + " ".join(rng.choices(vocabulary, k=rng.choice([60, 300, 900])))) for i in range(60)]
    edited = [(100 + i, text[:len(text) * 4 // 5] + texts[(i + 1) % 60][1][:len(text) // 5]) for i, text in texts]
    odd = [(200, None), (201, ""), (202, "the"), (203, "unheard"), (None, texts[0][1]), texts[1], (204, texts[1][1])]
    lexicon = term_fingerprints.fit_lexicon(documents(spark, texts), max_share=0.2)
    rows = documents(spark, texts + edited + odd)
    prints = {}
    for r in term_fingerprints.fingerprint_texts(rows, lexicon).collect():
        assert prints.setdefault(r["doc_id"], r["fingerprint"]) == r["fingerprint"]
    assert len(prints) == len(texts) + len(edited) + 6
    assert prints[None] == prints[0] and prints[204] == prints[1] and prints[200] == prints[201]
    assert prints[202] != prints[203]
    pairs = spark.createDataFrame([(prints[i], prints[100 + i], prints[(i + 1) % 60]) for i in range(60)], "a string, b string, c string")
    near, far = zip(*pairs.select(term_fingerprints.likeness(F.col("a"), F.col("b")),
                                  term_fingerprints.likeness(F.col("a"), F.col("c"))).collect())
    assert sum(near) / 60 > 0.4 and max(far) < 0.3


def test_lexicon_holds_terms_of_the_band(spark):
    rows = invented(80)
    counts = Counter(w for _, text in rows for w in set((text or "").lower().split()))
    counts = {w: n for w, n in counts.items() if w.isascii() and w.isalnum()}
    expected = [w for w, n in counts.items() if 3 <= n <= 0.1 * len(rows)]
    lexicon = term_fingerprints.fit_lexicon(documents(spark, rows))
    words = spark.createDataFrame([(w,) for w in counts], "w string").select("w", F.xxhash64("w").alias("term"))
    assert sorted(r["w"] for r in words.join(lexicon, "term").collect()) == sorted(expected) != []


def test_trie_equals_a_walk_through_all_prefixes(spark):
    rng = random.Random(6)
    texts = ["", "a", "bb", "ccc"]
    rows, turns = [], defaultdict(list)
    for i in range(120):
        for t in range(rng.randint(0, 6)):
            turn = (rng.choice(["user", "assistant"]), rng.choice(texts) if t < 3 or rng.random() < 0.5 else f"only {i} {t}")
            turns[i].append(turn)
            rows.append((i, t if t else None, turn[0], turn[1] or None, "extra"))
    rows += [(i + 500, t, role, text, "copy") for i, t, role, text, _ in rows]
    for i in list(turns):
        turns[i + 500] = turns[i]
    rows.append((None, 1, "user", "no conversation", ""))
    ids = range(130)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, a string").repartition(5)
    trie = prefix_trie.build_trie(frame, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    ends = defaultdict(list)
    for r in trie.ends.collect():
        ends[r["conv_id"], r["depth"]].append(r["member"])
    columns = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = trie.nodes.collect()
    found = {(r["conv_id"], r["depth"]): (*[r[c] for c in columns], sorted(ends[r["conv_id"], r["depth"]])) for r in nodes}
    assert len(found) == len(nodes)
    assert found == trie_nodes({**{i: [] for i in ids}, **turns})


@pytest.mark.parametrize("rows", [0, 3])
def test_empty_tables(spark, rows):
    blank = documents(spark, [(i, None) for i in range(rows)])
    assert periodic_runs.collapse_runs(blank).count() == rows
    prints = term_fingerprints.fingerprint_texts(blank, term_fingerprints.fit_lexicon(blank))
    assert prints.count() == rows and prints.distinct().count() == rows
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.build_trie(none).nodes.count() == 0
