"""Operators on documents against brute force.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents, invented
from wardstats.llm import (
    exact_copies, jobs, licenses, quality_rules, repeated_spans, similar_sets, suffix_tree, toxicity, word_pieces)
from wardstats.llm.text_blocks import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return documents(spark, rows).repartition(3).cache()


def test_exact_copies_keep_the_largest_id(docs, rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    found = exact_copies.find_copies(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_digest[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_blocks_tell_texts_apart_at_every_level(spark):
    texts = [(i, "ab" * n + tail) for i, (n, tail) in enumerate(
        (n, tail) for n in (0, 1, 4, 5, 8, 9, 40) for tail in ("", "x", "y"))]
    named = exact_copies.name_texts(documents(spark, texts + texts), block_bytes=8).collect()
    assert len({(r.level, r.name) for r in named}) == len({t for _, t in texts}) == len(named)
    assert {r.rows for r in named} == {2}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_groups_match_all_pairs(docs, rows, width, percent):
    sets = {}
    for i, text in rows:
        if i is not None:
            w = WORD.findall((text or "").lower())
            sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = similar_sets.similar_groups(docs, words=width, percent=percent).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.component_id == (None if r.doc_id is None else group[r.doc_id])
        assert r.doc_id is None or r.n_shingles == len(sets[r.doc_id])
    kept = similar_sets.keep_one_per_group(docs, words=width, percent=percent)
    assert {r.doc_id for r in kept.collect()} == set(group.values()) | {None}


def test_texts_that_only_share_passages_are_not_compared_in_full(spark, monkeypatch):
    left_apart, link_rest = [], similar_sets._link_rest

    def count(judged, spelled, percent):
        left_apart.append(judged.where("open").count())
        return link_rest(judged, spelled, percent)

    monkeypatch.setattr(similar_sets, "_link_rest", count)
    # Each text is made up of 60 words of its own and a passage that it shares with nine others.
    texts = [(i, " ".join([f"own{i}x{k}" for k in range(60)] + [f"passage{i // 10}x{k}" for k in range(40)]))
             for i in range(80)]
    found = similar_sets.similar_groups(documents(spark, texts)).collect()
    assert {r.component_id for r in found} == set(range(80)) and left_apart == [0]


def test_pairs_of_variants_grow_with_their_number(spark):
    def pairs(count):
        met = spark.range(count).selectExpr("7L AS piece", "id AS hub", "64 AS bytes")
        return similar_sets._pairs(similar_sets._meetings(met)).count()

    assert pairs(10) == 45
    assert pairs(300) <= 300 * similar_sets.FEW_HUBS / 2


@pytest.mark.parametrize("few, block", [(1, 1 << 20), (1, 200), (3, 600)])
def test_variants_that_meet_in_crowds_lose_no_link(spark, monkeypatch, few, block):
    monkeypatch.setattr(similar_sets, "FEW_HUBS", few)
    monkeypatch.setattr(similar_sets, "BLOCK_BYTES", block)
    rng = random.Random(3)
    texts = []
    for i in range(60):
        # Made-up variants of one text: most are far apart, every third one has a near copy.
        words = [f"w{k}" if rng.random() < 0.93 else f"v{i}x{k}" for k in range(150)]
        texts.append((i, " ".join(words)))
        if i % 3 == 0:
            texts.append((100 + i, " ".join(words[:-2] + ["other", "end"])))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(146)} for i, t in texts}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = {r.doc_id: r.component_id for r in similar_sets.similar_groups(documents(spark, texts)).collect()}
    assert found == group and len(set(group.values())) > 30


@pytest.mark.parametrize("block", [200, 1000])
def test_chains_of_similar_texts_hold_across_comparison_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", block)
    # Each text is similar to its neighbours, but not to those further along.
    chain = [(i, " ".join(f"w{k}" for k in range(3 * i, 3 * i + 100))) for i in range(40)]
    apart = [(100 + i, " ".join(f"w{k}" for k in range(200 * i, 200 * i + 60))) for i in range(3)]
    found = similar_sets.similar_groups(documents(spark, chain + apart), words=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i < 40 else i for i, _ in chain + apart}


@pytest.mark.parametrize("length", [16, 21, 50])
def test_repeats_match_brute_force(spark, rows, length):
    rows = [(i, t) for i, t in dict(r for r in rows if r[0] is not None).items()]
    rows += [(5000, "z" * 200), (5001, "z" * 60 + "é" * 30), (5002, "Z" * 49)]
    # A passage met in full, then by its two ends in different documents, then in a long text.
    passage = "".join(chr(97 + k * k % 23) + chr(65 + k % 19) for k in range(60))
    rows += [(6000, passage[:70]), (6001, passage[40:]), (6002, "?" + passage + "!"), (6003, (passage + " - ") * 300)]
    first = {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            first.setdefault(data[k:k + length], i)
    found = {r.doc_id: r for r in repeated_spans.remove_repeats(documents(spark, rows), length=length).collect()}
    for i, text in rows:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - length + 1):
            if first[data[k:k + length]] < i:
                gone.update(range(k, k + length))
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        assert (found[i].n_bytes, found[i].n_removed, bytes(found[i].kept)) == (len(data), len(gone), kept)
        assert found[i].n_spans == sum(k - 1 not in gone for k in gone)


@pytest.mark.parametrize("length", [16, 21, 50])
def test_every_string_is_compared_around_one_gram_only(rows, length):
    texts = [(t or "").encode() for _, t in rows] + [b"z" * 200, b"ab" * 60, b""]
    places = {}
    for block in text_blocks(iter([pa.record_batch({"text": pa.array(texts, pa.binary())})]), size=5000):
        seen = Counter()
        for text, place, start, end in zip(*(part.tolist() for part in repeated_spans.anchors(block, length))):
            assert block.offsets[text] <= start <= place and place + 16 <= end <= block.offsets[text + 1]
            for k in range(start, end - length + 1):
                seen[k] += 1
                assert places.setdefault(block.data[k:k + length].tobytes(), place - k) == place - k
        strings = [k for low, high in zip(block.offsets, block.offsets[1:]) for k in range(low, high - length + 1)]
        assert seen == Counter(strings)


def test_a_common_passage_does_not_pile_up_under_one_key(spark):
    passage = "".join(random.Random(5).choices("abcdefgh", k=300))
    texts = spark.createDataFrame([(i, i, passage) for i in range(200)], "id long, row long, text string").coalesce(1)
    keys = repeated_spans._grams(texts, 50).groupBy("key").agg(F.count("id").alias("n"), F.min("spot").alias("spot"))
    assert keys.agg(F.max("n")).first()[0] == 1 and keys.where("spot >= 0").count() < 40


def test_statistics_and_monotone_scores(spark, rows):
    # Lines that repeat, brackets and other symbols, made up to trip the counts.
    rows = rows + [(4000, "see [1] and [2] # x"), (4001, "a b\n \na b\n\na b \na b"), (4002, "x y z " * 40), (4003, "|<>|\n|<>|")]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int("changed" not in (t or ""))) for i, t in rows], "doc_id long, quality int")
    model = quality_rules.fit_quality(docs, labels)
    found = quality_rules.judge_quality(docs, model).collect()
    assert len(found) == len(rows)
    expected = Counter()
    for i, text in rows:
        w = WORD.findall(text or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
        failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
        expected[i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                 sum(lines.values()) - len(lines), len(covered), failed] += 1
    assert expected == Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                                r.base_failed) for r in found)
    assert not any(r.kept and r.base_failed for r in found)
    assert quality_rules.keep_good(docs, model).count() == sum(r.kept for r in found)


def test_no_labels_keep_every_document_that_passes_the_rules(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    found = quality_rules.judge_quality(docs, quality_rules.fit_quality(docs, none))
    assert found.where("kept = base_failed").count() == 0


def test_word_counts_and_scores(docs, rows):
    found = suffix_tree.score_texts(docs, F.col("id") % 2 == 0).collect()
    assert len(found) == len(rows) and all(r.score < 0 and r.base_score < 0 for r in found)
    words = lambda text: WORD.findall((text or "").lower()) + ["\n"]
    seen = Counter(w for i, t in rows if i is not None and i % 2 == 0 for w in words(t))
    texts = {(i, len(words(t)), sum(w in seen for w in words(t))) for i, t in rows}
    assert {(r.doc_id, r.n_tokens, r.n_known) for r in found} == texts
    assert {r.train_tokens for r in found} == {sum(seen.values())}


def test_counting_a_large_corpus_takes_bounded_memory():
    counter, found = suffix_tree._Counter(0), Counter()
    parts = [np.arange(i * 200_000, i * 200_000 + 400_000) for i in range(30)]
    tracemalloc.start()
    peak, rows = 0, 0
    for part in parts + [None]:
        for batch in counter.flush() if part is None else counter.add(part):
            rows = max(rows, batch.num_rows)
            found.update(batch=1, n=int(batch["n"].to_numpy().sum()), key=int((batch["key"].to_numpy() * batch["n"].to_numpy()).sum()))
        peak = max(peak, tracemalloc.get_traced_memory()[1])
    tracemalloc.stop()
    assert (found["n"], found["key"]) == (sum(map(len, parts)), sum(int(p.sum()) for p in parts))
    assert rows <= 100_000 and peak < 200e6


def test_toxic_words_are_learned_from_confirmed_texts(spark):
    # "vile" marks the toxic texts made up here; half of them carry no label.
    texts = [(i, f"word{i % 7} other{i % 11} " + ("vile" if i % 5 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 400, 2)], "doc_id long, toxic int")
    docs = documents(spark, texts + [(900, None), (None, "vile")])
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert {r.doc_id for r in scored if r.predicted} == {i for i in range(0, 400, 5)} | {None}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_held_out_clean_documents_score_low(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    held = jobs.document_toxicity(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    assert held.where("toxic = 0 and score >= 0.3").count() == 0
    toxic, clean = (held.where(f"toxic = {t}").agg(F.avg("score")).first()[0] for t in (1, 0))
    assert toxic > 3 * clean


def test_licenses(spark):
    texts = {1: "Under the MIT License.", 2: "Licensed under the Apache License, Version 2.0", 3: None,
             4: "GNU Lesser General Public License v3.0 applies", 5: "permit licensee", 6: "SPDX-License-Identifier: ISC",
             7: "see https://creativecommons.org/licenses/by-nc/4.0/ and CC BY-SA 4.0"}
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, list(texts.items()))).collect()}
    labels = {i: [x.label for x in r.licenses] for i, r in found.items()}
    assert labels == {1: ["mit"], 2: ["apache-2.0"], 3: [], 4: ["lgpl-3.0"], 5: [], 6: ["isc"], 7: ["cc-by-nc", "cc-by-sa"]}
    assert [(p.word, p.label) for p in found[4].phrases] == [(2, "gpl")]
    assert len(licenses.rules()) > 200


def shortest(pattern):
    """The alternatives of a licence name's pattern as plain text, without optional parts."""
    while "(" in pattern:
        pattern = re.sub(r"\([^()]*\)\?", "", pattern)
        pattern = re.sub(r"\(([^()|]*)[^()]*\)(?!\?)", r"\1", pattern)
    plain = re.sub(r" \?|\[- ]", " ", pattern.replace(r"\S+", "x").replace(r"\.", "."))
    return re.sub(r"\[(.)[^]]*\]", r"\1", plain.replace(" ?", " ")).replace("?", "").split("|")


@pytest.mark.parametrize("line", licenses.LICENSES.strip().splitlines()[:-1])
def test_licenses_are_found_across_line_breaks(line):
    tag, _, name, _ = line.split("; ")
    for text in shortest(name):
        assert tag in [rule.label for *_, rule in licenses.detect("\n".join(text.split()).encode())], text


def test_rights_reserved_across_a_line_break_and_bare_hosts():
    found = licenses.detect(b"all rights\n  reserved, see unlicense.org")
    assert [rule.label for *_, rule in found] == ["proprietary", "unlicense"]


def test_pieces_restore_every_text(docs, rows):
    vocabulary = word_pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = word_pieces.decode_pieces(word_pieces.encode_texts(docs, vocabulary), vocabulary)
    key = lambda row: (str(row[0]), row[1])
    assert sorted(((r.doc_id, r.text) for r in decoded.collect()), key=key) == sorted(
        ((i, t or "") for i, t in rows), key=key)


@pytest.mark.parametrize("text", [" " * 37 + "if x:\n" + " " * 16 + "y", "https://" + "abcabd/" * 40, "日本語の文" * 30, ""])
def test_pieces_are_the_best_path_over_the_whole_text(text):
    pieces = [bytes([i]) for i in range(256)] + [
        p.encode() for p in ("  ", "    ", " " * 16, " if", "abc", "cab", "d/abc", "/ab", "日本", "本語の", "文日", "\n  ")]
    scores = [-20.0] * 256 + [-2.0 - 0.37 * i for i in range(len(pieces) - 256)]
    vocabulary = word_pieces.Vocabulary(pieces, scores, list(range(256)))
    data = text.encode()
    best = [0.0]
    for end in range(1, len(data) + 1):
        best.append(max(best[end - len(p)] + s for p, s in zip(pieces, scores) if data[:end].endswith(p)))
    block, = text_blocks(iter([pa.record_batch({"text": [b" x", data]})]))
    found, bounds = word_pieces.Lattice(vocabulary).encode(block)
    found = found[bounds[1]:bounds[2]]
    assert b"".join(pieces[i] for i in found) == data
    assert sum(scores[i] for i in found) == pytest.approx(best[-1])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert exact_copies.find_copies(none).count() == 0
    assert similar_sets.similar_groups(none).count() == 0
    assert repeated_spans.remove_repeats(none).count() == 0
    assert suffix_tree.score_texts(none, F.lit(True)).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).count() == 0
    assert quality_rules.judge_quality(none, quality_rules.fit_quality(none, labels)).count() == 0
