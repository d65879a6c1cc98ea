"""The text jobs on tables of a folder, against brute force.  All texts are made up for the tests."""

import math
import re
import string
from collections import Counter
from zlib import crc32

import pytest

from tests.llm.rows import documents, invented
from wardstats.llm import jobs

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@pytest.fixture(scope="module")
def texts():
    """Texts by id: usual and odd ones, licence phrases in odd places, and one of 3 million characters."""
    found = {i: t for i, t in invented() if i is not None}
    return found | {
        5000: "MIT License, mit\nlicense! MIT-license", 5001: "permit license; the GNU General  Public\tLicense",
        5002: "Apache License Apache license mit", 5003: "ÉMIT License KK mit license",
        5004: "Alpha beta " * 270_000 + "MIT License", 5005: "mit", 5006: "MIT LICENSE" + "\n" * 5}


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    documents(spark, list(texts.items())).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("none"))
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    none.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_licence_phrases(spark, root, texts):
    found = {r.doc_id: r for r in jobs.document_licenses(spark, root).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at] == phrase.split()[0] and words[at:at + len(phrase.split())] == phrase.split()]
        starts, row = [at for at, _ in places], found[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places}))), i
        labels = row.labels.split(",") if row.labels else []
        assert labels == sorted(set(labels)) and {label for _, label in places} <= set(labels)
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(labels)


def test_language_scores(spark, root, texts):
    found = {r.doc_id: r for r in jobs.document_language_scores(spark, root).collect()}
    assert found.keys() == texts.keys()
    held = {i: crc32(str(i).encode()) % 10 == 0 for i in texts}
    tokens = {i: Counter(re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + ["\n"]) for i, t in texts.items()}
    seen = Counter()
    for i in texts:
        if not held[i]:
            seen.update(tokens[i])
    whole = sum(seen.values())
    for i, row in found.items():
        base = sum(n * math.log10((seen[w] + 0.1) / (whole + 0.1 * (len(seen) + 1))) for w, n in tokens[i].items())
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held[i], sum(tokens[i].values()), sum(n for w, n in tokens[i].items() if w in seen), whole)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_empty_folders(spark, empty_root):
    for job in (jobs.document_licenses, jobs.document_language_scores, jobs.document_mixture, jobs.document_pieces):
        assert job(spark, empty_root).count() == 0
