"""Keep or reject documents by rules over their statistics.

A document fails outright if it has too few words or repeats itself.  The rest
is judged by boosted trees over the statistics, fitted to labelled documents.
The score may only fall as symbols, repeated lines or repeated phrases take a
larger share, so adding junk to a document never rescues it.

Every document gets a verdict.  Null text counts as empty, which has no words
and fails.  Repeated rows are judged alike.  Other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.llm.boosted_trees import Trees, fit_trees
from wardstats.llm.text_blocks import (
    NOT_SPACE, TextBlock, byte_class, equal_groups, filter_texts, map_texts, mix, span_hashes,
    window_hashes)

NOT_NEWLINE = byte_class(b"\n")
SYMBOLS = ~byte_class(b"#*$%&|<>")
UPPER = ~byte_class(bytes(range(65, 91)))
MARKS = ~byte_class(b"!?.,;:")
CONTINUATION = ~byte_class(bytes(range(0x80, 0xC0)))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each feature with the direction in which the score may move as it grows.
FEATURES = {"log_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_lines_per_line": -1,
            "repeat_words_share": -1, "distinct_words_share": 0, "upper_share": 0, "marks_per_word": 0}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TRAINING_ROWS = 20_000
MIN_SCORE = 0.5


def _in_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Tell equal hashes of different texts apart."""
    return mix(hashes + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def statistics(block: TextBlock) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of each text by name, and its features as a matrix."""
    size, words = len(block), block.words()
    hashes = span_hashes(block.data, words.starts, words.ends)
    phrases, at = window_hashes(hashes, words.owner, 3)
    order, heads, sizes = equal_groups(_in_text(phrases, words.owner[at]))
    repeated = np.zeros(len(hashes) + 2, dtype=bool)
    again = at[order[np.repeat(sizes > 1, sizes)]]
    for i in range(3):
        repeated[again + i] = True

    lines = block.words(NOT_NEWLINE)
    letters = np.concatenate([[0], np.cumsum(NOT_SPACE[block.data])])
    filled = letters[lines.ends] > letters[lines.starts]
    owner = lines.owner[filled]
    line_hashes = span_hashes(block.data, lines.starts[filled], lines.ends[filled])
    order_l, heads_l, _ = equal_groups(_in_text(line_hashes, owner))
    per_text = np.bincount(owner, minlength=size)
    distinct_lines = np.bincount(owner[order_l[heads_l]], minlength=size)

    order_w, heads_w, _ = equal_groups(_in_text(hashes, words.owner))
    distinct_words = np.bincount(words.owner[order_w[heads_w]], minlength=size)
    counts = {"n_words": words.counts,
              "word_chars": block.sums(NOT_SPACE[block.data] & ~CONTINUATION[block.data]),
              "n_symbols": block.sums(SYMBOLS[block.data]),
              "n_dup_lines": per_text - distinct_lines,
              "n_repeat_words": np.bincount(words.owner, repeated[:len(hashes)], size).astype(np.int64)}
    n = np.maximum(counts["n_words"], 1)
    features = np.stack([
        np.log1p(counts["n_words"]), counts["word_chars"] / n, counts["n_symbols"] / n,
        counts["n_dup_lines"] / np.maximum(per_text, 1), counts["n_repeat_words"] / n,
        distinct_words / n, block.sums(UPPER[block.data]) / np.maximum(counts["word_chars"], 1),
        block.sums(MARKS[block.data]) / n], axis=1)
    return counts, features


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "quality",
                rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees to at most ``rows`` labelled documents, picked by hashed id.

    An id labelled twice counts as good only if all its labels are 1.  Without
    usable labels every document gets the same score.
    """
    def describe(block: TextBlock) -> pa.RecordBatch:
        _, features = statistics(block)
        return pa.record_batch({"id": block.rows["id"], "label": block.rows["label"],
                                "features": pa.FixedSizeListArray.from_arrays(
                                    pa.array(features.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))})

    picked = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").groupBy("id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The picked rows are bounded by ``rows``, so they may be broadcast.
    sample = (map_texts(texts.join(F.broadcast(picked), "id"), "text", describe,
                        "id long, label int, features array<double>")
              .orderBy(F.xxhash64("id"), "id", "features").limit(rows).toArrow())
    features = sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit_trees(features, sample["label"].to_numpy(), np.array(list(FEATURES.values())))


def verdicts(counts: dict[str, np.ndarray], features: np.ndarray, model: Trees,
             min_score: float = MIN_SCORE) -> dict[str, np.ndarray]:
    """Rule result, model score and final verdict of each text."""
    failed = ((counts["n_words"] < MIN_WORDS)
              | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]))
    score = model.probability(features)
    return {"base_failed": failed, "kept": ~failed & (score >= min_score), "score": score}


def judge_quality(documents: DataFrame, model: Trees, id_column: str = "doc_id",
                  text_column: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Statistics, score and verdict of each row of ``documents``."""
    def judge(block: TextBlock) -> pa.RecordBatch:
        counts, features = statistics(block)
        return pa.record_batch({"doc_id": block.rows["doc_id"], **{c: counts[c] for c in COUNTS},
                                **verdicts(counts, features, model, min_score)})

    return map_texts(documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")),
                     "text", judge, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
                     + ", base_failed boolean, kept boolean, score double")


def keep_good(documents: DataFrame, model: Trees, text_column: str = "text",
              min_score: float = MIN_SCORE) -> DataFrame:
    """The rows that pass, with all their columns, in one pass without a shuffle."""
    return filter_texts(documents, text_column, lambda block: verdicts(
        *statistics(block), model, min_score)["kept"])
