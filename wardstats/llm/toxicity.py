"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Only confirmed toxic documents are trusted.  Everything else is a mixture with
a known share of toxic text (the class prior), so the risk of calling
unlabelled text clean is corrected by that share of the risk measured on the
toxic documents.  The corrected part cannot be negative for a real
distribution; when a step drives it below zero the model is memorising, and
training steps back instead.

Scores depend on the words of a text alone.  Null and empty texts have no
words and get the model's base score.  Without confirmed toxic documents every
text scores the class prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.llm.text_blocks import TextBlock, byte_class, map_texts, span_hashes

# Punctuation and white space end a word, so "word," counts as "word".
LETTERS = byte_class(bytes(i for i in range(128) if not chr(i).isalnum()))
POSITIVE_ROWS = 5_000
UNLABELLED_ROWS = 10_000
THRESHOLD = 0.3


@dataclass
class ToxicWords:
    """A linear model over the presence of words, named by sorted hashes."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, texts: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
        """P(toxic) of ``size`` texts, given one (text, word) pair per occurrence."""
        total = np.full(size, self.bias)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = self.words[at] == words
            pairs = np.unique(texts[known] * len(self.words) + at[known])
            total += np.bincount(pairs // len(self.words), self.weights[pairs % len(self.words)], size)
        return 1 / (1 + np.exp(-total))


def _log_odds(share: float) -> float:
    return float(np.log(share / (1 - share)))


def _calibrate(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[float, float]:
    """The scale and the bias that turn summed word weights into chances.

    Steps back from a negative risk blur both, by much if there are few texts.
    With only two numbers to fit, the risk itself can be minimised: it is
    convex, and at its least, unlabelled texts are toxic as often as the class
    prior says.  A weak pull keeps the scale near 1 where the classes part.
    """
    scale, bias, pull = 1.0, _log_odds(prior), 0.05
    risk = lambda a, b: (np.logaddexp(0, a * unlabelled + b).mean() - prior * (a * positive.mean() + b)
                         + pull * (a - 1) ** 2 / 2)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(scale * unlabelled + bias, -500, 500)))
        spread = chance * (1 - chance)
        slope = np.array([(chance * unlabelled).mean() - prior * positive.mean() + pull * (scale - 1), chance.mean() - prior])
        mixed = (spread * unlabelled).mean()
        bend = np.array([[(spread * unlabelled ** 2).mean() + pull, mixed], [mixed, spread.mean() + 1e-9]])
        move, size = np.linalg.solve(bend, slope), 1.0
        while size > 1e-6 and risk(scale - size * move[0], bias - size * move[1]) > risk(scale, bias):
            size /= 2
        scale, bias = scale - size * move[0], bias - size * move[1]
    return scale, bias


def fit_words(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
              steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> ToxicWords:
    """Minimise the non-negative positive-unlabelled risk with logistic loss.

    Each text is an array of distinct word hashes.  Only words whose share of
    texts differs clearly between the two sets become features.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    empty = ToxicWords(np.zeros(0, dtype=np.uint64), np.zeros(0), _log_odds(prior))
    if not positive or not unlabelled:
        return empty
    n_p, n_u = len(positive), len(unlabelled)
    words, at = np.unique(np.concatenate(positive + unlabelled), return_inverse=True)
    sizes = np.array([len(t) for t in positive + unlabelled])
    text = np.repeat(np.arange(n_p + n_u), sizes)
    in_p = np.bincount(at[text < n_p], minlength=len(words)) / n_p
    in_u = np.bincount(at[text >= n_p], minlength=len(words)) / n_u
    pooled = (in_p * n_p + in_u * n_u) / (n_p + n_u)
    apart = np.abs(in_p - in_u) / np.sqrt(pooled * (1 - pooled) * (1 / n_p + 1 / n_u) + 1e-12)
    # Five standard errors leave few chance features among millions of words.
    chosen = np.flatnonzero((apart > 5) & (pooled * (n_p + n_u) >= 5))
    if not len(chosen):
        return empty
    place = np.full(len(words), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[at] >= 0
    row, column = text[used], place[at[used]]

    weights, bias = np.zeros(len(chosen)), _log_odds(prior)
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        score = bias + np.bincount(row, weights[column], n_p + n_u)
        chance = 1 / (1 + np.exp(-score))
        loss_negative = np.logaddexp(0, score)
        negative_risk = loss_negative[n_p:].mean() - prior * loss_negative[:n_p].mean()
        # Slopes of the risk by score: toxic texts called toxic, and the
        # corrected risk of unlabelled texts called clean.
        toxic = np.concatenate([-prior * (1 - chance[:n_p]) / n_p, np.zeros(n_u)])
        clean = np.concatenate([-prior * chance[:n_p] / n_p, chance[n_p:] / n_u])
        slope = toxic + clean if negative_risk >= 0 else -clean
        gradient = np.append(np.bincount(column, slope[row], len(chosen)) + decay * weights, slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    totals = np.bincount(row, weights[column], n_p + n_u)
    scale, bias = _calibrate(totals[:n_p], totals[n_p:], prior)
    return ToxicWords(words[chosen], weights * scale, float(bias))


def _word_lists(block: TextBlock) -> pa.RecordBatch:
    words = block.words(LETTERS)
    hashes = span_hashes(block.lower(), words.starts, words.ends)
    lists = [np.unique(hashes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    sizes = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    flat = np.concatenate(lists).view(np.int64) if lists else np.zeros(0, dtype=np.int64)
    return pa.record_batch({"id": block.rows["id"],
                            "words": pa.ListArray.from_arrays(pa.array(sizes), pa.array(flat))})


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                 id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
                 positive_rows: int = POSITIVE_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> ToxicWords:
    """Learn from at most ``positive_rows`` toxic and ``unlabelled_rows`` other documents.

    ``usable`` is a condition on the column ``id``; rows that fail it are kept
    out of training, labels and texts alike.  Rows are picked by hashed id.
    The class prior is the share of toxic ids among usable labels.
    """
    usable = F.lit(True) if usable is None else usable
    known = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").where(usable)
             .groupBy("id").agg(F.max("label").alias("label")))
    texts = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .where("id is not null").where(usable))
    prior = known.agg(F.avg("label")).first()[0] or 0.0
    order = [F.xxhash64("id"), F.col("id")]

    def sample(ids: DataFrame, rows: int) -> list[np.ndarray]:
        # At most ``rows`` ids, so they may be broadcast.
        picked = F.broadcast(ids.orderBy(*order).limit(rows))
        found = (map_texts(texts.join(picked, "id", "left_semi"), "text", _word_lists,
                           "id long, words array<long>").orderBy(*order, "words").limit(rows).toArrow())
        lists = found["words"].combine_chunks()
        flat = lists.flatten().to_numpy().view(np.uint64)
        return np.split(flat, np.cumsum(lists.value_lengths().to_numpy())[:-1]) if len(lists) else []

    return fit_words(sample(known.where("label = 1").select("id"), positive_rows),
                     sample(texts.select("id"), unlabelled_rows), prior)


def score_toxicity(documents: DataFrame, model: ToxicWords, id_column: str = "doc_id",
                   text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every row."""
    def score(block: TextBlock) -> pa.RecordBatch:
        words = block.words(LETTERS)
        scores = model.probability(words.owner, span_hashes(block.lower(), words.starts, words.ends),
                                   len(block))
        return pa.record_batch({"doc_id": block.rows["doc_id"], "score": scores,
                                "predicted": (scores >= threshold).astype(np.int32)})

    return map_texts(documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")),
                     "text", score, "doc_id long, score double, predicted int")
