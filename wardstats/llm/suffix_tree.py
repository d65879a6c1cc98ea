"""Language-model scores from a probabilistic suffix tree over bytes.

A text is read as its lower-cased words, each followed by one space, the last
by a line feed, which stands for the end of the text.  The tree predicts each
byte from the longest context it holds.  A context is kept only if it is
frequent and its next-byte distribution diverges from that of its own longest
suffix.  Distributions are smoothed towards the suffix's, down to a root that
gives every byte some chance, so the bytes' probabilities multiply to a proper
probability of the sequence of words.

A unigram word model with additive smoothing serves as the baseline.

Null and empty texts have no words and score as an end of text.  Repeated rows
are trained on and scored once each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.llm.text_blocks import TextBlock, equal_groups, mix, span_hashes, text_blocks
from wardstats.session import run_folder

DEPTH = 6
# A context of each length must hold this share of all training bytes, so a
# tree has at most DEPTH / MIN_SHARE contexts however large the corpus is.
MIN_SHARE = 1e-5
# Nats that a context must save over its suffix on the training bytes.
MIN_GAIN = 30.0
SMOOTHING = 5.0
# Words above this share of all tokens are looked up in memory: at most its
# inverse, two million.  Rarer words meet their counts in a join.
FREQUENT_SHARE = 5e-7
CHUNK = 512
# A task's counter merges after so many new integers, and hands on more distinct ones than it may hold in small batches.
PENDING = 1 << 19
HELD = 1 << 21
ROWS = 1 << 16
END = 10


def byte_stream(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Normalised bytes of all texts, each led by DEPTH line feeds, and their offsets."""
    words, size = block.words(), len(block)
    lengths = words.ends - words.starts
    inside = np.repeat(words.starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) \
        + np.arange(lengths.sum()) if len(lengths) else np.zeros(0, dtype=np.int64)
    sizes = np.bincount(words.owner, lengths + 1, size).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(sizes, 1) + DEPTH)])
    stream = np.full(offsets[-1], END, dtype=np.uint8)
    # A word starts after its text's lead and the text's earlier words.
    before = np.concatenate([[0], np.cumsum(lengths + 1)])
    starts = before[:-1] - before[words.bounds[:-1]][words.owner] + offsets[:-1][words.owner] + DEPTH
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) \
        if len(lengths) else np.zeros(0, dtype=np.int64)
    stream[shift + np.arange(len(shift))] = block.lower()[inside]
    spaces = starts + lengths
    last = np.zeros(len(spaces), dtype=bool)
    last[words.bounds[1:][words.counts > 0] - 1] = True
    stream[spaces[~last]] = 32
    return stream, offsets


def _grams(block: TextBlock) -> np.ndarray:
    """Every byte of the texts with the DEPTH bytes before it, packed into an integer."""
    stream, offsets = byte_stream(block)
    real = np.ones(len(stream), dtype=bool)
    for i in range(DEPTH):
        real[offsets[:-1] + i] = False
    packed = np.zeros(max(0, len(stream) - DEPTH), dtype=np.int64)
    for i in range(DEPTH + 1):
        packed = (packed << 8) | stream[i:len(stream) - DEPTH + i]
    return packed[real[DEPTH:]]


def _word_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    words = block.words()
    return span_hashes(block.lower(), words.starts, words.ends).view(np.int64), words.owner


class _Counter:
    """Counts of integers in bounded memory.

    Counts are merged whenever PENDING more have come in.  If more than HELD
    are distinct, they go out as they stand, to be added up across tasks.
    """

    def __init__(self, kind: int) -> None:
        self.kind, self.keys, self.counts, self.pending = kind, [], [], 0

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.pending += len(keys)
        if self.pending > PENDING:
            self._merge()
            if len(self.keys[0]) > HELD:
                yield from self.flush()

    def _merge(self) -> None:
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        self.keys, self.counts, self.pending = [], [], 0
        order = np.argsort(keys, kind="stable")  # merges the sorted parts
        keys, counts = keys[order], counts[order]
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        self.keys.append(keys[heads])
        self.counts.append(np.add.reduceat(counts, heads) if len(heads) else counts)

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.keys:
            self._merge()
            keys, counts = self.keys.pop(), self.counts.pop()
            for i in range(0, len(keys), ROWS):
                part = keys[i:i + ROWS]
                yield pa.record_batch({"kind": np.full(len(part), self.kind, dtype=np.int32),
                                       "key": part, "n": counts[i:i + ROWS]})


def count_corpus(texts: DataFrame) -> DataFrame:
    """Counts of packed byte grams (kind 0) and of word hashes (kind 1) over ``text``.

    Tasks add up their own rows first, so frequent words do not pile up in a
    shuffle partition.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, words = _Counter(0), _Counter(1)
        for block in text_blocks(batches):
            yield from grams.add(_grams(block))
            yield from words.add(_word_hashes(block)[0])
        yield from grams.flush()
        yield from words.flush()

    return (texts.select(F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")))


@dataclass
class SuffixTree:
    """The tree as an automaton: one row per context, one column per byte class."""

    symbols: np.ndarray  # byte -> column
    follow: np.ndarray   # context and byte -> longest context after it
    log10: np.ndarray    # context and byte -> log10 probability

    def score(self, block: TextBlock) -> np.ndarray:
        """log10 probability of each text.

        Texts are cut into chunks that advance side by side.  A chunk first
        reads the DEPTH bytes before it, after which its context is the same as
        if the text had been read from the start.
        """
        stream, offsets = byte_stream(block)
        lengths = np.diff(offsets) - DEPTH
        chunks = -(-lengths // CHUNK)
        owner = np.repeat(np.arange(len(block)), chunks)
        first = np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        start = offsets[:-1][owner] + first * CHUNK
        left = np.minimum(CHUNK, lengths[owner] - first * CHUNK)
        order = np.argsort(-left, kind="stable")
        owner, start, left = owner[order], start[order], left[order]
        columns = self.symbols[stream]
        state, total = np.zeros(len(owner), dtype=np.int32), np.zeros(len(owner))
        for i in range(DEPTH):
            state = self.follow[state, columns[start + i]]
        for i in range(CHUNK):
            live = int(np.searchsorted(-left, -i, "left"))  # chunks longer than i
            if not live:
                break
            column = columns[start[:live] + DEPTH + i]
            total[:live] += self.log10[state[:live], column]
            state[:live] = self.follow[state[:live], column]
        return np.bincount(owner, total, len(block))


def grow_tree(counts: DataFrame, total: int) -> SuffixTree:
    """Select contexts from gram counts and turn them into an automaton."""
    grams = counts.where("kind = 0").select(
        F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("length"), "key", "n")
    mask = F.shiftright(F.lit(-1).cast("long"), 0).bitwiseAND(
        F.element_at(F.array(*[F.lit((1 << 8 * (i + 1)) - 1) for i in range(DEPTH + 1)]), F.col("length") + 1))
    following = (grams.withColumn("key", F.col("key").bitwiseAND(mask)).groupBy("length", "key")
                 .agg(F.sum("n").alias("n"))
                 .select("length", F.shiftright("key", 8).alias("context"),
                         F.col("key").bitwiseAND(F.lit(255)).alias("symbol"), "n"))
    frequent = (following.groupBy("length", "context").agg(F.sum("n").alias("seen"))
                .where((F.col("length") == 0) | (F.col("seen") >= MIN_SHARE * total)).drop("seen"))
    # MIN_SHARE bounds the contexts, and each has at most 256 next bytes.
    table = following.join(frequent, ["length", "context"]).orderBy("length", "context", "symbol").toArrow()
    return build_automaton(*(table[c].to_numpy() for c in ("length", "context", "symbol", "n")))


def build_automaton(length: np.ndarray, context: np.ndarray, symbol: np.ndarray, n: np.ndarray) -> SuffixTree:
    """Prune contexts by divergence; rows are sorted by length, then context."""
    symbols = np.zeros(256, dtype=np.int64)
    seen = np.unique(symbol)
    width = len(seen) + 1  # column 0 stands for every unseen byte
    symbols[seen] = np.arange(1, width)
    names = list(dict.fromkeys(zip(length.tolist(), context.tolist()))) or [(0, 0)]
    index = {name: i for i, name in enumerate(names)}
    rows = np.array([index[name] for name in zip(length.tolist(), context.tolist())], dtype=np.int64)
    counts = np.zeros((len(names), width))
    counts[rows, symbols[symbol]] = n

    def suffix(name: tuple[int, int]) -> tuple[int, int]:
        return name[0] - 1, name[1] & ((1 << 8 * (name[0] - 1)) - 1)

    unseen = max(1, 256 - len(seen))
    root = counts[0] + 0.5
    root[0] = 0.5
    chance = np.zeros((len(names), width))
    chance[0] = root / (root[1:].sum() + 0.5 * unseen)
    parent = np.array([0] + [index[suffix(name)] for name in names[1:]])
    totals = counts.sum(axis=1)
    kept = {names[0]}
    for i, name in enumerate(names[1:], 1):
        before = chance[parent[i]]
        chance[i] = (counts[i] + SMOOTHING * before) / (totals[i] + SMOOTHING)
        if (counts[i] * np.log(chance[i] / before)).sum() >= MIN_GAIN:
            # A kept context needs its suffixes to be found from, and its
            # prefixes so that it is reached byte by byte.
            waiting = [name]
            while waiting:
                at = waiting.pop()
                if at not in kept:
                    kept.add(at)
                    waiting += [suffix(at), (at[0] - 1, at[1] >> 8)]
    states = sorted(kept)
    place = {name: i for i, name in enumerate(states)}
    follow = np.zeros((len(states), width), dtype=np.int32)
    after: dict[int, list[tuple[int, int]]] = {}
    for name in states[1:]:
        after.setdefault(place[name[0] - 1, name[1] >> 8], []).append((symbols[name[1] & 255], place[name]))
    for i, name in enumerate(states):
        if i:
            follow[i] = follow[place[suffix(name)]]
        for column, target in after.get(i, ()):
            follow[i, column] = target
    used = np.array([index[name] for name in states])
    return SuffixTree(symbols, follow, np.log10(chance[used]).astype(np.float32))


def score_texts(documents: DataFrame, training: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Score every row by a model of the rows for which ``training`` holds.

    ``training`` is a condition on the column ``id``; null counts as false.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    folder = run_folder(spark, "suffix-tree")
    count_corpus(texts.where(training)).write.partitionBy("kind").parquet(folder)
    counts = spark.read.schema("key long, n long, kind int").parquet(folder)
    totals = {r.kind: r for r in counts.groupBy("kind").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).collect()}
    n_texts = texts.where(training).count()
    tokens = (totals[1].n if 1 in totals else 0) + n_texts
    distinct = (totals[1].distinct if 1 in totals else 0) + (1 if n_texts else 0)
    tree = grow_tree(counts, totals[0].n if 0 in totals else 0)
    words = counts.where("kind = 1").select(F.col("key").alias("word"), "n")
    frequent = words.where(F.col("n") > FREQUENT_SHARE * tokens).orderBy("word").toArrow()
    known, known_n = (frequent[c].to_numpy() for c in ("word", "n"))
    spread = np.log10(tokens + 0.1 * (distinct + 1))
    end_score = float(np.log10(n_texts + 0.1) - spread)
    known_score = np.log10(known_n + 0.1) - spread

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for block in text_blocks(batches):
            hashes, owner = _word_hashes(block)
            at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
            hit = known[at] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)
            size, numbers = len(block), row + np.arange(len(block))
            row += size
            base = np.bincount(owner[hit], known_score[at[hit]] if len(known) else None, size) + end_score
            yield pa.record_batch({
                "row": numbers, "id": block.rows["id"], "word": mix(numbers.view(np.uint64)).view(np.int64),
                "times": np.zeros(size, dtype=np.int64), "n_tokens": np.bincount(owner, minlength=size) + 1,
                "n_known": np.bincount(owner[hit], minlength=size) + (n_texts > 0),
                "base": base, "score": tree.score(block)})
            rare, text = hashes[~hit], owner[~hit]
            order, heads, times = equal_groups(mix(rare.view(np.uint64) + text.astype(np.uint64)))
            first = order[heads]
            blank = pa.nulls(len(first), pa.int64())
            yield pa.record_batch({
                "row": numbers[text[first]], "id": blank, "word": rare[first], "times": times,
                "n_tokens": blank, "n_known": blank, "base": blank.cast(pa.float64()),
                "score": blank.cast(pa.float64())})

    # One row per text (times = 0) and one per rare word in it.
    parts = texts.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "row long, id long, word long, times long, n_tokens long, n_known long, base double, score double")
    chance = F.log10(F.coalesce("n", F.lit(0)) + 0.1) - F.lit(float(spread))
    return (parts.join(words, "word", "left").groupBy("row")
            .agg(F.max("id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
                 (F.max("n_known") + F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0))
                  ).alias("n_known"),
                 F.lit(tokens).cast("long").alias("train_tokens"),
                 (F.max("base") + F.sum(F.when(F.col("times") > 0, F.col("times") * chance).otherwise(0.0))
                  ).alias("base_score"), F.max("score").alias("score"))
            .drop("row"))
