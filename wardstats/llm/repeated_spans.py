"""Remove passages that an earlier document already holds.

A byte goes if it lies in a string of LENGTH bytes that also starts in a
document with a smaller id.  In every such string one gram has the smallest
hash, and equal strings have it at the same place.  Neighbouring strings mostly
have the same gram, so each chosen gram stands for a run of strings, which
together are its surroundings.  Grams are shuffled once, and compared where
several documents share them:

1. Surroundings are compared whole.  All but the copies with the smallest id
   are covered, and are done.
2. Of the others, those stay that share about LENGTH / 3 more bytes on one side.
3. These grow by prefix doubling.  Strings are sorted and named by their
   place in that order, then by the pair of their name and the bytes that follow
   on either side, until they reach LENGTH.  After each step, strings that occur
   in one document only are dropped, and those whose whole surroundings an
   earlier document holds are covered.

Strings are judged on the input and never cross documents.  Null counts as
empty.  Rows that share an id do not remove from each other, and rows without
an id come after all others.  What is gathered for one document is a few
numbers per shared gram, less than its text.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstats.llm.exact_copies import name_in_order
from wardstats.llm.stored import Steps, stored
from wardstats.llm.text_blocks import TextBlock, equal_groups, map_texts, mix, slide, span_hashes

LENGTH = 50
GRAM = 16
_LAST = (1 << 63) - 1
_PLACES = (1 << 31) - 1  # no text has more bytes
_FACTORS = np.random.default_rng(20240301).integers(1, 1 << 63, 3, dtype=np.uint64) | np.uint64(1)


def anchors(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number and place of each chosen gram, and where its surroundings start and end.

    A string's gram is the one with the smallest hash, and the first of equals.
    """
    count = max(0, len(block.data) - GRAM + 1)
    halves = np.ndarray(count + 8 if count else 0, "<u8", np.ascontiguousarray(block.data), strides=(1,))
    ranks = halves[:count] * _FACTORS[0] + halves[8:] * _FACTORS[1]
    ranks ^= ranks >> np.uint64(32)
    ranks *= _FACTORS[2]
    ranks &= ~np.uint64(_PLACES)
    ranks |= np.arange(count, dtype=np.uint64)
    place = (slide(ranks, length - GRAM + 1, np.minimum) & np.uint64(_PLACES)).view(np.int64)
    heads = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])[:len(place)])
    last, place = np.append(heads, len(place))[1:] - 1, place[heads]
    # Strings that reach into the next text do not count.
    text = np.searchsorted(block.offsets, place, "right") - 1
    start, end = np.maximum(heads, block.offsets[text]), np.minimum(last + length, block.offsets[text + 1])
    real = end - start >= length
    return text[real], place[real], start[real], end[real]


def _grams(texts: DataFrame, length: int) -> DataFrame:
    """The chosen grams of every text, with hashes of what surrounds them.

    ``spot`` packs a gram's place and how many bytes of its surroundings stand
    before and after it.  It is inverted if a smaller id in the same block of
    texts has the same surroundings.  Such a gram is done, and gets a key of its
    own, so that common passages do not pile up under one key.
    """
    half, base = (length - GRAM) // 2, length - GRAM + 1

    def keys(block: TextBlock) -> pa.RecordBatch:
        text, place, start, end = anchors(block, length)
        hashes = span_hashes(
            block.data, np.concatenate([place, start, np.maximum(start, place - half), place]),
            np.concatenate([place + GRAM, end, place + GRAM, np.minimum(end, place + GRAM + half)]))
        key, whole, left, right = hashes.reshape(4, -1)
        ids = block.rows["id"].to_numpy()[text]
        order, heads, sizes = equal_groups(whole)
        first = np.empty_like(ids)
        first[order] = np.repeat(np.minimum.reduceat(ids[order], heads), sizes) if len(ids) else ids
        done = first < ids
        spot = ((place - block.offsets[text]) * base + place - start) * base + end - place - GRAM
        row = block.rows["row"].to_numpy()[text]
        own = mix(row.view(np.uint64) + mix(spot.view(np.uint64)))
        return pa.record_batch({
            "key": np.where(done, own, key).view(np.int64), "whole": whole.view(np.int64),
            "halves": (left << np.uint64(16) ^ right & np.uint64(0xFFFF)).astype(np.uint32).view(np.int32),
            "row": row, "id": ids, "spot": np.where(done, ~spot, spot)})

    return map_texts(texts, "text", keys, "key long, whole long, halves int, row long, id long, spot long")


def _judged(grams: DataFrame, length: int) -> DataFrame:
    """Grams that an earlier id holds with all surroundings (``covered``), and those still to be compared."""
    half, base = (length - GRAM) // 2, length - GRAM + 1
    every = Window.partitionBy("key").orderBy("whole").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (grams.withColumns({"low": F.min("id").over(every), "high": F.max("id").over(every)})
              .where("low < high OR spot < 0").drop("low", "high")
              .withColumn("first", F.min("id").over(Window.partitionBy("key", "whole")))
              .selectExpr("key", "row", "spot < 0 OR first < id AS covered", "IF(spot < 0, ~spot, spot) AS spot",
                          "IF(spot < 0 OR first < id, NULL, id) AS open",
                          "shiftright(halves, 16) AS left", "halves & 65535 AS right"))
    for side in ("left", "right"):
        same = Window.partitionBy("key", side)
        shared = shared.withColumn(side, F.min("open").over(same) < F.max("open").over(same))
    return shared.selectExpr("row", f"int(spot div {base * base}) AS place", f"int(spot div {base} % {base}) AS before",
                             f"int(spot % {base}) AS after", "covered", "left", "right").where(
        f"covered OR left AND before >= {half} OR right AND after >= {half}").drop("left", "right")


def _open_strings(texts: DataFrame, near: DataFrame, length: int) -> DataFrame:
    """Each gram as a string to grow: its bytes ``core`` and what stands ``before`` and ``after``.

    ``low`` and ``high`` bound how many bytes before the gram a string of
    ``length`` may start.  ``name`` is the name of the string so far.
    """
    def cut(block: TextBlock) -> pa.RecordBatch:
        near = block.rows["places"]
        text = np.repeat(np.arange(len(block)), pc.list_value_length(near).to_numpy())
        place, before, after = (part.to_numpy() for part in near.flatten().flatten())
        at = block.offsets[text] + place

        def pieces(start: np.ndarray, end: np.ndarray) -> pa.Array:
            bounds = np.concatenate([[0], np.cumsum(end - start)])
            inside = np.repeat(start - bounds[:-1], end - start) + np.arange(bounds[-1])
            return pa.Array.from_buffers(pa.binary(), len(start), [
                None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(block.data[inside])])

        return pa.record_batch({
            "row": block.rows["row"].take(pa.array(text)), "id": block.rows["id"].take(pa.array(text)), "place": place,
            "before": pieces(at - before, at), "core": pieces(at, at + GRAM),
            "after": pieces(at + GRAM, at + GRAM + after)})

    return map_texts(texts.join(near, "row"), "text", cut,
                     "row long, id long, place int, before binary, core binary, after binary").withColumns(
        {"low": F.lit(0), "high": F.lit(length - GRAM), "name": F.lit(0).cast("long")})


def _grow(strings: DataFrame, width: int) -> DataFrame:
    """Strings grown on either side until at most ``width`` starts are open for each."""
    return (strings.selectExpr("*", f"explode(sequence(0, (high - low) div {width})) AS part")
            .selectExpr("*", f"int(part * {width}) AS left", f"greatest(0, high - low - int(part + 1) * {width} + 1) AS right")
            .where("left <= octet_length(before) AND right <= octet_length(after)")
            .selectExpr("*", "high - right - low - left AS open", "octet_length(before) - left AS rest")
            .selectExpr(
                "row", "id", "place", "name AS stem", "low + left AS low", "high - right AS high",
                "concat(substring(before, rest + 1, left), core, substring(after, 1, right)) AS core",
                "substring(before, greatest(0, rest - open) + 1, least(open, rest)) AS before",
                "substring(after, right + 1, open) AS after"))


def repeated_parts(texts: DataFrame, length: int) -> DataFrame:
    """``row``, ``start`` and ``end`` of parts made of strings of ``length`` that an earlier id holds too.

    Together the parts cover all such strings.
    """
    steps, span = Steps(), length - GRAM
    judged = stored(_judged(_grams(texts, length), length))
    covered = [judged.where("covered").selectExpr("row", "place - before AS start", f"place + {GRAM} + after AS end")]
    if span == 0:
        return covered[0]
    near = judged.where("NOT covered").groupBy("row").agg(F.collect_set(F.struct("place", "before", "after")).alias("places"))
    strings, width, pieces = steps.next(_open_strings(texts, near, length)), span + 1, 2
    while width > 1:
        width, pieces = -(-width // pieces), 5
        grown, key = _grow(strings, width), ["stem", "low", "core"]
        shared = (grown.groupBy(*key).agg(F.min("id").alias("first"), F.max("id").alias("last"))
                  .where("first < last").drop("last"))
        if width > 1:
            named = steps.next(grown.join(name_in_order(shared), key).drop("stem", "core", "first"))
            whole = ["name", "before", "after"]
            strings = steps.next(named.join(named.groupBy(*whole).agg(F.min("id").alias("first")), whole)
                                 .withColumn("core", F.lit(b"")))
        else:
            strings = steps.next(grown.join(shared, key))
        covered.append(stored(strings.where("first < id").selectExpr(
            "row", "place - low - octet_length(before) AS start",
            f"place + {length} - high + octet_length(after) AS end")))
        strings = strings.where("first = id")
    return reduce(DataFrame.unionAll, covered)


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Each row's id, size, removed bytes, removed runs, and what is ``kept`` with its SHA-256.

    ``kept`` is binary, since a cut may fall inside a character.  ``length``
    must be at least GRAM.
    """
    texts = documents.select(
        F.coalesce(F.col(id_column), F.lit(_LAST)).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).withColumn("row", F.xxhash64("id", "text"))
    parts = repeated_parts(texts, length).groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("parts"))

    def cut(block: TextBlock) -> pa.RecordBatch:
        rows = []
        for i, parts in enumerate(block.rows["parts"]):
            data = block.data[block.offsets[i]:block.offsets[i + 1]]
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if parts.is_valid:
                starts, ends = (np.clip(part.to_numpy(), 0, len(data)) for part in parts.values.flatten())
                change += np.bincount(starts, minlength=len(change)) - np.bincount(ends, minlength=len(change))
            gone = np.cumsum(change)[:-1] > 0
            kept = data[~gone].tobytes()
            rows.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()),
                         hashlib.sha256(kept).hexdigest(), kept))
        columns = dict(zip(("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"), zip(*rows)))
        return pa.record_batch({"doc_id": block.rows["id"], **{k: pa.array(v) for k, v in columns.items()}})

    return (map_texts(texts.join(parts, "row", "left"), "text", cut,
                      "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumn("doc_id", F.when(F.col("doc_id") != _LAST, F.col("doc_id"))))
