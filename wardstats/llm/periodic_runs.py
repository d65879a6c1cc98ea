"""Find runs of words that repeat with a period, such as looping model output.

A run is a stretch of words that equals itself some words further on.  Its
period is the smallest such distance, it holds several periods, and it cannot
be extended.  Periods are proposed by string synchronising sets: at each of
many doubling scales, positions are selected where the hash of the following
words is the smallest around.  The choice depends on nearby words only, so a run
selects the same places in each of its periods, and neighbouring places with
equal contexts give the period away.  Short periods, which repeat many times
within a context, are found by comparing each word with those just after it.
Every proposal is then checked on the words and extended to its full length.

A text is worked on as a whole, in one task, with some 50 bytes a word.  Null
counts as empty; rows may repeat, and their ids may be null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.llm.text_blocks import TextBlock, Words, map_texts, mix, slide, span_hashes

MIN_WORDS = 24
MIN_PERIODS = 3
# Periods up to this one are compared directly.
SHORT = 8

RUN = "struct<start:long,length:long,period:long>"


def _contexts(words: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of the next ``size`` words of every position, for sizes 12, 16, 24, 32, 48..."""
    def join(first, second, gap):
        return mix(first[:len(second) - gap] * np.uint64(0x9E3779B97F4A7C15) + second[gap:])

    half, full, size = words, words, 1
    while True:
        if size >= SHORT:
            yield size * 3 // 2, join(full, half, size)
        half, full, size = full, join(full, full, size), size * 2
        if size > SHORT:
            yield size, full
        if size > most or len(full) <= size:
            return


def _proposals(words: np.ndarray, longest: int, min_words: int) -> Iterator[tuple[np.ndarray, int]]:
    """(positions, period) pairs that may lie in a run of at least MIN_PERIODS periods."""
    for period in range(1, min(SHORT, longest) + 1):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = edges[::2], edges[1::2]
        yield starts[ends - starts + period >= max(min_words, MIN_PERIODS * period)], period
    for size, hashes in _contexts(words, 2 * longest):
        near = size // 4
        if len(hashes) < 2 * near:
            continue
        least = np.pad(slide(hashes, near, np.minimum), near - 1)
        chosen = np.flatnonzero(slide(least, near, np.maximum) == hashes)
        order = chosen[np.argsort(hashes[chosen], kind="stable")]
        gaps = np.where(hashes[order[1:]] == hashes[order[:-1]], np.diff(order), 0)
        # Other periods belong to other scales.
        fits = (gaps > SHORT) & (2 * gaps >= size + near - 1) & (gaps <= size)
        for period in np.unique(gaps[fits]):
            yield np.sort(order[:-1][fits & (gaps == period)]), int(period)


def _reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many positions from ``at`` on, in direction ``step``, equal the word one period later."""
    found, size = 0, 64
    while True:
        start = at + step * found
        room = min(size, len(words) - period - start) if step > 0 else min(size, start + 1)
        if room <= 0:
            return found
        low = start if step > 0 else start - room + 1
        differ = words[low:low + room] != words[low + period:low + period + room]
        if differ.any():
            return found + int(np.argmax(differ[::step]))
        found, size = found + room, size * 2


def _primitive(words: np.ndarray, start: int, period: int) -> bool:
    """Whether no shorter period that divides ``period`` fits the run."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            short = period // factor
            if np.array_equal(words[start:start + period], words[start + short:start + short + period]):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def find_periods(words: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) among hashed words, for periods up to ``longest``."""
    runs = set()
    for positions, period in _proposals(words, longest, min_words):
        end = -1
        for at in positions:
            if at < end:
                continue
            start = int(at) - _reach(words, int(at) - 1, period, -1)
            end = int(at) + _reach(words, int(at), period, 1)
            length = end - start + period
            if length >= max(min_words, MIN_PERIODS * period) and _primitive(words, start, period):
                runs.add((start, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _join_kept(block: TextBlock, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    size = len(block.data)
    change = np.zeros(size + 1, dtype=np.int8)
    change[words.starts[kept]] += 1
    change[words.ends[kept]] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    # The character after a kept word becomes its space, unless the word is the last of its text.
    chosen, owner = np.flatnonzero(kept), words.owner[kept]
    spaces = words.ends[chosen[:-1][owner[1:] == owner[:-1]]]
    data = block.data.copy()
    data[spaces] = 32
    inside[spaces] = True
    total = np.concatenate([[0], np.cumsum(inside)])
    return pa.Array.from_buffers(pa.large_string(), len(block), [
        None, pa.py_buffer(total[block.offsets].astype(np.int64)), pa.py_buffer(data[inside])]).cast(pa.string())


def collapse_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """Each row's id, number of words, ``runs`` and the text that is left without repeats.

    Words are runs of characters other than ASCII white space, numbered from 0.
    ``collapsed`` keeps the words outside all runs and the first period of
    each, joined by single spaces.
    """
    def work(block: TextBlock) -> pa.RecordBatch:
        words = block.words()
        # A separator of its own after each text keeps runs within it.
        place = np.arange(len(words.starts)) + words.owner
        line = mix(np.arange(len(words.starts) + len(block), dtype=np.uint64) + np.uint64(1 << 40))
        line[place] = span_hashes(block.data, words.starts, words.ends)
        runs = find_periods(line, int(words.counts.max(initial=0)) // MIN_PERIODS, min_words)
        begin = words.bounds[:-1] + np.arange(len(block))
        repeats, lists = np.zeros(len(line) + 1, dtype=np.int64), [[] for _ in range(len(block))]
        for start, length, period in runs:
            repeats[start + period] += 1
            repeats[start + length] -= 1
            text = int(np.searchsorted(begin, start, "right")) - 1
            lists[text].append({"start": start - int(begin[text]), "length": length, "period": period})
        kept = np.cumsum(repeats)[place] == 0
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.record_batch({"doc_id": block.rows["id"], "n_words": words.counts.astype(np.int64),
                                "runs": pa.array(lists, kind), "collapsed": _join_kept(block, words, kept)})

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return map_texts(texts, "text", work, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")
