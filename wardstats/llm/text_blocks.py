"""Vectorised word access for Arrow batches of UTF-8 texts.

Operators that look at every word send whole texts through ``mapInArrow`` and
work on blocks of a few megabytes, so a task's memory depends on the block
size (or on one text, if that is longer), not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
# An odd multiplier has an inverse modulo 2**64, which lets a word's hash be
# taken from two prefix sums wherever the word stands.
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def byte_class(excluded: bytes) -> np.ndarray:
    """A lookup table that is true for every byte not in ``excluded``."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


# Words end at ASCII white space: space, tab, line feed, vertical tab, form
# feed and carriage return.
NOT_SPACE = byte_class(b" \t\n\x0b\x0c\r")


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _room(size: int) -> int:
    return max(BLOCK_BYTES * 2, 1 << int(size).bit_length())


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal spans have equal hashes anywhere."""
    size = _room(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_STEP, size)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_STEP_BACK, size)[starts]
               + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a block in text order: byte spans, and each text's word range."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # text i owns words bounds[i]:bounds[i + 1]

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass
class TextBlock:
    """Some rows of a batch with their texts laid end to end."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> np.ndarray:
        """The bytes with A-Z in lower case."""
        return _LOWER[self.data]

    def words(self, inside: np.ndarray = NOT_SPACE) -> Words:
        """Maximal runs of bytes of the class ``inside``, never across texts."""
        mask = inside[self.data]
        before, after = np.zeros(len(mask), dtype=bool), np.zeros(len(mask), dtype=bool)
        before[1:], after[:-1] = mask[:-1], mask[1:]
        filled = np.diff(self.offsets) > 0
        before[self.offsets[:-1][filled]] = False
        after[self.offsets[1:][filled] - 1] = False
        starts = np.flatnonzero(mask & ~before)
        return Words(starts, np.flatnonzero(mask & ~after) + 1,
                     np.searchsorted(starts, self.offsets))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per text of a value per byte."""
        total = np.zeros(len(values) + 1, dtype=np.int64)
        np.cumsum(values, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut batches into blocks of about ``size`` bytes of text; null is empty."""
    for batch in batches:
        texts = batch.column(column).fill_null(b"").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
            texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            low, high = offsets[first], offsets[last]
            yield TextBlock(batch.slice(first, last - first), data[low:high],
                            offsets[first:last + 1] - low)
            first = last


def map_texts(frame: DataFrame, text: str, work: Callable[[TextBlock], pa.Table | pa.RecordBatch],
              schema: str) -> DataFrame:
    """Apply ``work`` to blocks of rows whose column ``text`` becomes ``text`` in UTF-8."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            made = work(block)
            yield from made.to_batches() if isinstance(made, pa.Table) else (made,)

    others = [c for c in frame.columns if c != text]
    return frame.select(*others, F.col(text).cast("binary").alias("text")).mapInArrow(run, schema)


def filter_texts(frame: DataFrame, text: str, chosen: Callable[[TextBlock], np.ndarray]) -> DataFrame:
    """The rows for which ``chosen`` is true, with all their columns, without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            yield block.rows.filter(pa.array(chosen(block)))

    raw = frame.withColumn(text, F.col(text).cast("binary"))
    return raw.mapInArrow(run, raw.schema).withColumn(text, F.col(text).cast("string"))


def slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours, doubling the width it covers."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = pick(values[:-step], values[step:])
        covered += step
    return values


def equal_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together, each group's start in it, and its size."""
    order = np.argsort(keys)
    ordered = keys[order]
    heads = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), dtype=bool),
                                           ordered[1:] != ordered[:-1]]))
    return order, heads, np.diff(np.append(heads, len(keys)))


def window_hashes(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words of one text, and where each starts."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_STEP) + hashes[i:i + count]
    starts = np.flatnonzero(owner[:count] == owner[width - 1:width - 1 + count])
    return mix(total[starts]), starts
