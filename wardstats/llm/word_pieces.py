"""Encode texts with a SentencePiece vocabulary, and decode them.

Texts are cut into words, and a task segments each distinct word once.  The
segmentation is a lattice held in tables: explode the words' substrings, join
them to the piece table by hash, group the matches by word and end, and fold
the best path over the ends, all words at a time.  Single bytes always match,
so every text can be encoded, and decoding gives it back exactly.

A word ends only between two bytes that stand side by side in no piece, so no
piece is lost at its ends.  In a lattice, words are parted again wherever no
match spans, which keeps long runs of text without spaces short.
Null and empty texts have no pieces.  Rows are encoded one by one, repeated or
not, and other columns are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardstats.llm.text_blocks import TextBlock, span_hashes, text_blocks

# Words, and pieces in them, that a task remembers before it starts over, which
# bounds its memory.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_PIECES = 4_000_000
# Log probability of a byte that no piece covers.
BYTE_SCORE = -20.0


@dataclass
class Vocabulary:
    """Pieces by id, as UTF-8 with plain spaces, their scores, and the ids of single bytes."""

    pieces: list[bytes]
    scores: list[float]
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model that has byte fallback.

        Unigram models hold log probabilities.  Merge models only rank their
        pieces, so a piece's score is the log probability of its rank under
        Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        scores = [model.get_score(i) for i in range(size)]
        if all(s <= 0 and s == int(s) for s in scores):
            scores = [-float(np.log(2.0 - s)) - 2.0 for s in scores]
        pieces, byte_ids = [], [-1] * 256
        for i in range(size):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(name[3:5], 16)] = i
                pieces.append(bytes([int(name[3:5], 16)]))
            else:
                special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
                pieces.append(b"" if special else name.replace("▁", " ").encode())
        if -1 in byte_ids:
            raise ValueError(f"{path} has no pieces for single bytes")
        return cls(pieces, scores, byte_ids)


def _cut(block: TextBlock, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's bounds in them."""
    data = block.data
    head = np.ones(len(data), dtype=bool)
    head[1:] = ~joined[data[:-1], data[1:]]
    head[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    starts = np.flatnonzero(head)
    return starts, np.append(starts[1:], len(data))[:len(starts)], np.searchsorted(starts, block.offsets)


def _gather(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists number ``chosen`` of a list column laid end to end, and their bounds."""
    sizes = (bounds[1:] - bounds[:-1])[chosen]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(bounds[:-1][chosen] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class Lattice:
    """Best segmentations of words, remembered by the words' hashes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        single = set(vocabulary.byte_ids)
        ids = [i for i, p in enumerate(vocabulary.pieces) if p and i not in single]
        sizes = np.array([len(vocabulary.pieces[i]) for i in ids])
        ends = np.cumsum(sizes)
        letters = np.frombuffer(b"".join(vocabulary.pieces[i] for i in ids), dtype=np.uint8)
        hashes = span_hashes(letters, ends - sizes, ends)
        # Pairs of bytes that stand side by side in a piece.
        inside = np.ones(len(letters), dtype=bool)
        inside[ends - 1] = False
        left = np.flatnonzero(inside)
        self.joined = np.zeros((256, 256), dtype=bool)
        self.joined[letters[left], letters[left + 1]] = True
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids)[order]
        self.scores = np.array(vocabulary.scores)[self.ids]
        self.lengths = np.unique(sizes)
        # Few substrings are pieces; one bit of a hash table rules most out.
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[(hashes >> np.uint64(44)).astype(np.int64)] = True
        self.byte_ids = np.array(vocabulary.byte_ids)
        self.forget()

    def forget(self) -> None:
        self.known, self.numbers = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.pieces, self.bounds = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end, and each text's bounds in them."""
        starts, ends, bounds = _cut(block, self.joined)
        hashes, first, at = np.unique(span_hashes(block.data, starts, ends),
                                      return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS or len(self.pieces) > REMEMBERED_PIECES:
            self.forget()
        fresh = ~np.isin(hashes, self.known, assume_unique=True)
        pieces, more = self.segment(block.data, starts[first[fresh]], ends[first[fresh]])
        known = np.concatenate([self.known, hashes[fresh]])
        numbers = np.concatenate([self.numbers, len(self.known) + np.arange(fresh.sum())])
        order = np.argsort(known)
        self.known, self.numbers = known[order], numbers[order]
        self.pieces = np.concatenate([self.pieces, pieces])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + more[1:]])
        found, word_ends = _gather(self.pieces, self.bounds,
                                   self.numbers[np.searchsorted(self.known, hashes)][at])
        return found, word_ends[bounds]

    def segment(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best piece lists of the given words, end to end, and their bounds."""
        sizes = ends - starts
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        letters = data[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])]
        left = np.repeat(bounds[1:], sizes) - np.arange(len(letters))
        edges = [(np.arange(len(letters)), np.ones(len(letters), dtype=np.int64), self.byte_ids[letters],
                  np.full(len(letters), BYTE_SCORE))]
        for length in self.lengths:
            at = np.flatnonzero(left >= length)
            hashes = span_hashes(letters, at, at + length)
            likely = self.maybe[(hashes >> np.uint64(44)).astype(np.int64)]
            at, hashes = at[likely], hashes[likely]
            row = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            match = self.hashes[row] == hashes
            at, row = at[match], row[match]
            edges.append((at, np.full(len(at), length), self.ids[row], self.scores[row]))
        start, length, piece, score = (np.concatenate(part) for part in zip(*edges))

        # Part words wherever no match spans; every best path passes there.
        spans = np.cumsum(np.bincount(start + 1, minlength=len(letters) + 1)
                          - np.bincount(start + length, minlength=len(letters) + 1))
        heads = np.flatnonzero(spans[:-1] == 0)
        parts = np.searchsorted(heads, bounds)
        bounds = np.append(heads, len(letters))
        sizes = np.diff(bounds)
        place = np.arange(len(letters)) - np.repeat(bounds[:-1], sizes)

        # Node i stands before letter i, counting one more node per word.
        word = np.repeat(np.arange(len(sizes)), sizes)
        source = start + word[start]
        target = source + length
        order = np.lexsort((target, place[start] + length))
        source, target, piece, score = source[order], target[order], piece[order], score[order]
        steps = np.searchsorted((place[start] + length)[order], np.arange(int(sizes.max(initial=0)) + 2))
        nodes = len(letters) + len(sizes)
        best, back, taken = np.zeros(nodes), np.zeros(nodes, dtype=np.int64), np.zeros(nodes, dtype=np.int64)
        for a, b in zip(steps[1:-1], steps[2:]):
            total = best[source[a:b]] + score[a:b]
            heads = np.flatnonzero(np.diff(target[a:b], prepend=-1))
            top = np.maximum.reduceat(total, heads)
            won = np.flatnonzero(total == np.repeat(top, np.diff(np.append(heads, b - a))))
            best[target[a:b][heads]] = top
            back[target[a:b][won]], taken[target[a:b][won]] = source[a:b][won], piece[a:b][won]

        first = bounds[:-1] + np.arange(len(sizes))
        node, owner, found = first + sizes, np.arange(len(sizes)), []
        while len(node):
            found.append((owner, taken[node]))
            node = back[node]
            going = node > first[owner]
            node, owner = node[going], owner[going]
        if not found:
            return np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        owners = np.concatenate([o for o, _ in found])[::-1]
        pieces = np.concatenate([p for _, p in found])[::-1]
        order = np.argsort(owners, kind="stable")
        return (pieces[order].astype(np.int32),
                np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(sizes)))])[parts])


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_pieces``, ``pieces`` and ``checksum`` (CRC-32 of the text) of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary)
        for block in text_blocks(batches):
            pieces, bounds = lattice.encode(block)
            texts = (block.data[a:b] for a, b in zip(block.offsets[:-1], block.offsets[1:]))
            yield pa.record_batch({
                "doc_id": block.rows["id"], "n_pieces": np.diff(bounds),
                "pieces": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(pieces)),
                "checksum": np.array([zlib.crc32(t) for t in texts], dtype=np.int64)})

    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, n_pieces long, pieces array<int>, checksum long"))


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary, column: str = "pieces",
                  into: str = "text") -> DataFrame:
    """Add the text that each list of piece ids spells; a null list gives null."""
    sizes = np.cumsum([0] + [len(p) for p in vocabulary.pieces])
    letters = np.frombuffer(b"".join(vocabulary.pieces), dtype=np.uint8)

    @F.pandas_udf("binary")
    def spell(lists):
        return lists.map(lambda ids: None if ids is None else _gather(
            letters, sizes, ids.astype(np.int64))[0].tobytes())

    return encoded.withColumn(into, spell(column).cast("string"))
