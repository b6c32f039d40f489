"""Word-piece counts of whole texts in linear time, without building the pieces.

A word is cut greedily: the longest piece of the vocabulary that it begins
with, then the longest that the rest begins with, and so on.  The pieces form a
trie.  Where no piece goes on with the next byte, a failure link leads to the
node for what is left once the pieces found so far are cut off, and the number
of those pieces is stored with the link.  So every byte is read once.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from netpulse.llm.subwords import tokenizer_file
from netpulse.sources.tables import read_table

NOWHERE = -1


class PieceCounter:
    """Counts the pieces of words; ``pieces`` are bytes, with a leading space where a word begins."""

    MEMORY = 500_000

    def __init__(self, pieces: Iterable[bytes]):
        self.child: dict[int, int] = {}  # node * 256 + byte -> node
        is_piece = bytearray(1)
        for piece in pieces:
            node = 0
            for byte in piece:
                node = self.child.setdefault(node << 8 | byte, len(is_piece))
                if node == len(is_piece):
                    is_piece.append(0)
            is_piece[node] = node > 0
        self.fail, self.popped = [NOWHERE] * len(is_piece), [0] * len(is_piece)
        below: dict[int, list[int]] = {}
        for edge in self.child:
            below.setdefault(edge >> 8, []).append(edge)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for edge in below.get(node, ()):
                new = self.child[edge]
                queue.append(new)
                if is_piece[new]:
                    self.fail[new], self.popped[new] = 0, 1
                    continue
                at, count = self.fail[node], self.popped[node]
                while at != NOWHERE and (at << 8 | edge & 255) not in self.child:
                    at, count = self.fail[at], count + self.popped[at]
                if at != NOWHERE:
                    self.fail[new], self.popped[new] = self.child[at << 8 | edge & 255], count
        self.known: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        """Pieces of one word; 1 if the vocabulary can't spell it."""
        child, fail, popped = self.child, self.fail, self.popped
        node = total = 0
        for byte in b" " + word:
            while (new := child.get(node << 8 | byte)) is None:
                total += popped[node]
                node = fail[node]
                if node == NOWHERE:
                    return 1
            node = new
        while node:
            total += popped[node]
            node = fail[node]
            if node == NOWHERE:
                return 1
        return total

    def count_words(self, words: list[bytes]) -> int:
        if len(self.known) > self.MEMORY:
            self.known.clear()
        try:
            return sum(map(self.known.__getitem__, words))
        except KeyError:
            self.known.update((w, self.count(w)) for w in set(words) if w not in self.known)
            return sum(map(self.known.__getitem__, words))


def byte_pieces(path: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file, which writes every byte as a printable character.

    Bytes that are printable in Latin-1 stand for themselves, the others are
    numbered from 256 in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return [bytes(byte[c] for c in piece) for piece in vocabulary if all(c in byte for c in piece)]


@cache
def piece_counter(path: str) -> PieceCounter:
    """The automaton of this Python process for a vocabulary file."""
    return PieceCounter(byte_pieces(path))


def count_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words`` and ``n_pieces`` of every row's whole text.

    Words are runs without ASCII white space.  NULL and empty texts have none.
    Repeated rows and rows without an id are counted like any other.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for batch in batches:
            found = np.zeros((2, len(batch)), np.int64)
            for k, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                found[:, k] = len(words), counter.count_words(words)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], [id_col, "n_words", "n_pieces"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, n_words long, n_pieces long")


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-piece counts of all documents."""
    return count_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
