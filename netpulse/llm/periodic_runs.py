"""Stretches of text that repeat with a fixed period, and texts without the repetitions.

A run with period ``p`` holds neighbouring multiples of ``p``, so comparing each
multiple with the next finds it; over all periods these pairs are a harmonic sum,
about ``n log n`` for ``n`` words.  Most pairs fail on a few words.  How far the
others agree to the right and to the left tells the run's ends.

Those lengths come from an index of sampled suffixes.  Only suffixes at positions
of a difference cover are sorted.  Any two positions reach the cover after the
same few words; these are compared directly, and the rest is the least common
prefix between the two samples in sorted order, a range minimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.llm import difference_cover

MIN_WORDS = 24
MIN_REPEATS = 3
PERIOD = 13
#: Pairs of positions compared at a time.
PAIR_BLOCK = 1 << 16

RUNS = "array<struct<start: long, length: long, period: long>>"


class CommonPrefixes:
    """How many symbols agree from any two positions of a sequence on."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.symbols = np.concatenate([symbols, np.full(PERIOD, -1)])  # no symbol of the sequence is negative
        at = [np.arange(r, self.size, PERIOD) for r in difference_cover.COVERS[PERIOD]]
        self.samples = np.concatenate(at)
        self.number = np.zeros(self.size, np.int64)
        self.number[self.samples] = np.arange(len(self.samples))
        ranks = self._ranks()
        order = np.argsort(ranks[-1])
        self.rank = ranks[-1]
        self.minima = [self._neighbours(order, ranks)]
        while 2 << len(self.minima) - 1 <= len(self.minima[0]):
            last, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _ranks(self) -> list[np.ndarray]:
        """Ranks of the samples by their first 1, 2, 4, ... periods of symbols, until all differ."""
        blocks = self.symbols[self.samples[:, None] + np.arange(PERIOD)]
        order = np.lexsort(blocks.T[::-1])
        new = (blocks[order][1:] != blocks[order][:-1]).any(axis=1)
        rank = np.zeros(len(order), np.int64)
        rank[order[1:]] = np.cumsum(new)
        ranks, step = [rank], 1
        while rank.max(initial=-1) + 1 < len(rank):
            later = self.samples + step * PERIOD < self.size  # the sample that many periods on is that many further
            follow = np.zeros(len(rank), np.int64)
            follow[later] = rank[np.flatnonzero(later) + step] + 1
            rank = np.unique(rank * (len(rank) + 1) + follow, return_inverse=True)[1]
            ranks.append(rank)
            step *= 2
        return ranks

    def _neighbours(self, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Common prefix of each sample with the one before it in order; 0 for the first."""
        left, right = self.samples[order[:-1]], self.samples[order[1:]]
        length = np.zeros(len(left), np.int64)
        for level in range(len(ranks) - 2, -1, -1):
            inside = np.flatnonzero(np.maximum(left, right) + length < self.size)
            a, b = self.number[(left + length)[inside]], self.number[(right + length)[inside]]
            length[inside[ranks[level][a] == ranks[level][b]]] += PERIOD << level
        return np.concatenate([[0], length + self._words(left + length, right + length, np.full(len(left), PERIOD))])

    def _words(self, left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Symbols that agree, compared one by one, up to ``most``."""
        length, going = np.zeros(len(left), np.int64), np.arange(len(left))
        for step in range(PERIOD):
            a, b = left[going] + step, right[going] + step
            inside = (most[going] > step) & (np.maximum(a, b) < self.size)
            going, a, b = going[inside], a[inside], b[inside]
            going = going[self.symbols[a] == self.symbols[b]]
            length[going] += 1
        return length

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The common prefix lengths of pairs of different positions; the end of the sequence is a position too."""
        shift = difference_cover.shifts(PERIOD)[left % PERIOD, right % PERIOD]
        length = self._words(left, right, shift)
        on = np.flatnonzero((length == shift) & (np.maximum(left, right) + shift < self.size))
        a, b = (self.rank[self.number[side[on] + shift[on]]] for side in (left, right))
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp(high - low + 1)[1] - 1
        for used in np.unique(level):
            here, table = level == used, self.minima[used]
            length[on[here]] += np.minimum(table[low[here]], table[high[here] - (1 << int(used)) + 1])
        return length


def grid_pairs(symbols: np.ndarray, min_length: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``k p`` and periods ``p`` at which a run may be, in blocks.

    A run holds as many multiples of ``p`` in a row as it has whole periods, with
    everything between them.
    """
    size = len(symbols)
    periods = np.arange(1, size // repeats + 1)
    held = np.maximum(repeats, min_length // periods)
    count = np.maximum(-(-size // periods) - held + 1, 0)
    first = np.concatenate([[0], np.cumsum(count)])
    for start in range(0, int(first[-1]), PAIR_BLOCK):
        pair = np.arange(start, min(start + PAIR_BLOCK, int(first[-1])))
        which = np.searchsorted(first, pair, "right") - 1
        period = periods[which]
        at, span = (pair - first[which]) * period, (held[which] - 2) * period
        for eighth in (0, 8, 4, 2, 6, 1, 3, 5, 7):
            probe = at + span * eighth // 8
            same = symbols[probe] == symbols[probe + period]
            at, period, span = at[same], period[same], span[same]
        yield at, period


def periodic_runs(symbols: np.ndarray, min_length: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows ``start, length, period`` of the maximal runs, by start, then period.

    ``symbols`` are integers from 0 on.  A run has at least ``min_length`` symbols
    and ``repeats`` (2 or more) times its smallest period, and no neighbour extends it.
    """
    size, found, right, left = len(symbols), [np.empty((0, 3), np.int64)], None, None
    known_period, known_end = np.ones(size, np.int64), np.zeros(size, np.int64)
    for at, period in grid_pairs(symbols, min_length, repeats):
        # Inside a known run, a multiple of its period leads to the same run again.
        new = (at + period >= known_end[at]) | (period % known_period[at] != 0)
        at, period = at[new], period[new]
        if not len(at):
            continue
        if right is None:
            right, left = CommonPrefixes(symbols), CommonPrefixes(symbols[::-1])
        before = left(size - at, size - at - period)
        length = before + period + right(at, at + period)
        keep = length >= np.maximum(min_length, repeats * period)
        found.append(np.unique(np.stack([at - before, length, period], axis=1)[keep], axis=0))
        for start, words, every in found[-1].tolist():
            known_period[start:start + words], known_end[start:start + words] = every, start + words
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch that repeats with a period also repeats with its multiples; the smallest comes first.
    fresh = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[:len(runs)]
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def numbered(words: list[bytes]) -> np.ndarray:
    """Equal words get equal numbers."""
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_length: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """Every row's ``id_col``, ``runs`` and ``collapsed``, the text with one period of each run.

    ``runs`` lists start, length (in words, from 0) and period of the maximal runs
    by start, then period.  ``collapsed`` joins the words that no run repeats by one
    space.  Words are runs without ASCII white space.  A NULL or empty text has no
    runs and collapses to the empty text.  Rows may repeat or lack an id; other
    columns are ignored.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                runs = periodic_runs(numbered(words), min_length, repeats)
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)] if len(runs) else words
                lists.append([dict(zip(("start", "length", "period"), run)) for run in runs.tolist()])
                texts.append(b" ".join(kept).decode())
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, kind), pa.array(texts, pa.string())],
                                             [id_col, "runs", "collapsed"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(collapse, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, runs {RUNS}, collapsed string")


def strongest_run(runs: str = "runs") -> Column:
    """The run with most repeats of its period, compared exactly; ties by smallest start, then period."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)
