"""Test items that leaked into training texts, as they are or edited.

Runs of three words lead from texts to items.  A table of bits, of the same
size for any benchmark, tells most other runs of a text apart at once; the rest
are joined with the items' runs.  All runs count, also frequent ones: those that
outlast an edit are in the exact and the edited copies.  Where a run is found
and the text around it has enough of the item's words, the item is aligned with
it (Smith-Waterman, over words), and the share of the item's words that the
alignment matches decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.session import checkpoint_root
from netpulse.sources.tables import read_table

SEED_WORDS = 3
#: Least share of an item's words that a leak matches.
SIMILARITY = 0.7
#: Bits that tell which runs the items have, as a power of two.
FILTER_BITS = 24
#: Runs that start in the same stretch of so many words are aligned together.
STRETCH = 64

WORDS = re.compile(r"[^\W_]+").findall


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each run of letters and digits, in lower case."""
    return np.array([xxhash.xxh64_intdigest(w) for w in WORDS((text or "").lower())], np.uint64)


def seeds(words: np.ndarray) -> np.ndarray:
    """A hash for each run of ``SEED_WORDS`` words; a shorter text is one run."""
    width = min(SEED_WORDS, len(words))
    if not width:
        return words
    found = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        found = found * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - width + 1 + k]
        found ^= found >> np.uint64(29)
    return found


def most_matches(own: np.ndarray, n: np.ndarray, text: np.ndarray) -> int:
    """How many words an alignment can match at most, for an item's distinct words in order and their counts."""
    at = np.minimum(np.searchsorted(own, text), len(own) - 1)
    return int(np.minimum(np.bincount(at[own[at] == text], minlength=len(own)), n).sum())


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The best local alignment: words matched, and where in ``text`` it begins and ends.

    A match counts 2, a replaced, missing or added word -1.
    """
    best = np.zeros((len(item) + 1, len(text) + 1), np.int32)
    place = np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        row = best[i - 1] - 1
        row[1:] = np.maximum(row[1:], best[i - 1, :-1] + np.where(text == word, 2, -1))
        np.maximum(row, 0, out=row)
        best[i] = np.maximum.accumulate(row + place) - place
    i, j = np.unravel_index(best.argmax(), best.shape)
    end, matched = int(j), 0
    while best[i, j] > 0:
        same = item[i - 1] == text[j - 1]
        if best[i, j] == best[i - 1, j - 1] + (2 if same else -1):
            matched += int(same)
            i, j = i - 1, j - 1
        elif best[i, j] == best[i - 1, j] - 1:
            i -= 1
        else:
            j -= 1
    return matched, int(j), end


def item_seeds(items: DataFrame) -> DataFrame:
    """``item``, its ``words`` as hashes, and each ``seed`` with its position ``at``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1)):
                words = word_hashes(text.as_py())
                found = seeds(words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item.as_py()] * len(found), batch.column(0).type), pa.array([words.view(np.int64)] * len(found), pa.list_(pa.int64())),
                     pa.array(found.view(np.int64)), pa.array(np.arange(len(found)))], ["item", "words", "seed", "at"])

    kind = items.schema["item"].dataType.simpleString()
    return items.select("item", "text").mapInArrow(cut, f"item {kind}, words array<long>, seed long, at long")


def seed_filter(runs: DataFrame) -> np.ndarray:
    """Bits set for the runs' hashes, gathered as at most ``2 ** FILTER_BITS / 64`` numbers."""
    bit = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    found = (runs.select((bit / 64).cast("int").alias("at"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) % 64 as int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def text_seeds(docs: DataFrame, filled: np.ndarray) -> DataFrame:
    """``doc``, ``seed`` and its position ``start`` for the runs of whole texts that pass the filter."""
    packed = np.packbits(filled)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = np.unpackbits(packed).view(bool)
        for batch in batches:
            owner, places, found = [], [], []
            for k, text in enumerate(batch.column(1)):
                runs = seeds(word_hashes(text.as_py()))
                at = np.flatnonzero(filled[runs >> np.uint64(64 - FILTER_BITS)])
                owner.append(np.full(len(at), k))
                places.append(at)
                found.append(runs[at].view(np.int64))
            if owner:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(owner))), pa.array(np.concatenate(found)),
                                                  pa.array(np.concatenate(places))], ["doc", "seed", "start"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "text").mapInArrow(scan, f"doc {kind}, seed long, start long")


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row for each text and item that it contains: ``similarity``, and its first and last word in the text.

    ``id_col`` and ``item_col`` name the pair.  ``similarity`` is the share of
    the item's words that the best alignment matches.  Words are runs of
    letters and digits, without case.  Texts and items without words, and rows
    without an id, have no row; rows that share an id are one text's parts.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    items = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    runs = item_seeds(items).checkpoint()
    hits = text_seeds(docs, seed_filter(runs)).checkpoint()
    stretch = F.floor((F.col("start") - F.col("at")) / STRETCH)
    places = hits.join(runs.select("item", "seed", "at"), "seed").select("doc", "item", stretch.alias("stretch")).distinct()
    words = runs.where("at = 0").select("item", "words")
    wanted = places.join(words, "item").groupBy("doc", "item", "words").agg(F.collect_set("stretch").alias("stretches"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, text = None, np.zeros(0, np.uint64)
        for batch in batches:
            rows = []
            for k, whole in enumerate(batch.column(0)):
                if (whole := whole.as_py()) != last:
                    last, text = whole, word_hashes(whole)
                item = np.array(batch.column(3)[k].as_py(), np.int64).view(np.uint64)
                slack = len(item) // 2 + 1
                own, n = np.unique(item, return_counts=True)
                best = (0, 0, 0)
                for stretch in batch.column(4)[k].as_py():
                    first = max(0, stretch * STRETCH - slack)
                    around = text[first:(stretch + 1) * STRETCH + len(item) + slack]
                    if most_matches(own, n, around) / len(item) < similarity:
                        continue
                    matched, start, end = align(item, around)
                    best = max(best, (matched, first + start, first + end - 1))
                rows.append((best[0] / len(item), *best[1:]))
            values = np.array(rows).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(values[:, 0]),
                                              *(pa.array(values[:, c].astype(np.int64)) for c in (1, 2))],
                                             [id_col, item_col, "similarity", "first_word", "last_word"])

    kinds = f"`{id_col}` {docs.schema['doc'].dataType.simpleString()}, `{item_col}` {items.schema['item'].dataType.simpleString()}"
    found = (docs.join(wanted, "doc").select("text", "doc", "item", "words", "stretches")
             .mapInArrow(compare, f"{kinds}, similarity double, first_word long, last_word long").where(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", "first_word", "last_word")).alias("best")
    return found.groupBy(id_col, item_col).agg(best).select(id_col, item_col, "best.*")


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose text contains no test item."""
    leaks = find_leaks(docs, items, id_col, **options).select(id_col).distinct()
    return docs.join(leaks, id_col, "left_anti").select(*docs.columns)


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in any of the documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
