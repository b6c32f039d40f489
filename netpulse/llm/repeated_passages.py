"""Removal of passages that an earlier document has too, found by difference-cover anchors.

A window is a fixed number of consecutive words.  Hashing and moving every
window of a corpus is dear, so documents first exchange anchors: shorter runs of
words that begin only at positions of a difference cover.  Wherever two
documents share a window, some shift within it brings both to a cover position,
so they share an anchor there.  Only the windows around shared anchors are then
extended to their full length and compared.

Documents travel in chunks of bounded size, and a chunk sends each hash once,
however many of its documents have it.  A passage that a third of all documents
share is therefore one entry a chunk, and no task sees all of its holders.  The
answer to a chunk is one bit for each hash that it sent.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm import difference_cover
from netpulse.sources.tables import read_table

WINDOW_WORDS = 13
#: Text in a chunk of documents, on average; hash buckets are as many as chunks.
CHUNK_BYTES = 8 << 20

QUESTIONS = "bucket long, chunk long, hashes binary, owners binary"
ANSWERS = "chunk long, step int, bucket long, elsewhere binary"


@cache
def weights(width: int) -> np.ndarray:
    """An odd multiplier for each place in a run of words."""
    return np.array([xxhash.xxh64_intdigest(str(place)) | 1 for place in range(width)], np.uint64)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` words from each position on; the last positions wrap around."""
    total = np.zeros(len(words), np.uint64)
    for place, weight in enumerate(weights(width)):
        total += weight * np.roll(words, -place)
    return total


class Held:
    """Distinct hashes in order, each with the least id that holds it here."""

    def __init__(self, hashes: np.ndarray, ids: np.ndarray):
        self.hashes, self.where = np.unique(hashes, return_inverse=True)
        self.least = np.full(len(self.hashes), np.iinfo(np.int64).max)
        greatest = np.full(len(self.hashes), np.iinfo(np.int64).min)
        np.minimum.at(self.least, self.where, ids)
        np.maximum.at(greatest, self.where, ids)
        self.several = self.least < greatest

    def edges(self, buckets: int) -> np.ndarray:
        """Where each bucket's hashes begin; buckets are equal ranges of the upper half of a hash."""
        lower = -(-(np.arange(buckets + 1, dtype=object) << 32) // buckets) << 32
        inner = np.searchsorted(self.hashes, lower[1:-1].astype(np.uint64))
        return np.concatenate([[0], inner, [len(self.hashes)]]).astype(np.int64)

    def questions(self, chunk: int, buckets: int, with_owners: bool) -> pa.Table:
        edges = self.edges(buckets)
        sent = [b for b in range(buckets) if edges[b] < edges[b + 1]]
        cut = [slice(edges[b], edges[b + 1]) for b in sent]
        return pa.table({
            "bucket": pa.array(sent, pa.int64()), "chunk": pa.array([chunk] * len(sent), pa.int64()),
            "hashes": pa.array([self.hashes[c].tobytes() for c in cut], pa.binary()),
            "owners": pa.array([self.least[c].tobytes() if with_owners else None for c in cut], pa.binary())})

    def elsewhere(self, answers: pa.Table, step: int, buckets: int) -> np.ndarray:
        """The bits that came back for the hashes sent in ``step``."""
        edges, found = self.edges(buckets), np.zeros(len(self.hashes), bool)
        for at, bucket, bits in zip(*(answers.column(c).to_pylist() for c in ("step", "bucket", "elsewhere"))):
            if at == step:
                low, high = edges[bucket], edges[bucket + 1]
                found[low:high] = np.unpackbits(np.frombuffer(bits, np.uint8), count=high - low)
        return found


def answer(questions: pa.Table, step: int) -> pa.Table:
    """For each hash of a chunk whether another chunk has it; with owners, whether one with a smaller id."""
    sent = [np.frombuffer(h, np.uint64) for h in questions.column("hashes").to_pylist()]
    hashes = np.concatenate(sent)
    order = np.argsort(hashes)
    first = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
    count = np.diff(np.append(first, len(hashes)))
    found = np.empty(len(hashes), bool)
    if questions.column("owners").null_count:
        found[order] = np.repeat(count > 1, count)
    else:
        owners = np.concatenate([np.frombuffer(o, np.int64) for o in questions.column("owners").to_pylist()])
        found[order] = np.repeat(np.minimum.reduceat(owners[order], first), count) < owners[order]
    parts = np.split(found, np.cumsum([len(s) for s in sent])[:-1])
    return pa.table({"chunk": questions.column("chunk"), "step": pa.array([step] * len(parts), pa.int32()),
                     "bucket": questions.column("bucket"),
                     "elsewhere": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})


class Chunk:
    """The words of a chunk's documents one after the other, and the positions compared in each step."""

    def __init__(self, docs: pa.Table, window: int, buckets: int):
        self.ids, self.window, self.buckets = docs.column("_id"), window, buckets
        self.texts = [(t or "").encode() for t in docs.column("_text").to_pylist()]
        hashed = [np.fromiter(map(xxhash.xxh64_intdigest, t.split()), np.uint64) for t in self.texts]
        self.words = np.concatenate(hashed)
        self.sizes = np.array([len(h) for h in hashed], np.int64)
        ends = np.cumsum(self.sizes)
        self.place = np.arange(len(self.words)) - np.repeat(ends - self.sizes, self.sizes)
        known = np.repeat(self.ids.is_valid().to_numpy(), self.sizes)
        self.left = np.where(known, np.repeat(self.sizes, self.sizes) - self.place, 0)
        self.owner = np.repeat(self.ids.fill_null(0).to_numpy(), self.sizes)
        self.period = difference_cover.period_up_to((window + 1) // 2)

    def anchors(self) -> tuple[np.ndarray, Held]:
        width = self.window - self.period + 1
        at = np.flatnonzero(difference_cover.members(self.period)[self.place % self.period] & (self.left >= width))
        return at, Held(run_hashes(self.words, width)[at], self.owner[at])

    def windows(self, answers: pa.Table) -> tuple[np.ndarray, Held]:
        """The windows that contain an anchor of another document."""
        at, anchors = self.anchors()
        shared = anchors.several | anchors.elsewhere(answers, 1, self.buckets)
        at = at[shared[anchors.where]]
        around = covered(at - np.minimum(self.place[at], self.period - 1), at + 1, len(self.words))
        at = np.flatnonzero(around & (self.left >= self.window))
        return at, Held(run_hashes(self.words, self.window)[at], self.owner[at])

    def without_repeats(self, answers: pa.Table) -> pa.Table:
        at, windows = self.windows(answers)
        repeated = windows.elsewhere(answers, 2, self.buckets)[windows.where] | (windows.least[windows.where] < self.owner[at])
        gone = covered(at[repeated], at[repeated] + self.window, len(self.words))
        texts, removed, start = [], [], 0
        for text, size in zip(self.texts, self.sizes.tolist()):
            drop, start = gone[start:start + size], start + size
            removed.append(int(drop.sum()))
            words = text.split()
            texts.append(b" ".join([words[i] for i in np.flatnonzero(~drop)] if removed[-1] else words).decode())
        return pa.table({"id": self.ids, "n_words": pa.array(self.sizes), "n_removed": pa.array(removed, pa.int64()),
                         "kept_text": pa.array(texts, pa.string())})


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` positions whether one of the stretches covers it."""
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size] > 0


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = WINDOW_WORDS) -> DataFrame:
    """Texts without the windows that begin anywhere in a document with a smaller id.

    Columns: ``id_col`` (an integer column), ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by one space.  Words are runs without
    ASCII white space.  Windows are judged on the texts as given, so of equal
    passages the one with the smallest id stays whole.  A NULL text has no words.
    Every row of ``docs`` gives a row: rows that share an id count as one document,
    which is never compared with itself, and rows without an id stay whole and
    take nothing from others.  Other columns are ignored.  Windows are compared by
    64-bit hashes of their words.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    parts = (rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0) // CHUNK_BYTES + 1
    chunks = rows.withColumn("chunk", F.pmod(F.xxhash64("_id", "_text"), F.lit(parts))).groupBy("chunk")

    def ask_anchors(key: tuple[pa.Scalar], docs: pa.Table) -> pa.Table:
        return Chunk(docs, window, parts).anchors()[1].questions(key[0].as_py(), parts, with_owners=False)

    def ask_windows(key: tuple[pa.Scalar], docs: pa.Table, answers: pa.Table) -> pa.Table:
        return Chunk(docs, window, parts).windows(answers)[1].questions(key[0].as_py(), parts, with_owners=True)

    def clean(docs: pa.Table, answers: pa.Table) -> pa.Table:
        return Chunk(docs, window, parts).without_repeats(answers)

    # All three passes read the same shuffled documents, so texts move once.
    shared = (chunks.applyInArrow(ask_anchors, QUESTIONS).groupBy("bucket")
              .applyInArrow(lambda questions: answer(questions, 1), ANSWERS).repartition("chunk"))
    repeated = (chunks.cogroup(shared.groupBy("chunk")).applyInArrow(ask_windows, QUESTIONS).groupBy("bucket")
                .applyInArrow(lambda questions: answer(questions, 2), ANSWERS))
    out = chunks.cogroup(shared.union(repeated).groupBy("chunk")).applyInArrow(
        clean, "id long, n_words long, n_removed long, kept_text string")
    return out.withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 13-word windows of earlier ones, as a checksum."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
