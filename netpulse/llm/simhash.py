"""SimHash near-duplicates, linked by meeting in the middle of Hamming balls.

A document's fingerprint has 64 bits, each the majority vote of that bit in the
hashes of the document's word shingles.  Two fingerprints within ``d`` bits of
each other have a value between them that is at most half of ``d`` away from
both.  So every distinct fingerprint stands for all its variants within half
the distance, and fingerprints that share a variant are linked.

Variants with the same leading bits travel together: a fingerprint goes once to
every leading-bit pattern that its variants have, and the task that owns the
pattern writes out the variants.  That moves tens of rows per fingerprint
instead of thousands.  The number of leading bits follows the number of
fingerprints, which keeps the work of a task the same at every size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.graph import connected_components
from netpulse.session import checkpoint_root
from netpulse.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Shingles hashed, and variants held, at a time by one task.
SHINGLE_BLOCK = 1 << 16
VARIANT_BLOCK = 1 << 21


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text; 0 for NULL and for texts without words.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle.  A bit is 1 if more than half of
    the shingles, repeats included, have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLE_BLOCK):
        spans = zip(starts[at:at + SHINGLE_BLOCK], ends[at:at + SHINGLE_BLOCK])
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``id_col`` and ``fingerprint`` (the 64 bits as a long), one row per row of ``docs``."""
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], [id_col, "fingerprint"])

    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(fingerprints, f"`{id_col}` {kind}, fingerprint long")


@cache
def flips(width: int, most: int) -> list[np.ndarray]:
    """By number of bits: all masks of ``width`` bits with that many set, up to ``most``."""
    return [np.array([sum(1 << b for b in bits) for bits in combinations(range(width), k)], np.uint64)
            for k in range(min(most, width) + 1)]


def spanning_links(size: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links among ``size`` nodes: each node that isn't the least of its component, with the least."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    node = np.flatnonzero(root != np.arange(size))
    return node, root[node]


def colliding(prints: np.ndarray, pattern: int, lead: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in ``prints`` that share a variant whose first ``lead`` bits are ``pattern``.

    Pairs are those of the first fingerprint at each variant with the others
    there, which connects all of them.  For an odd distance one of the two may
    be a bit further from the variant, so the first must be one of the nearer.
    """
    near, far = distance // 2, distance - distance // 2
    tail = BITS - lead
    spent = np.bitwise_count((prints >> np.uint64(tail)) ^ np.uint64(pattern))
    masks = flips(tail, far)
    count = sum(int((spent == s).sum()) * sum(len(m) for m in masks[: far - s + 1]) for s in range(far + 1))
    if count > VARIANT_BLOCK and tail > far + 1:
        found = [colliding(prints, 2 * pattern + bit, lead + 1, distance) for bit in (0, 1)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    low = prints & np.uint64((1 << tail) - 1)
    keys, nodes, outer = [], [], []
    for s in range(far + 1):
        at = np.flatnonzero(spent == s)
        for k, mask in enumerate(masks[: far - s + 1]):
            keys.append((low[at][:, None] ^ mask).ravel())
            nodes.append(np.repeat(at, len(mask)))
            outer.append(np.full(len(at) * len(mask), s + k > near))
    key, node, outer = np.concatenate(keys), np.concatenate(nodes), np.concatenate(outer)
    ordered = np.sort(key)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hit = shared[np.minimum(np.searchsorted(shared, key), len(shared) - 1)] == key
    key, node, outer = key[hit], node[hit], outer[hit]
    order = np.lexsort((node, outer, key))
    key, node, outer = key[order], node[order], outer[order]
    first = np.concatenate([[True], key[1:] != key[:-1]])
    centre = np.flatnonzero(first)[np.cumsum(first) - 1]
    real = ~first & ~outer[centre] & (node != node[centre])
    pairs = np.unique(node[centre][real] * len(prints) + node[real])
    return pairs // len(prints), pairs % len(prints)


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``left``, ``right`` that connect all ``fingerprint`` values within ``max_distance`` bits.

    ``prints`` holds each fingerprint once.  Per leading-bit pattern the result
    has fewer links than fingerprints, however many of them are alike.
    """
    far = max_distance - max_distance // 2
    variants = sum(math.comb(BITS, k) for k in range(far + 1))
    lead = max(far + 1, math.ceil(math.log2(max(1, prints.count()) * variants / VARIANT_BLOCK)) + 1)
    patterns = F.array(*[F.lit(int(m)) for masks in flips(lead, far) for m in masks])

    def links(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        values = np.unique(rows.column("fingerprint").to_numpy()).view(np.uint64)
        left, right = colliding(values, key[0].as_py(), lead, max_distance)
        alike = np.bitwise_count(values[left] ^ values[right]) <= max_distance
        left, right = spanning_links(len(values), left[alike], right[alike])
        return pa.table({"left": values[left].view(np.int64), "right": values[right].view(np.int64)})

    return (prints.select("fingerprint", F.explode(patterns).alias("flip"))
            .select("fingerprint", F.shiftrightunsigned("fingerprint", BITS - lead).bitwiseXOR(F.col("flip")).alias("pattern"))
            .groupBy("pattern").applyInArrow(links, "left long, right long"))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every row's ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints at most ``max_distance`` bits apart.  Texts that are NULL or
    have no words share fingerprint 0.  Repeated rows are all returned, rows
    without an id too; a component without any id has a NULL ``component_id``.
    Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = simhash_fingerprints(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")),
                                "_id", "_text", shingle_words).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("_id").alias("first_id")).checkpoint()
    roots = connected_components(linked_fingerprints(prints, max_distance), "left", "right").checkpoint()
    linked = roots.join(prints, roots.node == prints.fingerprint)
    components = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    moved = roots.join(components, "root").select(F.col("node").alias("fingerprint"), "component_id")
    owner = (prints.join(moved, "fingerprint", "left")
             .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")).checkpoint())
    return rows.join(owner, "fingerprint").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each component: a row with the component's smallest id.

    Rows without an id stay, as no component can claim them.
    """
    groups = near_duplicate_components(docs, id_col, text_col, shingle_words, max_distance)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return (docs.join(kept, id_col, "left_semi").dropDuplicates([id_col]).select(*docs.columns)
            .union(docs.where(F.col(id_col).isNull())))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))
