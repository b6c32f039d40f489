"""Token ids of a corpus in a compact binary table, in document order.

The table has one row per block of whole documents.  In a block, ids are
replaced by their frequency rank, and each rank takes as many bytes as it needs
(one for the 256 most frequent).  The byte counts, two bits each, stand apart
from the bytes themselves, so that a block is read with one table lookup per
control byte and no loop over tokens.

Spark writes and commits the table, so a lost executor's tasks are repeated
without leaving halves behind.

=============  =============================================================
shard          position of the block's part of the table in document order
block          position of the block in its shard
first          tokens of the shard before the block
ids            document ids, in order
lengths        tokens of each document, its end token included
symbols        the ids by rank, as unsigned 32-bit integers
control, data  the ranks: their byte counts and their bytes
=============  =============================================================
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.llm.subwords import encoder, tokenizer_file
from netpulse.session import fresh_dir
from netpulse.sources.tables import read_table

END_ID = 2
#: A block ends with the document that brings it to so many tokens.
BLOCK_TOKENS = 1 << 20
#: Text that is encoded at a time, unless one document has more.
ENCODED_BYTES = 1 << 22
#: Bytes of decoded ids that a task hands over at a time.
BATCH_BYTES = 1 << 23

#: For each control byte: which of the 4 x 4 bytes of its four ranks are stored.
STORED = (np.arange(4) <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[:, :, None]).reshape(256, 16)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``symbols``, ``control`` and ``data`` of a block of ids."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), "<u4")
    rank[symbols] = np.arange(len(symbols))
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[: len(ids)] = rank[ids]
    sizes = ((ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).reshape(-1, 4)
    control = (sizes << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 16)[STORED[control]]
    return symbols.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_ids(symbols: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` ids of a block."""
    stored = STORED[np.frombuffer(control, np.uint8)]
    ranks = np.zeros(stored.shape, np.uint8)
    ranks[stored] = np.frombuffer(data, np.uint8)
    return np.frombuffer(symbols, "<u4")[ranks.reshape(-1).view("<u4")[:count]]


def encoded_together(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``ENCODED_BYTES`` of text in the second column."""
    sizes = pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // ENCODED_BYTES)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def write_token_table(docs: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` to each, and write them in ascending order of their ids.

    NULL texts are empty.  Rows without an id come first; repeated ids are all
    kept, ordered by text.  Other columns are ignored.
    """
    columns = ("shard", "block", "first", "ids", "lengths", "symbols", "control", "data")
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        encode = encoder(vocabulary).encode_all
        ids, parts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            lengths = [len(p) // 4 for p in parts]
            values = [shard, block, first, ids, lengths, *encode_ids(np.frombuffer(b"".join(parts), "<u4"))]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())] + [pa.binary()] * 3
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], list(columns))

        for batch in batches:
            for some in encoded_together(batch):
                for doc, found in zip(some.column(0).to_pylist(), encode(some.column(1).to_pylist())):
                    ids.append(doc)
                    parts.append(found + end)
                    size += len(parts[-1]) // 4
                    if size >= BLOCK_TOKENS:
                        yield packed()
                        block, first = block + 1, first + size
                        ids, parts, size = [], [], 0
        if ids:
            yield packed()

    order = [F.col(id_col).asc_nulls_first(), F.col(text_col)]
    (docs.select(F.col(id_col).cast("long"), text_col)
     .repartitionByRange(order[0]).sortWithinPartitions(*order)
     .mapInArrow(blocks, "shard int, block int, first long, ids array<long>, lengths array<int>,"
                         " symbols binary, control binary, data binary")
     .write.option("compression", "zstd").parquet(path))


def read_token_table(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document's id, ``start`` (tokens of all documents before it), ``n_tokens`` and ``tokens``.

    ``tokens`` are unsigned 32-bit little-endian integers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                tokens = decode_ids(row["symbols"], row["control"], row["data"], int(ends[-1])).tobytes()
                cuts = np.flatnonzero(np.diff(ends * 4 // BATCH_BYTES)) + 1
                for part in np.split(np.arange(len(ends)), cuts):
                    spans = zip((ends - lengths)[part] * 4, ends[part] * 4)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["shard"]] * len(part), pa.int32()),
                        pa.array(row["ids"][part[0]:part[-1] + 1], pa.int64()),
                        pa.array(row["first"] + (ends - lengths)[part]), pa.array(lengths[part]),
                        pa.array([tokens[a:b] for a, b in spans], pa.binary())],
                        ["shard", id_col, "first", "n_tokens", "tokens"])

    stored = spark.read.parquet(path)
    sizes = stored.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    # One row per shard, that is per task of the writing job.
    before = sizes.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    return (stored.mapInArrow(documents, f"shard int, `{id_col}` long, first long, n_tokens long, tokens binary")
            .join(F.broadcast(before), "shard")
            .select(id_col, (F.col("before") + F.col("first")).alias("start"), "n_tokens", "tokens"))


def token_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the documents' tokens to a new table and return where each begins, with a checksum of what is read back."""
    path = fresh_dir(docs.sparkSession, "tokens")
    write_token_table(docs, path, vocabulary, id_col, text_col)
    return (read_token_table(docs.sparkSession, path, id_col)
            .select(id_col, "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of all documents, written in document order and read back."""
    return token_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
