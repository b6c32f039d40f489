"""Capture files -> frames.

A classic capture file is a 24-byte header (magic number, versions, zone,
accuracy, snap length, link type) followed by records of a 16-byte header
(seconds, fraction, captured length, original length) and the captured bytes.
The magic number gives the byte order and the time unit (microseconds or
nanoseconds).  A pcapng file is a chain of blocks: section headers (byte
order), interface descriptions (link type, time resolution) and enhanced or
simple packet blocks, one frame each.  Records have no sync markers, so a file is walked from its
start.  Small files are the unit of parallel work, which is how the binary-file
source and a file table partition them anyway; large classic files are first cut
into pieces at record boundaries.

The walk runs in ``mapInArrow``: per record only the 16-byte header is
unpacked in Python, and each output batch's bytes are gathered into one Arrow
buffer.  A record cut off by the end of the file ends that file (earlier
frames are kept); a file with an unreadable header gives no frames.
"""

from __future__ import annotations

import struct
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.schemas import FRAMES_SCHEMA, HEADER_FIELDS
from netpulse.session import ship_with_tasks, use_utc

# Magic numbers of the classic capture format, as read in the file's own byte order.
MAGIC_MICROS = 0xA1B2C3D4
MAGIC_NANOS = 0xA1B23C4D
FILE_HEADER_LEN = 24
RECORD_HEADER_LEN = 16

# Output batches are cut at this many captured bytes so 32-bit Arrow offsets never overflow.
BATCH_BYTES = 64 << 20
# Files above the first size are decoded by several tasks, in pieces of the second.
LARGE_FILE_BYTES = 32 << 20
PIECE_BYTES = 2 << 20
# Pieces that one task decodes, at most, on average.
TASK_BYTES = 64 << 20

_OUT_SCHEMA = pa.schema([
    ("file", pa.string()),
    ("frame_no", pa.int64()),
    ("ts", pa.timestamp("us", tz="UTC")),
    ("orig_len", pa.int32()),
    ("link_type", pa.int32()),
    ("data", pa.binary()),
])


def file_layout(content: bytes) -> tuple[str, bool, int] | None:
    """(struct byte-order prefix, nanosecond flag, link type), or None when unreadable."""
    if content is None or len(content) < FILE_HEADER_LEN:
        return None
    for order in ("<", ">"):
        magic = struct.unpack_from(order + "I", content, 0)[0]
        if magic in (MAGIC_MICROS, MAGIC_NANOS):
            link_type = struct.unpack_from(order + "I", content, 20)[0]
            return order, magic == MAGIC_NANOS, link_type
    return None


def _batch(path, frame_nos, micros, origs, link_types, chunks, sizes) -> pa.RecordBatch:
    offsets = [0]
    for s in sizes:
        offsets.append(offsets[-1] + s)
    data = pa.Array.from_buffers(pa.binary(), len(sizes),
                                 [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(b"".join(chunks))])
    n = len(sizes)
    return pa.RecordBatch.from_arrays([
        pa.array([path] * n, pa.string()),
        pa.array(frame_nos, pa.int64()),
        pa.array(micros, pa.int64()).cast(pa.timestamp("us", tz="UTC")),
        pa.array(origs, pa.int64()).cast(pa.int32(), safe=False),
        pa.array(link_types if isinstance(link_types, list) else [link_types] * n, pa.int64()).cast(
            pa.int32(), safe=False),
        data,
    ], schema=_OUT_SCHEMA)


# Block types of the next-generation capture format.
PCAPNG_SECTION = 0x0A0D0D0A
PCAPNG_BYTE_ORDER = 0x1A2B3C4D
PCAPNG_INTERFACE = 0x00000001
PCAPNG_SIMPLE_PACKET = 0x00000003
PCAPNG_ENHANCED_PACKET = 0x00000006
PCAPNG_OPT_TSRESOL = 9


def _units_per_second(code: int) -> int:
    """Clock units per second for an interface's time resolution option byte."""
    return 2 ** (code & 0x7F) if code & 0x80 else 10 ** code


def _interface(order: str, body: memoryview) -> tuple[int, int, int]:
    """(link type, snap length, units per second) of an interface description block."""
    link, _, snap = struct.unpack_from(order + "HHI", body, 0)
    units = 1_000_000
    pos = 8
    while pos + 4 <= len(body):
        code, length = struct.unpack_from(order + "HH", body, pos)
        if code == 0:
            break
        if code == PCAPNG_OPT_TSRESOL and length >= 1 and pos + 5 <= len(body):
            units = _units_per_second(body[pos + 4])
        pos += 4 + ((length + 3) & ~3)
    return link, snap, units


def split_pcapng(path: str, content: bytes, batch_bytes: int = BATCH_BYTES):
    """Yield Arrow batches of the complete packet blocks of a pcapng file."""
    view = memoryview(content)
    size = len(content)
    pos = 0
    order = "<"
    interfaces: list[tuple[int, int, int]] = []
    frame_no = 0
    frame_nos, micros, origs, links, chunks, sizes = [], [], [], [], [], []
    pending = 0
    while pos + 12 <= size:
        block_type = struct.unpack_from("<I", view, pos)[0]
        if block_type == PCAPNG_SECTION:
            magic = struct.unpack_from("<I", view, pos + 8)[0]
            if magic == PCAPNG_BYTE_ORDER:
                order = "<"
            elif struct.unpack_from(">I", view, pos + 8)[0] == PCAPNG_BYTE_ORDER:
                order = ">"
            else:
                return
            interfaces = []
        else:
            block_type = struct.unpack_from(order + "I", view, pos)[0]
        total = struct.unpack_from(order + "I", view, pos + 4)[0]
        if total < 12 or total % 4 or pos + total > size:
            break
        body = view[pos + 8:pos + total - 4]
        if block_type == PCAPNG_INTERFACE and len(body) >= 8:
            interfaces.append(_interface(order, body))
        elif block_type == PCAPNG_ENHANCED_PACKET and len(body) >= 20:
            iface, high, low, incl, orig = struct.unpack_from(order + "IIIII", body, 0)
            if iface >= len(interfaces) or 20 + incl > len(body):
                break
            link, _, units = interfaces[iface]
            frame_no += 1
            ticks = (high << 32) | low
            frame_nos.append(frame_no)
            micros.append(ticks * 1_000_000 // units)
            origs.append(orig)
            links.append(link)
            chunks.append(body[20:20 + incl])
            sizes.append(incl)
            pending += incl
        elif block_type == PCAPNG_SIMPLE_PACKET and len(body) >= 4 and interfaces:
            orig = struct.unpack_from(order + "I", body, 0)[0]
            link, snap, _ = interfaces[0]
            incl = min(orig, snap) if snap else orig
            if 4 + incl > len(body):
                break
            frame_no += 1
            frame_nos.append(frame_no)
            micros.append(None)
            origs.append(orig)
            links.append(link)
            chunks.append(body[4:4 + incl])
            sizes.append(incl)
            pending += incl
        pos += total
        if pending >= batch_bytes:
            yield _batch(path, frame_nos, micros, origs, links, chunks, sizes)
            frame_nos, micros, origs, links, chunks, sizes = [], [], [], [], [], []
            pending = 0
    if sizes:
        yield _batch(path, frame_nos, micros, origs, links, chunks, sizes)


def split_file(path: str, content: bytes, batch_bytes: int = BATCH_BYTES):
    """Yield Arrow batches of the complete records of one capture file (classic or pcapng)."""
    if content is not None and len(content) >= 12 and struct.unpack_from("<I", content, 0)[0] == PCAPNG_SECTION:
        yield from split_pcapng(path, content, batch_bytes)
        return
    layout = file_layout(content)
    if layout is None:
        return
    order, nanos, link_type = layout
    record = struct.Struct(order + "IIII")
    view = memoryview(content)
    size = len(content)
    pos = FILE_HEADER_LEN
    frame_no = 0
    frame_nos, micros, origs, chunks, sizes = [], [], [], [], []
    pending = 0
    while pos + RECORD_HEADER_LEN <= size:
        sec, frac, incl, orig = record.unpack_from(view, pos)
        start = pos + RECORD_HEADER_LEN
        if start + incl > size:
            break
        frame_no += 1
        frame_nos.append(frame_no)
        micros.append(sec * 1_000_000 + (frac // 1000 if nanos else frac))
        origs.append(orig)
        chunks.append(view[start:start + incl])
        sizes.append(incl)
        pending += incl
        pos = start + incl
        if pending >= batch_bytes:
            yield _batch(path, frame_nos, micros, origs, link_type, chunks, sizes)
            frame_nos, micros, origs, chunks, sizes = [], [], [], [], []
            pending = 0
    if sizes:
        yield _batch(path, frame_nos, micros, origs, link_type, chunks, sizes)


# Link, network and transport layer rules used to locate headers.
ETHERNET = 1
LINUX_COOKED = 113
ETH_VLAN = 0x8100
ETH_IPV4 = 0x0800
ETH_IPV6 = 0x86DD
PROTO_TCP = 6
PROTO_UDP = 17


def _binary_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start offset, captured length, byte values) of a binary Arrow array."""
    n = len(arr)
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32)[arr.offset: arr.offset + n + 1].astype(np.int64)
    values = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    start = offsets[:-1]
    cap = offsets[1:] - offsets[:-1]
    if arr.null_count:
        cap = np.where(np.asarray(arr.is_valid()), cap, 0)
    return start, cap, values


def locate_headers_batch(data: pa.Array, link_type: pa.Array) -> dict[str, pa.Array]:
    """Vectorised layer offsets and flags for a batch of frames (see HEADER_FIELDS)."""
    start, cap, values = _binary_parts(data)
    lt = np.asarray(link_type.fill_null(-1), dtype=np.int64)

    def byte(off):
        ok = (off >= 0) & (off < cap)
        if values.size == 0:
            return np.full(cap.shape, -1, np.int64)
        return np.where(ok, values[np.where(ok, start + off, 0)].astype(np.int64), -1)

    def u16(off):
        hi, lo = byte(off), byte(off + 1)
        return np.where((hi >= 0) & (lo >= 0), hi * 256 + lo, -1)

    eth = lt == ETHERNET
    sll = lt == LINUX_COOKED
    tags = np.zeros(cap.shape, np.int64)
    while (more := eth & (u16(12 + 4 * tags) == ETH_VLAN)).any():
        tags += more
    eth_type = u16(12 + 4 * tags)
    eth_off = 14 + 4 * tags
    net = np.where(eth, eth_off, np.where(sll, 16, -1))
    etype = np.where(eth, eth_type, np.where(sll, u16(np.full(cap.shape, 14, np.int64)), -1))
    link_cut = np.where(eth, cap < eth_off, np.where(sll, cap < 16, False))
    is_v4 = (etype == ETH_IPV4) & ~link_cut
    is_v6 = (etype == ETH_IPV6) & ~link_cut
    ip0 = byte(net)
    ipv4 = is_v4 & (cap >= net + 20) & ((ip0 >> 4) == 4)
    v6_base = is_v6 & (cap >= net + 40)
    ihl = np.where(ipv4, (ip0 & 15) * 4, -1)
    frag = np.where(ipv4, u16(net + 6) & 0x1FFF, -1)
    proto = np.where(ipv4, byte(net + 9), np.where(v6_base, byte(net + 6), -1))
    v4_ok = ipv4 & (ihl >= 20)
    first_frag = (v4_ok & (frag == 0)) | v6_base
    l4 = np.where(v4_ok, net + ihl, np.where(v6_base, net + 40, -1))
    tcp = first_frag & (proto == PROTO_TCP) & (cap >= l4 + 14)
    udp = first_frag & (proto == PROTO_UDP) & (cap >= l4 + 4)
    doff = np.where(tcp, (byte(l4 + 12) >> 4) * 4, -1)
    payload = np.where(tcp, l4 + doff, np.where(udp, l4 + 8, -1))

    def ints(x):
        return pa.array(x.astype(np.int32), pa.int32(), mask=x < 0)

    def flags(x):
        return pa.array(x.astype(bool), pa.bool_())

    return {
        "_cap": ints(cap), "_net": ints(net), "_etype": ints(etype), "_link_cut": flags(link_cut),
        "_is_v4": flags(is_v4), "_is_v6": flags(is_v6), "_ipv4": flags(ipv4), "_v6_base": flags(v6_base),
        "_v4_ok": flags(v4_ok), "_ihl": ints(ihl), "_frag": ints(frag), "_proto": ints(proto),
        "_first_frag": flags(first_frag), "_l4": ints(l4), "_tcp": flags(tcp), "_udp": flags(udp),
        "_doff": ints(doff), "_payload": ints(payload),
    }


def _with_headers(batch: pa.RecordBatch) -> pa.RecordBatch:
    located = locate_headers_batch(batch.column("data"), batch.column("link_type"))
    arrays = list(batch.columns) + [located[name] for name, _ in HEADER_FIELDS]
    names = list(batch.schema.names) + [name for name, _ in HEADER_FIELDS]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _split_located(batches):
    for batch in _split_batches(batches):
        yield _with_headers(batch)


def _locate_batches(batches):
    for batch in batches:
        yield _with_headers(batch)


def _split_batches(batches):
    for batch in batches:
        contents = batch.column("content")
        for i, (path, before) in enumerate(zip(batch.column("path").to_pylist(), batch.column("before").to_pylist())):
            content = contents[i].as_py()
            if content is not None:
                for frames in split_file(path, content):
                    yield frames if not before else frames.set_column(
                        1, "frame_no", pc.add(frames.column("frame_no"), before))


def cut_file(content: bytes, piece_bytes: int):
    """Cut a capture file between records into smaller ones; yield each with the number of frames before it.

    A record that the end of the file cuts off is left out.  Files of blocks, and
    files with an unreadable header, stay whole.
    """
    layout = file_layout(content)
    if layout is None:
        yield 0, content
        return
    length = struct.Struct(layout[0] + "8xI4x")
    header, size = content[:FILE_HEADER_LEN], len(content)
    start = pos = FILE_HEADER_LEN
    before = frames = 0
    while pos + RECORD_HEADER_LEN <= size:
        end = pos + RECORD_HEADER_LEN + length.unpack_from(content, pos)[0]
        if end > size:
            break
        pos, frames = end, frames + 1
        if pos - start >= piece_bytes:
            yield before, header + content[start:pos]
            start, before = pos, frames
    if pos > start:
        yield before, header + content[start:pos]


def _cut_batches(batches, piece_bytes: int):
    for batch in batches:
        contents = batch.column("content")
        for i, path in enumerate(batch.column("path").to_pylist()):
            for before, piece in cut_file(contents[i].as_py(), piece_bytes):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path], pa.string()), pa.array([piece], pa.binary()), pa.array([before], pa.int64())],
                    ["path", "content", "before"])


def spread_large_files(files: DataFrame) -> DataFrame:
    """``path``, ``content`` and ``before`` (frames before it): small files as they are, large ones in pieces.

    One task finds the record boundaries of a large file, which only takes its record
    headers; the pieces are then shuffled, so that many tasks decode them.  Whether
    there are large files is asked of the ``length`` column alone, if there is one.
    """
    uncut = ["path", "content", F.lit(0).cast("long").alias("before")]
    if "length" not in files.columns:
        return files.select(*uncut)
    is_large = F.coalesce(F.col("length") > LARGE_FILE_BYTES, F.lit(False))
    size = files.where(is_large).agg(F.sum("length")).first()[0]
    if not size:
        return files.select(*uncut)
    tasks = max(size // TASK_BYTES, min(size // PIECE_BYTES, 4 * files.sparkSession.sparkContext.defaultParallelism))
    pieces = files.where(is_large).select("path", "content").mapInArrow(
        partial(_cut_batches, piece_bytes=PIECE_BYTES), "path string, content binary, before long")
    return files.where(~is_large).select(*uncut).union(pieces.repartition(tasks, "path", "before"))


def split_capture_files(files: DataFrame) -> DataFrame:
    """One row per complete record: file, frame_no (from 1), ts, orig_len, link_type, data.

    ``files`` has ``path`` and ``content`` (a capture-file table, or the
    binary-file source over a folder).  Frame times are UTC, nanoseconds
    truncated to microseconds.
    """
    use_utc(files.sparkSession)
    return spread_large_files(files).mapInArrow(_split_batches, FRAMES_SCHEMA)


def split_and_locate(files: DataFrame) -> DataFrame:
    """Frames of :func:`split_capture_files` plus their located layer headers.

    The offsets are computed in the same task pass, vectorised over each
    batch, so decoding reads plain columns afterwards.
    """
    use_utc(files.sparkSession)
    return spread_large_files(files).mapInArrow(_split_located, located_schema(FRAMES_SCHEMA))


def locate_headers(frames: DataFrame) -> DataFrame:
    """Add the located layer headers to frames from any source (data, link_type needed)."""
    return frames.mapInArrow(_locate_batches, located_schema(frames.schema))


def located_schema(schema: T.StructType) -> T.StructType:
    fields = list(schema.fields)
    for name, kind in HEADER_FIELDS:
        fields.append(T.StructField(name, T.IntegerType() if kind == "int" else T.BooleanType(), True))
    return T.StructType(fields)


def read_capture_files(spark: SparkSession, path: str, glob: str = "*.pcap") -> DataFrame:
    """Capture files under a folder as (path, modificationTime, length, content)."""
    use_utc(spark)
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true")
            .load(path))


ship_with_tasks(__name__)
