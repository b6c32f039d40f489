"""Address records of captured DNS answers.

The message is found by column expressions (:mod:`netpulse.operators.frames`);
only answers reach Python, where names are followed through their compression
pointers.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.binary import tail, u8
from netpulse.operators.frames import decode_headers, dns_field
from netpulse.session import ship_with_tasks

ADDRESS_TYPE = 1
INTERNET_CLASS = 1
POINTER = 0xC0


class Malformed(ValueError):
    """A name that can't be read."""


def read_name(message: bytes, at: int) -> tuple[bytes, int]:
    """The name at a position, labels joined by dots, and the position after it.

    A name may end in a pointer to another place of the message.  One that leads back
    to a place already read is malformed, as is a label that the capture cut off.
    """
    labels, after, seen = [], None, set()
    while True:
        if at in seen or at >= len(message):
            raise Malformed
        seen.add(at)
        size = message[at]
        if size >= POINTER:
            if at + 2 > len(message):
                raise Malformed
            after = after or at + 2
            at = struct.unpack_from(">H", message, at)[0] - (POINTER << 8)
        elif size > 63 or at + 1 + size > len(message):
            raise Malformed
        elif size:
            labels.append(message[at + 1:at + 1 + size])
            at += 1 + size
        else:
            return b".".join(labels), after or at + 1


def address_records(message: bytes) -> Iterator[tuple[str, str]]:
    """Owner name and IPv4 address of each address record in the answer section, up to the first damage."""
    if len(message) < 12:
        return
    questions, answers = struct.unpack_from(">HH", message, 4)
    at = 12
    try:
        for _ in range(questions):
            at = read_name(message, at)[1] + 4
        for _ in range(answers):
            name, at = read_name(message, at)
            if at + 10 > len(message):
                return
            kind, internet, _, size = struct.unpack_from(">HHIH", message, at)
            at += 10 + size
            if at > len(message):
                return
            if (kind, internet, size) == (ADDRESS_TYPE, INTERNET_CLASS, 4):
                yield name.decode("utf-8", "replace"), ".".join(map(str, message[at - 4:at]))
    except Malformed:
        return


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, *record) for i, message in enumerate(batch.column("message")) for record in address_records(message.as_py())]
        which, names, addresses = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("ts").take(pa.array(which, pa.int64())), pa.array(names, pa.string()), pa.array(addresses, pa.string())],
            ["ts", "name", "address"])


def dns_answers(frames: DataFrame) -> DataFrame:
    """``ts``, ``name`` (lower case) and ``address`` of every address record in answers on port 53."""
    found = dns_field(decode_headers(frames)).select("ts", tail(F.col("data"), F.col("_dns")).alias("message"))
    answers = found.where(u8(F.col("message"), 2) >= 128)  # the response bit
    return answers.mapInArrow(_records, "ts timestamp, name string, address string").withColumn("name", F.lower("name"))


ship_with_tasks(__name__)
