"""DNS answers and server names from capture files, against plain Python."""

from __future__ import annotations

import datetime as dt
import re
import struct

from netpulse.operators.dns_answers import address_records, dns_answers
from netpulse.plans.capture_jobs import capture_files
from netpulse.schemas import FRAMES_SCHEMA
from netpulse.sources.tables import read_table
from tests import dissector


def name(text):
    return b"".join(bytes([len(p)]) + p for p in text.encode().split(b".")) + b"\0"


def record(owner, data=b"\x0a\x00\x00\x07", kind=1, internet=1, size=None):
    return owner + struct.pack(">HHIH", kind, internet, 60, len(data) if size is None else size) + data


def message(*records, question=name("www.Example.com"), questions=1, answers=None, flags=0x8180):
    head = struct.pack(">HHHHHH", 7, flags, questions, len(records) if answers is None else answers, 0, 0)
    return head + (question + b"\0\1\0\1") * questions + b"".join(records)


def pointer(at):
    return struct.pack(">H", 0xC000 | at)


ALIAS = record(pointer(12), name("host.example.net"), kind=5)
FOUND = ("www.Example.com", "10.0.0.7")


def test_records_of_hand_packed_messages():
    """Made-up messages with pointers, loops and cut or damaged records."""
    assert list(address_records(message(record(pointer(12)), record(pointer(16), b"\x01\x02\x03\x04")))) == [
        FOUND, ("Example.com", "1.2.3.4")]
    alias_data = 12 + 17 + 4 + 12  # where the alias record's data begins
    assert list(address_records(message(ALIAS, record(pointer(alias_data))))) == [("host.example.net", "10.0.0.7")]
    assert list(address_records(message(record(b"\3api" + pointer(16))))) == [("api.Example.com", "10.0.0.7")]
    assert list(address_records(message(record(b"\0"), questions=0))) == [("", "10.0.0.7")]
    assert list(address_records(message(record(name("café.fr")), record(b"\2\xff\xfe\0"), questions=0))) == [
        ("café.fr", "10.0.0.7"), ("��", "10.0.0.7")]
    other = [record(pointer(12), kind=28, data=bytes(16)), record(pointer(12), internet=3), record(pointer(12), data=b"\1\2\3")]
    assert list(address_records(message(*other, record(pointer(12))))) == [FOUND]
    first, loop_at = record(pointer(12)), 12 + 17 + 4 + 16
    for damage in (pointer(loop_at), b"\1a" + pointer(loop_at), b"\x40a\0", pointer(4000), b"\x3fshort", record(pointer(12), size=400)):
        assert list(address_records(message(first, damage, record(pointer(12)), answers=3))) == [FOUND]
    whole = message(first, first)
    assert [len(list(address_records(whole[:n]))) for n in (0, 11, 30, len(whole) - 17, len(whole) - 1, len(whole))] == [0, 0, 0, 0, 1, 2]
    assert list(address_records(message(first, question=pointer(12)))) == []


def datagram(payload, port=53):
    udp = struct.pack(">HHHH", port, 40000, 8 + len(payload), 0) + payload
    ip = struct.pack(">BBHHHBBH4s4s", 0x45, 0, 20 + len(udp), 1, 0, 64, 17, 0, bytes(4), bytes(4))
    return bytes(12) + b"\x08\x00" + ip + udp


def test_only_answers_on_the_dns_port_count(spark):
    at = dt.datetime(2026, 3, 2)
    frames = [datagram(message(record(pointer(12)))), datagram(message(record(pointer(12)), flags=0x0100)),
              datagram(message(record(pointer(12))), port=5353), datagram(b"\0" * 3), None]
    rows = spark.createDataFrame([("f", i, at, 100, 1, f) for i, f in enumerate(frames)], FRAMES_SCHEMA)
    assert [(r.name, r.address) for r in dns_answers(rows).collect()] == [("www.example.com", "10.0.0.7")]


def decoded(spark, tables):
    for row in read_table(spark, tables, "capture_files").select("path", "content").collect():
        for _, _, ts, size, link, data in dissector.split(row.path, bytes(row.content)):
            yield ts, size, data, dissector.layers(data, link)


def plain_host(text):
    text = re.sub(r"\.+$", "", re.sub(r":[0-9]+$", "", (text or "").strip())).lower()
    return text or None
