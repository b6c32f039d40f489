"""Inputs beyond the usual sizes: tags, extensions, labels, header lines, thresholds and damaged JSON.

All frames and messages are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from netpulse.operators import frames, sketches
from netpulse.sources.wire import decode_wire_messages, validate_wire_messages


def tcp_frame(payload: bytes, tags: int = 0, port: int = 80, udp: bool = False) -> bytes:
    link = b"\x02" * 12 + b"\x81\x00\x00\x01" * tags + b"\x08\x00"
    ip = bytes([0x45, 0]) + b"\xff\xff" + b"\0\0\0\0" + bytes([64, 17 if udp else 6]) + b"\0\0" + bytes([10, 0, 0, 1, 10, 0, 0, 2])
    ports = (40000).to_bytes(2, "big") + port.to_bytes(2, "big")
    rest = b"\xff\xff\0\0" if udp else b"\0" * 8 + b"\x50\x18" + b"\0" * 6
    return link + ip + ports + rest + payload


def staged(spark, *data: bytes):
    rows = [("made-up", i, len(d), 1, bytearray(d)) for i, d in enumerate(data)]
    return frames.decode_headers(spark.createDataFrame(rows, "file string, frame_no int, orig_len int, link_type int, data binary"))


def test_many_vlan_tags(spark):
    got = staged(spark, *[tcp_frame(b"", tags) for tags in (0, 4, 6, 40)]).select(*frames.ipv4_fields()).collect()
    assert [r.src_ip for r in got] == ["10.0.0.1"] * 4


def test_long_http_header_block(spark):
    lines = b"".join(b"a%d: b\r\n" % i for i in range(6000))
    head = b"GET / HTTP/1.1\r\n"
    got = staged(spark, tcp_frame(head + lines + b"Host: late.example\r\n\r\nhost: body"), tcp_frame(head + lines + b"\r\nHost: body\r\n"),
                 tcp_frame(head + b"HOST:\tfirst \r\nhost: second\r\n")).select(*frames.http_fields()).collect()
    assert [r.http_host for r in got] == ["late.example", None, "first"] and {r.http_method for r in got} == {"GET"}


def test_server_name_after_many_extensions(spark):
    name = b"far.example"
    others = b"".join((100 + i).to_bytes(2, "big") + b"\0\0" for i in range(70))
    entry = b"\0" + len(name).to_bytes(2, "big") + name
    own = b"\0\0" + (len(entry) + 2).to_bytes(2, "big") + len(entry).to_bytes(2, "big") + entry
    body = b"\x03\x03" + b"\0" * 32 + b"\0" + b"\0\x02\x13\x01" + b"\x01\0" + len(others + own).to_bytes(2, "big") + others + own
    hello = b"\x01" + len(body).to_bytes(3, "big") + body
    record = b"\x16\x03\x01" + len(hello).to_bytes(2, "big") + hello
    assert frames.tls_server_name(staged(spark, tcp_frame(record, port=443))).first().server_name == "far.example"


def test_name_of_many_labels(spark):
    question = b"\0\x01\x01\0\0\x01" + b"\0" * 6 + b"\x01a" * 200 + b"\0" + b"\0\x01\0\x01"
    assert frames.dns_field(staged(spark, tcp_frame(question, port=53, udp=True))).first().dns_query == ".".join("a" * 200)


def test_small_heavy_hitter_threshold(spark):
    packets = spark.range(60_000).select(F.concat(F.lit("s"), F.col("id") % 20_000).alias("src_ip"), F.lit(1).alias("length")).union(
        spark.range(30).select(F.lit("busy"), F.lit(1)))
    assert [r.src_ip for r in sketches.heavy_hitter_sources(packets, phi=0.0003).collect()] == ["busy"]


def test_only_whole_json_objects_decode(spark):
    good = '{"src_ip": "1.1.1.1", "length": 5, "timestamp": "2026-03-02 00:00:00"'
    values = [good + "}", good + "} xx", good + "}" + good + "}", good + "}," + good + "}", good + ', "ttl": 1, "ttl": 2} ', "[" + good + "}]", '{}, "x"']
    rows = [(0, i, v.encode()) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary").withColumn("timestamp", F.current_timestamp())
    decoded = decode_wire_messages(messages).orderBy("offset").collect()
    assert [r.src_ip for r in decoded] == ["1.1.1.1", None, None, None, "1.1.1.1", None, None]
    status = {r.offset: r.status for r in validate_wire_messages(messages).collect()}
    assert [status[i] for i in range(7)] == ["ok"] + ["not_json"] * 3 + ["ok"] + ["not_json"] * 2
