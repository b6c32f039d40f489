"""The connection log against a loop over packets in time order."""

from __future__ import annotations

import datetime as dt
import re

from netpulse.functions.labels import SERVICE_PORTS
from netpulse.operators.dedupe import dedupe_raw_packets
from netpulse.plans.connections import connection_log
from netpulse.schemas import RAW_PACKETS_SCHEMA
from netpulse.sources.tables import read_table

IDLE = dt.timedelta(minutes=5)


def plain_log(packets):
    open_ones, closed = {}, []
    rows = [p for p in packets if None not in (p.packet_timestamp, p.transport, p.src_ip, p.dst_ip, p.src_port, p.dst_port)]
    for p in sorted(rows, key=lambda p: p.packet_timestamp):
        source, target = (p.src_port, p.src_ip), (p.dst_port, p.dst_ip)
        server, client = sorted([source, target])
        key = (p.transport, client, server)
        c = open_ones.get(key)
        if c is None or p.packet_timestamp - c["end"] > IDLE:
            c = open_ones[key] = {"start": p.packet_timestamp, "key": key, "out": [0, 0], "in": [0, 0], "flags": None}
            closed.append(c)
        c["end"] = p.packet_timestamp
        way = c["out"] if source == client else c["in"]
        way[0] += 1
        way[1] += p.length or 0
        if re.fullmatch(r"0x[0-9a-fA-F]{1,4}", p.tcp_flags or ""):
            c["flags"] = (c["flags"] or 0) | int(p.tcp_flags, 16)
    return sorted(((c["start"], c["end"], c["key"][1][1], c["key"][1][0], c["key"][2][1], c["key"][2][0], c["key"][0],
                    SERVICE_PORTS.get(c["key"][2][0], "Other"), *c["out"], *c["in"], c["flags"]) for c in closed), key=str)


def test_log_matches_loop(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        packets = read_table(spark, tables, "raw_packets")
        got = connection_log(packets)
        assert [t for _, t in got.dtypes] == ["timestamp"] * 2 + ["string", "int"] * 2 + ["string"] * 2 + ["bigint"] * 4 + ["int"]
        assert sorted(map(tuple, got.collect()), key=str) == plain_log(dedupe_raw_packets(packets).collect())


def packet(at, src, dst, length=100, flags=None, transport="TCP"):
    row = dict.fromkeys(f.name for f in RAW_PACKETS_SCHEMA.fields)
    row.update(packet_timestamp=dt.datetime(2026, 3, 2) + at, src_ip=src[0], src_port=src[1], dst_ip=dst[0], dst_port=dst[1],
               length=length, tcp_flags=flags, transport=transport)
    return tuple(row.values())


def test_busy_pair_is_spread_and_odd_packets_count(spark):
    """Made-up packets: one pair has most of them, with equal ports, equal endpoints and odd flags beside it."""
    a, b = ("10.0.0.9", 5000), ("10.0.0.1", 443)
    rows = [packet(dt.timedelta(seconds=7 * i + (301 if i >= 400 else 0)), *((a, b) if i % 3 else (b, a)), flags="0x018") for i in range(900)]
    rows += [packet(IDLE * i, ("h", 53), ("g", 53), None, "0x0002" if i else "junk", "UDP") for i in range(4)]
    rows += [packet(IDLE * i, ("self", 7), ("self", 7)) for i in range(2)]
    packets = spark.createDataFrame(rows, RAW_PACKETS_SCHEMA)
    got = connection_log(packets, slices=6)
    assert sorted(map(tuple, got.collect()), key=str) == plain_log(packets.collect())
    assert got.count() == 4
