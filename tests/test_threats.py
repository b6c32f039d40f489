"""Feed matches against a search through all networks in plain Python."""

from __future__ import annotations

import ipaddress
from collections import defaultdict

from netpulse.plans.threats import match_threat_feed
from netpulse.sources.tables import read_table

# An invented feed: nested networks, exceptions, and the widest network of all.
FEED = [("10.0.0.0/8", "malicious"), ("10.20.0.0/16", "benign"), ("10.20.0.53/32", "malicious"), ("192.168.1.0/25", "malicious"),
        ("192.168.1.7/32", "benign"), ("198.51.100.99/24", "malicious"), ("0.0.0.0/0", "benign")]


def plain_matches(packets, feed):
    networks = sorted(((ipaddress.ip_network(n, strict=False), label) for n, label in feed), key=lambda e: -e[0].prefixlen)
    groups = defaultdict(list)
    for p in packets:
        for own, peer in ((p.src_ip, p.dst_ip), (p.dst_ip, p.src_ip)):
            try:
                address = ipaddress.IPv4Address(own)
            except ValueError:
                continue
            found = next((e for e in networks if address in e[0]), None)
            if found and found[1] == "malicious":
                groups[str(found[0]), peer].append(p)
    out = []
    for key, rows in groups.items():
        sizes, times = [p.length for p in rows if p.length is not None], [p.packet_timestamp for p in rows if p.packet_timestamp]
        out.append((*key, len(rows), sum(sizes) if sizes else None, min(times, default=None), max(times, default=None)))
    return sorted(out, key=str)


def test_matches(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        packets = read_table(spark, tables, "raw_packets").select("src_ip", "dst_ip", "length", "packet_timestamp")
        extra = spark.createDataFrame([("10.1.1.1", None, None, None), ("010.1.1.1", "fe80::1", 5, None), ("10.1.1.1", "10.1.1.1", 7, None)],
                                      packets.schema)  # made-up odd rows
        packets = packets.union(extra)
        for feed in (FEED, FEED[:1] + [("0.0.0.0/0", "malicious")]):
            got = match_threat_feed(packets, spark.createDataFrame(feed, "network string, label string"))
            assert sorted(map(tuple, got.collect()), key=str) == plain_matches(packets.collect(), feed)
        assert match_threat_feed(packets, spark.createDataFrame([], "network string, label string")).count() == 0
