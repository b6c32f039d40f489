"""Rule lists against the standard library's merging of addresses."""

from __future__ import annotations

import ipaddress
from collections import defaultdict

from netpulse.functions.labels import SERVICE_PORTS
from netpulse.plans.segmentation import segmentation_rules
from netpulse.sources.tables import read_table


def is_quad(text):
    try:
        ipaddress.IPv4Address(text)
        return True
    except ValueError:
        return False


def plain_rules(packets):
    seen = defaultdict(list)
    for p in packets:
        if None in (p.transport, p.src_port, p.dst_port) or not is_quad(p.src_ip) or not is_quad(p.dst_ip):
            continue
        server, client = sorted([(p.src_port, p.src_ip), (p.dst_port, p.dst_ip)])
        if server[0] in SERVICE_PORTS:
            for side, ip in (("client", client[1]), ("server", server[1])):
                seen[p.transport, server[0], side].append((ipaddress.IPv4Address(ip), p.packet_timestamp))
    out = []
    for key, hits in seen.items():
        for network in ipaddress.collapse_addresses({ip for ip, _ in hits}):
            inside = [t for ip, t in hits if ip in network]
            out.append((*key, str(network), network.num_addresses, len(inside), max((t for t in inside if t), default=None)))
    return sorted(out, key=str)


def test_rules(spark, sf001, odd_dir):
    columns = ["transport", "src_ip", "src_port", "dst_ip", "dst_port", "packet_timestamp"]
    for tables in (sf001, odd_dir):
        packets = read_table(spark, tables, "raw_packets").select(*columns)
        # Made-up clients: a whole /25 with one address more, both ends of the address space, and odd text.
        made_up = [("TCP", f"203.0.113.{i}", 50_000, "198.51.100.1", 443, None) for i in range(129)]
        made_up += [("UDP", ip, 50_000, "255.255.255.255", 53, None) for ip in ("0.0.0.0", "0.0.0.1", "01.2.3.4", "fe80::1", None)]
        packets = packets.union(spark.createDataFrame(made_up, packets.schema))
        got = segmentation_rules(packets)
        assert sorted(map(tuple, got.collect()), key=str) == plain_rules(packets.collect())
        totals = {(r.transport, r.server_port, r.side): r[3] for r in got.groupBy("transport", "server_port", "side").sum("packets").collect()}
        assert all(n == totals[t, port, "server"] for (t, port, _), n in totals.items())
    assert segmentation_rules(packets.limit(0)).count() == 0
