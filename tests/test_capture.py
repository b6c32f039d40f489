"""Capture files: splitting and per-layer extraction against a brute-force dissector."""

from __future__ import annotations

import os
import struct

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netpulse.operators import frames as fr
from netpulse.plans import capture_jobs as cj
from netpulse.sources import capture
from netpulse.sources.capture import split_and_locate, split_capture_files
from tests import dissector

CLOCK = "2026-03-16 00:00:00"


def _files(spark, tables):
    return spark.read.parquet(os.path.join(tables, "capture_files.parquet"))


def _expected_frames(spark, tables):
    rows = _files(spark, tables).select("path", "content").collect()
    out = []
    for r in rows:
        out.extend(dissector.split(r["path"], bytes(r["content"])))
    return out


def _by_key(df):
    return {(r["file"], r["frame_no"]): r for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_split_matches_brute_force(spark, tables):
    got = sorted((r["file"], r["frame_no"], r["ts"].isoformat(), r["orig_len"], r["link_type"], bytes(r["data"]))
                 for r in split_capture_files(_files(spark, tables)).collect())
    want = sorted((f, n, ts.replace(tzinfo=None).isoformat(), o, lt, d)
                  for f, n, ts, o, lt, d in _expected_frames(spark, tables))
    assert got == want


def test_layer_fields_match_brute_force(spark, tables):
    expected = {(f, n): (d, lt, o) for f, n, _, o, lt, d in _expected_frames(spark, tables)}
    located = split_and_locate(_files(spark, tables)).cache()
    ipv4 = _by_key(fr.extract_ipv4(located))
    tcp = _by_key(fr.extract_tcp(located))
    udp = _by_key(fr.extract_udp(located))
    dns = _by_key(fr.extract_dns_name(located))
    http = _by_key(fr.extract_http_request(located))
    kept = set(_by_key(fr.drop_undecodable(located).select(*fr.FRAME_KEY)))
    tls = _by_key(fr.filter_tls_sni(located, ""))
    assert set(ipv4) == set(expected)
    for key, (data, link, orig) in expected.items():
        info = dissector.layers(data, link)
        assert (ipv4[key]["src_ip"], ipv4[key]["dst_ip"], ipv4[key]["protocol"], ipv4[key]["ttl"]) == (
            info.get("src_ip"), info.get("dst_ip"), info.get("protocol"), info.get("ttl")), key
        is_tcp = info.get("transport") == "TCP"
        is_udp = info.get("transport") == "UDP"
        assert tcp[key]["transport"] == ("TCP" if is_tcp else None), key
        assert tcp[key]["tcp_flags"] == (info.get("tcp_flags") if is_tcp else None), key
        assert udp[key]["transport"] == ("UDP" if is_udp else None), key
        assert (udp[key]["src_port"] if is_udp else tcp[key]["src_port"]) == info.get("src_port"), key
        assert dns[key]["dns_query"] == dissector.dns_name(data, info), key
        assert (http[key]["http_host"], http[key]["http_method"]) == dissector.http(data, info), key
        assert (key in kept) == info["decodable"], key
        want_sni = dissector.sni(data, info, orig)
        assert (tls[key]["server_name"] if key in tls else None) == want_sni, key
    located.unpersist()


def test_packet_fields_and_service_mix(spark, tables):
    fields = cj.extract_packet_fields_job(spark, tables, clock=CLOCK)
    rows = fields.collect()
    assert all(r["capture_timestamp"] == "2026-03-16T00:00:00" for r in rows)
    mix = {(r["transport"], r["service"]): (r["packets"], r["total_bytes"])
           for r in cj.service_mix_from_captures_job(spark, tables).collect()}
    assert sum(p for p, _ in mix.values()) == len(rows)
    assert sum(b for _, b in mix.values()) == sum(r["length"] for r in rows)


# ---------------------------------------------------------------------------
# Hand-packed frames (transport checksums are zero).

SYN = bytes.fromhex(
    "0200000000020200000000010800450000280001000040068ef1c0a80101c6336401c35001bb00000000000000005002200000000000")
DNS_QUERY = bytes.fromhex(
    "020000000002020000000001080045000039000100004011467c0a000002c6336402c351003500250000000101000001000000000000"
    "076578616d706c6503636f6d0000010001")
HTTP_GET = bytes.fromhex(
    "02000000000202000000000108004500004d000100004006a460ac100003c6336403c352005000000001000000015018200000000000"
    "474554202f20485454502f312e310d0a486f73743a206578616d706c652e636f6d0d0a0d0a")
ETH = bytes.fromhex("020000000002020000000001")


def _ipv4(proto, payload, src=b"\x0a\x00\x00\x01", dst=b"\xc6\x33\x64\x01", options=b"", frag=0):
    ihl = 5 + len(options) // 4
    total = 4 * ihl + len(payload)
    return struct.pack(">BBHHHBBH4s4s", 0x40 | ihl, 0, total, 1, frag, 64, proto, 0, src, dst) + options + payload


def _tcp(sport, dport, flags=0x018, payload=b""):
    return struct.pack(">HHIIBBHHH", sport, dport, 1, 1, 5 << 4, flags, 8192, 0, 0) + payload


def _udp(sport, dport, payload=b""):
    return struct.pack(">HHHH", sport, dport, 8 + len(payload), 0) + payload


def _client_hello(name: bytes):
    sni_ext = struct.pack(">HHHBH", 0, len(name) + 5, len(name) + 3, 0, len(name)) + name
    other_ext = struct.pack(">HH", 0x000A, 4) + b"\x00\x02\x00\x1d"
    exts = other_ext + sni_ext
    body = b"\x03\x03" + b"\x11" * 32 + b"\x00" + b"\x00\x02\x13\x01" + b"\x01\x00" + struct.pack(">H", len(exts)) + exts
    hs = b"\x01" + struct.pack(">I", len(body))[1:] + body
    return b"\x16\x03\x01" + struct.pack(">H", len(hs)) + hs


def _capture(frames, order="<", nanos=False, link=1, cut_tail=0, snap=None):
    magic = 0xA1B23C4D if nanos else 0xA1B2C3D4
    out = struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, 65535, link)
    for i, f in enumerate(frames):
        data = f if snap is None else f[:snap]
        frac = 1000 * (i + 1) if nanos else i + 1
        out += struct.pack(order + "IIII", 1_772_409_600 + i, frac, len(data), len(f) + 200) + data
    return out[:len(out) - cut_tail] if cut_tail else out


def _frames_df(spark, files):
    return spark.createDataFrame([(p, c) for p, c in files], "path string, content binary")


def test_hand_packed_vectors(spark):
    tls = ETH + b"\x08\x00" + _ipv4(6, _tcp(50010, 443, payload=_client_hello(b"www.example.com")))
    vlan = ETH + b"\x81\x00\x00\x05\x08\x00" + _ipv4(17, _udp(5353, 53, b"\x00" * 12))
    options = ETH + b"\x08\x00" + _ipv4(6, _tcp(1234, 80), options=b"\x01\x01\x01\x00")
    later_fragment = ETH + b"\x08\x00" + _ipv4(6, b"\x00" * 20, frag=0x00B9)
    arp = ETH + b"\x08\x06" + b"\x00\x01\x08\x00\x06\x04\x00\x01" + b"\x00" * 20
    ipv6 = ETH + b"\x86\xdd" + b"\x60\x00\x00\x00\x00\x14\x06\x40" + b"\x00" * 32 + _tcp(40000, 443)
    short_tcp = ETH + b"\x08\x00" + _ipv4(6, _tcp(1, 2))[:30]
    files = [
        ("/c/le.pcap", _capture([SYN, DNS_QUERY, HTTP_GET, tls, vlan, options, later_fragment, arp, ipv6, short_tcp])),
        ("/c/be-ns.pcap", _capture([SYN, HTTP_GET], order=">", nanos=True)),
        ("/c/cut.pcap", _capture([SYN, DNS_QUERY], cut_tail=5)),
        ("/c/snap.pcap", _capture([HTTP_GET, tls], snap=60)),
        ("/c/bad.pcap", b"not a capture file at all, really"),
    ]
    located = split_and_locate(_frames_df(spark, files))
    fields = _by_key(fr.packet_fields(located, CLOCK))

    def le(n):
        return ("/c/le.pcap", n)

    assert fields[le(1)]["src_ip"] == "192.168.1.1" and fields[le(1)]["dst_port"] == 443
    assert fields[le(1)]["tcp_flags"] == "0x002" and fields[le(1)]["ttl"] == 64 and fields[le(1)]["length"] == 254
    assert fields[le(2)]["dns_query"] == "example.com" and fields[le(2)]["transport"] == "UDP"
    assert fields[le(3)]["http_host"] == "example.com" and fields[le(3)]["http_method"] == "GET"
    assert fields[le(3)]["tcp_flags"] == "0x018" and fields[le(3)]["src_ip"] == "172.16.0.3"
    assert fields[le(5)]["dst_port"] == 53 and fields[le(5)]["dns_query"] is None
    assert fields[le(6)]["src_port"] == 1234
    assert fields[le(7)]["src_ip"] == "10.0.0.1" and fields[le(7)]["src_port"] is None
    assert fields[le(8)]["src_ip"] is None and fields[le(8)]["timestamp"] == "2026-03-02 00:00:07.000008"
    assert fields[le(9)]["src_ip"] is None and fields[le(9)]["dst_port"] == 443
    assert le(10) not in fields
    assert fields[("/c/be-ns.pcap", 2)]["http_method"] == "GET"
    assert fields[("/c/be-ns.pcap", 1)]["timestamp"] == "2026-03-02 00:00:00.000001"
    assert set(k for k in fields if k[0] == "/c/cut.pcap") == {("/c/cut.pcap", 1)}
    assert not any(k[0] == "/c/bad.pcap" for k in fields)
    assert fields[("/c/snap.pcap", 1)]["http_method"] is None
    names = _by_key(fr.filter_tls_sni(located, "example"))
    assert list(names) == [le(4)] and names[le(4)]["server_name"] == "www.example.com"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.binary(max_size=120), max_size=6), st.sampled_from([1, 113, 7]))
def test_random_bytes_never_fail(spark, payloads, link):
    # Random frames made up for the test: decoding must never raise.
    content = _capture([ETH + b"\x08\x00" + p for p in payloads] + payloads, link=link)
    located = split_and_locate(_frames_df(spark, [("/r.pcap", content)]))
    fr.packet_fields(located, CLOCK).collect()
    fr.filter_tls_sni(located, "").collect()


def _block(order, block_type, body):
    body += b"\x00" * (-len(body) % 4)
    total = len(body) + 12
    return struct.pack(order + "II", block_type, total) + body + struct.pack(order + "I", total)


def _pcapng(frames, order="<", nanos=True, cut_tail=0, simple=None):
    out = _block(order, 0x0A0D0D0A, struct.pack(order + "IHHq", 0x1A2B3C4D, 1, 0, -1))
    options = (struct.pack(order + "HH", 9, 1) + b"\x09\x00\x00\x00") if nanos else b""
    out += _block(order, 1, struct.pack(order + "HHI", 1, 0, 65535) + options + struct.pack(order + "HH", 0, 0))
    unit = 1_000_000_000 if nanos else 1_000_000
    for i, f in enumerate(frames):
        ticks = (1_772_409_600 + i) * unit + (i + 1) * (1000 if nanos else 1)
        out += _block(order, 6, struct.pack(order + "IIIII", 0, ticks >> 32, ticks & 0xFFFFFFFF, len(f), len(f) + 200) + f)
    if simple is not None:
        out += _block(order, 3, struct.pack(order + "I", len(simple)) + simple)
    return out[:len(out) - cut_tail] if cut_tail else out


def test_pcapng_files(spark):
    files = [("/c/ng-le.pcapng", _pcapng([SYN, DNS_QUERY, HTTP_GET], simple=SYN)),
             ("/c/ng-be.pcapng", _pcapng([HTTP_GET, SYN], order=">", nanos=False)),
             ("/c/ng-cut.pcapng", _pcapng([SYN, DNS_QUERY], cut_tail=6))]
    frames = {(r["file"], r["frame_no"]): r for r in split_capture_files(_frames_df(spark, files)).collect()}
    assert sorted(frames) == [("/c/ng-be.pcapng", 1), ("/c/ng-be.pcapng", 2), ("/c/ng-cut.pcapng", 1),
                              ("/c/ng-le.pcapng", 1), ("/c/ng-le.pcapng", 2), ("/c/ng-le.pcapng", 3),
                              ("/c/ng-le.pcapng", 4)]
    assert frames[("/c/ng-le.pcapng", 2)]["ts"].isoformat() == "2026-03-02T00:00:01.000002"
    assert frames[("/c/ng-be.pcapng", 2)]["ts"].isoformat() == "2026-03-02T00:00:01.000002"
    assert frames[("/c/ng-le.pcapng", 4)]["ts"] is None and bytes(frames[("/c/ng-le.pcapng", 4)]["data"]) == SYN
    assert frames[("/c/ng-le.pcapng", 1)]["orig_len"] == len(SYN) + 200
    fields = _by_key(fr.packet_fields(split_and_locate(_frames_df(spark, files)), CLOCK))
    assert fields[("/c/ng-le.pcapng", 2)]["dns_query"] == "example.com"
    assert fields[("/c/ng-be.pcapng", 1)]["http_host"] == "example.com"


def test_top_tls_server_names_match_brute_force(spark, tables):
    from collections import Counter

    counts, sources = Counter(), {}
    for f, n, _, orig, link, data in _expected_frames(spark, tables):
        info = dissector.layers(data, link)
        name = dissector.sni(data, info, orig)
        if name:
            counts[name.lower()] += 1
            sources.setdefault(name.lower(), set()).add(info.get("src_ip"))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = cj.top_tls_server_names(_files(spark, tables)).collect()
    assert [(r["server_name"], r["hellos"]) for r in got] == want
    assert all(r["sources"] == len({s for s in sources[r["server_name"]] if s}) for r in got)


@pytest.mark.parametrize("piece", [1, 5000])
def test_large_files_give_the_same_frames_in_many_tasks(spark, tables, monkeypatch, piece):
    files = _files(spark, tables)
    whole = split_capture_files(files.drop("length"))
    monkeypatch.setattr(capture, "LARGE_FILE_BYTES", 20_000)
    monkeypatch.setattr(capture, "PIECE_BYTES", piece)
    cut = split_capture_files(files)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, whole.collect()))
    busy = cut.withColumn("task", F.spark_partition_id()).groupBy("file").agg(F.count_distinct("task").alias("n"))
    assert busy.agg(F.max("n")).first()[0] > 1


def test_cut_files_keep_damage_at_the_end():
    content = _capture([SYN, DNS_QUERY, HTTP_GET])
    for end in range(len(content)):
        pieces = list(capture.cut_file(content[:end], 1))
        frames = [b for _, piece in pieces for f in capture.split_file("f", piece) for b in f.column("data").to_pylist()]
        assert frames == [b for f in capture.split_file("f", content[:end]) for b in f.column("data").to_pylist()]
        assert [before for before, _ in pieces] == list(range(len(pieces)))
