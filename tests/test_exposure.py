"""Exposure traces against a search in plain Python, on stored tables and on made-up chains."""

from __future__ import annotations

import datetime as dt
import random

from netpulse.plans.exposure import earliest_exposures, trace_exposure, trace_exposure_job
from netpulse.sources.tables import read_table

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def utc(value):
    return value.astimezone(dt.timezone.utc)


def plain_search(requests, exposed):
    """Requests in time order; those of one instant don't pass exposure on to each other."""
    exposed = dict(exposed)
    for t, src, dst in sorted(requests):
        if src in exposed and exposed[src] < t and t < exposed.get(dst, t + dt.timedelta(1)):
            exposed[dst] = t
    return exposed


def plain_trace(packets, verdicts):
    label = {}
    for v in sorted((v for v in verdicts if v.label is not None), key=lambda v: (v.labeled_at, v.verdict_id)):
        label[v.window_start, v.src_ip, v.dst_ip, v.service] = v.label
    suspects = {}
    for (start, src, _, _), name in label.items():
        if name == "malicious" and src is not None:
            suspects[src] = min(utc(start), suspects.get(src, utc(start)))
    requests = {(utc(p.packet_timestamp), p.src_ip, p.dst_ip) for p in packets
                if None not in (p.packet_timestamp, p.src_ip, p.dst_ip) and p.service != "Other"}
    exposed = plain_search(requests, suspects)
    by = {}
    for t, src, dst in requests:
        if exposed.get(dst) == t and exposed.get(src, t) < t and suspects.get(dst) != t:
            by[dst] = min(src, by.get(dst, src))
    return {a: (t, a in suspects, by.get(a)) for a, t in exposed.items()}


def found(df):
    rows = df.collect()
    assert len({r.address for r in rows}) == len(rows)
    return {r.address: (utc(r.exposed_at), r.is_suspect, r.exposed_by) for r in rows}


def test_stored_tables(spark, sf0001, sf001, odd_dir):
    for tables in (sf0001, sf001, odd_dir):
        packets, verdicts = (read_table(spark, tables, name) for name in ("raw_packets", "verdicts"))
        want = plain_trace(packets.collect(), verdicts.collect())
        assert found(trace_exposure_job(spark, tables)) == want and want


def test_long_chains_detours_and_ties(spark):
    """Made-up requests: a chain of 12 hops, a later direct path, simultaneous and self-sent requests."""
    rng = random.Random(8)
    rows = [(at(10 * i), f"c{i}", f"c{i + 1}") for i in range(1, 13)]
    rows += [(at(500), "c1", "c13"), (at(60), "c5", "late"), (at(10), "c1", "tie"), (at(10), "tie", "never"),
             (at(700), "z", "both"), (at(700), "c1", "both"), (at(5), "c1", "c1"), (at(0), "c1", "same-time")]
    rows += [(at(rng.randrange(3000)), f"r{rng.randrange(40)}", f"r{rng.randrange(40)}") for _ in range(150)]
    packets = [(t, s, d, "HTTP") for t, s, d in rows] + [(at(900), "c1", "unnamed service", "Other"), (None, "c1", "no time", "DNS"),
                                                          (at(901), None, "no source", "DNS"), (at(902), "c1", None, "DNS")]
    packets = spark.createDataFrame(packets + packets[:5], "packet_timestamp timestamp, src_ip string, dst_ip string, service string")
    verdicts = spark.createDataFrame([
        (1, at(0), "c1", "x", "HTTP", "malicious", at(50)), (2, at(100), "r1", "x", "HTTP", "malicious", at(50)),
        (3, at(0), "cleared", "x", "HTTP", "malicious", at(50)), (4, at(0), "cleared", "x", "HTTP", "benign", at(50)),
        (5, at(0), "cleared", "x", "HTTP", None, at(99)), (6, at(0), None, None, "Other", "malicious", at(50)),
        (7, at(700), "z", "y", "DNS", "malicious", at(50)), (8, at(700), "both", "y", "DNS", "malicious", at(50))],
        "verdict_id long, window_start timestamp, src_ip string, dst_ip string, service string, label string, labeled_at timestamp")
    got = found(trace_exposure(packets, verdicts))
    assert got == plain_trace(packets.collect(), verdicts.collect())
    assert got["c13"] == (at(120), False, "c12") and got["both"] == (at(700), True, None)
    assert not {"cleared", "never", "same-time", "unnamed service", "no time", "no source"} & set(got)


def test_without_sources(spark):
    requests = spark.createDataFrame([(at(1), "a", "b")], "packet_timestamp timestamp, src_ip string, dst_ip string")
    assert earliest_exposures(requests, spark.createDataFrame([], "address string, exposed_at timestamp")).count() == 0
