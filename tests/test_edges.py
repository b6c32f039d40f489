"""Edge cases of decoding, labels and reports, on small rows built here."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from netpulse.plans import analytics
from netpulse.schemas import TOPIC_SCHEMA, TRAFFIC_STATS_SCHEMA
from netpulse.sources.wire import decode_wire_messages, encode_wire_json, validate_wire_messages

T0 = datetime(2024, 1, 1, 12, 0, 0)
AS_OF = "2024-01-01 12:30:00"


def topic(spark, values):
    rows = [(None, v if isinstance(v, (bytes, type(None))) else v.encode("utf-8"), "network-packets", 0, i, T0, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def ten_packets():
    # The ten synthetic packets of the producer's smoke check (made up for the test).
    out = []
    for i in range(10):
        out.append(json.dumps({
            "timestamp": (T0 + timedelta(seconds=i)).strftime("%Y-%m-%d %H:%M:%S"),
            "length": 100 + 10 * i,
            "capture_timestamp": "2024-01-01T12:00:00.500000",
            "src_ip": f"192.168.1.{i}", "dst_ip": f"8.8.8.{i}",
            "protocol": "TCP", "ttl": 64, "src_port": 50000 + i, "dst_port": 443 if i % 2 == 0 else 80,
            "tcp_flags": "0x002", "transport": "TCP",
        }))
    return out


def test_round_trip_json(spark):
    values = ten_packets() + ['{bad', '{"length": 5, "dns_query": "caf\\u00e9.example", "http_host": " a:80 "}']
    decoded = decode_wire_messages(topic(spark, values))
    encoded = encode_wire_json(decoded).orderBy("offset").collect()
    assert encoded[10]["value"] == "{}"
    again = topic(spark, [r["value"] for r in encoded])
    first = [tuple(r)[3:] for r in decoded.orderBy("offset").collect()]
    second = [tuple(r)[3:] for r in decode_wire_messages(again).orderBy("offset").collect()]
    assert first == second
    assert json.loads(encoded[0]["value"])["length"] == 100


def _stats(spark, rows):
    full = []
    for ws, src, dst, service, packets, total, avg in rows:
        full.append((ws, ws + timedelta(minutes=1), src, dst, service, packets, total, avg, None, None, ws, ws.date()))
    return spark.createDataFrame(full, TRAFFIC_STATS_SCHEMA)


@pytest.mark.parametrize("normal,flagged,z", [(10, True, 3.015113), (9, False, 2.846050)])
def test_z_score_threshold(spark, normal, flagged, z):
    base = datetime(2024, 1, 1, 11, 0)
    rows = [(base + timedelta(minutes=i), "10.0.0.1", "10.0.0.2", "HTTP", 1, 100, 100.0) for i in range(normal)]
    rows.append((base + timedelta(minutes=normal), "10.0.0.1", "10.0.0.2", "HTTP", 1, 1200, 1200.0))
    rows.append((base, "10.0.0.9", "10.0.0.2", "HTTP", 1, 500, 500.0))
    rows.append((base, None, None, "Other", 3, None, None))
    out = analytics.traffic_anomalies(_stats(spark, rows), AS_OF).collect()
    if flagged:
        assert len(out) == 1 and round(out[0]["z_score"], 6) == z and out[0]["total_bytes"] == 1200
        assert round(out[0]["avg_bytes"], 6) == 200.0
    else:
        assert out == []


def test_lookback_is_inclusive_and_open_ended(spark):
    at = datetime(2024, 1, 1, 11, 30)
    rows = [(at, "10.0.0.1", "10.0.0.2", "HTTP", 1, 10, 10.0),
            (at - timedelta(microseconds=1), "10.0.0.1", "10.0.0.2", "HTTP", 1, 20, 20.0),
            (datetime(2024, 1, 2), "10.0.0.1", "10.0.0.2", "HTTP", 1, 40, 40.0)]
    top = analytics.top_traffic_sources(_stats(spark, rows), AS_OF).collect()
    assert top[0]["total_traffic"] == 50


def test_quarantine_and_drop_counts(spark, sf0001):
    import tempfile

    from pyspark.sql import Observation

    from netpulse.plans import capture_jobs, topic_jobs

    out = tempfile.mkdtemp(prefix="quarantine-") + "/q"
    counts = {r["status"]: r["records"] for r in topic_jobs.validate_and_quarantine(spark, sf0001, out).collect()}
    stored = spark.read.parquet(out)
    assert stored.filter("status = 'ok'").count() == 0
    assert sum(counts.values()) == spark.read.parquet(sf0001 + "/wire_messages.parquet").count()
    assert counts.get("ok", 0) > 0 and counts.get("not_json", 0) == stored.filter("status = 'not_json'").count()
    obs = Observation("frames")
    kept = capture_jobs.drop_undecodable_job(spark, sf0001, obs).count()
    assert obs.get["frames"] - obs.get["dropped"] == kept


def test_label_entropy(spark):
    from netpulse.plans.analytics import label_entropy

    df = spark.createDataFrame([("aaaa",), ("ab",), ("abcd",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(label_entropy(F.col("s"))).collect()]
    assert got[:3] == [0.0, 1.0, 2.0] and got[3] is None and got[4] is None


def test_pair_sessions_across_slices(spark):
    from netpulse.plans.analytics import pair_sessions

    base = datetime(2024, 1, 1, 12, 0)
    pair_a = [0, 1, 2, 10, 11, 16, 30] + list(range(40, 100))
    rows = [(base + timedelta(minutes=m), "10.0.0.1", "10.0.0.2", "HTTP", 1, 10, 10.0) for m in pair_a]
    rows += [(base, "10.0.0.3", "10.0.0.2", "DNS", 2, 5, 2.5), (base + timedelta(minutes=20), "10.0.0.3", "10.0.0.2", "DNS", 1, 5, 5.0)]
    rows += [(base + timedelta(minutes=5), None, None, "Other", 1, None, None)]
    rows += [(base + timedelta(minutes=1), "10.0.0.1", "10.0.0.2", "SSH", 3, 30, 10.0)]
    got = sorted(((r["src_ip"] or "", r["session_start"].strftime("%H:%M"), r["session_end"].strftime("%H:%M"),
                   r["active_minutes"], r["packets"], r["total_bytes"]) for r in
                  pair_sessions(_stats(spark, rows), slices=5).collect()))
    assert got == sorted([
        ("10.0.0.1", "12:00", "12:03", 3, 6, 60), ("10.0.0.1", "12:10", "12:17", 3, 3, 30),
        ("10.0.0.1", "12:30", "12:31", 1, 1, 10), ("10.0.0.1", "12:40", "13:40", 60, 60, 600),
        ("10.0.0.3", "12:00", "12:01", 1, 2, 5), ("10.0.0.3", "12:20", "12:21", 1, 1, 5),
        ("", "12:05", "12:06", 1, 1, None)])


def test_beaconing_pairs(spark):
    from netpulse.plans.analytics import beaconing_pairs

    base = datetime(2024, 1, 1, 0, 0)
    # A pair checking in every 15 minutes, an irregular pair and a long download, made up for the test.
    regular = [(base + timedelta(minutes=15 * i), "10.0.0.7", "203.0.113.5", "HTTPS", 1, 300, 300.0) for i in range(40)]
    irregular = [(base + timedelta(minutes=m), "10.0.0.8", "203.0.113.6", "HTTP", 1, 50, 50.0)
                 for m in [0, 1, 2, 30, 31, 90, 200, 201, 400, 401, 402, 600, 700]]
    download = [(base + timedelta(minutes=m), "10.0.0.9", "203.0.113.7", "HTTPS", 9, 9000, 1000.0) for m in range(40)]
    rows = beaconing_pairs(_stats(spark, regular + irregular + download), "2024-01-02 00:00:00", slices=4).collect()
    assert [(r["src_ip"], r["gaps"], r["mean_gap_minutes"], r["gap_cv"]) for r in rows] == [
        ("10.0.0.7", 39, 15.0, 0.0)]
