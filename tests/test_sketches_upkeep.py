"""Approximate aggregates against exact answers; upkeep jobs keep rows; the classifier generalises."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from netpulse.operators import sketches
from netpulse.plans import classifier, upkeep
from netpulse.schemas import RAW_PACKETS_TABLE_COLUMNS
from netpulse.sources.tables import read_table

AS_OF = "2026-03-16 00:00:00"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_approx_minute_metrics_within_bounds(spark, tables):
    packets = read_table(spark, tables, "raw_packets")
    approx = sketches.approx_minute_metrics(packets)
    exact = packets.filter(F.col("packet_timestamp").isNotNull()).groupBy(
        F.window("packet_timestamp", "1 minute").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("b"),
        F.count_distinct("src_ip").alias("s"), F.count_distinct("dst_ip").alias("d"))
    rows = approx.join(exact, "window_start").collect()
    assert len(rows) == approx.count() == exact.count()
    within = 0
    for r in rows:
        assert (r["total_packets"], r["total_bytes"]) == (r["n"], r["b"])
        for est, true in ((r["approx_sources"], r["s"]), (r["approx_destinations"], r["d"])):
            assert abs(est - true) <= 0.30 * true + 1
            within += abs(est - true) <= 0.15 * true + 1
    assert within >= 0.99 * 2 * len(rows)


def test_heavy_hitters_meet_guarantees(spark, tables):
    packets = read_table(spark, tables, "raw_packets")
    total = packets.agg(F.sum("length")).first()[0]
    exact = {r["src_ip"]: r["b"] for r in packets.filter(F.col("src_ip").isNotNull()).groupBy("src_ip")
             .agg(F.sum("length").alias("b")).collect()}
    reported = {r["src_ip"]: r["est_bytes"] for r in sketches.heavy_hitter_sources(packets, 0.01).collect()}
    for src, b in exact.items():
        b = b or 0
        if b >= 0.01 * total:
            assert src in reported
        if b < 0.005 * total:
            assert src not in reported
    for src, est in reported.items():
        assert abs(est - (exact[src] or 0)) <= 0.001 * total


def test_heavy_hitters_bounded_summary(spark):
    # Many small sources and one busy one, made up for the test: the summary must stay bounded yet exact enough.
    rows = [(f"10.1.{i // 256}.{i % 256}", 10) for i in range(20_000)] + [("10.20.0.1", 100)] * 10_000
    df = spark.createDataFrame(rows, "src_ip string, length int").repartition(4)
    out = {r["src_ip"]: r["est_bytes"] for r in sketches.heavy_hitter_sources(df, 0.01, error=1.0).collect()}
    total = 20_000 * 10 + 10_000 * 100
    assert set(out) == {"10.20.0.1"}
    assert abs(out["10.20.0.1"] - 1_000_000) <= total / 100


def test_size_quantiles_rank_error(spark, tables):
    packets = read_table(spark, tables, "raw_packets").filter(F.col("length").isNotNull())
    lengths = {}
    for r in packets.select("service", "length").collect():
        lengths.setdefault(r["service"], []).append(r["length"])
    for r in sketches.size_quantiles(packets).collect():
        values = lengths[r["service"]]
        n = len(values)
        assert r["packets"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_rewrites_keep_rows(spark, tables):
    packets = read_table(spark, tables, "raw_packets")
    out = os.path.join(tempfile.mkdtemp(prefix="rewrite-"), "t")
    rewritten = upkeep.clustered_rewrite(spark, packets, out)
    assert rewritten.select(*RAW_PACKETS_TABLE_COLUMNS).exceptAll(packets).count() == 0
    assert packets.exceptAll(rewritten.select(*RAW_PACKETS_TABLE_COLUMNS)).count() == 0
    dates = [d for d in os.listdir(out) if d.startswith("packet_date=")]
    assert "packet_date=__HIVE_DEFAULT_PARTITION__" in dates or packets.filter("packet_date is null").count() == 0
    compact_out = os.path.join(tempfile.mkdtemp(prefix="compact-"), "t")
    compacted = upkeep.compact_recent_days(spark, packets, compact_out, AS_OF, 7)
    want = packets.filter(F.col("packet_date") >= F.lit(date(2026, 3, 9)))
    assert compacted.select(*RAW_PACKETS_TABLE_COLUMNS).exceptAll(want).count() == 0
    assert compacted.count() == want.count()


def rows_that_compress_well(spark, count):
    return spark.range(count).select(F.lit(date(2026, 3, 10)).alias("packet_date"),
                                     F.timestamp_seconds(F.lit(1_773_100_000) + F.col("id") % 80_000).alias("packet_timestamp"))


def test_rewrite_sorts_a_bounded_number_of_rows_per_task(spark):
    rows = upkeep.clustered(rows_that_compress_well(spark, 6_100_000), "packet_date", "packet_timestamp", size_bytes=1)
    assert rows.rdd.getNumPartitions() == 4


def test_compaction_splits_a_busy_date_over_files(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="compact-busy-"), "t")
    compacted = upkeep.compact_recent_days(spark, rows_that_compress_well(spark, 4_100_000), out, AS_OF, 7)
    assert compacted.count() == 4_100_000 and len(compacted.inputFiles()) == 3


def test_merge_is_idempotent_and_backfill_is_repeatable(spark, tables):
    stored = read_table(spark, tables, "raw_packets")
    messages = read_table(spark, tables, "wire_messages")
    once = upkeep.merge_new_packets_frame(stored, messages, AS_OF)
    twice = upkeep.merge_new_packets_frame(once, messages, AS_OF)
    assert once.count() == twice.count()
    assert once.exceptAll(stored.select(*RAW_PACKETS_TABLE_COLUMNS)).count() == once.count() - stored.count()
    stats = read_table(spark, tables, "traffic_stats")
    first, last = date(2026, 3, 10), date(2026, 3, 12)
    a = upkeep.backfill_frame(stats, stored, first, last, AS_OF)
    b = upkeep.backfill_frame(a, stored, first, last, AS_OF)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    outside = stats.filter(~F.coalesce(F.col("window_date").between(F.lit(first), F.lit(last)), F.lit(False)))
    assert a.filter(~F.coalesce(F.col("window_date").between(F.lit(first), F.lit(last)), F.lit(False))) \
        .exceptAll(outside).count() == 0


def test_classifier_cross_validated_auc(spark, sf001):
    stats = read_table(spark, os.path.join(os.path.dirname(sf001), "sf0.1"), "traffic_stats")
    verdicts = read_table(spark, os.path.join(os.path.dirname(sf001), "sf0.1"), "verdicts")
    assert classifier.cross_validated_auc(stats, verdicts) >= 0.8
    _, scores = classifier.train_minute_classifier(stats, verdicts)
    keys = stats.select("window_start", "src_ip", "dst_ip", "service").distinct().count()
    assert scores.count() == keys
    assert scores.filter((F.col("malicious_score") < 0) | (F.col("malicious_score") > 1)).count() == 0


def test_producer_publishes_gzip_json_lines(spark, sf0001):
    import gzip
    import json

    from netpulse.plans import capture_jobs
    from netpulse.sources.tables import read_table as rt

    out = os.path.join(tempfile.mkdtemp(prefix="producer-"), "topic")
    counts = capture_jobs.run_capture_producer(rt(spark, sf0001, "capture_files"), clock=AS_OF, path=out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".gz"):
            with gzip.open(os.path.join(out, name), "rt", encoding="utf-8") as fh:
                lines.extend(fh.read().splitlines())
    records = capture_jobs.capture_to_topic_job(spark, sf0001, clock=AS_OF).collect()
    assert len(lines) == len(records) == counts["frames"] - counts["dropped"]
    assert sorted(json.dumps(json.loads(x), sort_keys=True) for x in lines) == sorted(
        json.dumps(json.loads(r["value"]), sort_keys=True) for r in records)
    assert all(json.loads(x)["capture_timestamp"] == "2026-03-16T00:00:00" for x in lines)
