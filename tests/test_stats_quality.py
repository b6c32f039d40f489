"""Audit, alert tuning and forecast of the minute statistics."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from netpulse.operators.dedupe import dedupe_traffic_stats
from netpulse.operators.rollup import rollup_minutes
from netpulse.plans import alert_tuning, audit, forecast, reference_sql
from netpulse.sources.tables import read_table
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_root, duck

AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name, job", [("audit_minute_stats", audit.audit_minute_stats_job),
                                       ("tune_alert_threshold", alert_tuning.tune_alert_threshold_job)])
def test_match_sql(spark, sf001, odd_dir, name, job):
    for tables in (sf001, odd_dir):
        got = spark_rows(job(spark, tables))
        assert_same(got, duck_rows(duck(tables), reference_sql(name)))
        assert got


def test_audit_adds_up(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        packets, stats = (read_table(spark, tables, t) for t in ("raw_packets", "traffic_stats"))
        total = audit.audit_minute_stats(packets, stats).agg(
            F.sum(F.col("matching") + F.col("differing") + F.col("missing")),
            F.sum(F.col("matching") + F.col("differing") + F.col("unexpected"))).first()
        assert tuple(total) == (rollup_minutes(packets).count(), dedupe_traffic_stats(stats).count())


def test_audit_tells_the_cases_apart(spark, sf001):
    """Statistics rolled up from the packets match them; one altered, one removed and one made-up row show."""
    packets = read_table(spark, sf001, "raw_packets")
    stats = rollup_minutes(packets, "2026-03-16")
    clean = audit.audit_minute_stats(packets, stats).collect()
    assert not any(r.needs_backfill for r in clean) and sum(r.matching for r in clean) == stats.count()
    day = F.col("window_date") == "2026-03-05"
    lone = stats.where(day & (F.col("service") == "SSH")).orderBy("window_start", "src_ip", "dst_ip").first()
    is_lone = F.struct("window_start", "src_ip", "dst_ip", "service") == F.struct(
        F.lit(lone.window_start), F.lit(lone.src_ip), F.lit(lone.dst_ip), F.lit("SSH"))
    changed = (stats.where(~F.coalesce(is_lone, F.lit(False)))
               .withColumn("packet_count", F.col("packet_count") + F.when(day & (F.col("service") == "FTP"), 1).otherwise(0))
               .unionByName(spark.createDataFrame([lone], stats.schema).withColumn("service", F.lit("made up"))))
    rows = {str(r.stat_date): r for r in audit.audit_minute_stats(packets, changed).collect()}
    altered = stats.where(day & (F.col("service") == "FTP")).count()
    bad = rows.pop("2026-03-05")
    assert (bad.missing, bad.unexpected, bad.differing, bad.missing_packets) == (1, 1, altered, lone.packet_count)
    assert bad.needs_backfill and not any(r.needs_backfill for r in rows.values())


def test_thresholds_without_labels(spark, sf001):
    stats, verdicts = (read_table(spark, sf001, t) for t in ("traffic_stats", "verdicts"))
    out = alert_tuning.tune_alert_threshold(stats, verdicts.limit(0), (1, 2)).collect()
    assert [tuple(r) for r in out] == [(1.0, 0, 0, None, None), (2.0, 0, 0, None, None)]


def true_bytes(spark, tables):
    con = duck(tables)
    sql = f"""WITH stored AS ({reference_sql('dedupe_traffic_stats')})
              SELECT service, date_trunc('hour', window_start), sum(total_bytes) FROM stored GROUP BY ALL"""
    return {(s, h.astimezone(dt.timezone.utc)): float(b or 0) for s, h, b in con.execute(sql).fetchall()}


def test_forecast_beats_the_flat_one(spark):
    tables = os.path.join(data_root(), "sf0.1")
    rows = forecast.forecast_service_bytes_job(spark, tables, AS_OF).collect()
    bytes_of = true_bytes(spark, tables)
    begin = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    hours = (AS_OF - begin) // dt.timedelta(hours=1)
    services = {s for s, h in bytes_of if h < AS_OF}
    mean = {s: sum(b for (t, h), b in bytes_of.items() if t == s and begin <= h < AS_OF) / hours for s in services}
    got = {(r.service, r.hour.astimezone(dt.timezone.utc)): r.expected_bytes for r in rows}
    assert set(got) == {(s, AS_OF + dt.timedelta(hours=h)) for s in services for h in range(24)} and len(rows) == len(got)
    error = sum(abs(b - bytes_of.get(k, 0)) for k, b in got.items())
    flat = sum(abs(mean[s] - bytes_of.get((s, h), 0)) for s, h in got)
    assert min(got.values()) >= 0 and error <= 0.75 * flat


def test_forecast_uses_only_the_past_and_counts_silent_hours(spark):
    """Made-up minutes: a service seen on one day of three at 10:00, one seen long ago, one seen only later."""
    def minute(service, day, hour, size):
        start = AS_OF - dt.timedelta(days=day) + dt.timedelta(hours=hour)
        return (start, start, "a", "b", service, 1, size, 1.0, 1, 1, start, start.date())

    rows = [minute("rare", 3, 10, 500), minute("daily", 3, 5, 10), minute("daily", 2, 5, 30), minute("daily", 1, 5, 20),
            minute("daily", 1, 6, None), minute("old", 90, 1, 999), minute("later", 0, 2, 70)]
    stats = spark.createDataFrame(rows, read_table(spark, os.path.join(data_root(), "sf0.01"), "traffic_stats").schema)
    got = {(r.service, r.hour.astimezone(dt.timezone.utc).hour): r.expected_bytes for r in forecast.forecast_service_bytes(
        stats, AS_OF, history=dt.timedelta(days=3)).collect()}
    assert {k: v for k, v in got.items() if v} == {("daily", 5): 20.0}
    assert {s for s, _ in got} == {"rare", "daily", "old"} and len(got) == 72
    assert forecast.forecast_service_bytes(stats.limit(0), AS_OF).count() == 0
