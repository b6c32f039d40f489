"""Plan shapes: pruning reaches the scan, reports stay JVM-side, the JSON parse happens once."""

from __future__ import annotations

import os
import tempfile

import pytest

from netpulse.plans import analytics, topic_jobs
from netpulse.sources.tables import read_table

AS_OF = "2026-03-16 00:00:00"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def partitioned_stats(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="stats-"), "traffic_stats")
    read_table(spark, sf001, "traffic_stats").write.partitionBy("window_date").parquet(path)
    return spark.read.parquet(path)


def test_lookback_prunes_date_partitions(partitioned_stats):
    plan = _physical(analytics.top_traffic_sources(partitioned_stats, AS_OF, trust_dates=True))
    assert "PartitionFilters: [isnotnull(window_date" in plan and "window_date" in plan.split("PartitionFilters")[1]
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in plan


@pytest.mark.parametrize("report", [analytics.top_talkers_by_volume, analytics.service_distribution,
                                    analytics.traffic_anomalies, analytics.realtime_metrics,
                                    analytics.top_traffic_sources, analytics.service_summary])
def test_reports_run_without_python(partitioned_stats, report):
    plan = _physical(report(partitioned_stats, AS_OF))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "ReadSchema: struct<window_start:timestamp" in plan


def test_default_lookback_keeps_rows_without_dates(spark):
    from datetime import datetime

    from netpulse.schemas import TRAFFIC_STATS_SCHEMA

    at = datetime(2026, 3, 15, 23, 30)
    # Rows with a missing or stale date column, made up for the test.
    rows = [(at, at, "10.0.0.1", "10.0.0.2", "HTTP", 1, 10, 10.0, 10, 10, at, None),
            (at, at, "10.0.0.1", "10.0.0.2", "HTTP", 1, 20, 20.0, 20, 20, at, datetime(2026, 3, 1).date())]
    stats = spark.createDataFrame(rows, TRAFFIC_STATS_SCHEMA)
    assert analytics.top_traffic_sources(stats, AS_OF).first()["total_traffic"] == 30
    assert analytics.top_traffic_sources(stats, AS_OF, trust_dates=True).count() == 0


def test_top_k_is_planned_as_top_k(partitioned_stats):
    assert "TakeOrderedAndProject" in _physical(analytics.top_traffic_sources(partitioned_stats, AS_OF))


def test_topic_values_are_parsed_once(spark, sf001):
    for job in (topic_jobs.top_sources_from_topic_job, topic_jobs.anomalies_from_topic_job):
        plan = job(spark, sf001, AS_OF)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") <= 1
        assert not any(node in plan for node in PYTHON_NODES)


def test_record_fields_are_found_in_one_walk(spark, sf0001):
    for job in (topic_jobs.decode_wire_messages_job, topic_jobs.validate_wire_messages_job):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert "try_variant_get" in plan and "$." not in plan


def test_command_line_report_writes_parquet(spark, sf0001):
    from netpulse.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    assert main(["report", "top_traffic_sources", "--tables", sf0001, "--as-of", AS_OF, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["src_ip", "dst_ip", "service", "total_traffic", "total_packets"]
    assert written.count() == analytics.top_traffic_sources(read_table(spark, sf0001, "traffic_stats"), AS_OF).count()
