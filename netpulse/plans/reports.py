"""Report jobs over a tables folder: ``job(spark, tables_dir, as_of=None, ...)``.

Each job reads the stored tables it needs and returns the report DataFrame
(nothing is collected).  ``as_of`` is the report clock; None means now.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from netpulse.plans import analytics
from netpulse.sources.tables import read_table


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_stats")


def _packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_packets")


def top_talkers_by_volume_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return analytics.top_talkers_by_volume(_stats(spark, tables_dir), as_of)


def service_distribution_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return analytics.service_distribution(_stats(spark, tables_dir), as_of)


def pair_baseline_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return analytics.pair_baseline(_stats(spark, tables_dir), as_of)


def traffic_anomalies_report(spark: SparkSession, tables_dir: str, as_of=None, threshold: float = 3.0) -> DataFrame:
    return analytics.traffic_anomalies(_stats(spark, tables_dir), as_of, threshold)


def recent_anomalies_report(spark: SparkSession, tables_dir: str, as_of=None,
                            lookback: timedelta = analytics.HOUR) -> DataFrame:
    return analytics.recent_anomalies(_stats(spark, tables_dir), as_of, lookback)


def realtime_metrics_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return analytics.realtime_metrics(_stats(spark, tables_dir), as_of)


def protocol_distribution_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return analytics.protocol_distribution(_packets(spark, tables_dir), as_of)


def top_traffic_sources_report(spark: SparkSession, tables_dir: str, as_of=None, k: int = 20) -> DataFrame:
    return analytics.top_traffic_sources(_stats(spark, tables_dir), as_of, k)


def subnet_top_sources_report(spark: SparkSession, tables_dir: str, as_of=None,
                              cidr: str = "192.168.1.0/24", k: int = 20) -> DataFrame:
    return analytics.subnet_top_sources(_stats(spark, tables_dir), as_of, cidr, k)


def service_summary_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return analytics.service_summary(_stats(spark, tables_dir), as_of)


def direction_class_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.direction_class_mix(_packets(spark, tables_dir))


def size_class_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.size_class_mix(_packets(spark, tables_dir))


def pair_sessions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.pair_sessions(_stats(spark, tables_dir))


def beaconing_pairs_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return analytics.beaconing_pairs(_stats(spark, tables_dir), as_of)
