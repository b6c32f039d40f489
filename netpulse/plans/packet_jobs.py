"""Jobs over the stored packet and minute tables: ``job(spark, tables_dir, ...)``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from netpulse.operators import dedupe, sketches
from netpulse.operators.filters import WEB_PORTS, filter_ports, filter_subnet
from netpulse.operators.rollup import rollup_minutes
from netpulse.plans import analytics
from netpulse.sources.tables import read_table


def rollup_minutes_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Batch one-minute statistics from every stored packet, however late."""
    return rollup_minutes(read_table(spark, tables_dir, "raw_packets"), processed_at=as_of)


def web_traffic_stats_job(spark: SparkSession, tables_dir: str, as_of=None,
                          ports: Iterable[int] = WEB_PORTS) -> DataFrame:
    """One-minute statistics of TCP packets with a web port on either side."""
    web = filter_ports(read_table(spark, tables_dir, "raw_packets"), ports)
    return rollup_minutes(web, processed_at=as_of)


def filter_ports_job(spark: SparkSession, tables_dir: str, ports: Iterable[int] = WEB_PORTS) -> DataFrame:
    return filter_ports(read_table(spark, tables_dir, "raw_packets"), ports)


def filter_subnet_job(spark: SparkSession, tables_dir: str, cidr: str = "192.168.1.0/24") -> DataFrame:
    return filter_subnet(read_table(spark, tables_dir, "raw_packets"), cidr)


def dedupe_raw_packets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.dedupe_raw_packets(read_table(spark, tables_dir, "raw_packets"))


def dedupe_traffic_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.dedupe_traffic_stats(read_table(spark, tables_dir, "traffic_stats"))


def top_dns_queries_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return analytics.top_dns_queries(read_table(spark, tables_dir, "raw_packets"), k)


def top_http_hosts_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return analytics.top_http_hosts(read_table(spark, tables_dir, "raw_packets"), k)


def approx_realtime_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_minute_metrics(read_table(spark, tables_dir, "raw_packets"))


def approx_top_talkers_job(spark: SparkSession, tables_dir: str, phi: float = 0.01) -> DataFrame:
    return sketches.heavy_hitter_sources(read_table(spark, tables_dir, "raw_packets"), phi=phi)


def approx_size_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.size_quantiles(read_table(spark, tables_dir, "raw_packets"))


def port_scan_suspects_job(spark: SparkSession, tables_dir: str, min_ports: int = 100) -> DataFrame:
    return analytics.port_scan_suspects(read_table(spark, tables_dir, "raw_packets"), min_ports)


def dns_tunnel_suspects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.dns_tunnel_suspects(read_table(spark, tables_dir, "raw_packets"))


def new_talkers_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return analytics.new_talkers(read_table(spark, tables_dir, "raw_packets"), as_of)


def dns_query_entropy_job(spark: SparkSession, tables_dir: str, min_bits: float = 3.5) -> DataFrame:
    return analytics.dns_query_entropy(read_table(spark, tables_dir, "raw_packets"), min_bits)


def protocol_mix_shifts_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return analytics.protocol_mix_shifts(read_table(spark, tables_dir, "raw_packets"), as_of)
