"""Batch jobs over topic records: ``job(spark, tables_dir, ...)``.

The tables folder's ``wire_messages`` dataset stands in for the topic (the
same envelope a Kafka batch read returns).  With a broker, pass the
DataFrame of :func:`netpulse.sources.wire.read_topic_batch` to the operator
functions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.operators.dedupe import dedupe_replayed_messages
from netpulse.operators.enrich import enrich_packets
from netpulse.operators.rollup import rollup_minutes
from netpulse.plans import analytics
from netpulse.sources import wire
from netpulse.session import checkpoint_root
from netpulse.sources.tables import read_table, spread_thin_scan


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_thin_scan(read_table(spark, tables_dir, "wire_messages"))


def decode_wire_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire.decode_wire_messages(_messages(spark, tables_dir))


def enrich_packets_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return enrich_packets(wire.decode_wire_messages(_messages(spark, tables_dir)), as_of)


def encode_wire_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire.encode_wire_json(wire.decode_wire_messages(_messages(spark, tables_dir)))


def validate_wire_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire.validate_wire_messages(_messages(spark, tables_dir))


def dedupe_replayed_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_replayed_messages(_messages(spark, tables_dir))


def replay_topic_job(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Every retained record, earliest offset first, decoded; optionally only ``limit`` of them."""
    decoded = wire.decode_wire_messages(_messages(spark, tables_dir))
    return decoded.limit(limit) if limit is not None else decoded


def topic_rollup(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Topic records decoded, enriched and rolled up per minute (every window, copies counted)."""
    packets = enrich_packets(wire.decode_wire_messages(_messages(spark, tables_dir)), as_of, keep_keys=False)
    return rollup_minutes(packets.select("packet_timestamp", "src_ip", "dst_ip", "service", "length"), as_of)


def top_sources_from_topic_job(spark: SparkSession, tables_dir: str, as_of=None, k: int = 20) -> DataFrame:
    return analytics.top_traffic_sources(topic_rollup(spark, tables_dir, as_of), as_of, k)


def anomalies_from_topic_job(spark: SparkSession, tables_dir: str, as_of=None, threshold: float = 3.0) -> DataFrame:
    """Anomalies straight from the topic.

    The baseline and the scored rows both come from the minute rollup; it is
    checkpointed (it is far smaller than the topic) so each record is decoded
    once instead of once per branch.
    """
    checkpoint_root(spark)
    rolled = topic_rollup(spark, tables_dir, as_of).checkpoint(eager=True)
    return analytics.traffic_anomalies(rolled, as_of, threshold)


def status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts per validation status."""
    return wire.status_counts(wire.validate_wire_messages(_messages(spark, tables_dir))).orderBy(F.desc("records"))


def validate_and_quarantine(spark: SparkSession, tables_dir: str, quarantine_path: str) -> DataFrame:
    """Check every record, write the faulty ones with their raw text to a side table.

    Returns the counts per status; the records that are ok are
    ``split_validated(...)[0]`` of the same validation, for the next step.
    """
    validated = wire.validate_wire_messages(_messages(spark, tables_dir))
    wire.quarantine(validated, quarantine_path)
    return wire.status_counts(validated)
