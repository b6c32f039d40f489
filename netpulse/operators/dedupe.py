"""De-duplication of replayed rows and resent records.

Each collapse is a grouped ``min``/``max`` over a struct whose leading fields
are the ordering, so one hash aggregate picks the winner per group.  The
aggregate has a map-side partial phase: however many copies a group has, each
map task forwards one candidate, so a hot group never lands whole in one task.
Grouping treats NULL keys as equal to each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.schemas import RAW_PACKETS_TABLE_COLUMNS, TOPIC_SCHEMA, TRAFFIC_STATS_COLUMNS

STATS_KEY = ["window_start", "src_ip", "dst_ip", "service"]


def dedupe_raw_packets(packets: DataFrame) -> DataFrame:
    """One row per packet written several times: the earliest ``processing_time`` wins.

    Rows equal in every column but ``processing_time`` are replays of one
    packet; rows differing anywhere else (bad messages differ in
    ``kafka_timestamp``) stay apart.
    """
    content = [c for c in RAW_PACKETS_TABLE_COLUMNS if c != "processing_time"]
    out = packets.groupBy(*content).agg(F.min("processing_time").alias("processing_time"))
    return out.select(*RAW_PACKETS_TABLE_COLUMNS)


def dedupe_traffic_stats(stats: DataFrame) -> DataFrame:
    """One row per minute, pair and service: latest ``processed_at``, then most packets, then most bytes."""
    rest = [c for c in TRAFFIC_STATS_COLUMNS if c not in STATS_KEY and c not in ("processed_at", "packet_count", "total_bytes")]
    best = F.max(F.struct("processed_at", "packet_count", "total_bytes", *rest)).alias("best")
    out = stats.groupBy(*STATS_KEY).agg(best)
    return out.select(*[F.col(c) if c in STATS_KEY else F.col(f"best.{c}").alias(c) for c in TRAFFIC_STATS_COLUMNS])


def dedupe_replayed_messages(messages: DataFrame) -> DataFrame:
    """One record per byte-equal key and value: smallest timestamp, then partition, then offset."""
    first = F.min(F.struct("timestamp", "partition", "offset", "topic", "timestampType")).alias("first")
    # Grouping compares the hash first, so that whole values are compared for copies only.
    out = messages.groupBy(F.xxhash64("key", "value").alias("_hash"), "key", "value").agg(first)
    cols = [f.name for f in TOPIC_SCHEMA.fields]
    return out.select(*[F.col(c) if c in ("key", "value") else F.col(f"first.{c}").alias(c) for c in cols])
