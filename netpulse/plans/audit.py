"""Do the stored minute statistics still agree with the stored packets?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.timeutil import utc_date
from netpulse.operators.dedupe import STATS_KEY, dedupe_traffic_stats
from netpulse.operators.rollup import rollup_minutes
from netpulse.sources.tables import read_table


def audit_minute_stats(packets: DataFrame, stats: DataFrame) -> DataFrame:
    """Per UTC date: minute rows that agree, differ, are missing or have no packets.

    Rows computed anew from all packets are set against the stored rows by minute,
    pair and service, NULL addresses being equal.  The two sides are grouped
    together, not joined, so a key needs one shuffle and a busy pair no special care.
    """
    def side(rows: DataFrame, name: str, other: str) -> DataFrame:
        measures = F.struct("packet_count", "total_bytes")
        kind = "struct<packet_count: bigint, total_bytes: bigint>"
        return rows.select(*STATS_KEY, measures.cast(kind).alias(name), F.lit(None).cast(kind).alias(other))

    rows = side(rollup_minutes(packets), "expected", "stored").unionByName(side(dedupe_traffic_stats(stats), "stored", "expected"))
    keys = rows.groupBy(*STATS_KEY).agg(F.max("expected").alias("expected"), F.max("stored").alias("stored"))
    expected, stored = F.col("expected").isNotNull(), F.col("stored").isNotNull()
    agree = F.col("expected").eqNullSafe(F.col("stored"))
    out = keys.groupBy(utc_date("window_start").alias("stat_date")).agg(
        F.count_if(expected & agree).alias("matching"), F.count_if(expected & stored & ~agree).alias("differing"),
        F.count_if(~stored).alias("missing"), F.count_if(~expected).alias("unexpected"),
        F.coalesce(F.sum(F.when(~stored, F.col("expected.packet_count"))), F.lit(0)).alias("missing_packets"))
    return out.withColumn("needs_backfill", F.col("differing") + F.col("missing") + F.col("unexpected") > 0)


def audit_minute_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_minute_stats(read_table(spark, tables_dir, "raw_packets"), read_table(spark, tables_dir, "traffic_stats"))
