"""Which addresses a known bad source may have reached, directly or through others.

An address that was exposed exposes every address that it sends a request to
afterwards.  The search keeps one row per address, its earliest exposure, and
repeats a join with the requests until no exposure gets earlier.  Each round only
starts from the addresses that the last one changed, and only looks at requests
later than the first of those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.labels import OTHER_SERVICE
from netpulse.operators.verdicts import MALICIOUS, standing_labels
from netpulse.session import checkpoint_root
from netpulse.sources.tables import read_table


def service_requests(packets: DataFrame) -> DataFrame:
    """Distinct source, destination and time of packets sent to a known service."""
    return packets.where((F.col("service") != OTHER_SERVICE) & F.col("packet_timestamp").isNotNull()
                         & F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull()).select(
        "src_ip", "dst_ip", "packet_timestamp").distinct()


def earliest_exposures(requests: DataFrame, sources: DataFrame) -> DataFrame:
    """``address`` and ``exposed_at`` of everything that ``sources`` (same columns) lead to, themselves included.

    A request passes exposure on if its source was exposed strictly before it.  Each
    round is written to the checkpoint folder.
    """
    checkpoint_root(requests.sparkSession)
    exposed = changed = sources.groupBy("address").agg(F.min("exposed_at").alias("exposed_at")).checkpoint()
    while (start := changed.agg(F.min("exposed_at")).first()[0]) is not None:
        onward = requests.where(F.col("packet_timestamp") > F.lit(start)).join(
            changed, (F.col("src_ip") == F.col("address")) & (F.col("packet_timestamp") > F.col("exposed_at")))
        reached = onward.groupBy(F.col("dst_ip").alias("address")).agg(F.min("packet_timestamp").alias("reached_at"))
        known = reached.join(exposed, "address", "left")
        changed = known.where(F.col("exposed_at").isNull() | (F.col("reached_at") < F.col("exposed_at"))).select(
            "address", F.col("reached_at").alias("exposed_at")).checkpoint()
        exposed = exposed.union(changed).groupBy("address").agg(F.min("exposed_at").alias("exposed_at")).checkpoint()
    return exposed


def trace_exposure(packets: DataFrame, verdicts: DataFrame) -> DataFrame:
    """A row for each exposed address: when, by which address, and whether a verdict names it.

    Suspects are the sources of minutes labelled malicious, exposed from the first such
    minute on.  ``exposed_by`` is the source of the request that gives ``exposed_at``, the
    smallest of several, and NULL where the address's own verdict gives that time.
    """
    bad = standing_labels(verdicts).where((F.col("label") == MALICIOUS) & F.col("src_ip").isNotNull())
    suspects = bad.groupBy(F.col("src_ip").alias("address")).agg(F.min("window_start").alias("exposed_at"))
    checkpoint_root(packets.sparkSession)
    requests = service_requests(packets).checkpoint()
    exposed = earliest_exposures(requests, suspects)
    sender = exposed.select(F.col("address").alias("src_ip"), F.col("exposed_at").alias("sender_exposed_at"))
    target = exposed.select(F.col("address").alias("dst_ip"), F.col("exposed_at").alias("packet_timestamp"))
    by = (requests.join(target, ["dst_ip", "packet_timestamp"]).join(sender, "src_ip")
          .where("packet_timestamp > sender_exposed_at")
          .groupBy(F.col("dst_ip").alias("address")).agg(F.min("src_ip").alias("by")))
    judged = suspects.withColumnRenamed("exposed_at", "judged_at")
    return exposed.join(judged, "address", "left").join(by, "address", "left").select(
        "address", "exposed_at", F.col("judged_at").isNotNull().alias("is_suspect"),
        F.when(F.col("judged_at").eqNullSafe(F.col("exposed_at")), None).otherwise(F.col("by")).alias("exposed_by"))


def trace_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trace_exposure(read_table(spark, tables_dir, "raw_packets"), read_table(spark, tables_dir, "verdicts"))
