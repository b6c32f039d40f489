"""Stored packets against a feed of bad networks and the exceptions within them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.functions.ipv4 import ipv4_to_long
from netpulse.operators.verdicts import MALICIOUS

NO_LEADING_ZERO = r"^(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*)){3}\z"


def address_value(ip: Column) -> Column:
    """The 32-bit value of a dotted quad without leading zeros, else NULL."""
    return F.when(ip.rlike(NO_LEADING_ZERO), ipv4_to_long(ip))


def dotted(value: Column) -> Column:
    return F.concat_ws(".", *[F.shiftright(value, shift).bitwiseAND(F.lit(255)) for shift in (24, 16, 8, 0)])


def network_start(value: Column, prefix: Column) -> Column:
    """The first address of the network of a prefix length that holds an address."""
    size = F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(32) - prefix)
    return value - value % size


def listed_addresses(addresses: DataFrame, feed: DataFrame) -> DataFrame:
    """Each distinct ``address`` that the feed covers, with the smallest network that holds it.

    An address is looked up once for each prefix length that the feed has, at most 33,
    so the join is by equality and needs no ranges.
    """
    entries = feed.select(address_value(F.substring_index("network", "/", 1)).alias("value"),
                          F.substring_index("network", "/", -1).cast("int").alias("prefix"), "label")
    entries = entries.select(network_start(F.col("value"), F.col("prefix")).alias("start"), "prefix", "label").groupBy(
        "start", "prefix").agg(F.max("label").alias("label"))
    lengths = entries.agg(F.collect_set("prefix")).scalar()
    keys = (addresses.select("address").distinct().withColumn("value", address_value(F.col("address"))).where("value IS NOT NULL")
            .withColumn("prefix", F.explode(lengths)).withColumn("start", network_start(F.col("value"), F.col("prefix"))))
    nearest = keys.join(entries, ["start", "prefix"]).groupBy("address").agg(F.max(F.struct("prefix", "start", "label")).alias("listing"))
    return nearest.select("address", "listing.label", F.concat(dotted(F.col("listing.start")), F.lit("/"), F.col("listing.prefix")).alias("network"))


def match_threat_feed(packets: DataFrame, feed: DataFrame) -> DataFrame:
    """Per malicious network and address that talked with it: packets, bytes, first and last time.

    ``feed`` has ``network`` (CIDR text, prefix lengths 0 to 32) and ``label``, 'malicious' or
    'benign'.  The smallest network that holds an address decides, so a benign entry is an
    exception to a wider malicious one; of one network listed both ways, malicious
    counts.  A packet between two listed addresses counts for both.  Packets are summed
    per address pair before any lookup.
    """
    pairs = packets.groupBy("src_ip", "dst_ip").agg(
        F.count(F.lit(1)).alias("packets"), F.sum("length").alias("total_bytes"),
        F.min("packet_timestamp").alias("first_seen"), F.max("packet_timestamp").alias("last_seen"))
    ends = pairs.select("*", F.explode(F.array(
        F.struct(F.col("src_ip").alias("address"), F.col("dst_ip").alias("peer_ip")),
        F.struct(F.col("dst_ip").alias("address"), F.col("src_ip").alias("peer_ip")))).alias("end")).select("*", "end.*")
    bad = listed_addresses(ends.select("address"), feed).where(F.col("label") == MALICIOUS)
    return ends.join(bad, "address").groupBy("network", "peer_ip").agg(
        F.sum("packets").alias("packets"), F.sum("total_bytes").alias("total_bytes"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
