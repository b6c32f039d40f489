"""The shortest lists of networks that firewall rules need for the traffic seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions import labels
from netpulse.plans.connections import from_server
from netpulse.plans.threats import address_value, dotted, network_start
from netpulse.session import checkpoint_root
from netpulse.sources.tables import read_table

SET = ["transport", "server_port", "side"]


def segmentation_rules(packets: DataFrame) -> DataFrame:
    """Per transport, service port and side ('client' or 'server'): the fewest networks that hold exactly its addresses.

    A network belongs to the list if all of its addresses were seen, but not all of the
    network twice its size.  So addresses are counted per network of each size, and full
    networks without a full parent remain.  Sizes end at the largest that a set can fill.
    Ports without a service name, and packets without IPv4 addresses, ports or transport, don't count.
    """
    checkpoint_root(packets.sparkSession)
    server = F.least("src_port", "dst_port")
    known = packets.dropna(subset=["transport", "src_port", "dst_port"]).select(
        "transport", server.alias("server_port"), "packet_timestamp", from_server().alias("answer"),
        address_value(F.col("src_ip")).alias("source"), address_value(F.col("dst_ip")).alias("target")).dropna(
        subset=["source", "target"]).where(labels.service("server_port") != labels.OTHER_SERVICE)
    ends = F.array(F.struct(F.when(F.col("answer"), "server").otherwise("client").alias("side"), F.col("source").alias("address")),
                   F.struct(F.when(F.col("answer"), "client").otherwise("server").alias("side"), F.col("target").alias("address")))
    hosts = known.select("transport", "server_port", "packet_timestamp", F.inline(ends)).groupBy(*SET, "address").agg(
        F.count(F.lit(1)).alias("packets"), F.max("packet_timestamp").alias("last_seen")).checkpoint()
    most = hosts.groupBy(*SET).count().agg(F.max("count")).first()[0] or 1
    prefixes = F.array(*[F.lit(32 - bits) for bits in range(most.bit_length())])
    full = (hosts.withColumn("prefix", F.explode(prefixes)).withColumn("start", network_start(F.col("address"), F.col("prefix")))
            .groupBy(*SET, "prefix", "start").agg(F.count(F.lit(1)).alias("addresses"), F.sum("packets").alias("packets"),
                                                  F.max("last_seen").alias("last_seen"))
            .where(F.col("addresses") == F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(32) - F.col("prefix"))).checkpoint())
    # Each full network rules out its two halves.
    half = F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(31) - F.col("prefix"))
    halves = full.where("prefix < 32").select(*SET, (F.col("prefix") + 1).alias("prefix"),
                                              F.explode(F.array(F.col("start"), F.col("start") + half)).alias("start"))
    return full.join(halves, [*SET, "prefix", "start"], "left_anti").select(
        *SET, F.concat(dotted(F.col("start")), F.lit("/"), F.col("prefix")).alias("network"), "addresses", "packets", "last_seen")


def segmentation_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation_rules(read_table(spark, tables_dir, "raw_packets"))
