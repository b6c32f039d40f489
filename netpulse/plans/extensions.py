"""Extension points applied to enriched packets before the sinks.

* a user-supplied ``DataFrame -> DataFrame`` function (an address lookup, for
  instance), applied with ``DataFrame.transform`` so it joins the same plan;
* scoring with a saved ``pyspark.ml`` pipeline loaded from a path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.ipv4 import ipv4_to_long, parse_cidr
from netpulse.operators.enrich import enrich_packets
from netpulse.sources.tables import read_table, spread_thin_scan
from netpulse.sources.wire import decode_wire_messages

# Well-known IPv4 blocks and their names (special-purpose address registry).
ADDRESS_BLOCKS: list[tuple[str, str]] = [
    ("10.0.0.0/8", "private"),
    ("172.16.0.0/12", "private"),
    ("192.168.0.0/16", "private"),
    ("100.64.0.0/10", "shared"),
    ("127.0.0.0/8", "loopback"),
    ("169.254.0.0/16", "link-local"),
    ("192.0.2.0/24", "documentation"),
    ("198.51.100.0/24", "documentation"),
    ("203.0.113.0/24", "documentation"),
    ("198.18.0.0/15", "benchmarking"),
    ("224.0.0.0/4", "multicast"),
]


def address_block(number: Column, blocks: list[tuple[str, str]] = ADDRESS_BLOCKS) -> Column:
    """Name of the first block containing an address (as its 32-bit number); 'public' otherwise."""
    expr = None
    for cidr, name in blocks:
        network, prefix = parse_cidr(cidr)
        cond = F.shiftright(number, 32 - prefix) == F.lit(network >> (32 - prefix))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(number.isNotNull(), F.lit("public"))


def annotate_address_blocks(packets: DataFrame) -> DataFrame:
    """Example address lookup: name the special-purpose block of each address (NULL if not IPv4)."""
    numbered = packets.withColumn("_src_num", ipv4_to_long(F.col("src_ip"))) \
        .withColumn("_dst_num", ipv4_to_long(F.col("dst_ip")))
    return numbered.withColumn("src_block", address_block(F.col("_src_num"))) \
        .withColumn("dst_block", address_block(F.col("_dst_num"))).drop("_src_num", "_dst_num")


def apply_transform(packets: DataFrame, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a user function to enriched packets (batch or stream alike)."""
    return packets.transform(transform)


def score_packets(packets: DataFrame, model: str | PipelineModel) -> DataFrame:
    """Score packets with a saved pipeline (a path) or a fitted one."""
    fitted = PipelineModel.load(model) if isinstance(model, str) else model
    return fitted.transform(packets)


def custom_transform_job(spark: SparkSession, tables_dir: str, as_of=None,
                         transform: Callable[[DataFrame], DataFrame] = annotate_address_blocks) -> DataFrame:
    """Enriched topic records with a user transform applied (by default the address-block lookup)."""
    packets = enrich_packets(decode_wire_messages(spread_thin_scan(read_table(spark, tables_dir, "wire_messages"))), as_of)
    return apply_transform(packets, transform)
