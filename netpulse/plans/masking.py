"""Packets that can be shared: addresses and names replaced by keyed pseudonyms.

IPv4 masks keep subnets: addresses that agree in their first n bits, and no more,
get masks that do the same.  Each bit is flipped or not by a keyed hash of the
bits before it.  One SHA-256 digest holds the decisions for all bits of an octet,
because they only depend on the octets before it and the bits within it: they form
a binary tree of 255 nodes.

The secret itself never enters a query.  A key derived from it is read from a
one-row table, so that plans and logs don't show it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.schemas import RAW_PACKETS_SCHEMA
from netpulse.session import fresh_dir
from netpulse.sources.tables import read_table

OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
QUAD = rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}\z"
HEX = "0123456789abcdef"
PSEUDONYM_DIGITS = 32


def key_column(spark: SparkSession, secret: str) -> Column:
    """The key that belongs to a secret, as a scalar subquery."""
    if not secret:
        raise ValueError("masking needs a secret")
    key = hashlib.pbkdf2_hmac("sha256", secret.encode(), b"netpulse packet masks", 100_000)
    return spark.createDataFrame([(bytearray(key),)], "key binary").scalar()


def keyed_digest(key: Column, purpose: str, text: Column) -> Column:
    """64 hexadecimal digits that can't be computed, or extended to longer texts, without the key."""
    inner = F.sha2(F.concat(key, F.lit(f"{purpose}:").cast("binary"), text.cast("binary")), 256)
    return F.sha2(F.concat(key, inner.cast("binary")), 256)


def pseudonym(key: Column, purpose: str, text: Column) -> Column:
    return F.substr(keyed_digest(key, purpose, text), F.lit(1), F.lit(PSEUDONYM_DIGITS))


def masked_octet(octet: Column, digest: Column) -> Column:
    """The octet with each bit flipped as the digest says for the bits above it."""
    mask = F.lit(0)
    for depth in range(8):
        node = F.shiftright(octet, 8 - depth) + (1 << depth)
        digit = F.instr(F.lit(HEX), F.substr(digest, F.shiftright(node, 2) + 1, F.lit(1))) - 1
        flip = F.call_function("shiftright", digit, node.bitwiseAND(F.lit(3))).bitwiseAND(F.lit(1))
        mask = mask + flip * (1 << 7 - depth)
    return octet.bitwiseXOR(mask)


def mask_addresses(packets: DataFrame, key: Column, columns: list[str]) -> DataFrame:
    """Dotted quads become dotted quads that keep shared prefixes; any other text becomes a pseudonym."""
    for name in columns:
        text = F.col(name)
        octets = F.when(text.rlike(QUAD), F.split(text, r"\.").cast("array<int>"))
        digests = F.when(text.rlike(QUAD), F.array(*[keyed_digest(key, "prefix", F.substring_index(text, ".", n)) for n in range(4)]))
        staged = packets.select("*", octets.alias("_octets"), digests.alias("_digests"))
        quad = F.concat_ws(".", *[masked_octet(F.get("_octets", n), F.get("_digests", n)) for n in range(4)])
        masked = F.when(F.col("_octets").isNotNull(), quad).otherwise(pseudonym(key, "address", text))
        packets = staged.withColumn(name, masked).drop("_octets", "_digests")
    return packets


def mask_packets(packets: DataFrame, secret: str) -> DataFrame:
    """The packets with addresses and names masked, all else unchanged.

    Equal values get equal masks, across ``src_ip`` and ``dst_ip`` and across
    ``dns_query`` and ``http_host``, so grouped counts and sums stay the same.  NULL
    stays NULL.  A secret always gives the same masks.
    """
    key = key_column(packets.sparkSession, secret)
    masked = mask_addresses(packets, key, ["src_ip", "dst_ip"])
    for name in ("dns_query", "http_host"):
        masked = masked.withColumn(name, pseudonym(key, "name", F.col(name)))
    return masked.select(*packets.columns)


def write_masked_packets(packets: DataFrame, secret: str, path: str) -> None:
    """Write the masked copy to a new table folder, partitioned by ``packet_date``."""
    mask_packets(packets, secret).write.partitionBy("packet_date").parquet(path)


def mask_packets_job(spark: SparkSession, tables_dir: str, secret: str) -> DataFrame:
    """Mask all stored packets into a separate table; return that table."""
    path = f"{fresh_dir(spark, 'masked')}/raw_packets"
    write_masked_packets(read_table(spark, tables_dir, "raw_packets"), secret, path)
    return spark.read.schema(RAW_PACKETS_SCHEMA).parquet(path)
