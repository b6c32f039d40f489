"""Connections rebuilt from single packets: who used which service, when, and how much went each way."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions import labels
from netpulse.operators.dedupe import dedupe_raw_packets
from netpulse.operators.ordering import session_starts
from netpulse.sources.tables import read_table

IDLE = timedelta(minutes=5)
ENDPOINTS = ["transport", "client_ip", "client_port", "server_ip", "server_port"]


def flag_bits(text: str = "tcp_flags") -> Column:
    """TCP flags as a number, however many digits they are written with; NULL for other text."""
    digits = F.regexp_extract(text, r"^0x([0-9A-Fa-f]{1,4})\z", 1)
    return F.conv(F.when(digits != "", digits), 16, 10).cast("int")


def from_server() -> Column:
    """Whether a packet's source is the server: the end with the lower port, of equal ports that with the lower address."""
    return (F.col("src_port") < F.col("dst_port")) | ((F.col("src_port") == F.col("dst_port")) & (F.col("src_ip") < F.col("dst_ip")))


def connection_log(packets: DataFrame, idle: timedelta = IDLE, slices: int | None = None) -> DataFrame:
    """One row per connection: packets between two endpoints, either way, at most ``idle`` apart.

    The endpoint with the lower port is the server (of equal ports, the one with the
    lower address).  Packets written twice count once, and packets without a time,
    transport, address or port are left out.  ``flags_seen`` combines all TCP flags.

    Packets are first summed per endpoint pair and time, before any shuffle by key,
    and sessions are cut on the global order, so one busy pair fills no single task.
    """
    whole = dedupe_raw_packets(packets.dropna(
        subset=["packet_timestamp", "transport", "src_ip", "dst_ip", "src_port", "dst_port"]))
    answer = from_server()

    def side(when_request: str, when_answer: str) -> Column:
        return F.when(answer, F.col(when_answer)).otherwise(F.col(when_request))

    sided = whole.select(
        "transport", "packet_timestamp", side("src_ip", "dst_ip").alias("client_ip"), side("src_port", "dst_port").alias("client_port"),
        side("dst_ip", "src_ip").alias("server_ip"), side("dst_port", "src_port").alias("server_port"),
        answer.alias("inward"), F.coalesce("length", F.lit(0)).cast("long").alias("bytes"), flag_bits().alias("flags"))
    moments = sided.groupBy(*ENDPOINTS, "packet_timestamp").agg(
        F.count_if(~F.col("inward")).alias("packets_out"), F.sum(F.when(~F.col("inward"), F.col("bytes")).otherwise(0)).alias("bytes_out"),
        F.count_if("inward").alias("packets_in"), F.sum(F.when(F.col("inward"), F.col("bytes")).otherwise(0)).alias("bytes_in"),
        F.bit_or("flags").alias("flags"))
    joined = session_starts(moments, ENDPOINTS, "packet_timestamp", idle, "start_time", slices)
    out = joined.groupBy(*ENDPOINTS, "start_time").agg(
        F.max("packet_timestamp").alias("end_time"),
        *[F.sum(c).alias(c) for c in ("packets_out", "bytes_out", "packets_in", "bytes_in")], F.bit_or("flags").alias("flags_seen"))
    return out.select("start_time", "end_time", "client_ip", "client_port", "server_ip", "server_port", "transport",
                      labels.service("server_port").alias("service"), "packets_out", "bytes_out", "packets_in", "bytes_in", "flags_seen")


def connection_log_job(spark: SparkSession, tables_dir: str, idle: timedelta = IDLE) -> DataFrame:
    return connection_log(read_table(spark, tables_dir, "raw_packets"), idle)
