"""Capture-file jobs: split, decode, publish and analyse captured frames.

``job(spark, tables_dir, ...)`` reads the tables folder's ``capture_files``
dataset (path, modificationTime, length, content).  For a folder of capture
files on disk, use :func:`netpulse.sources.capture.read_capture_files` and the
DataFrame functions below.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from netpulse.functions import labels
from netpulse.functions.timeutil import ts_literal, utc_date
from netpulse.operators import frames as fr
from netpulse.schemas import RAW_PACKET_COLUMNS, WIRE_NAMES
from netpulse.sources.capture import split_and_locate, split_capture_files
from netpulse.session import fresh_dir
from netpulse.sources.tables import read_table, spread_thin_scan

LOG = logging.getLogger("netpulse.capture")


def capture_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_thin_scan(read_table(spark, tables_dir, "capture_files"))


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_and_locate(capture_files(spark, tables_dir))


def split_capture_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_capture_files(capture_files(spark, tables_dir))


def extract_frame_meta_job(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    return fr.frame_meta(_frames(spark, tables_dir), clock)


def extract_ipv4_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.extract_ipv4(_frames(spark, tables_dir))


def extract_tcp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.extract_tcp(_frames(spark, tables_dir))


def extract_udp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.extract_udp(_frames(spark, tables_dir))


def extract_dns_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.extract_dns_name(_frames(spark, tables_dir))


def extract_http_request_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.extract_http_request(_frames(spark, tables_dir))


def drop_undecodable_job(spark: SparkSession, tables_dir: str, observation: Observation | None = None) -> DataFrame:
    """Frames that decode; pass an Observation to read ``frames`` and ``dropped`` after an action."""
    return fr.drop_undecodable(_frames(spark, tables_dir), observation).select(*fr.FRAME_KEY)


def extract_packet_fields_job(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    return fr.packet_fields(_frames(spark, tables_dir), clock)


def filter_tls_sni_job(spark: SparkSession, tables_dir: str, text: str = "example.com") -> DataFrame:
    return fr.filter_tls_sni(_frames(spark, tables_dir), text)


def wire_json(fields: DataFrame) -> Column:
    """The wire JSON of a record: non-NULL fields only, integers as numbers."""
    return F.to_json(F.struct(*[F.col(n) for n in WIRE_NAMES]))


def capture_records(files: DataFrame, clock=None, packet_filter: Column | None = None,
                    observation: Observation | None = None) -> DataFrame:
    """One wire JSON record per decodable frame that passes ``packet_filter``."""
    fields = fr.packet_fields(split_and_locate(files), clock, observation)
    if packet_filter is not None:
        fields = fields.filter(F.coalesce(packet_filter, F.lit(False)))
    return fields.select(*fr.FRAME_KEY, wire_json(fields).alias("value"))


def capture_to_topic_job(spark: SparkSession, tables_dir: str, clock=None,
                         packet_filter: Column | None = None) -> DataFrame:
    """Producer records (file, frame_no, value) of the tables folder's capture files."""
    return capture_records(capture_files(spark, tables_dir), clock, packet_filter)


def publish_records(records: DataFrame, *, bootstrap_servers: str | None = None, topic: str | None = None,
                    path: str | None = None) -> None:
    """Publish record values, gzip-compressed: to Kafka, or as gzip JSON lines under ``path``.

    The write returns only once every record is committed (the batch writer
    flushes before the job ends).  Records carry no message key.
    """
    values = records.select(F.col("value"))
    if bootstrap_servers:
        (values.write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic)
         .option("kafka.compression.type", "gzip")
         .save())
    else:
        values.write.mode("errorifexists").option("compression", "gzip").text(path)


def run_capture_producer(files: DataFrame, clock=None, packet_filter: Column | None = None, **sink) -> dict:
    """Read capture files, publish one record per packet, report frames and drops."""
    obs = Observation("capture_producer")
    publish_records(capture_records(files, clock, packet_filter, obs), **sink)
    return obs.get


def capture_producer_run(spark: SparkSession, tables_dir: str, clock=None, packet_filter: Column | None = None,
                         bootstrap_servers: str | None = None, topic: str | None = None) -> DataFrame:
    """Producer job over the tables folder's capture files.

    Records are staged once (file, frame_no, value) under the shared
    checkpoint folder, then their values are published gzip-compressed: to
    Kafka when ``bootstrap_servers`` is given, else as gzip JSON lines in a
    folder beside the staging.  Undecodable frames are skipped and counted.
    Returns the staged records.
    """
    root = fresh_dir(spark, "producer")
    obs = Observation("capture_producer")
    capture_records(capture_files(spark, tables_dir), clock, packet_filter, obs).write.parquet(f"{root}/records")
    staged = spark.read.parquet(f"{root}/records")
    sink = {"bootstrap_servers": bootstrap_servers, "topic": topic} if bootstrap_servers else {"path": f"{root}/topic"}
    publish_records(staged, **sink)
    counts = obs.get
    LOG.info("capture producer published %s records; %s of %s frames undecodable",
             counts.get("frames", 0) - counts.get("dropped", 0), counts.get("dropped", 0), counts.get("frames", 0))
    return staged


def service_mix(files: DataFrame) -> DataFrame:
    """Frames and original bytes per transport and service over whole capture files."""
    fields = fr.packet_fields(split_and_locate(files), None)
    return fields.groupBy("transport", labels.service("dst_port").alias("service")).agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum("length").cast("long").alias("total_bytes"),
    )


def service_mix_from_captures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service_mix(capture_files(spark, tables_dir))


def frames_to_raw_packets(files: DataFrame, as_of=None) -> DataFrame:
    """Capture files straight into the raw_packets layout (no topic, so no broker time)."""
    fields = fr.packet_fields(split_and_locate(files), as_of, keep=["ts"])
    clock = F.current_timestamp() if as_of is None else ts_literal(as_of)
    pass_through = [c for c in RAW_PACKET_COLUMNS[4:16]]
    return fields.select(
        *fr.FRAME_KEY,
        F.col("ts").alias("packet_timestamp"),
        clock.alias("capture_timestamp"),
        clock.alias("processing_time"),
        F.lit(None).cast("timestamp").alias("kafka_timestamp"),
        *pass_through,
        labels.is_outbound("src_ip").alias("is_outbound"),
        labels.packet_size_category("length").alias("packet_size_category"),
        labels.src_ip_class("src_ip").alias("src_ip_class"),
        labels.service("dst_port").alias("service"),
        utc_date("ts").alias("packet_date"),
    )


def frames_to_raw_packets_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return frames_to_raw_packets(capture_files(spark, tables_dir), as_of)


def first_n_packets(files: DataFrame, n: int = 100, packet_filter: Column | None = None) -> DataFrame:
    """The first ``n`` decodable frames passing the filter, by capture time, file, frame number."""
    fields = fr.packet_fields(split_and_locate(files), None, keep=["ts"])
    if packet_filter is not None:
        fields = fields.filter(F.coalesce(packet_filter, F.lit(False)))
    return (fields.select(*fr.FRAME_KEY, "ts", "length", "src_ip", "dst_ip", "src_port", "dst_port", "transport")
            .orderBy("ts", "file", "frame_no").limit(n))


def first_n_packets_job(spark: SparkSession, tables_dir: str, n: int = 100,
                        packet_filter: Column | None = None) -> DataFrame:
    return first_n_packets(capture_files(spark, tables_dir), n, packet_filter)


def top_tls_server_names(files: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested TLS server names (lower-cased) in capture files.

    Per name: ClientHello frames, distinct IPv4 sources and original bytes;
    ties by name.  Names come from ClientHellos fully inside one frame.
    """
    named = fr.tls_server_name(fr.decode_headers(split_and_locate(files)))
    hellos = named.filter(F.col("server_name").isNotNull() & (F.col("server_name") != "")).select(
        F.lower("server_name").alias("server_name"), fr.ipv4_fields()[0], F.col("orig_len"))
    out = hellos.groupBy("server_name").agg(
        F.count(F.lit(1)).alias("hellos"),
        F.count_distinct("src_ip").alias("sources"),
        F.sum("orig_len").cast("long").alias("total_bytes"),
    )
    return out.orderBy(F.desc("hellos"), F.asc("server_name")).limit(k)


def top_tls_server_names_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return top_tls_server_names(capture_files(spark, tables_dir), k)
