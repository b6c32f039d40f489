"""Declared schemas.  Nothing in the library infers a schema.

Every column is nullable.  The wire record is the flat JSON object a producer
publishes per packet; ``raw_packets`` and ``traffic_stats`` are the two stored
tables, each with an explicit date column that is the layout (partition) key.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 wire fields in producer order: (name, is_integer).
WIRE_FIELDS: list[tuple[str, bool]] = [
    ("timestamp", False),
    ("length", True),
    ("capture_timestamp", False),
    ("src_ip", False),
    ("dst_ip", False),
    ("protocol", False),
    ("ttl", True),
    ("src_port", True),
    ("dst_port", True),
    ("tcp_flags", False),
    ("transport", False),
    ("dns_query", False),
    ("http_host", False),
    ("http_method", False),
]
WIRE_NAMES = [n for n, _ in WIRE_FIELDS]

WIRE_SCHEMA = T.StructType(
    [T.StructField(n, T.IntegerType() if is_int else T.StringType(), True) for n, is_int in WIRE_FIELDS]
)

# Topic record envelope, as the Kafka source (and its offline stand-in) gives it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# The stored packet layout: 20 columns, then the date layout key.
RAW_PACKET_COLUMNS = [
    "packet_timestamp", "capture_timestamp", "processing_time", "kafka_timestamp",
    "length", "src_ip", "dst_ip", "protocol", "ttl", "src_port", "dst_port",
    "tcp_flags", "transport", "dns_query", "http_host", "http_method",
    "is_outbound", "packet_size_category", "src_ip_class", "service",
]
RAW_PACKETS_SCHEMA = T.StructType(
    [
        T.StructField("packet_timestamp", T.TimestampType(), True),
        T.StructField("capture_timestamp", T.TimestampType(), True),
        T.StructField("processing_time", T.TimestampType(), True),
        T.StructField("kafka_timestamp", T.TimestampType(), True),
        T.StructField("length", T.IntegerType(), True),
        T.StructField("src_ip", T.StringType(), True),
        T.StructField("dst_ip", T.StringType(), True),
        T.StructField("protocol", T.StringType(), True),
        T.StructField("ttl", T.IntegerType(), True),
        T.StructField("src_port", T.IntegerType(), True),
        T.StructField("dst_port", T.IntegerType(), True),
        T.StructField("tcp_flags", T.StringType(), True),
        T.StructField("transport", T.StringType(), True),
        T.StructField("dns_query", T.StringType(), True),
        T.StructField("http_host", T.StringType(), True),
        T.StructField("http_method", T.StringType(), True),
        T.StructField("is_outbound", T.BooleanType(), True),
        T.StructField("packet_size_category", T.StringType(), True),
        T.StructField("src_ip_class", T.StringType(), True),
        T.StructField("service", T.StringType(), True),
        T.StructField("packet_date", T.DateType(), True),
    ]
)
RAW_PACKETS_TABLE_COLUMNS = RAW_PACKET_COLUMNS + ["packet_date"]

TRAFFIC_STATS_COLUMNS = [
    "window_start", "window_end", "src_ip", "dst_ip", "service", "packet_count",
    "total_bytes", "avg_packet_size", "max_packet_size", "min_packet_size",
    "processed_at", "window_date",
]
TRAFFIC_STATS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("src_ip", T.StringType(), True),
        T.StructField("dst_ip", T.StringType(), True),
        T.StructField("service", T.StringType(), True),
        T.StructField("packet_count", T.LongType(), True),
        T.StructField("total_bytes", T.LongType(), True),
        T.StructField("avg_packet_size", T.DoubleType(), True),
        T.StructField("max_packet_size", T.IntegerType(), True),
        T.StructField("min_packet_size", T.IntegerType(), True),
        T.StructField("processed_at", T.TimestampType(), True),
        T.StructField("window_date", T.DateType(), True),
    ]
)

# Frames split out of capture files.
FRAMES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("frame_no", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("orig_len", T.IntegerType(), True),
        T.StructField("link_type", T.IntegerType(), True),
        T.StructField("data", T.BinaryType(), True),
    ]
)

CAPTURE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modificationTime", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# Layer offsets and flags located per frame (0-based byte offsets; NULL when
# the layer is absent).  Computed once per frame by the capture splitter.
HEADER_FIELDS: list[tuple[str, str]] = [
    ("_cap", "int"), ("_net", "int"), ("_etype", "int"), ("_link_cut", "bool"),
    ("_is_v4", "bool"), ("_is_v6", "bool"), ("_ipv4", "bool"), ("_v6_base", "bool"),
    ("_v4_ok", "bool"), ("_ihl", "int"), ("_frag", "int"), ("_proto", "int"),
    ("_first_frag", "bool"), ("_l4", "int"), ("_tcp", "bool"), ("_udp", "bool"),
    ("_doff", "int"), ("_payload", "int"),
]
