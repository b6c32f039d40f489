"""Field extraction from captured frames with column expressions.

Works on frames with their located layer headers (``_net``, ``_l4``,
``_payload`` and the layer flags), which the capture splitter computes in the
same task pass (:func:`netpulse.sources.capture.split_and_locate`); frames
from elsewhere get them through :func:`netpulse.sources.capture.locate_headers`.
Every field is then a plain expression over the bytes at those offsets, so
later filters never multiply the header arithmetic.  Per-frame work only: no
reassembly across segments, so an HTTP header or ClientHello split across
segments gives NULL.

Layer rules:

* link: Ethernet (type 1) is 14 bytes plus 4 per 802.1Q tag (0x8100), the
  type field last; Linux cooked capture (113) is 16 bytes, type in bytes 15-16.
* IPv4 (0x0800): version 4 and the 20-byte base header captured give the
  addresses, protocol and TTL; the transport header starts after
  header-length x 4 bytes, only in a first fragment (offset 0).
* IPv6 (0x86DD): the transport header follows the 40-byte base header when
  the next header is TCP (6) or UDP (17).
* TCP needs its first 14 bytes captured, UDP its first 4.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.functions.binary import dotted_quad, tail, u8, u16
from netpulse.functions.timeutil import format_utc, ts_literal
from netpulse.sources.capture import locate_headers

PROTO_TCP = 6
PROTO_UDP = 17
DNS_PORT = 53

FRAME_KEY = ["file", "frame_no"]


def decode_headers(frames: DataFrame) -> DataFrame:
    """Frames with their located layer headers (columns prefixed ``_``)."""
    if "_l4" in frames.columns:
        return frames
    return locate_headers(frames)


def decodable(staged: DataFrame) -> Column:
    """False when the link header, an IP base header, or a first fragment's TCP/UDP header is cut or malformed."""
    c = F.col("_cap")
    ip_bad = (F.col("_is_v4") & ~F.coalesce(F.col("_v4_ok"), F.lit(False))) | (F.col("_is_v6") & ~F.col("_v6_base"))
    l4 = F.col("_l4")
    proto = F.col("_proto")
    transport_cut = F.col("_first_frag") & (
        ((proto == PROTO_TCP) & (c < l4 + 14)) | ((proto == PROTO_UDP) & (c < l4 + 4)))
    return ~(F.col("_link_cut") | ip_bad | F.coalesce(transport_cut, F.lit(False)))


def ipv4_fields() -> list[Column]:
    d, n, ok = F.col("data"), F.col("_net"), F.col("_ipv4")
    return [
        F.when(ok, dotted_quad(d, n + 12)).alias("src_ip"),
        F.when(ok, dotted_quad(d, n + 16)).alias("dst_ip"),
        F.when(ok, u8(d, n + 9).cast("string")).alias("protocol"),
        F.when(ok, u8(d, n + 8)).alias("ttl"),
    ]


def _ports(flag: Column) -> list[Column]:
    d, l4 = F.col("data"), F.col("_l4")
    return [F.when(flag, u16(d, l4)).alias("src_port"), F.when(flag, u16(d, l4 + 2)).alias("dst_port")]


def tcp_fields() -> list[Column]:
    d, l4, tcp = F.col("data"), F.col("_l4"), F.col("_tcp")
    flags = F.concat(F.lit("0x"), F.lpad(F.lower(F.hex(u16(d, l4 + 12).bitwiseAND(F.lit(0xFFF)))), 3, "0"))
    return _ports(tcp) + [F.when(tcp, flags).alias("tcp_flags"), F.when(tcp, F.lit("TCP")).alias("transport")]


def udp_fields() -> list[Column]:
    udp = F.col("_udp")
    return _ports(udp) + [F.when(udp, F.lit("UDP")).alias("transport")]


def transport_fields() -> list[Column]:
    """Ports, flags and transport from TCP, else from UDP."""
    d, l4 = F.col("data"), F.col("_l4")
    tcp, udp = F.col("_tcp"), F.col("_udp")
    either = tcp | udp
    flags = F.concat(F.lit("0x"), F.lpad(F.lower(F.hex(u16(d, l4 + 12).bitwiseAND(F.lit(0xFFF)))), 3, "0"))
    return [
        F.when(either, u16(d, l4)).alias("src_port"),
        F.when(either, u16(d, l4 + 2)).alias("dst_port"),
        F.when(tcp, flags).alias("tcp_flags"),
        F.when(tcp, F.lit("TCP")).when(udp, F.lit("UDP")).alias("transport"),
    ]


# First DNS question name: a walk over length-prefixed labels, of at least two bytes each but the last.
# State: p = 0-based offset of the next length byte, st = 0 walking, 1 done, 2 invalid.
_DNS_WALK = """
aggregate(
  sequence(1, greatest(1, (_cap - _dns_q) div 2 + 1)),
  named_struct('p', cast(_dns_q as bigint), 'st', 0, 'name', X''),
  (acc, i) -> CASE
    WHEN acc.st <> 0 THEN acc
    WHEN acc.p >= _cap THEN named_struct('p', acc.p, 'st', 2, 'name', acc.name)
    WHEN cast(conv(hex(substr(data, acc.p + 1, 1)), 16, 10) as int) = 0
      THEN named_struct('p', acc.p, 'st', 1, 'name', acc.name)
    WHEN cast(conv(hex(substr(data, acc.p + 1, 1)), 16, 10) as int) > 63
      THEN named_struct('p', acc.p, 'st', 2, 'name', acc.name)
    WHEN acc.p + 1 + cast(conv(hex(substr(data, acc.p + 1, 1)), 16, 10) as int) > _cap
      THEN named_struct('p', acc.p, 'st', 2, 'name', acc.name)
    ELSE named_struct(
      'p', acc.p + 1 + cast(conv(hex(substr(data, acc.p + 1, 1)), 16, 10) as int),
      'st', 0,
      'name', CASE WHEN length(acc.name) = 0
                   THEN substr(data, acc.p + 2, cast(conv(hex(substr(data, acc.p + 1, 1)), 16, 10) as int))
                   ELSE concat(acc.name, X'2E', substr(data, acc.p + 2, cast(conv(hex(substr(data, acc.p + 1, 1)), 16, 10) as int)))
              END)
  END,
  acc -> CASE WHEN acc.st = 1 THEN acc.name END
)
"""


def dns_field(staged: DataFrame) -> DataFrame:
    """Add ``dns_query``: the first question name of DNS messages on port 53."""
    d, l4 = F.col("data"), F.col("_l4")
    on_53 = (F.col("_tcp") | F.col("_udp")) & ((u16(d, l4) == DNS_PORT) | (u16(d, l4 + 2) == DNS_PORT))
    msg = F.when(F.col("_udp"), l4 + 8).when(F.col("_tcp"), l4 + F.col("_doff") + 2)
    with_msg = staged.select("*", F.when(on_53, msg).alias("_dns"))
    m = F.col("_dns")
    has_question = (F.col("_cap") >= m + 12) & (u16(d, m + 4) >= 1)
    with_q = with_msg.select("*", F.when(F.coalesce(has_question, F.lit(False)), m + 12).alias("_dns_q"))
    name = F.when(F.col("_dns_q").isNotNull(), F.expr(_DNS_WALK).cast("string"))
    return with_q.select("*", name.alias("dns_query"))


# HTTP request line and Host header, within this frame's payload only.
_REQUEST_LINE = r"^([A-Z]+) [^ \r\n]+ HTTP/[0-9]\.[0-9]\r?(?:\n|$)"
_HOST_LINE = r"(?i)\nhost:([^\r\n]*)"


def http_fields() -> list[Column]:
    text = F.decode(tail(F.col("data"), F.col("_payload")), "ISO-8859-1")
    text = F.when(F.col("_tcp"), text)
    method = F.regexp_extract(text, _REQUEST_LINE, 1)
    method = F.when(method != "", method)
    headers = F.substring_index(F.substring_index(text, "\n\r", 1), "\n\n", 1)
    host = F.regexp_replace(F.regexp_extract(headers, _HOST_LINE, 1), r"^[ \t]+|[ \t]+$", "")
    host = F.when(method.isNotNull() & (host != ""), host)
    return [host.alias("http_host"), method.alias("http_method")]


# TLS ClientHello server name: fixed fields, then a walk over extensions of at least four bytes each.
_TLS_EXT_WALK = """
aggregate(
  sequence(1, greatest(1, (_tls_len - _tls_ext) div 4 + 1)),
  named_struct('p', cast(_tls_ext as bigint), 'st', 0, 'name', X''),
  (acc, i) -> CASE
    WHEN acc.st <> 0 THEN acc
    WHEN acc.p + 4 > least(_tls_ext_end, _tls_len) THEN named_struct('p', acc.p, 'st', 2, 'name', acc.name)
    WHEN cast(conv(hex(substr(_tls, acc.p + 1, 2)), 16, 10) as int) = 0 THEN
      CASE WHEN acc.p + 9 <= _tls_len
             AND cast(conv(hex(substr(_tls, acc.p + 7, 1)), 16, 10) as int) = 0
             AND acc.p + 9 + cast(conv(hex(substr(_tls, acc.p + 8, 2)), 16, 10) as int) <= _tls_len
           THEN named_struct('p', acc.p, 'st', 1,
                  'name', substr(_tls, acc.p + 10, cast(conv(hex(substr(_tls, acc.p + 8, 2)), 16, 10) as int)))
           ELSE named_struct('p', acc.p, 'st', 2, 'name', acc.name) END
    ELSE named_struct('p', acc.p + 4 + cast(conv(hex(substr(_tls, acc.p + 3, 2)), 16, 10) as int), 'st', 0, 'name', acc.name)
  END,
  acc -> CASE WHEN acc.st = 1 THEN acc.name END
)
"""


def tls_server_name(staged: DataFrame) -> DataFrame:
    """Add ``server_name``: the first host name of a TLS ClientHello's server_name extension."""
    payload = F.when(F.col("_tcp"), tail(F.col("data"), F.col("_payload")))
    p = F.col("_tls")
    with_p = staged.select("*", payload.alias("_tls"), F.length(payload).alias("_tls_len"),
                           (F.col("orig_len") - F.col("_payload")).alias("_tls_orig"))
    record_len = u16(p, 3)
    is_hello = (u8(p, 0) == 0x16) & (u8(p, 5) == 1) & (record_len + 5 <= F.col("_tls_orig"))
    sid = 43
    after_sid = F.lit(sid + 1) + u8(p, sid)
    after_cs = after_sid + 2 + u16(p, after_sid)
    after_comp = after_cs + 1 + u8(p, after_cs)
    ext_len = u16(p, after_comp)
    fixed = with_p.select("*", F.when(F.coalesce(is_hello, F.lit(False)), after_comp + 2).alias("_tls_ext"),
                          (after_comp + 2 + ext_len).alias("_tls_ext_end"))
    name = F.when(F.col("_tls_ext").isNotNull(), F.expr(_TLS_EXT_WALK).cast("string"))
    return fixed.select("*", name.alias("server_name"))


# ---------------------------------------------------------------------------
# Frame-level outputs


def frame_meta(frames: DataFrame, clock=None) -> DataFrame:
    """timestamp, length and capture_timestamp for every frame, IP or not."""
    return frames.select(*FRAME_KEY, *_meta_columns(clock))


def _meta_columns(clock=None) -> list[Column]:
    clock_col = F.current_timestamp() if clock is None else ts_literal(clock)
    return [
        format_utc(F.col("ts"), " ").alias("timestamp"),
        F.col("orig_len").alias("length"),
        format_utc(clock_col, "T").alias("capture_timestamp"),
    ]


def extract_ipv4(frames: DataFrame) -> DataFrame:
    return decode_headers(frames).select(*FRAME_KEY, *ipv4_fields())


def extract_tcp(frames: DataFrame) -> DataFrame:
    return decode_headers(frames).select(*FRAME_KEY, *tcp_fields())


def extract_udp(frames: DataFrame) -> DataFrame:
    return decode_headers(frames).select(*FRAME_KEY, *udp_fields())


def extract_dns_name(frames: DataFrame) -> DataFrame:
    return dns_field(decode_headers(frames)).select(*FRAME_KEY, "dns_query")


def extract_http_request(frames: DataFrame) -> DataFrame:
    return decode_headers(frames).select(*FRAME_KEY, *http_fields())


def drop_undecodable(frames: DataFrame, observation=None) -> DataFrame:
    """Frames whose headers decode, keyed by file and frame_no.

    With a :class:`pyspark.sql.Observation`, the number of dropped frames is
    recorded as ``dropped`` (and all frames as ``frames``) when the result is
    computed; the job carries on with the rest.
    """
    staged = decode_headers(frames)
    ok = decodable(staged)
    if observation is not None:
        staged = staged.observe(observation, F.count(F.lit(1)).alias("frames"),
                                F.sum(F.when(~ok, 1).otherwise(0)).alias("dropped"))
    return staged.filter(ok)


def packet_fields(frames: DataFrame, clock=None, observation=None, keep: list[str] | None = None) -> DataFrame:
    """One wire record (14 fields) per decodable frame, keyed by file and frame_no."""
    staged = dns_field(drop_undecodable(frames, observation))
    return staged.select(*FRAME_KEY, *(keep or []), *_meta_columns(clock), *ipv4_fields(), *transport_fields(),
                         "dns_query", *http_fields())


def filter_tls_sni(frames: DataFrame, text: str = "example.com") -> DataFrame:
    """ClientHello frames whose first server name contains ``text`` (case-sensitive)."""
    named = tls_server_name(decode_headers(frames))
    return named.filter(F.col("server_name").contains(text)).select(*FRAME_KEY, "server_name")
