"""IPv4 text helpers: dotted-quad parsing and CIDR membership as expressions."""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F

DOTTED_QUAD = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_long(ip: Column) -> Column:
    """32-bit value of a dotted quad (four decimal parts 0..255), else NULL."""
    parts = [F.regexp_extract(ip, DOTTED_QUAD, i).try_cast("long") for i in range(1, 5)]
    valid = ip.rlike(DOTTED_QUAD)
    for p in parts:
        valid = valid & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(valid, value)


def parse_cidr(cidr: str) -> tuple[int, int]:
    """(network address as int, prefix length) of an IPv4 block."""
    net = ipaddress.IPv4Network(cidr.strip(), strict=False)
    return int(net.network_address), net.prefixlen


def in_cidr(ip: Column, cidr: str) -> Column:
    """True when ``ip`` lies in ``cidr``; NULL when ``ip`` is not a dotted quad."""
    network, prefix = parse_cidr(cidr)
    value = ipv4_to_long(ip)
    shift = 32 - prefix
    if prefix == 0:
        return F.when(value.isNotNull(), F.lit(True))
    return F.shiftright(value, shift) == F.lit(network >> shift)
