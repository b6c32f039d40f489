"""Packet labels: direction, size class, source address class and service.

These rules only look at prefixes and ports; they are plain column
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service names by destination port (the port dictionary of the stored tables).
SERVICE_PORTS: dict[int, str] = {
    80: "HTTP",
    443: "HTTPS",
    53: "DNS",
    22: "SSH",
    21: "FTP",
    25: "SMTP",
    3306: "MySQL",
    5432: "PostgreSQL",
}
OTHER_SERVICE = "Other"

# Source prefixes counted as outbound traffic.
OUTBOUND_PREFIXES = ("192.168.", "10.")

# Source address classes by prefix, tested in this order; anything else is Public.
ADDRESS_CLASS_PREFIXES = (("10.", "A"), ("172.", "B"), ("192.168.", "C"))
PUBLIC_CLASS = "Public"

# Packet size classes: below 100 bytes small, below 1000 medium, else large.
SMALL_BELOW = 100
MEDIUM_BELOW = 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_outbound(src_ip: Column | str = "src_ip") -> Column:
    """True when the source starts with an outbound prefix; NULL source is false."""
    s = _col(src_ip)
    cond = None
    for p in OUTBOUND_PREFIXES:
        cond = s.startswith(p) if cond is None else (cond | s.startswith(p))
    return F.coalesce(cond, F.lit(False))


def packet_size_category(length: Column | str = "length") -> Column:
    """small / medium / large; a NULL length is large."""
    n = _col(length)
    return F.when(n < SMALL_BELOW, "small").when(n < MEDIUM_BELOW, "medium").otherwise("large")


def src_ip_class(src_ip: Column | str = "src_ip") -> Column:
    """A for 10.*, B for all of 172.*, C for 192.168.*, else Public (NULL too)."""
    s = _col(src_ip)
    expr = None
    for prefix, label in ADDRESS_CLASS_PREFIXES:
        expr = F.when(s.startswith(prefix), label) if expr is None else expr.when(s.startswith(prefix), label)
    return expr.otherwise(PUBLIC_CLASS)


def service(dst_port: Column | str = "dst_port", ports: Mapping[int, str] | None = None) -> Column:
    """Service name by destination port only; NULL or unknown ports are Other."""
    p = _col(dst_port)
    expr = None
    for port, name in (ports or SERVICE_PORTS).items():
        expr = F.when(p == port, name) if expr is None else expr.when(p == port, name)
    return expr.otherwise(OTHER_SERVICE)
