"""Row filters: lookback windows, port sets and IPv4 CIDR blocks.

All are plain predicates.  Comparisons against constants reach the Parquet
scan as pushed filters; the lookback also adds the implied predicate on the
date layout column, so a date-partitioned table reads only recent dates.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.functions.ipv4 import in_cidr
from netpulse.functions.timeutil import lookback_bounds

WEB_PORTS = (80, 443)


def lookback(df: DataFrame, ts_col: str, as_of, period: timedelta, date_col: str | None = None) -> DataFrame:
    """Keep rows with ``ts_col >= as_of - period``; inclusive, no upper bound.

    ``date_col`` (the UTC date of ``ts_col``) adds the partition predicate.
    """
    ts_lo, date_lo = lookback_bounds(as_of, period)
    cond = F.col(ts_col) >= ts_lo
    if date_col:
        cond = (F.col(date_col) >= date_lo) & cond
    return df.filter(cond)


def port_predicate(ports: Iterable[int] = WEB_PORTS, transport: str = "TCP") -> Column:
    """``transport`` exactly, with either port in the set; as a filter it lets no NULLs pass."""
    ports = list(ports)
    return (F.col("transport") == transport) & (F.col("src_port").isin(ports) | F.col("dst_port").isin(ports))


def filter_ports(df: DataFrame, ports: Iterable[int] = WEB_PORTS, transport: str = "TCP") -> DataFrame:
    """Keep TCP packets with either port in ``ports`` (default 80 and 443)."""
    return df.filter(port_predicate(ports, transport))


def filter_subnet(df: DataFrame, cidr: str = "192.168.1.0/24", col: str = "src_ip") -> DataFrame:
    """Keep rows whose ``col`` is a dotted-quad IPv4 address inside ``cidr``."""
    return df.filter(F.coalesce(in_cidr(F.col(col), cidr), F.lit(False)))
