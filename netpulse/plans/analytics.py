"""Traffic reports over the one-minute rollup and the stored packets.

Each report is a function ``(df, as_of, ...) -> DataFrame``.  ``as_of`` is the
report clock (None means now); every lookback is inclusive of
``as_of - period`` and has no upper bound, so rows stamped after ``as_of``
count too.  Aggregates are hash aggregates with partial (map-side) phases and
every report sorts last.  Ties in the ordered reports break on the group
columns ascending with NULL last, so results are deterministic.

Tables: ``traffic_stats`` (one row per minute, address pair and service) and
``raw_packets`` (one row per packet).

Lookbacks always filter on the timestamp, which reaches the Parquet scan and
skips row groups outside the period.  ``trust_dates=True`` also filters on the
date layout column, so a date-partitioned table lists and reads only recent
dates; use it for tables whose date column is derived from the timestamp (as
the sinks here write them), since a row with a missing or wrong date would be
left out.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.functions.timeutil import MICROS_PER_MINUTE, hour_of, lookback_bounds, minute_of
from netpulse.functions.names import dns_name, http_host
from netpulse.operators.filters import filter_subnet, lookback
from netpulse.operators.ordering import exclusive_running_max

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
Z_THRESHOLD = 3.0
TOP_K = 20


def _recent_stats(stats: DataFrame, as_of, period: timedelta, trust_dates: bool = False) -> DataFrame:
    return lookback(stats, "window_start", as_of, period, date_col="window_date" if trust_dates else None)


def _recent_packets(packets: DataFrame, as_of, period: timedelta, trust_dates: bool = False) -> DataFrame:
    return lookback(packets, "packet_timestamp", as_of, period, date_col="packet_date" if trust_dates else None)


def top_talkers_by_volume(stats: DataFrame, as_of=None, period: timedelta = WEEK, trust_dates: bool = False) -> DataFrame:
    """Per pair, service and UTC hour over the last 7 days: bytes and packets, largest first."""
    recent = _recent_stats(stats, as_of, period, trust_dates)
    out = recent.groupBy("src_ip", "dst_ip", "service", hour_of("window_start").alias("hour")).agg(
        F.sum("total_bytes").alias("total_bytes"),
        F.sum("packet_count").alias("total_packets"),
    )
    return out.orderBy(F.desc_nulls_last("total_bytes"), F.asc_nulls_last("src_ip"),
                       F.asc_nulls_last("dst_ip"), F.asc_nulls_last("service"), F.asc_nulls_last("hour"))


def service_distribution(stats: DataFrame, as_of=None, period: timedelta = DAY, trust_dates: bool = False) -> DataFrame:
    """Per service and UTC hour over the last day: packets and bytes, newest hour first."""
    recent = _recent_stats(stats, as_of, period, trust_dates)
    out = recent.groupBy("service", hour_of("window_start").alias("hour")).agg(
        F.sum("packet_count").alias("packet_count"),
        F.sum("total_bytes").alias("total_bytes"),
    )
    return out.orderBy(F.desc("hour"), F.desc_nulls_last("total_bytes"), F.asc_nulls_last("service"))


def pair_baseline(stats: DataFrame, as_of=None, period: timedelta = WEEK, trust_dates: bool = False) -> DataFrame:
    """Per address pair (services pooled): mean and sample deviation of per-minute bytes."""
    recent = _recent_stats(stats, as_of, period, trust_dates)
    return recent.groupBy("src_ip", "dst_ip").agg(
        F.avg("total_bytes").alias("avg_bytes"),
        F.stddev_samp("total_bytes").alias("stddev_bytes"),
    )


def score_against_baseline(rows: DataFrame, baseline: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Join minute rows to their pair baseline and keep |z| above the threshold.

    Inner equi-join on both addresses, so NULL addresses match nothing.  A
    zero or undefined spread gives a NULL z, which never passes.  The join is
    left to the planner (broadcast when the baseline is small, sort-merge with
    skew splitting otherwise).  For the splitting, the baseline must not come
    straight from its aggregate: write it first or rebalance it.
    """
    joined = rows.join(baseline, on=["src_ip", "dst_ip"], how="inner")
    z = (F.col("total_bytes") - F.col("avg_bytes")) / F.nullif(F.col("stddev_bytes"), F.lit(0.0))
    return (
        joined.select("window_start", "src_ip", "dst_ip", "service", "total_bytes", "avg_bytes", z.alias("z_score"))
        .filter(F.abs(F.col("z_score")) > F.lit(threshold))
    )


def traffic_anomalies(stats: DataFrame, as_of=None, threshold: float = Z_THRESHOLD,
                      baseline_period: timedelta = WEEK, scored_period: timedelta = DAY,
                      trust_dates: bool = False) -> DataFrame:
    """Last day's minute rows more than ``threshold`` deviations from their pair's 7-day mean."""
    # The exchange after the aggregate lets adaptive execution split the rows of a busy pair.
    baseline = pair_baseline(stats, as_of, baseline_period, trust_dates).hint("rebalance")
    scored = _recent_stats(stats, as_of, scored_period, trust_dates).select(
        "window_start", "src_ip", "dst_ip", "service", "total_bytes")
    return score_against_baseline(scored, baseline, threshold).orderBy(F.desc("z_score"))


def recent_anomalies(stats: DataFrame, as_of=None, period: timedelta = HOUR, threshold: float = Z_THRESHOLD,
                     trust_dates: bool = False) -> DataFrame:
    """Anomalies of the last ``period``, still scored against the 7-day baseline."""
    anomalies = traffic_anomalies(stats, as_of, threshold, trust_dates=trust_dates)
    return lookback(anomalies, "window_start", as_of, period).orderBy(F.desc("z_score"))


def realtime_metrics(stats: DataFrame, as_of=None, period: timedelta = HOUR, trust_dates: bool = False) -> DataFrame:
    """Per minute of the last hour: exact distinct addresses, sums, and the mean of row averages."""
    recent = _recent_stats(stats, as_of, period, trust_dates)
    out = recent.groupBy(minute_of("window_start").alias("minute")).agg(
        F.count_distinct("src_ip").alias("unique_sources"),
        F.count_distinct("dst_ip").alias("unique_destinations"),
        F.sum("packet_count").alias("total_packets"),
        F.sum("total_bytes").alias("total_bytes"),
        F.avg("avg_packet_size").alias("avg_packet_size"),
    )
    return out.orderBy(F.desc("minute"))


def protocol_distribution(packets: DataFrame, as_of=None, period: timedelta = HOUR, trust_dates: bool = False) -> DataFrame:
    """Per transport and service over the last hour of stored packets: rows and bytes."""
    recent = _recent_packets(packets, as_of, period, trust_dates)
    out = recent.groupBy("transport", "service").agg(
        F.count(F.lit(1)).alias("connection_count"),
        F.sum("length").alias("total_bytes"),
    )
    return out.orderBy(F.desc_nulls_last("total_bytes"), F.asc_nulls_last("transport"), F.asc_nulls_last("service"))


def top_traffic_sources(stats: DataFrame, as_of=None, k: int = TOP_K, period: timedelta = HOUR, trust_dates: bool = False) -> DataFrame:
    """The ``k`` pairs and services with most bytes in the last hour (a top-k, planned as such)."""
    recent = _recent_stats(stats, as_of, period, trust_dates)
    out = recent.groupBy("src_ip", "dst_ip", "service").agg(
        F.sum("total_bytes").alias("total_traffic"),
        F.sum("packet_count").alias("total_packets"),
    )
    return out.orderBy(F.desc_nulls_last("total_traffic"), F.asc_nulls_last("src_ip"),
                       F.asc_nulls_last("dst_ip"), F.asc_nulls_last("service")).limit(k)


def subnet_top_sources(stats: DataFrame, as_of=None, cidr: str = "192.168.1.0/24", k: int = TOP_K,
                       period: timedelta = HOUR, trust_dates: bool = False) -> DataFrame:
    """As :func:`top_traffic_sources`, over sources inside a CIDR block only."""
    return top_traffic_sources(filter_subnet(stats, cidr, "src_ip"), as_of, k, period, trust_dates)


def service_summary(stats: DataFrame, as_of=None, period: timedelta = timedelta(hours=24), trust_dates: bool = False) -> DataFrame:
    """Per service over the last 24 hours: stored minute rows and bytes."""
    recent = _recent_stats(stats, as_of, period, trust_dates)
    out = recent.groupBy("service").agg(
        F.count(F.lit(1)).alias("connection_count"),
        F.sum("total_bytes").alias("total_bytes"),
    )
    return out.orderBy(F.desc_nulls_last("total_bytes"), F.asc_nulls_last("service"))


# ---------------------------------------------------------------------------
# Packet-table reports


def direction_class_mix(packets: DataFrame) -> DataFrame:
    """Hourly packets and bytes by source address class and direction."""
    timed = packets.filter(F.col("packet_timestamp").isNotNull())
    return timed.groupBy(hour_of("packet_timestamp").alias("hour"), "src_ip_class", "is_outbound").agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum("length").alias("total_bytes"),
    )


def size_class_mix(packets: DataFrame) -> DataFrame:
    """Packets and bytes by service and size class over all stored packets."""
    return packets.groupBy("service", "packet_size_category").agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum("length").alias("total_bytes"),
    )


def register_views(spark, stats: DataFrame, packets: DataFrame, as_of=None) -> list[str]:
    """Publish the standard reports as temporary views, so SQL can query and stack on them."""
    views = {
        "top_talkers_by_volume": top_talkers_by_volume(stats, as_of),
        "service_distribution": service_distribution(stats, as_of),
        "traffic_anomalies": traffic_anomalies(stats, as_of),
        "realtime_metrics": realtime_metrics(stats, as_of),
        "protocol_distribution": protocol_distribution(packets, as_of),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def _top_names(packets: DataFrame, name, alias: str, k: int) -> DataFrame:
    named = packets.select(name.alias(alias), "src_ip").filter(F.col(alias).isNotNull())
    out = named.groupBy(alias).agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_distinct("src_ip").alias("sources"),
    )
    return out.orderBy(F.desc("packets"), F.asc(alias)).limit(k)


def top_dns_queries(packets: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most queried DNS names (case, white space and trailing dots ignored)."""
    return _top_names(packets, dns_name("dns_query"), "query_name", k)


def top_http_hosts(packets: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most requested HTTP hosts (case, port, white space and trailing dots ignored)."""
    return _top_names(packets, http_host("http_host"), "host", k)


def port_scan_suspects(packets: DataFrame, min_ports: int = 100, as_of=None, period: timedelta | None = None,
                       trust_dates: bool = False) -> DataFrame:
    """Sources that reached at least ``min_ports`` distinct destination ports within one UTC minute.

    Per (minute, source): distinct destination ports and hosts, packets, and
    the share of TCP SYN-only packets (flags 0x002), the usual shape of a
    port sweep.  Largest sweeps first.
    """
    timed = packets.filter(F.col("packet_timestamp").isNotNull() & F.col("src_ip").isNotNull()
                           & F.col("dst_port").isNotNull())
    if period is not None:
        timed = _recent_packets(timed, as_of, period, trust_dates)
    syn = F.lower(F.regexp_replace(F.col("tcp_flags"), "^0x0*", "")) == "2"
    out = timed.groupBy(minute_of("packet_timestamp").alias("minute"), "src_ip").agg(
        F.count_distinct("dst_port").alias("distinct_ports"),
        F.count_distinct("dst_ip").alias("distinct_hosts"),
        F.count(F.lit(1)).alias("packets"),
        F.avg(F.when(syn, 1.0).otherwise(0.0)).alias("syn_share"),
    )
    return out.filter(F.col("distinct_ports") >= min_ports).orderBy(
        F.desc("distinct_ports"), F.asc("minute"), F.asc("src_ip"))


TUNNEL_LABEL_CHARS = 40
TUNNEL_NAME_CHARS = 100


def dns_tunnel_suspects(packets: DataFrame, label_chars: int = TUNNEL_LABEL_CHARS,
                        name_chars: int = TUNNEL_NAME_CHARS) -> DataFrame:
    """Per UTC hour and source: DNS queries whose names look like tunnelled data.

    A name (normalised as for the DNS top list) is tunnel-like when one label
    has at least ``label_chars`` characters or the whole name at least
    ``name_chars``; encoded payloads make such names, ordinary hosts do not.
    Rows are (hour, source) pairs with at least one tunnel-like query.
    """
    named = packets.filter(F.col("packet_timestamp").isNotNull()).select(
        hour_of("packet_timestamp").alias("hour"), "src_ip", dns_name("dns_query").alias("name"))
    named = named.filter(F.col("name").isNotNull())
    longest_label = F.array_max(F.transform(F.split(F.col("name"), r"\."), lambda x: F.length(x)))
    tunnel_like = (longest_label >= label_chars) | (F.length("name") >= name_chars)
    out = named.groupBy("hour", "src_ip").agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum(tunnel_like.cast("long")).alias("tunnel_like"),
        F.count_distinct("name").alias("distinct_names"),
        F.max(F.length("name")).alias("longest_name"),
    )
    return out.filter(F.col("tunnel_like") > 0).orderBy(
        F.desc("tunnel_like"), F.asc("hour"), F.asc_nulls_last("src_ip"))


def new_talkers(packets: DataFrame, as_of=None, recent: timedelta = DAY, history: timedelta = WEEK,
                trust_dates: bool = False) -> DataFrame:
    """Sources seen in the last ``recent`` period that sent nothing in the ``history`` before it.

    Both sides are reduced to one row per source before the anti-join, so a
    busy source is combined map-side and the join is one-to-one.
    """
    timed = packets.filter(F.col("src_ip").isNotNull())
    fresh = _recent_packets(timed, as_of, recent, trust_dates)
    start, start_date = lookback_bounds(as_of, recent + history)
    cut, _ = lookback_bounds(as_of, recent)
    window = (F.col("packet_timestamp") >= start) & (F.col("packet_timestamp") < cut)
    if trust_dates:
        window = (F.col("packet_date") >= start_date) & window
    before = timed.filter(window).select("src_ip").distinct()
    per_source = fresh.groupBy("src_ip").agg(
        F.min("packet_timestamp").alias("first_seen"),
        F.count(F.lit(1)).alias("packets"),
        F.sum("length").alias("total_bytes"),
        F.count_distinct("dst_ip").alias("destinations"),
    )
    return per_source.join(before, "src_ip", "left_anti").orderBy(F.desc("packets"), F.asc("src_ip"))


def label_entropy(label: Column) -> Column:
    """Shannon entropy, in bits per character, of a string (NULL for NULL or empty)."""
    n = F.length(label)
    chars = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.substr(label, i, F.lit(1)))

    def share(c: Column) -> Column:
        return F.size(F.filter(chars, lambda x: x == c)) / n

    total = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda acc, c: acc + share(c) * F.log2(share(c)))
    return F.when(n > 0, F.lit(0.0) - total)


ENTROPY_FLAG_BITS = 3.5


def dns_query_entropy(packets: DataFrame, min_bits: float = ENTROPY_FLAG_BITS) -> DataFrame:
    """Per UTC hour and source: DNS queries and the entropy of their first labels.

    Encoded data in DNS names (exfiltration, tunnels) gives first labels close
    to the alphabet's maximum entropy; ordinary host names sit far lower.
    Rows whose mean first-label entropy reaches ``min_bits`` are reported.
    """
    named = packets.filter(F.col("packet_timestamp").isNotNull()).select(
        hour_of("packet_timestamp").alias("hour"), "src_ip", dns_name("dns_query").alias("name"))
    named = named.filter(F.col("name").isNotNull()).withColumn("first_label", F.substring_index("name", ".", 1))
    scored = named.withColumn("bits", label_entropy(F.col("first_label")))
    out = scored.groupBy("hour", "src_ip").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_distinct("name").alias("distinct_names"),
        F.avg("bits").alias("mean_bits"),
        F.max("bits").alias("max_bits"),
    )
    return out.filter(F.col("mean_bits") >= min_bits).orderBy(
        F.desc("mean_bits"), F.asc("hour"), F.asc_nulls_last("src_ip"))


SESSION_GAP = timedelta(minutes=5)


def pair_sessions(stats: DataFrame, gap: timedelta = SESSION_GAP, slices: int | None = None) -> DataFrame:
    """Sessions of address-pair activity: runs of active minutes at most ``gap`` apart.

    Minute rows are summed per pair and minute (services pooled, every stored
    row counted).  A minute opens a session when the pair's previous active
    minute is more than ``gap`` earlier.  Both steps are running maxima over
    the global (pair, minute) order, computed on balanced range slices, so a
    pair with a third of all rows is spread over many tasks instead of one.
    NULL addresses form their own pair.
    """
    minutes = stats.groupBy("src_ip", "dst_ip", "window_start").agg(
        F.sum("packet_count").alias("packets"), F.sum("total_bytes").alias("total_bytes"))
    keyed = minutes.withColumn("_at", F.struct("src_ip", "dst_ip", "window_start"))
    prev = exclusive_running_max(keyed, ["src_ip", "dst_ip", "window_start"], "_at", "_prev", slices)
    same_pair = F.col("_prev.src_ip").eqNullSafe(F.col("src_ip")) & F.col("_prev.dst_ip").eqNullSafe(F.col("dst_ip"))
    gap_micros = int(gap.total_seconds() * 1_000_000)
    close = F.unix_micros("window_start") - F.unix_micros("_prev.window_start") <= F.lit(gap_micros)
    opens = ~F.coalesce(same_pair & close, F.lit(False))
    marked = prev.withColumn("_start", F.when(opens, F.col("_at")))
    started = exclusive_running_max(marked, ["src_ip", "dst_ip", "window_start"], "_start", "_last_start", slices)
    session = F.coalesce(F.col("_start"), F.col("_last_start")).getField("window_start")
    out = started.groupBy("src_ip", "dst_ip", session.alias("session_start")).agg(
        F.max("window_start").alias("_last"),
        F.count(F.lit(1)).alias("active_minutes"),
        F.sum("packets").alias("packets"),
        F.sum("total_bytes").alias("total_bytes"),
    )
    return out.select("src_ip", "dst_ip", "session_start",
                      F.timestamp_micros(F.unix_micros("_last") + F.lit(MICROS_PER_MINUTE)).alias("session_end"),
                      "active_minutes", "packets", "total_bytes")


def protocol_mix_shifts(packets: DataFrame, as_of=None, min_packets: int = 10, min_shift: float = 0.5,
                        trust_dates: bool = False) -> DataFrame:
    """Minutes of the last day whose TCP/UDP/other packet mix departs from the pair's 7-day mix.

    Per (UTC minute, address pair) with at least ``min_packets`` packets: the
    TCP, UDP and other shares, the pair's shares over the 7 days before
    ``as_of`` (no upper bound), and ``shift``, the largest absolute share
    difference; minutes whose shift reaches ``min_shift`` are reported.  A
    sudden switch of transport (tunnels, sweeps) shows up here.  NULL
    addresses match no baseline.
    """
    def shares(df: DataFrame, keys: list) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("packets"),
            F.avg(F.when(F.col("transport") == "TCP", 1.0).otherwise(0.0)).alias("tcp_share"),
            F.avg(F.when(F.col("transport") == "UDP", 1.0).otherwise(0.0)).alias("udp_share"),
        )

    timed = packets.filter(F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull())
    base = shares(_recent_packets(timed, as_of, WEEK, trust_dates), ["src_ip", "dst_ip"]).select(
        "src_ip", "dst_ip", F.col("tcp_share").alias("base_tcp_share"), F.col("udp_share").alias("base_udp_share"))
    minutes = shares(_recent_packets(timed, as_of, DAY, trust_dates),
                     [minute_of("packet_timestamp").alias("minute"), "src_ip", "dst_ip"])
    joined = minutes.filter(F.col("packets") >= min_packets).join(base, ["src_ip", "dst_ip"], "inner")
    other_now = F.lit(1.0) - F.col("tcp_share") - F.col("udp_share")
    other_base = F.lit(1.0) - F.col("base_tcp_share") - F.col("base_udp_share")
    shift = F.greatest(F.abs(F.col("tcp_share") - F.col("base_tcp_share")),
                       F.abs(F.col("udp_share") - F.col("base_udp_share")),
                       F.abs(other_now - other_base))
    out = joined.select("minute", "src_ip", "dst_ip", "packets", "tcp_share", "udp_share",
                        "base_tcp_share", "base_udp_share", shift.alias("shift"))
    return out.filter(F.col("shift") >= min_shift).orderBy(F.desc("shift"), F.asc("minute"), F.asc("src_ip"),
                                                          F.asc("dst_ip"))


def beaconing_pairs(stats: DataFrame, as_of=None, period: timedelta = DAY, min_gaps: int = 10,
                    max_cv: float = 0.1, slices: int | None = None, trust_dates: bool = False) -> DataFrame:
    """Address pairs whose active minutes recur at a near-constant interval (automated check-ins).

    Over the last ``period``: the gaps between a pair's consecutive active
    minutes (services pooled), their count, mean and coefficient of variation
    (sample deviation / mean).  Minutes in a row are one activity, such as a
    download, and no gap.  Pairs with at least ``min_gaps`` gaps and a
    variation of at most ``max_cv`` are reported.  The previous active minute
    comes from a running maximum over the global (pair, minute) order on
    balanced slices, so a busy pair never sits in one task.
    """
    recent = _recent_stats(stats.filter(F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull()),
                           as_of, period, trust_dates)
    minutes = recent.select("src_ip", "dst_ip", "window_start").distinct()
    keyed = minutes.withColumn("_at", F.struct("src_ip", "dst_ip", "window_start"))
    prev = exclusive_running_max(keyed, ["src_ip", "dst_ip", "window_start"], "_at", "_prev", slices)
    same_pair = (F.col("_prev.src_ip") == F.col("src_ip")) & (F.col("_prev.dst_ip") == F.col("dst_ip"))
    gap = F.when(same_pair, (F.unix_micros("window_start") - F.unix_micros("_prev.window_start"))
                 / F.lit(float(MICROS_PER_MINUTE)))
    pause = F.when(F.col("gap") > 1, F.col("gap"))
    per_pair = prev.select("src_ip", "dst_ip", gap.alias("gap")).groupBy("src_ip", "dst_ip").agg(
        (F.count(F.lit(1))).alias("active_minutes"),
        F.count(pause).alias("gaps"),
        F.avg(pause).alias("mean_gap_minutes"),
        F.stddev_samp(pause).alias("_gap_std"),
    )
    out = per_pair.withColumn("gap_cv", F.col("_gap_std") / F.col("mean_gap_minutes")).drop("_gap_std")
    return out.filter((F.col("gaps") >= min_gaps) & (F.col("gap_cv") <= max_cv)).orderBy(
        F.asc("gap_cv"), F.asc("src_ip"), F.asc("dst_ip"))
