"""Approximate aggregates with bounded memory per group.

* Per-minute distinct addresses: HyperLogLog++ (``approx_count_distinct``),
  which also works inside a streaming aggregation.
* Length quantiles per service: Spark's mergeable quantile summary
  (``percentile_approx``) with partial aggregation.
* Heavy-hitter sources: a weighted Misra-Gries summary per input partition,
  merged by a distributed sum.  Each partition keeps at most ``counters``
  entries, whatever its size; a summary under-counts a source by at most
  (partition bytes) / (counters + 1), so the merged estimate is within
  B / (counters + 1) of the truth, B being all bytes.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.session import checkpoint_root, ship_with_tasks


QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.02
#: Largest error of an estimate, as a share of the heavy-hitter threshold.
HEAVY_HITTER_ERROR = 0.025


def approx_minute_metrics(packets: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC minute: exact packets and bytes, approximate distinct sources and destinations."""
    timed = packets.filter(F.col("packet_timestamp").isNotNull())
    agg = timed.groupBy(F.window("packet_timestamp", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("total_packets"),
        F.sum("length").alias("total_bytes"),
        F.approx_count_distinct("src_ip", rsd).alias("approx_sources"),
        F.approx_count_distinct("dst_ip", rsd).alias("approx_destinations"),
    )
    return agg.select(F.col("w.start").alias("window_start"), "total_packets", "total_bytes",
                      "approx_sources", "approx_destinations")


def size_quantiles(packets: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per service: exact packet count and approximate p50, p90 and p99 of length."""
    sized = packets.filter(F.col("length").isNotNull())
    agg = sized.groupBy("service").agg(
        F.count(F.lit(1)).alias("packets"),
        F.percentile_approx("length", list(quantiles), accuracy).alias("q"),
    )
    return agg.select("service", "packets", *[F.col("q")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(quantiles)])


def _misra_gries_partition(counters: int):
    """Arrow batches of (src_ip, length) -> one bounded summary per partition."""

    def summarise(batches):
        summary = None
        total = 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            weights = pc.fill_null(table.column("length").cast(pa.int64()), 0)
            total += pc.sum(weights).as_py() or 0
            table = pa.table({"src_ip": table.column("src_ip"), "w": weights}).filter(
                pc.is_valid(table.column("src_ip")))
            part = table.group_by("src_ip").aggregate([("w", "sum")]).rename_columns(["src_ip", "w"])
            summary = part if summary is None else pa.concat_tables([summary, part]).group_by("src_ip").aggregate(
                [("w", "sum")]).rename_columns(["src_ip", "w"])
            if summary.num_rows > counters:
                # Weighted Misra-Gries reduction: subtract the (counters+1)-th
                # largest weight from every counter and drop the non-positive.
                cut = pc.select_k_unstable(summary, counters + 1, [("w", "descending")])
                threshold = summary.column("w").take(cut).to_pylist()[-1]
                reduced = pc.subtract(summary.column("w"), threshold)
                summary = pa.table({"src_ip": summary.column("src_ip"), "w": reduced}).filter(
                    pc.greater(reduced, 0))
        rows_src = [] if summary is None else summary.column("src_ip").to_pylist()
        rows_w = [] if summary is None else summary.column("w").to_pylist()
        yield pa.RecordBatch.from_pydict(
            {"src_ip": rows_src + [None], "weight": rows_w + [total], "is_total": [False] * len(rows_src) + [True]},
            schema=pa.schema([("src_ip", pa.string()), ("weight", pa.int64()), ("is_total", pa.bool_())]),
        )

    return summarise


def heavy_hitter_sources(packets: DataFrame, phi: float = 0.01, error: float = HEAVY_HITTER_ERROR) -> DataFrame:
    """Every source with at least ``phi`` of all bytes, with estimated bytes.

    A summary has ``1 / (phi * error)`` counters, so estimates are low by at
    most ``phi * error`` of all bytes.  A source is reported from an estimate
    that much below ``phi``: no heavy hitter is missed, and every source
    reported has at least ``phi * (1 - error)``.
    """
    counters = math.ceil(1 / (phi * error))
    checkpoint_root(packets.sparkSession)
    summaries = packets.select("src_ip", "length").mapInArrow(
        _misra_gries_partition(counters), "src_ip string, weight long, is_total boolean")
    merged = summaries.groupBy("is_total", "src_ip").agg(F.sum("weight").alias("weight")).checkpoint()
    all_bytes = merged.filter(F.col("is_total")).select(F.col("weight")).scalar()
    cutoff = phi - 1.0 / (counters + 1)
    return merged.filter(~F.col("is_total") & (F.col("weight") >= all_bytes * F.lit(cutoff))).select(
        "src_ip", F.col("weight").alias("est_bytes"))


ship_with_tasks(__name__)
