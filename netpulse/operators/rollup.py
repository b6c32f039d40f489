"""One-minute rollup of packets into the ``traffic_stats`` layout.

The same function serves batch and streaming input: it groups by a tumbling
``window`` over ``packet_timestamp``, which keeps the watermark metadata when
the input is a watermarked stream.  The aggregate is a hash aggregate with a
map-side partial phase, so a busy address pair is combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.timeutil import ts_literal, utc_date

WINDOW = "1 minute"
WATERMARK_DELAY = "5 minutes"


def rollup_minutes(packets: DataFrame, processed_at=None, window: str = WINDOW) -> DataFrame:
    """Per (minute, src_ip, dst_ip, service): count, sum, mean, max and min of length.

    Rows with NULL ``packet_timestamp`` fall out; NULL addresses form their
    own groups; ``packet_count`` counts every row, the length aggregates skip
    NULL lengths.  ``processed_at`` is a fixed clock or, when None, the write
    (micro-batch) time.
    """
    clock = F.current_timestamp() if processed_at is None else ts_literal(processed_at)
    agg = packets.groupBy(F.window("packet_timestamp", window).alias("w"), "src_ip", "dst_ip", "service").agg(
        F.count(F.lit(1)).alias("packet_count"),
        F.sum("length").alias("total_bytes"),
        F.avg("length").alias("avg_packet_size"),
        F.max("length").alias("max_packet_size"),
        F.min("length").alias("min_packet_size"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "src_ip", "dst_ip", "service",
        "packet_count", "total_bytes", "avg_packet_size", "max_packet_size", "min_packet_size",
        clock.alias("processed_at"),
        utc_date(F.col("w.start")).alias("window_date"),
    )


def watermarked(packets: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Attach the event-time watermark used by the streaming rollup."""
    return packets.withWatermark("packet_timestamp", delay)
