"""Late-data side output for the watermarked minute rollup.

A record is late when its one-minute window had already closed when it
arrived: records are taken in arrival order (record time, then partition,
then offset), the watermark before a record is the largest packet time of
all earlier records minus the delay, and lateness is judged by the window
end, not the packet's own time.  Late records still reach raw_packets; this
job lists them (and can write them to a side table) so they are not lost
silently.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.timeutil import MICROS_PER_MINUTE, minute_of, utc_date
from netpulse.operators.enrich import enrich_packets
from netpulse.operators.ordering import exclusive_running_max
from netpulse.plans.corrections import path_exists
from netpulse.sources.tables import read_table, spread_thin_scan
from netpulse.sources.wire import decode_wire_messages

WATERMARK_DELAY = timedelta(minutes=5)


def late_packets(messages: DataFrame, delay: timedelta = WATERMARK_DELAY, slices: int | None = None) -> DataFrame:
    """One row per late record, with the watermark it met."""
    packets = enrich_packets(decode_wire_messages(messages), as_of=None).select(
        "partition", "offset", "packet_timestamp", "kafka_timestamp", "src_ip", "dst_ip", "service")
    return late_in_batch(packets, None, delay, slices)


def write_late_packets(late: DataFrame, path: str, mode: str = "append") -> None:
    """Write late records to a side table, partitioned by the date they arrived."""
    late.withColumn("arrival_date", utc_date("kafka_timestamp")).write.mode(mode) \
        .partitionBy("arrival_date").parquet(path)


def late_packets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_packets(spread_thin_scan(read_table(spark, tables_dir, "wire_messages")))


LATE_COLUMNS = ["partition", "offset", "packet_timestamp", "kafka_timestamp", "src_ip", "dst_ip", "service",
                "watermark"]


def late_in_batch(packets: DataFrame, previous_max, delay: timedelta = WATERMARK_DELAY,
                  slices: int | None = None) -> DataFrame:
    """Late records of one batch of enriched packets, given the packet-time maximum of earlier batches."""
    seen = exclusive_running_max(packets, ["kafka_timestamp", "partition", "offset"], "packet_timestamp",
                                 "_seen_max", slices)
    if previous_max is not None:
        seen = seen.withColumn("_seen_max", F.greatest(F.col("_seen_max"), F.lit(previous_max)))
    watermark = F.timestamp_micros(F.unix_micros("_seen_max") - F.lit(int(delay.total_seconds() * 1_000_000)))
    window_end = F.timestamp_micros(F.unix_micros(minute_of("packet_timestamp")) + F.lit(MICROS_PER_MINUTE))
    out = seen.select(*LATE_COLUMNS[:-1], watermark.alias("watermark"))
    return out.filter(F.col("packet_timestamp").isNotNull() & F.col("watermark").isNotNull()
                      & (window_end <= F.col("watermark")))


class LateRecordSink:
    """``foreachBatch`` writer of the late-record side table for a running stream.

    Each micro-batch is judged against the largest packet time of all earlier
    batches (kept as one row per batch under ``state_path``) and, inside the
    batch, against the records before it in arrival order.  Late rows land in
    ``late_path/batch_id=N`` and the batch's high-water mark in
    ``state_path/batch_id=N``, both with dynamic partition overwrite, so a
    replayed batch rewrites the same output.
    """

    def __init__(self, late_path: str, state_path: str, delay: timedelta = WATERMARK_DELAY):
        self.late_path = late_path.rstrip("/")
        self.state_path = state_path.rstrip("/")
        self.delay = delay

    def _previous_max(self, spark, batch_id: int):
        if batch_id == 0:
            return None
        if not path_exists(spark, f"{self.state_path}/batch_id={batch_id - 1}"):
            raise FileNotFoundError(f"{self.state_path} has no high-water mark of batch {batch_id - 1}")
        return spark.read.parquet(f"{self.state_path}/batch_id={batch_id - 1}").first()["seen_max"]

    def __call__(self, packets: DataFrame, batch_id: int) -> None:
        spark = packets.sparkSession
        previous = self._previous_max(spark, batch_id)
        late = late_in_batch(packets, previous, self.delay)
        late.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.late_path)
        batch_max = packets.agg(F.max("packet_timestamp").alias("m")).first()["m"]
        newest = max([t for t in (previous, batch_max) if t is not None], default=None)
        spark.createDataFrame([(newest, batch_id)], "seen_max timestamp, batch_id long").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.state_path)
