"""Table upkeep: clustered rewrites, compaction, date backfills and insert-only merges.

All writes go to date-partitioned Parquet folders, and none touches its source
in place: compacted output is a separate table, and backfilled dates and merged
rows are corrections beside the table.

Layout: rows are range-partitioned on (date, time) so each task writes one
contiguous, sorted slice; a busy date is split across several tasks instead
of landing in one, and each date ends up in a few large files.  The number of
slices comes from the input size and a target file size, and from the rows,
since a file that compresses well holds more of them than a task can sort in memory.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.timeutil import to_utc_datetime
from netpulse.operators.enrich import enrich_packets, to_raw_packets
from netpulse.operators.rollup import rollup_minutes
from netpulse.plans.corrections import correct, read_corrected
from netpulse.schemas import RAW_PACKETS_SCHEMA, RAW_PACKETS_TABLE_COLUMNS, TRAFFIC_STATS_COLUMNS
from netpulse.session import fresh_dir, use_utc
from netpulse.sources.tables import read_table, spread_thin_scan
from netpulse.sources.wire import decode_wire_messages

TARGET_FILE_BYTES = 512 << 20
#: Rows sorted by one task on average, about half a gigabyte of stored packets.
SLICE_ROWS = 2_000_000


def input_bytes(df: DataFrame) -> int:
    """Size of the files that a DataFrame scans, after its filters have pruned partitions."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def clustered(df: DataFrame, date_col: str, ts_col: str, target_file_bytes: int = TARGET_FILE_BYTES,
              size_bytes: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by (date, time), ready for a partitioned write."""
    size = input_bytes(df) if size_bytes is None else size_bytes
    slices = max(1, math.ceil(size / target_file_bytes), math.ceil(df.count() / SLICE_ROWS))
    return df.repartitionByRange(slices, F.col(date_col).asc_nulls_first(), F.col(ts_col).asc_nulls_first()) \
        .sortWithinPartitions(date_col, ts_col)


def write_clustered(df: DataFrame, out: str, date_col: str, ts_col: str, mode: str = "errorifexists",
                    target_file_bytes: int = TARGET_FILE_BYTES, max_records_per_file: int | None = None) -> None:
    """Write ``df`` partitioned by ``date_col``, each date in few large files sorted by ``ts_col``."""
    writer = clustered(df, date_col, ts_col, target_file_bytes).write.mode(mode).partitionBy(date_col)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(out)


def clustered_rewrite(spark: SparkSession, table: DataFrame, out: str, date_col: str = "packet_date",
                      ts_col: str = "packet_timestamp") -> DataFrame:
    """Rewrite every row of a table with each date's rows together; return the rewritten table."""
    write_clustered(table, out, date_col, ts_col)
    return spark.read.parquet(out)


def compact_recent_days(spark: SparkSession, table: DataFrame, out: str, as_of=None, days: int = 7,
                        date_col: str = "packet_date", ts_col: str = "packet_timestamp") -> DataFrame:
    """Rewrite the dates from ``as_of - days`` on into a separate compacted table; return it."""
    first = (to_utc_datetime(as_of) - timedelta(days=days)).date()
    recent = table.filter(F.col(date_col) >= F.lit(first))
    write_clustered(recent, out, date_col, ts_col)
    return spark.read.parquet(out)


def _ordered(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


def rollup_of_dates(packets: DataFrame, first: date, last: date, as_of=None) -> DataFrame:
    """Minute rows of all packets whose time falls on a date in [first, last], however late they came."""
    chosen = packets.filter(F.to_date("packet_timestamp").between(F.lit(first), F.lit(last)))
    return _ordered(rollup_minutes(chosen, processed_at=as_of), TRAFFIC_STATS_COLUMNS)


def backfill_frame(stats: DataFrame, packets: DataFrame, first: date, last: date, as_of=None) -> DataFrame:
    """traffic_stats after replacing dates [first, last] by a fresh rollup of the stored packets.

    Rows outside the range (or with NULL date) stay as they are, repeats
    included.  A date without packets ends empty.
    """
    keep = stats.filter(~F.coalesce(F.col("window_date").between(F.lit(first), F.lit(last)), F.lit(False)))
    return _ordered(keep, TRAFFIC_STATS_COLUMNS).unionByName(rollup_of_dates(packets, first, last, as_of))


def backfill_dates(spark: SparkSession, stats_path: str, packets: DataFrame, first: date, last: date,
                   as_of=None) -> None:
    """Replace the chosen dates of a stored traffic_stats table, also while a stream appends to it.

    The new rows are committed in one step beside the table; read it with
    :func:`netpulse.plans.corrections.read_corrected`.
    """
    use_utc(spark)
    correct(spark, stats_path, rollup_of_dates(packets, first, last, as_of), "window_date", first, last,
            keys=("window_start", "src_ip", "dst_ip", "service"))


def backfill_traffic_stats_job(spark: SparkSession, tables_dir: str, first: date | str, last: date | str,
                               as_of=None) -> DataFrame:
    """The whole traffic_stats table after backfilling the chosen dates from raw_packets."""
    first = date.fromisoformat(first) if isinstance(first, str) else first
    last = date.fromisoformat(last) if isinstance(last, str) else last
    return backfill_frame(read_table(spark, tables_dir, "traffic_stats"), read_table(spark, tables_dir, "raw_packets"),
                          first, last, as_of)


# ---------------------------------------------------------------------------
# Insert-only merge of new packets.

CONTENT_COLUMNS = [c for c in RAW_PACKETS_TABLE_COLUMNS if c != "processing_time"]


def new_packets(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows with no stored row equal in every column but processing_time (NULL equals NULL).

    Stored and incoming rows are grouped by content together, in one shuffle,
    after copies have been combined; groups without a stored row are new.
    Incoming copies are added once.
    """
    both = stored.select(*CONTENT_COLUMNS, F.lit(None).cast("timestamp").alias("processing_time"), F.lit(True).alias("_stored")).union(
        incoming.select(*CONTENT_COLUMNS, "processing_time", F.lit(False).alias("_stored")))
    groups = both.groupBy(*CONTENT_COLUMNS).agg(F.min("processing_time").alias("processing_time"), F.max("_stored").alias("_stored"))
    return groups.filter(~F.col("_stored")).select(*RAW_PACKETS_TABLE_COLUMNS)


def incoming_packets(messages: DataFrame, as_of=None) -> DataFrame:
    """Decoded and enriched topic records in the stored layout, stamped with ``as_of``."""
    return to_raw_packets(enrich_packets(decode_wire_messages(messages), as_of, keep_keys=False))


def merge_new_packets_frame(stored: DataFrame, messages: DataFrame, as_of=None) -> DataFrame:
    """raw_packets after an insert-only merge of the topic records; merging again adds nothing."""
    fresh = new_packets(stored, incoming_packets(messages, as_of))
    return stored.select(*RAW_PACKETS_TABLE_COLUMNS).unionByName(fresh)


def merge_into_table(spark: SparkSession, table_path: str, messages: DataFrame, as_of=None) -> int:
    """Add only the new packets to a stored raw_packets table; returns how many.

    Works while a stream appends to the table: the rows are committed beside
    it, and :func:`netpulse.plans.corrections.read_corrected` reads both.
    """
    use_utc(spark)
    stored = read_corrected(spark, table_path, RAW_PACKETS_SCHEMA, "packet_date")
    written = correct(spark, table_path, new_packets(stored, incoming_packets(messages, as_of)), "packet_date")
    return spark.read.schema(RAW_PACKETS_SCHEMA).parquet(written).count()


def merge_new_packets_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return merge_new_packets_frame(read_table(spark, tables_dir, "raw_packets"),
                                   spread_thin_scan(read_table(spark, tables_dir, "wire_messages")), as_of)


def clustered_rewrite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return clustered_rewrite(spark, read_table(spark, tables_dir, "raw_packets"), fresh_dir(spark, "clustered"))


def compact_recent_days_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    use_utc(spark)
    return compact_recent_days(spark, read_table(spark, tables_dir, "raw_packets"), fresh_dir(spark, "compacted"),
                               as_of, days)


def compact_recent_stats(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """The same compaction for traffic_stats, by window_date."""
    use_utc(spark)
    return compact_recent_days(spark, read_table(spark, tables_dir, "traffic_stats"), fresh_dir(spark, "compacted"),
                               as_of, days, date_col="window_date", ts_col="window_start")
