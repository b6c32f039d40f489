"""Stored tables: read by name from a tables folder, or from the catalog.

A tables folder holds one Parquet dataset per table, either a single file
``<name>.parquet`` or a date-partitioned directory of that name.  Both read
the same way; filters on the date column prune partitions of the latter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from netpulse.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet" if "://" in tables_dir else os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table (``raw_packets``, ``traffic_stats``, ...)."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> dict[str, str | None]:
    """``path`` and ``glob`` by which a stream reads a stored table: its folder, or its one file."""
    path = table_path(tables_dir, name)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory():
        return {"path": path, "glob": None}
    return {"path": tables_dir, "glob": f"{name}.parquet"}


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    use_utc(spark)
    return spark.table(name)


def spread_thin_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has cores.

    Heavy per-record work (JSON parsing, capture splitting) should use every
    core.  A large input already arrives in many splits and is left alone, so
    this never adds a shuffle at scale; it only spreads small tables stored as
    a few row groups.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
