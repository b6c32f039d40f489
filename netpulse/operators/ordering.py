"""Running aggregates over a global row order, without a single-task window.

A window function ordered over the whole table puts every row in one task.
Here the rows are range-partitioned on a unique ordering key instead, so the
slices are balanced whatever the skew of any one column; each slice computes
its running value locally, and a table with one row per slice (its size is
the number of slices, not the data) supplies the carry-in from all earlier
slices.  The slicing is checkpointed, so both uses see the same slices and a
lost executor recomputes from the checkpoint, not from the source.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.session import checkpoint_root


#: Estimated input of a slice, and the most slices whose table is sent to every task.
SLICE_BYTES = 256 << 20
MOST_SLICES = 1_000_000


def exclusive_running_max(df: DataFrame, order_cols: list[str], value_col: str, out_col: str,
                          slices: int | None = None) -> DataFrame:
    """Add ``out_col``: the max of ``value_col`` over all rows strictly before each row.

    ``order_cols`` must be unique per row.  NULL values are ignored; the first
    row (and any row with only NULLs before it) gets NULL.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    n = slices or max(int(spark.conf.get("spark.sql.shuffle.partitions")), min(size // SLICE_BYTES, MOST_SLICES))
    ranged = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_cols])
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    before = Window.partitionBy("_slice").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value_col).over(before))
    per_slice = ranged.groupBy("_slice").agg(F.max(value_col).alias("_slice_max"))
    # One row per slice: a bounded table, so ordering it in one task and broadcasting it is safe.
    carry = per_slice.select(
        "_slice",
        F.max("_slice_max").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    joined = local.join(F.broadcast(carry), on="_slice", how="left")
    return joined.withColumn(out_col, F.greatest(F.col("_local"), F.col("_carry"))).drop("_slice", "_local", "_carry")


def session_starts(df: DataFrame, key_cols: list[str], time_col: str, gap: timedelta, out_col: str = "session_start",
                   slices: int | None = None) -> DataFrame:
    """Add the first time of each row's session: a run of a key's rows at most ``gap`` apart.

    Keys and times must be unique together.  Both passes run over the global
    order, so a key with a large share of all rows is spread over many tasks.
    """
    order = [*key_cols, time_col]
    rows = exclusive_running_max(df.withColumn("_at", F.struct(*order)), order, "_at", "_previous", slices)
    same = F.lit(True)
    for name in key_cols:
        same = same & F.col(name).eqNullSafe(F.col("_previous").getField(name))
    pause = F.unix_micros(time_col) - F.unix_micros(F.col("_previous").getField(time_col))
    follows = F.coalesce(same & (pause <= F.lit(gap // timedelta(microseconds=1))), F.lit(False))
    marked = rows.withColumn("_opens", F.when(~follows, F.col("_at")))
    known = exclusive_running_max(marked, order, "_opens", "_opened", slices)
    start = F.coalesce(F.col("_opens"), F.col("_opened")).getField(time_col)
    return known.withColumn(out_col, start).drop("_at", "_previous", "_opens", "_opened")
