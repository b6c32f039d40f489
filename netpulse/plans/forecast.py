"""Expected bytes of every service for the hours ahead."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.timeutil import hour_of, to_utc_datetime, ts_literal
from netpulse.operators.dedupe import dedupe_traffic_stats
from netpulse.sources.tables import read_table

HISTORY = timedelta(days=28)


def forecast_service_bytes(stats: DataFrame, as_of=None, hours: int = 24, history: timedelta = HISTORY) -> DataFrame:
    """Per service and hour from ``as_of`` (a whole hour) on: the median of its bytes at that time of day.

    Only minutes before ``as_of`` count, the later write of a minute replacing earlier
    ones.  The median is over the last ``history``, or since the first stored minute;
    hours without traffic count as 0 bytes.  A median keeps single bursts from raising
    the forecast for the same hour of every day.
    """
    start = to_utc_datetime(as_of).replace(minute=0, second=0, microsecond=0)
    past = stats.where(F.col("window_start") < ts_literal(start))
    used = dedupe_traffic_stats(past).groupBy("service", hour_of("window_start").alias("hour")).agg(
        F.coalesce(F.sum("total_bytes"), F.lit(0)).alias("total_bytes"))
    first = F.greatest(ts_literal(start - history), past.agg(hour_of(F.min("window_start"))).scalar())
    every = F.sequence(first, ts_literal(start - timedelta(hours=1)), F.expr("interval 1 hour"))
    # A row for each service and hour of the history, however many minutes the table holds.
    grid = past.select("service").distinct().select("service", F.explode(every).alias("hour"))
    usual = grid.join(used, ["service", "hour"], "left").groupBy("service", F.hour("hour").alias("time_of_day")).agg(
        F.median(F.coalesce("total_bytes", F.lit(0))).alias("usual"))
    ahead = past.select("service").distinct().select(
        "service", F.explode(F.array(*[ts_literal(start + timedelta(hours=h)) for h in range(hours)])).alias("hour"))
    return ahead.withColumn("time_of_day", F.hour("hour")).join(usual, ["service", "time_of_day"], "left").select(
        "service", "hour", F.coalesce("usual", F.lit(0.0)).alias("expected_bytes"))


def forecast_service_bytes_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return forecast_service_bytes(read_table(spark, tables_dir, "traffic_stats"), as_of)
