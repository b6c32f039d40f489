"""How well the anomaly rule agrees with analysts, threshold by threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.operators.dedupe import STATS_KEY, dedupe_traffic_stats
from netpulse.operators.verdicts import MALICIOUS, standing_labels
from netpulse.sources.tables import read_table

THRESHOLDS = (2.0, 3.0, 4.0, 5.0, 6.0)


def labelled_scores(stats: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``label`` and ``score`` of every stored minute with a decided verdict.

    The score is how many standard deviations the minute's bytes lie from the mean of
    its address pair over all stored minutes.  It is NULL without addresses, bytes or spread.
    """
    rows = dedupe_traffic_stats(stats)
    pairs = rows.dropna(subset=["src_ip", "dst_ip"]).groupBy("src_ip", "dst_ip").agg(
        F.avg("total_bytes").alias("avg_bytes"), F.stddev_samp("total_bytes").alias("stddev_bytes"))
    labels = standing_labels(verdicts).alias("verdict")
    same = [F.col(f"minute.{k}").eqNullSafe(F.col(f"verdict.{k}")) for k in STATS_KEY]
    labelled = rows.alias("minute").join(labels, same).select("minute.src_ip", "minute.dst_ip", "minute.total_bytes", "verdict.label")
    score = F.abs(F.col("total_bytes") - F.col("avg_bytes")) / F.when(F.col("stddev_bytes") > 0, F.col("stddev_bytes"))
    return labelled.join(pairs, ["src_ip", "dst_ip"], "left").select("label", score.alias("score"))


def tune_alert_threshold(stats: DataFrame, verdicts: DataFrame, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Per threshold: labelled minutes above it, malicious ones among them, precision and recall.

    All thresholds are counted in one pass.  A ratio without anything to divide by is NULL.
    """
    bad = F.col("label") == MALICIOUS
    counted = labelled_scores(stats, verdicts).agg(F.count_if(bad).alias("malicious"), F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.count_if(F.col("score") > t).alias("alerts"),
                 F.count_if((F.col("score") > t) & bad).alias("hits")) for t in thresholds]).alias("rows"))
    return counted.select("malicious", F.inline("rows")).select(
        "threshold", "alerts", "hits", F.try_divide("hits", "alerts").alias("precision"),
        F.try_divide("hits", "malicious").alias("recall"))


def tune_alert_threshold_job(spark: SparkSession, tables_dir: str, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    return tune_alert_threshold(read_table(spark, tables_dir, "traffic_stats"), read_table(spark, tables_dir, "verdicts"), thresholds)
