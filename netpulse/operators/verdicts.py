"""The standing label of each judged minute row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.operators.dedupe import STATS_KEY

MALICIOUS = "malicious"


def standing_labels(verdicts: DataFrame) -> DataFrame:
    """Per minute, pair and service the decided label given last; ties go to the largest verdict_id.

    NULL addresses are a key like any other.  Keys without a decided label have no row.
    """
    decided = verdicts.where(F.col("label").isNotNull())
    return decided.groupBy(*STATS_KEY).agg(F.max(F.struct("labeled_at", "verdict_id", "label")).getField("label").alias("label"))
