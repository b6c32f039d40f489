"""Learn which minute rows are malicious from analyst and rule verdicts.

Labels: per row key (window_start, src_ip, dst_ip, service) the verdict with
the latest ``labeled_at``; undecided (NULL) labels and keys with no stored
row are left out.  Features come from the stored rows only: the key's own
statistics (after collapsing replays) and how they compare with its address
pair's usual minute (mean, deviation and median of bytes over all stored
rows of the pair).  A logistic regression (Spark ML) is trained on the
labelled keys and scores every distinct key.

Scale: features are a grouped aggregate and an equi-join on the pair (a busy
pair is combined map-side and split by adaptive skew handling); training
sees only labelled keys; scoring is a column expression built from the learned coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.operators.dedupe import STATS_KEY, dedupe_traffic_stats
from netpulse.sources.tables import read_table

FEATURES = ["log_bytes", "log_packets", "avg_size", "log_ratio_median", "z_pair", "log_ratio_mean", "size_spread"]


def latest_labels(verdicts: DataFrame) -> DataFrame:
    """The newest opinion per key: label 1.0 malicious, 0.0 benign; undecided left out."""
    newest = verdicts.groupBy(*STATS_KEY).agg(F.max_by("label", "labeled_at").alias("label"))
    return newest.filter(F.col("label").isNotNull()).select(
        *STATS_KEY, F.when(F.col("label") == "malicious", 1.0).otherwise(0.0).alias("target"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Equi-join on ``keys`` with NULL equal to NULL; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


def minute_features(stats: DataFrame) -> DataFrame:
    """One feature row per distinct stored key, NULL addresses included."""
    rows = dedupe_traffic_stats(stats)
    pair = rows.groupBy("src_ip", "dst_ip").agg(
        F.avg("total_bytes").alias("pair_mean"),
        F.stddev_samp("total_bytes").alias("pair_std"),
        F.percentile_approx("total_bytes", 0.5, 1000).alias("pair_median"),
    )
    joined = _null_safe_join(rows, pair.hint("rebalance"), ["src_ip", "dst_ip"], "left")
    bytes_ = F.coalesce(F.col("total_bytes").cast("double"), F.lit(0.0))
    return joined.select(
        *STATS_KEY,
        F.log1p(bytes_).alias("log_bytes"),
        F.log1p(F.col("packet_count").cast("double")).alias("log_packets"),
        F.coalesce(F.col("avg_packet_size"), F.lit(0.0)).alias("avg_size"),
        (F.log1p(bytes_) - F.log1p(F.coalesce(F.col("pair_median").cast("double"), F.lit(0.0)))).alias("log_ratio_median"),
        F.coalesce((bytes_ - F.col("pair_mean")) / F.nullif(F.col("pair_std"), F.lit(0.0)), F.lit(0.0)).alias("z_pair"),
        (F.log1p(bytes_) - F.log1p(F.coalesce(F.col("pair_mean"), F.lit(0.0)))).alias("log_ratio_mean"),
        F.coalesce((F.col("max_packet_size") - F.col("min_packet_size")).cast("double"), F.lit(0.0)).alias("size_spread"),
    )


def classifier_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="target", maxIter=100, regParam=0.01),
    ])


def labelled_features(stats: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    features = minute_features(stats)
    labels = latest_labels(verdicts)
    train = _null_safe_join(features, labels, STATS_KEY, "inner")
    return features, train


def score_column(model: PipelineModel) -> Column:
    """The fitted model's malicious probability as a plain column expression.

    The standardisation and the logistic link are written out from the learned
    coefficients (a handful of numbers), so scoring is ordinary generated code
    with no model object shipped to tasks.
    """
    scaler, regression = model.stages[1], model.stages[2]
    means, stds = scaler.mean.toArray(), scaler.std.toArray()
    weights = regression.coefficients.toArray()
    z = F.lit(float(regression.intercept))
    for name, mean, std, weight in zip(FEATURES, means, stds, weights):
        if std > 0:
            z = z + F.lit(float(weight / std)) * (F.col(name).cast("double") - F.lit(float(mean)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def _scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return rows.select(*STATS_KEY, score_column(model).alias("malicious_score"),
                       *[c for c in ("target",) if c in rows.columns])


def train_minute_classifier(stats: DataFrame, verdicts: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """(fitted model, malicious_score for every distinct stored key)."""
    features, train = labelled_features(stats, verdicts)
    model = classifier_pipeline().fit(train)
    return model, _scores(model, features)


def cross_validated_auc(stats: DataFrame, verdicts: DataFrame, folds: int = 5, seed: int = 7) -> float:
    """Pooled area under ROC of held-out scores, each fold scored by a model trained without it."""
    _, train = labelled_features(stats, verdicts)
    train = train.withColumn("_fold", F.pmod(F.xxhash64(*STATS_KEY, F.lit(seed)), F.lit(folds))).cache()
    held_out = None
    for k in range(folds):
        model = classifier_pipeline().fit(train.filter(F.col("_fold") != k))
        part = _scores(model, train.filter(F.col("_fold") == k))
        held_out = part if held_out is None else held_out.unionByName(part)
    auc = BinaryClassificationEvaluator(rawPredictionCol="malicious_score", labelCol="target",
                                        metricName="areaUnderROC").evaluate(held_out)
    train.unpersist()
    return auc


def train_minute_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, scores = train_minute_classifier(read_table(spark, tables_dir, "traffic_stats"),
                                        read_table(spark, tables_dir, "verdicts"))
    return scores
