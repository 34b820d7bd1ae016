"""Segment referrers by the volume, frequency and recency of their rewards."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expm1,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from vouchbook.functions.periods import day_of, midnight
from vouchbook.models.classifier import build_feature_vector
from vouchbook.plans.ledger.entries import (
    is_acquisition,
    is_renewal,
    filter_live_rewards,
)
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.storage.scratch import checkpoint

SEGMENT_FEATURES = ("acquired", "renewals", "active_days", "idle_days")


def build_referrer_features(
    rewards: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each referrer's acquired customers, renewals, active and idle days before ``as_of``."""
    day = day_of(col("create_time"))
    acquired_customer = when(is_acquisition(rules), col("invitee_openid"))
    return (
        filter_live_rewards(rewards, "openid")
        .where(col("create_time") < midnight(as_of))
        .groupBy("openid")
        .agg(
            count_distinct(acquired_customer).alias("acquired"),
            count_if(is_renewal(rules)).alias("renewals"),
            count_distinct(day).alias("active_days"),
            datediff(lit(as_of), F.max(day)).alias("idle_days"),
        )
    )


def assign_segments(
    features_df: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add each referrer's standardised features (``point``) and k-means cluster (``segment``).

    K-means can converge to a poor local optimum, so the lowest-cost model of several runs is used.
    """
    points = _standardise(checkpoint(features_df))
    if points.isEmpty():
        return points.withColumn("segment", lit(0))
    points = points.select(
        "*", build_feature_vector(*(col("point")[name] for name in SEGMENT_FEATURES))
    )
    models = [
        KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(points)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def summarise_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and its centroid in both standardised and original units."""
    centroid = struct(
        *(avg(col("point")[name]).alias(name) for name in SEGMENT_FEATURES)
    )
    unscaled_centroid = struct(
        *(expm1(avg(log1p(name))).alias(name) for name in SEGMENT_FEATURES)
    )
    return segmented.groupBy("segment").agg(
        count("*").alias("size"),
        centroid.alias("centre"),
        unscaled_centroid.alias("typical"),
    )


def _standardise(features_df: DataFrame) -> DataFrame:
    """Add ``point``: the z-score of ln(1 + x) for each feature, or 0 for a constant feature."""
    stats = features_df.select(
        *(
            struct(avg(log1p(name)), stddev_pop(log1p(name)))
            for name in SEGMENT_FEATURES
        )
    ).first()
    z_scores = (
        ((log1p(name) - mean) / stddev if stddev else lit(0.0)).alias(name)
        for name, (mean, stddev) in zip(SEGMENT_FEATURES, stats)
    )
    return features_df.withColumn("point", struct(*z_scores))
