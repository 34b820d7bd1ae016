"""Churn model: the risk that a recently active referrer acquires no customers in the next 30 days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, expr, lit, log1p

from vouchbook.functions.periods import day_of
from vouchbook.models.classifier import (
    build_feature_vector,
    train_classifier,
    predict_probability,
)
from vouchbook.plans.ledger.entries import filter_new_customer_bookings
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.storage.scratch import checkpoint

HORIZON_DAYS = 30
RECENT_DAYS = 60


def score_lapse_risk(
    rewards: DataFrame, cutoff: date, model_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score the referrers who acquired a customer in the 60 days before ``cutoff``.

    The model is trained on all earlier snapshots, 30 days apart, whose labels were known by
    ``cutoff``. The returned ``lapsed`` column is the actual outcome and does not affect ``risk``.
    """
    daily_counts = (
        filter_new_customer_bookings(rewards, rules, "openid")
        .groupBy(
            "openid", datediff(lit(cutoff), day_of(col("create_time"))).alias("age")
        )
        .agg(count("*").alias("wins"))
    )
    # ``age`` is days before a period's cutoff: 1 is the previous day, 0 or less is the future.
    # Explode each day only into the few periods whose feature or label window includes it.
    min_period = f"greatest(ceil((age - {2 * RECENT_DAYS}) / {HORIZON_DAYS}), 0)"
    max_period = f"greatest(ceil(age / {HORIZON_DAYS}), 0)"
    snapshots = checkpoint(
        daily_counts.withColumn(
            "periods_ago", expr(f"explode(sequence({min_period}, {max_period}))")
        )
        .withColumn("age", expr(f"age - periods_ago * {HORIZON_DAYS}"))
        .where(f"age > -{HORIZON_DAYS} AND age <= {2 * RECENT_DAYS}")
        .groupBy("openid", "periods_ago")
        .agg(
            expr(f"sum(if(age BETWEEN 1 AND {RECENT_DAYS}, wins, 0)) AS recent_wins"),
            expr(f"count_if(age BETWEEN 1 AND {RECENT_DAYS}) AS recent_days"),
            expr("count_if(age BETWEEN 1 AND 14) AS fortnight_days"),
            expr(f"count_if(age > {RECENT_DAYS}) AS earlier_days"),
            expr("min(age) FILTER (WHERE age > 0) AS idle_days"),
            expr("min(age) > 0 AS lapsed"),
        )
        .where("recent_wins > 0")
    )
    feature_cols = (
        "recent_wins",
        "recent_days",
        "fortnight_days",
        "earlier_days",
        "idle_days",
    )
    features = build_feature_vector(*map(log1p, feature_cols))
    training_df = snapshots.where("periods_ago > 0").select(
        features, col("lapsed").alias("label"), lit(1).alias("weight")
    )
    train_classifier(training_df, len(feature_cols), model_dir, penalty=0.01)
    scoring_df = snapshots.where("periods_ago = 0").select(
        "openid", "recent_wins", "lapsed", features
    )
    return predict_probability(scoring_df, model_dir, "risk")
