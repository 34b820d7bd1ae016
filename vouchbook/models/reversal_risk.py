"""Predict, at booking time, the probability that an order is reversed within two weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    hour,
    lit,
    log,
    weekday,
)

from vouchbook.functions.periods import Period, day_of, midnight
from vouchbook.models.classifier import (
    build_feature_vector,
    train_classifier,
    predict_probability,
)
from vouchbook.operators.joins import lookup, union_by_name
from vouchbook.plans.ledger.entries import is_renewal
from vouchbook.plans.ledger.orders import compute_order_outcomes
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.storage.scratch import checkpoint

HORIZON = timedelta(days=14)

# Smooth each referrer's reversal rate with a prior of one reversal in this many orders.
_PRIOR_ORDERS = 16


def score_reversal_risk(
    rewards: DataFrame,
    scoring_period: Period,
    model_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train on outcomes known at the start of ``scoring_period`` and score orders opened in it.

    ``was_reversed`` is the outcome currently recorded in the ledger; it does not affect ``risk``.
    """
    is_settled = col("opened_at") < midnight(scoring_period.start - HORIZON)
    was_reversed = expr(f"coalesce(reversed_after <= {HORIZON.total_seconds()}, false)")
    orders = checkpoint(
        compute_order_outcomes(rewards, rules, "openid", "order_type", "order_amount")
        .withColumns({"was_reversed": was_reversed, "is_settled": is_settled})
        .where(col("is_settled") | scoring_period.holds(col("opened_at")))
    )
    features = _build_features(rules)
    features_df = _add_referrer_history(orders, scoring_period.start).select(
        "order_num",
        "opened_at",
        "was_reversed",
        "is_settled",
        build_feature_vector(*features),
    )
    train_df = features_df.where("is_settled").selectExpr(
        "*", "was_reversed AS label", "1 AS weight"
    )
    train_classifier(train_df, len(features), model_dir, penalty=0.001)
    return predict_probability(
        features_df.where("NOT is_settled"), model_dir, "risk"
    ).drop("is_settled")


def _build_features(rules: Rules) -> list[Column]:
    smoothed_reversal_rate = (expr("coalesce(past_reversals, 0)") + 1) / (
        expr("coalesce(past_orders, 0)") + _PRIOR_ORDERS
    )
    return [
        is_renewal(rules),
        hour("opened_at") < 6,
        weekday(day_of(col("opened_at"))) >= 5,
        expr("order_amount > 0"),
        expr("ln(if(order_amount > 0, order_amount, 1))"),
        log(smoothed_reversal_rate),
    ]


def _add_referrer_history(orders: DataFrame, cutoff: date) -> DataFrame:
    """Add the referrer's settled order and reversal counts as of the start of the order's week."""
    week = floor(datediff(day_of(col("opened_at")), lit(cutoff)) / 7)
    orders = orders.withColumn("week", week)
    settled = orders.where("is_settled").select(
        "openid", (col("week") + HORIZON.days // 7 + 1).alias("week"), "was_reversed"
    )
    cumulative_window = Window.partitionBy("openid").orderBy("week")
    history = (
        union_by_name(settled, orders.select("openid", "week"))
        .groupBy("openid", "week")
        .agg(
            F.sum(count("was_reversed")).over(cumulative_window).alias("past_orders"),
            F.sum(count_if("was_reversed"))
            .over(cumulative_window)
            .alias("past_reversals"),
        )
    )
    return lookup(orders, history, ["openid", "week"])
