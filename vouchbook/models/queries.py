"""Entry points for running the models on a directory of Parquet tables.

Predictive models hold out the most recent ledger data and return actual outcomes alongside the
predictions, so every run also serves as a backtest.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from vouchbook.functions.periods import DEFAULT_RUN_DATE, previous_month
from vouchbook.models.abuse import rank_by_abuse_score
from vouchbook.models.forecast import forecast_acquisitions
from vouchbook.models.lapse_risk import HORIZON_DAYS, score_lapse_risk
from vouchbook.models.reason_classifier import review_list, score_reasons
from vouchbook.models.reversal_risk import score_reversal_risk
from vouchbook.models.segments import (
    assign_segments,
    build_referrer_features,
    summarise_segments,
)
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables, read_table
from vouchbook.storage.scratch import checkpoint, new_temp_path
from vouchbook.storage.versions import publish


def order_reversal_risk(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score last month's orders for reversal risk at booking time, and save the model."""
    output = output or new_temp_path(spark, "reversal-model")
    return score_reversal_risk(
        read_table(spark, source, "rewards"), previous_month(as_of), output, rules
    )


def referrer_lapse_risk(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score active referrers for lapse risk 30 days before ``as_of``, and save the model."""
    output = output or new_temp_path(spark, "lapse-model")
    cutoff = as_of - timedelta(days=HORIZON_DAYS)
    return score_lapse_risk(read_table(spark, source, "rewards"), cutoff, output, rules)


def city_acquisition_forecast(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast new-customer orders per city for the month's first two weeks from earlier data."""
    rewards = read_table(spark, source, "rewards")
    return forecast_acquisitions(rewards, as_of.replace(day=1), rules=rules)


def reversal_reason_classifier(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score reason texts since last month for reversal likelihood; save the model and review list."""
    output = output or new_temp_path(spark, "reason-model")
    rewards = read_table(spark, source, "rewards")
    cutoff = previous_month(as_of).start
    scored = checkpoint(score_reasons(rewards, cutoff, f"{output}/model", rules))
    publish(review_list(scored, rules), f"{output}/review_list")
    return scored.select("reward_id", "is_reversal", "score")


def referrer_segments(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster referrers into five segments, and save each segment's size and centroid."""
    segmented = assign_segments(
        build_referrer_features(read_table(spark, source, "rewards"), as_of, rules)
    )
    publish(summarise_segments(segmented), output or new_temp_path(spark, "segments"))
    return segmented.drop("point")


def referrer_abuse_score(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank referrers by anomalous rates of reversals, bursts, shared phones and referral cycles."""
    return rank_by_abuse_score(Tables.from_parquet(spark, source), rules)
