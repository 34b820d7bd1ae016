"""Text classifier that detects reversals from adjustment reasons without relying on keywords."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, desc, lit, regexp_extract_all

from vouchbook.functions.periods import midnight
from vouchbook.functions.text import contains_any, remove_words
from vouchbook.models.classifier import train_classifier, predict_probability
from vouchbook.plans.ledger.entries import (
    is_adjustment,
    is_reversal,
    filter_live_rewards,
)
from vouchbook.rules import DEFAULT_RULES, Rules

_HASH_BUCKETS = 2**15
REVIEW_THRESHOLD = 0.5


def score_reasons(
    rewards: DataFrame, cutoff: date, model_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on reasons before ``cutoff`` and return the rest with ``is_reversal`` and ``score``.

    Reversal keywords are stripped first to prevent label leakage. The model has to learn from
    the surrounding text, which lets it detect reversals that are phrased differently.
    """
    entries = (
        filter_live_rewards(rewards, "create_time")
        .where("trim(adjust_reasons) != ''")
        .withColumns(
            {
                "is_reversal": is_reversal(rules),
                "wording": remove_words(col("adjust_reasons"), rules.reversal_keywords),
            }
        )
    )
    is_before_cutoff = col("create_time") < midnight(cutoff)
    train_df = (
        entries.where(is_before_cutoff)
        .groupBy("wording", col("is_reversal").alias("label"))
        .agg(count("*").alias("weight"))
    )
    train_classifier(
        _vectorise(train_df), _HASH_BUCKETS, model_dir, penalty=0.001, standardise=False
    )
    return predict_probability(
        _vectorise(entries.where(~is_before_cutoff)), model_dir, "score"
    )


def review_list(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return adjustments that reconciliation keeps but the model scores as likely reversals."""
    has_keyword = contains_any(col("adjust_reasons"), rules.reversal_keywords)
    return (
        scored.where(
            is_adjustment(rules) & ~has_keyword & (col("score") > REVIEW_THRESHOLD)
        )
        .select(
            "reward_id", "order_num", "create_time", "reward", "adjust_reasons", "score"
        )
        .orderBy(desc("score"), "reward_id")
    )


def _vectorise(df: DataFrame) -> DataFrame:
    """Replace ``wording`` with hashed character unigrams and bigrams, as Chinese has no spaces."""
    unigrams, bigrams = (
        regexp_extract_all("wording", lit(f"(?s)(?=({'.' * length}))."))
        for length in (1, 2)
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="seen", numFeatures=_HASH_BUCKETS, binary=True
    )
    hashed = hashing_tf.transform(df.withColumn("grams", concat(unigrams, bigrams)))
    normalised = Normalizer(inputCol="seen", outputCol="features").transform(hashed)
    return normalised.drop("wording", "grams", "seen")
