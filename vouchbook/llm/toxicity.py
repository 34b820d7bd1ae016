"""Toxicity scoring using gradient-boosted trees on dense features, with isotonic calibration.

The strongest features are lexicon term densities. The lexicon is learnt from the labelled data, so
it covers the same languages. To prevent target leakage, examples are split into folds and each
example's features use a lexicon learnt from the other folds. One fold is also held out from tree
training to calibrate the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from vouchbook.llm.batches import map_batches, iter_slices, with_computed_columns
from vouchbook.llm.corpus import named, columns_except, sanitized_text, workspace
from vouchbook.llm.toxicity_features import extract_features, count_terms_by_class

_FOLDS = 4
_SLICE_BYTES = 1 << 21
_EXAMPLES_PER_TASK = 100_000
# A term's weight is this many standard errors below the toxic fraction of its occurrences.
_WILSON_Z_SCORE = 2.5


@dataclass(frozen=True)
class Lexicon:
    """Terms and their weights: one out-of-fold row per fold, then a row fitted on all examples."""

    terms: pa.Array
    weights: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model. Predicts ``base_rate`` for every text if ``trees`` is None."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 20_000,
    trees: int = 16,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` value in ``labels``, joined on ``doc_id``, is 0 or 1.

    Other label values are ignored, and conflicting labels resolve to toxic. Returns a constant
    model unless both classes are present. If there are too few examples to hold out a fold with
    both classes, the trees are trained on all examples and left uncalibrated.

    Args:
        max_examples: Maximum number of labels to use, sampled by a hash of the id.
        max_terms: Maximum lexicon size; the highest-weighted terms are kept.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) AS label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with workspace(docs.sparkSession, "toxicity") as scratch:
        # Assign folds by text hash so duplicates cannot leak labels across folds.
        examples = scratch.stage(
            docs.select("doc_id", sanitized_text().alias("text"))
            .join(broadcast(scratch.stage(sampled_labels).rows), "doc_id")
            .selectExpr(
                "text", "label", f"int(pmod(xxhash64(text), {_FOLDS})) AS fold"
            ),
            base_rate="coalesce(avg(label), 0.0D)",
            can_calibrate="bit_or(shiftleft(1, label + 2 * int(fold = 0))) <=> 15",
        )
        base_rate = examples.counts["base_rate"]
        if base_rate in (0, 1):
            return ToxicityModel(base_rate)

        lexicon = _learn_lexicon(examples.rows, base_rate, max_terms)
        staged = scratch.stage(_add_features(examples.rows, lexicon, col("fold")))
        # A few sorted partitions keep the many boosting iterations cheap and deterministic.
        features_df = (
            staged.rows.coalesce(1 + staged.counts["rows"] // _EXAMPLES_PER_TASK)
            .sortWithinPartitions("features", "label")
            .withColumn("features", array_to_vector("features"))
        )
        gbt = GBTClassifier(
            maxIter=trees, maxDepth=max_depth, stepSize=0.3, maxBins=64, seed=0
        )
        if not examples.counts["can_calibrate"]:
            return ToxicityModel(base_rate, lexicon, gbt.fit(features_df))
        gbt_model = gbt.fit(features_df.where("fold != 0"))
        isotonic = IsotonicRegression(featuresCol="raw_score", predictionCol="score")
        calibration = isotonic.fit(
            _add_raw_score(features_df.where("fold = 0"), gbt_model)
        )
        return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with ``score``, the toxicity probability predicted from the text alone.

    Empty and null texts are scored normally, with an all-zero feature vector.
    """
    passthrough_cols = [named(name) for name in columns_except(docs, "text", "score")]
    if model.trees is None:
        return docs.select(*passthrough_cols, lit(model.base_rate).alias("score"))
    packed = docs.select(
        struct(*passthrough_cols).alias("row"), sanitized_text().alias("text")
    )
    features_df = _add_features(packed, model.lexicon, lit(_FOLDS))
    features_df = features_df.withColumn("features", array_to_vector("features"))
    scored = _add_raw_score(features_df, model.trees)
    if model.calibration is None:
        return scored.selectExpr("row.*", "raw_score AS score")
    return model.calibration.transform(scored).select("row.*", "score")


def _learn_lexicon(examples: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    """Build a lexicon of the terms whose toxicity rate is significantly above the base rate."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch, 0, _SLICE_BYTES)
        ):
            yield count_terms_by_class(chunk["text"], chunk["class"].to_numpy())

    labelled_texts = examples.selectExpr("text", "2 * fold + label AS class")
    term_counts = map_batches(
        labelled_texts, count_terms, "term string, class int, uses long"
    )
    weights = array(*(_out_of_fold_weight(fold) for fold in range(_FOLDS + 1)))
    top_terms = (
        term_counts.groupBy("term")
        .agg(weights.alias("weights"))
        .where(array_max("weights") > base_rate)
        .orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    weight_matrix = (
        np.array([row.weights for row in top_terms]).reshape(-1, _FOLDS + 1).T
    )
    terms = pa.array([row.term for row in top_terms], pa.string())
    return Lexicon(terms, np.where(weight_matrix > base_rate, weight_matrix, 0.0))


def _out_of_fold_weight(fold: int) -> Column:
    """Return the Wilson lower bound on a term's toxicity rate, excluding ``fold``."""
    occurrences = expr(f"if(class div 2 = {fold}, 0, uses)")
    total = F.sum(occurrences)
    toxic = F.sum(occurrences * (col("class") % 2))
    adjusted_std = sqrt(
        toxic * (total - toxic) / greatest(total, lit(1)) + _WILSON_Z_SCORE**2 / 4
    )
    return (toxic + _WILSON_Z_SCORE**2 / 2 - _WILSON_Z_SCORE * adjusted_std) / (
        total + _WILSON_Z_SCORE**2
    )


def _add_features(df: DataFrame, lexicon: Lexicon, fold: Column) -> DataFrame:
    broadcast_lexicon = df.sparkSession.sparkContext.broadcast(
        (lexicon.terms, lexicon.weights)
    )
    return with_computed_columns(
        df,
        [col("text"), fold],
        lambda texts, folds: [
            extract_features(texts, *broadcast_lexicon.value, folds.to_numpy())
        ],
        "features array<double>",
        drop=["text"],
        slice_size=_SLICE_BYTES,
    )


def _add_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw_score", vector_to_array("probability")[1]
    )
