"""Training, persistence and inference for the logistic regression models used in risk scoring."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, coalesce, col, lit

from vouchbook.storage.scratch import checkpoint
from vouchbook.storage.versions import VersionedFolder


def build_feature_vector(*features: Column) -> Column:
    """Assemble numeric and boolean columns into a ``features`` vector, filling nulls with 0."""
    values = (coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    return array_to_vector(array(*values)).alias("features")


def train_classifier(
    examples: DataFrame,
    n_features: int,
    model_dir: str,
    penalty: float,
    standardise: bool = True,
) -> None:
    """Fit a logistic regression model and save it to ``model_dir``.

    ``examples`` needs a boolean ``label``, a ``features`` vector of length ``n_features`` and a
    ``weight``. One all-zero example per class is added as a prior, so the model is usable even if
    the ledger does not yet contain both classes.
    """
    spark = examples.sparkSession
    zero_vector = array_to_vector(array_repeat(lit(0.0), n_features))
    prior = spark.range(2, numPartitions=1).select(
        zero_vector, col("id").cast("double"), lit(1.0)
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        standardization=standardise,
        maxIter=50,
        tol=1e-4,
    )
    training_df = examples.selectExpr(
        "features", "double(label) AS label", "double(weight) AS weight"
    )
    with VersionedFolder(spark, model_dir).replacing() as path:
        estimator.fit(checkpoint(training_df.union(prior))).save(path)


def predict_probability(df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
    """Replace ``features`` with ``output_col``, the saved model's positive-class probability."""
    path = VersionedFolder(df.sparkSession, model_dir).location()
    model = LogisticRegressionModel.load(path)
    # Round away floating-point noise that depends on task completion order.
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return (
        model.transform(df)
        .select(*df.columns, probability.alias(output_col))
        .drop("features")
    )
