"""Training, scoring and evaluation of the linear models used for predictions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Features = Mapping[str, Column]

# Training caches each task's feature vectors, which are ten times the size of the stored rows.
EXAMPLES_PER_TASK = 250_000

_RIDGE = 1e-3
_WEIGHT_DIGITS = 5


class Prediction(NamedTuple):
    """Scored rows and a single row of evaluation metrics computed on held-out data."""

    rows: DataFrame
    quality: DataFrame


def fit_logistic_regression(
    examples: DataFrame, features: Features, outcome: Column
) -> LogisticRegressionModel:
    examples = _repartition_examples(examples)
    training_df = _build_training_data(
        examples, features, outcome, F.lit(1), prior_labels=[0.0, 1.0]
    )
    return LogisticRegression(regParam=_RIDGE, maxIter=30, family="binomial").fit(
        training_df
    )


def fit_linear_regression(
    examples: DataFrame, features: Features, target: Column, weight: Column
) -> LinearRegressionModel:
    """Fit weighted least squares with the normal equation solver, which needs only one pass."""
    training_df = _build_training_data(
        examples, features, target, weight, prior_labels=[0.0]
    )
    return LinearRegression(regParam=_RIDGE, weightCol="weight", solver="normal").fit(
        training_df
    )


def predict_value(
    model: LinearRegressionModel | LogisticRegressionModel, features: Features
) -> Column:
    """Return the linear predictor as a column expression that avoids vectors and stays in codegen.

    Coefficients are rounded so that scores are reproducible regardless of the order in which the
    executors' partial results were summed during training.
    """
    coefficients = (round(float(coef), _WEIGHT_DIGITS) for coef in model.coefficients)
    terms = (
        feature * coef
        for feature, coef in zip(
            _imputed_feature_columns(features), coefficients, strict=True
        )
    )
    return sum(terms, F.lit(round(model.intercept, _WEIGHT_DIGITS)))


def predict_probability(model: LogisticRegressionModel, features: Features) -> Column:
    return 1 / (1 + F.exp(-predict_value(model, features)))


def evaluate_classifier(
    rows: DataFrame, probability_col: str, outcome: Column
) -> DataFrame:
    """Compute case counts, accuracy, Brier score and ROC AUC over rows with a known outcome.

    AUC is null unless both classes are present.
    """
    labeled_df = rows.select(
        F.col(probability_col).alias("chance"), outcome.cast("double").alias("label")
    ).dropna()
    auc = None
    if labeled_df.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(
            labeled_df
        )
    error = F.abs(F.col("chance") - F.col("label"))
    return labeled_df.agg(
        F.count("*").alias("cases"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg((error < 0.5).cast("double")).alias("accuracy"),
        F.avg(error * error).alias("brier_score"),
        F.lit(auc).cast("double").alias("roc_area"),
    )


def _imputed_feature_columns(features: Features) -> list[Column]:
    """Cast the features to double and impute missing values with 0."""
    return [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features.values()
    ]


def _repartition_examples(examples: DataFrame) -> DataFrame:
    """Increase the partition count if needed, before feature vectors widen the rows."""
    num_partitions = math.ceil(examples.count() / EXAMPLES_PER_TASK)
    if num_partitions <= 1 or num_partitions <= examples.rdd.getNumPartitions():
        return examples
    return (
        examples.withColumn("_draw", F.hash("*"))
        .repartition(num_partitions, "_draw")
        .drop("_draw")
    )


def _build_training_data(
    examples: DataFrame,
    features: Features,
    label: Column,
    weight: Column,
    prior_labels: list[float],
) -> DataFrame:
    """Vectorize the examples and add neutral prior rows, so even single-class data can be fit."""
    rows = examples.select(
        array_to_vector(F.array(*_imputed_feature_columns(features))).alias("features"),
        label.cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )
    prior_rows = examples.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), len(features))),
        F.explode(F.lit(prior_labels)),
        F.lit(1.0),
    )
    return rows.union(prior_rows)
