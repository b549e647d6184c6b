"""Wrappers that fit MLlib estimators and return Column expressions for scoring any DataFrame."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, count, exp, lit

from skyledger.sources.scratch import materialize


def _impute_features(features: Sequence[Column]) -> list[Column]:
    """Cast features to double and fill nulls with zero. Features are designed so that zero is neutral."""
    return [coalesce(feature.cast("double"), lit(0.0)) for feature in features]


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the features into an MLlib vector."""
    return array_to_vector(array(*_impute_features(features)))


def build_weighted_examples(
    train_df: DataFrame, features: Sequence[Column], target: Column
) -> DataFrame:
    """Deduplicate training rows by ``features`` and ``label``, using the row count as ``weight``.

    Measurements have low cardinality, so this gives the same fit while each training iteration scans far fewer rows.
    """
    inputs = [
        value.alias(f"input_{index}")
        for index, value in enumerate(_impute_features(features))
    ]
    counts_df = train_df.groupBy(*inputs, target.cast("double").alias("label")).agg(
        count("*").alias("weight")
    )
    vector = array_to_vector(array(*counts_df.columns[: len(inputs)]))
    return materialize(counts_df).select(vector.alias("features"), "label", "weight")


def _linear_score(model, features: Sequence[Column]) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = (
        value * weight
        for value, weight in zip(_impute_features(features), weights, strict=True)
    )
    return sum(terms, lit(float(model.intercept)))


def fit_ridge(
    train_df: DataFrame,
    features: Sequence[Column],
    target: Column,
    reg_param: float = 0.01,
) -> Column:
    """Fit a ridge regression in one pass and return its prediction column, or zero if there is no training data."""
    if train_df.isEmpty():
        return lit(0.0)
    examples_df = train_df.select(
        feature_vector(features).alias("features"), target.cast("double").alias("label")
    )
    return _linear_score(
        LinearRegression(solver="normal", regParam=reg_param).fit(examples_df), features
    )


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[Column],
    target: Column,
    reg_param: float = 1e-4,
) -> Column:
    """Fit a logistic regression and return the probability that ``target`` is true, or 0.5 with no training data."""
    examples_df = build_weighted_examples(train_df, features, target)
    if examples_df.isEmpty():
        return lit(0.5)
    model = LogisticRegression(regParam=reg_param, tol=1e-4, weightCol="weight").fit(
        examples_df
    )
    return 1 / (1 + exp(-_linear_score(model, features)))
