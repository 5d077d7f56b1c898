"""Logistic regression of declined versus approved applications on five underwriting features."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook import domain
from hearthbook.sources.scratch import cached

MAX_RATIO = 200
INTERCEPT = "intercept"


def _feature_columns() -> dict[str, Column]:
    features = {
        "ltv_ratio": F.col("ltv_ratio"),
        "dti_ratio": F.col("dti_ratio"),
        "credit_score": F.col("credit_score"),
        "is_self_employed": F.col("employment_type") == domain.SELF_EMPLOYED,
        "is_investment": F.col("loan_purpose") == domain.INVESTMENT,
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def has_plausible_features() -> Column:
    """Check whether an application's features are within the valid range for training and scoring."""
    return (
        F.col("ltv_ratio").between(0, MAX_RATIO)
        & F.col("dti_ratio").between(0, MAX_RATIO)
        & F.col("credit_score").between(
            domain.MIN_CREDIT_SCORE, domain.MAX_CREDIT_SCORE
        )
    )


def fit(applications: DataFrame) -> dict[str, float]:
    """Fit an unregularised model and return its coefficients by name, or ``{}`` if either class is missing."""
    features = _feature_columns()
    decided = applications.filter(
        F.col("status").isin(domain.APPROVED, domain.DECLINED)
        & has_plausible_features()
    )
    labelled = decided.select(
        (F.col("status") == domain.DECLINED).cast("double").alias("label"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    with cached(labelled) as training:
        if training.select("label").distinct().count() < 2:
            return {}
        estimator = LogisticRegression(
            family="binomial", regParam=0.0, tol=1e-10, maxIter=200
        )
        model = estimator.fit(
            training.select(
                "label", array_to_vector(F.array(*features)).alias("features")
            )
        )
    return {
        INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }


def decline_probability(coefficients: Mapping[str, float]) -> Column:
    """Return the decline probability as a column expression; null if there is no model or features are invalid."""
    if not coefficients:
        return F.lit(None).cast("double")
    log_odds = coefficients[INTERCEPT] + sum(
        coefficients[name] * feature for name, feature in _feature_columns().items()
    )
    return F.when(has_plausible_features(), 1 / (1 + F.exp(-log_odds)))
