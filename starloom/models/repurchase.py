"""Predict the probability that a customer orders again within a year."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.snapshots import snapshot_with_metrics
from starloom.plans.star import StarSchema

# Each feature is an aggregate over one customer's order dates. "age" is the number of days from the
# order date to the observation date, and is null for orders on or after the observation date.
FEATURES = {
    "idle_years": "least(min(age), 1095) / 365",
    "log_idle_days": "ln(min(age))",
    "log_tenure_days": "ln(max(age))",
    "log_visits": "ln(count(age))",
    "log_recent_visits": "log1p(count_if(age <= 365))",
    "log_missed_visits": "log1p(min(age) * (count(age) - 1) / (max(age) - min(age) + 90))",
}

# Enough shrinkage to keep the fit finite when features are constant or separate the classes.
REGULARISATION = 1e-3

# Coefficients are rounded so that Spark's summation order can't affect the probabilities.
COEFFICIENT_DECIMALS = 6


def repurchase_prediction(star: StarSchema, cutoff: date) -> DataFrame:
    """Estimate the one-year repurchase probability of each customer who ordered before ``cutoff``.

    A logistic regression is trained on features as of one year earlier and outcomes up to the
    cutoff, so no data on or after the cutoff leaks into it. ``bought_again`` is the actual outcome
    in the year after the cutoff, as far as the star schema covers it, for evaluating the model.
    """
    is_training = F.col("observed_on") < cutoff
    observations, metrics = snapshot_with_metrics(
        _build_customer_features(star, cutoff),
        examples=F.count_if(is_training),
        returned=F.count_if(is_training & F.col("bought_again")),
    )
    if 0 < metrics["returned"] < metrics["examples"]:
        probability = _fit(observations.where(is_training))
    else:
        probability = F.lit((metrics["returned"] + 1) / (metrics["examples"] + 2))
    return observations.where(~is_training).select(
        "customer_key",
        "last_order_date",
        "bought_again",
        probability.alias("probability"),
    )


def _build_customer_features(star: StarSchema, cutoff: date) -> DataFrame:
    """Compute customer features and labels as of the cutoff and a year earlier, in one pass."""
    observation_dates = F.array(F.add_months(F.lit(cutoff), -12), F.lit(cutoff))
    label_end = f"if(observed_on < DATE '{cutoff}', DATE '{cutoff}', add_months(observed_on, 12))"
    return (
        star.totals("customer_key", "order_date")
        .dropna()
        .withColumn("observed_on", F.explode(observation_dates))
        .withColumn(
            "age",
            F.expr(
                "if(order_date < observed_on, datediff(observed_on, order_date), NULL)"
            ),
        )
        .groupBy("customer_key", "observed_on")
        .agg(
            F.expr("max(order_date) FILTER (WHERE age IS NOT NULL) AS last_order_date"),
            F.expr(
                f"bool_or(age IS NULL AND order_date < {label_end}) AS bought_again"
            ),
            *(F.expr(definition).alias(name) for name, definition in FEATURES.items()),
        )
        .where("last_order_date IS NOT NULL")
    )


def _fit(examples: DataFrame) -> Column:
    """Fit a logistic regression and return an expression for the predicted probability.

    Uses iteratively reweighted least squares, which needs only a few passes for so few features.
    """
    training = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(examples)
    model = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARISATION, tol=1e-4
    ).fit(training.selectExpr("features", "double(bought_again) AS label"))
    logit = F.lit(round(model.intercept, COEFFICIENT_DECIMALS))
    for name, weight in zip(FEATURES, model.coefficients):
        logit += F.col(name) * round(float(weight), COEFFICIENT_DECIMALS)
    return 1 / (1 + F.exp(-logit))
