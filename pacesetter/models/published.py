"""Predict the issuer's one-year return from prices and dividends before it is published."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, tanh

from pacesetter.functions.numbers import finite_or_null
from pacesetter.models.holdout import split_by_month
from pacesetter.operators.study import MONTH_KEY, compare_dividend_treatments
from pacesetter.storage.scratch import materialize

# An example's weight is halved when its absolute residual from the formula is this multiple of the median.
HALF_WEIGHT_AT = 3

# Precision of published returns, in percentage points.
_PRECISION = 0.01
_RIDGE = 1e-3


def predict_published(
    prices: DataFrame, dividends: DataFrame, published: DataFrame
) -> DataFrame:
    """Train on earlier months and return `predicted_pct` for the latest ones, with the price return as `baseline_pct`.

    Issuers reinvest dividends, so the model starts from the reinvested return. It learns a linear correction from the
    year's price return, its dividends and the effect of reinvesting them, all computed from that year's data only.
    Published returns are entered manually and prices have bad ticks, so outliers are down-weighted rather than dropped:
    an example's weight decreases with its squared residual from the formula. Without training data the correction is 0.
    """
    price_return = coalesce(finite_or_null("price_pct"), lit(0.0))
    subtracted_return = coalesce(finite_or_null("subtracted_pct"), price_return)
    reinvested_return = coalesce(finite_or_null("reinvested_pct"), subtracted_return)
    # Bound the last feature with tanh: subtracting a very large dividend from the start price gives an extreme return.
    features = array(
        price_return,
        reinvested_return - price_return,
        tanh(reinvested_return - subtracted_return),
    )
    examples = (
        compare_dividend_treatments(prices, dividends, published)
        .withColumns({"formula_pct": reinvested_return, "terms": features})
        .withColumn("correction", expr("published_pct - formula_pct"))
    )
    examples = materialize(examples, "examples").withColumn(
        "features", array_to_vector("terms")
    )
    train_df, test_df = split_by_month(
        examples.withColumn("oddness", F.abs("correction")), "month"
    )

    if median_residual := train_df.approxQuantile("oddness", [0.5], 0.001):
        weight = 1 / (
            1
            + (col("oddness") / (HALF_WEIGHT_AT * max(*median_residual, _PRECISION)))
            ** 2
        )
        regression = LinearRegression(
            labelCol="correction", weightCol="weight", solver="normal", regParam=_RIDGE
        )
        predictions = regression.fit(train_df.withColumn("weight", weight)).transform(
            test_df
        )
    else:
        predictions = test_df.withColumn("prediction", lit(0.0))
    return predictions.selectExpr(
        *MONTH_KEY,
        "published_pct",
        "price_pct AS baseline_pct",
        "formula_pct + prediction AS predicted_pct",
    )
