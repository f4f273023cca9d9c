"""Predict the probability that a basket's leader is still the leader next month."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lead, lit, struct

from pacesetter.functions.returns import return_between
from pacesetter.models.holdout import split_by_month
from pacesetter.operators.baskets import members
from pacesetter.operators.ranking import leading
from pacesetter.operators.returns import YEAR_MONTHS, mark_at, build_month_marks
from pacesetter.operators.skew import salted_join
from pacesetter.schemas import REPORT_KEY
from pacesetter.storage.scratch import materialize

# Scales, in percentage points, for the tanh(margin / scale) features. The tanh keeps a bad tick from dominating the fit.
build_retention_examples = (3, 15)

_RIDGE = 1e-3


def retention_examples(
    baskets: DataFrame, prices: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Build the features and the `retained` label for each leader whose basket also has a leader next month.

    `lead` is its margin over the runner-up. `head_start` is its margin over the last eleven months, the part of next
    month's return window that is already known. Both are null if there is no other fund to compare with.
    """
    mark = col("mark")
    returns = (
        build_month_marks(prices, dividends)
        .withColumns(
            {"start": mark_at(-YEAR_MONTHS), "next_start": mark_at(1 - YEAR_MONTHS)}
        )
        .filter("next_start IS NOT NULL")
        .select(
            "ticker",
            "report_month",
            return_between(col("start"), mark).alias("return_pct"),
            return_between(col("next_start"), mark).alias("carried_pct"),
        )
    )
    next_report = lead(struct("report_month", "leader")).over(
        Window.partitionBy("basket_id").orderBy("report_month")
    )
    return (
        salted_join(members(baskets), returns, ["ticker"])
        .withColumn(
            "best",
            leading("return_pct", "carried_pct").over(Window.partitionBy(REPORT_KEY)),
        )
        .filter("best IS NOT NULL")
        .groupBy(*REPORT_KEY, "best.leader")
        .agg(
            expr(
                "min(best.return_pct - return_pct) FILTER (WHERE ticker <> best.leader) AS lead"
            ),
            expr(
                "min(best.carried_pct - carried_pct) FILTER (WHERE ticker <> best.leader) AS head_start"
            ),
            expr("count(*) AS contenders"),
        )
        .withColumn("following", next_report)
        .filter("following.report_month = add_months(report_month, 1)")
        .withColumn("retained", expr("following.leader = leader"))
        .drop("following")
    )


def predict_retention(
    baskets: DataFrame, prices: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Train a logistic regression on earlier months and predict the retention `probability` for the latest ones.

    Falls back to the Laplace-smoothed retention rate if the training set does not contain both classes.
    """
    margin_features = [
        f"coalesce(nanvl(tanh({margin} / {scale}), 0), 1)"
        for margin in ("lead", "head_start")
        for scale in build_retention_examples
    ]
    # Flag exact ties: a fund listed on two exchanges always ties with itself, and the first listing wins the tiebreak.
    features = expr(
        f"array({', '.join(margin_features)}, double(lead <=> 0 AND head_start <=> 0), 1 / contenders)"
    )
    examples = materialize(retention_examples(baskets, prices, dividends), "examples")
    examples = examples.withColumns(
        {"features": array_to_vector(features), "label": expr("double(retained)")}
    )
    train_df, test_df = split_by_month(examples, "report_month")

    total_count, retained_count = train_df.selectExpr(
        "count(*)", "count_if(retained)"
    ).first()
    if 0 < retained_count < total_count:
        # With so few features, iteratively reweighted least squares needs far fewer passes than a gradient method.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_RIDGE, tol=1e-3
        )
        predictions = (
            regression.fit(train_df)
            .transform(test_df)
            .withColumnRenamed("prediction", "probability")
        )
    else:
        predictions = test_df.withColumn(
            "probability", lit((retained_count + 1) / (total_count + 2))
        )
    return predictions.select(*REPORT_KEY, "leader", "retained", "probability")
