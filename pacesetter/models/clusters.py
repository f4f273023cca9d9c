"""Cluster funds into asset classes by their monthly returns over the last year."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from pacesetter.functions.dates import month_number
from pacesetter.operators import series
from pacesetter.operators.correlations import compute_monthly_changes
from pacesetter.operators.returns import YEAR_MONTHS
from pacesetter.session import run_concurrently
from pacesetter.storage.scratch import materialize

ASSET_CLASSES = 4

# K-means can converge to a poor local optimum, so run it with several seeds and keep the lowest-cost model.
RESTARTS = 6
MAX_STEPS = 100


def build_return_profiles(prices: DataFrame) -> DataFrame:
    """Build each fund's `profile`: its log returns for the last twelve full months, mean-centred and L2-normalized.

    The distance between two profiles depends only on their correlation. Funds with missing months or constant returns
    are excluded.
    """
    month_end_closes = series.get_month_end_closes(prices)
    current_month = month_end_closes.agg(month_number(F.max("snap_date"))).scalar()
    return (
        compute_monthly_changes(month_end_closes)
        .filter((current_month - col("month_number")).between(1, YEAR_MONTHS))
        .groupBy("ticker")
        .agg(
            expr(
                "sort_array(collect_list(struct(month_number, ln(growth) AS change))).change AS changes"
            )
        )
        .filter(
            f"size(changes) = {YEAR_MONTHS} AND array_min(changes) < array_max(changes)"
        )
        .withColumn(
            "mean",
            expr(
                "aggregate(changes, 0D, (total, change) -> total + change) / size(changes)"
            ),
        )
        .withColumn("centred", expr("transform(changes, change -> change - mean)"))
        .withColumn(
            "length",
            expr(
                "sqrt(aggregate(centred, 0D, (total, change) -> total + change * change))"
            ),
        )
        .filter("length > 0 AND NOT isnan(length)")
        .selectExpr(
            "ticker", "transform(centred, change -> change / length) AS profile"
        )
    )


def cluster_funds(prices: DataFrame, num_clusters: int = ASSET_CLASSES) -> DataFrame:
    """Assign each fund with a profile to a `cluster` and compute its `distance` from the centroid."""
    profiles = materialize(build_return_profiles(prices), "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    if profiles.isEmpty():
        return profiles.selectExpr("ticker", "0L AS cluster", "0D AS distance")

    # Unlike the block solver, the row solver handles having fewer distinct profiles than clusters.
    kmeans = partial(
        KMeans,
        k=num_clusters,
        solver="row",
        maxIter=MAX_STEPS,
        tol=1e-5,
        predictionCol="cluster",
    )
    models = run_concurrently(
        prices.sparkSession,
        *(partial(kmeans(seed=seed).fit, profiles) for seed in range(RESTARTS)),
    )
    converged_models = [model for model in models if model.summary.numIter < MAX_STEPS]
    if not converged_models:
        raise RuntimeError(f"the clusters did not converge in {MAX_STEPS} steps")
    assignments = min(
        converged_models, key=lambda model: model.summary.trainingCost
    ).transform(profiles)

    mean_profile = ", ".join(f"avg(profile[{month}])" for month in range(YEAR_MONTHS))
    centroids = assignments.groupBy("cluster").agg(
        expr(f"array({mean_profile}) AS centre")
    )
    squared_diffs = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    return assignments.join(broadcast(centroids), "cluster").selectExpr(
        "ticker",
        "bigint(cluster) AS cluster",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )
