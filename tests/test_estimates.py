"""Validate sketches against exact results and evaluate models on held-out months."""

from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pacesetter.models.clusters import cluster_funds
from pacesetter.models.published import predict_published
from pacesetter.models.retention import predict_retention
from pacesetter.operators.feed import find_frequent_tickers
from pacesetter.queries import leaders, market, sql, study
from pacesetter.sources.tables import read_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.samples import prices


def test_finds_frequent_tickers_when_cardinality_exceeds_sketch_capacity(spark):
    # Of every thousand rows, 333 are HOT, 10 are HEAVY, 4 are LIGHT and the rest occur once each.
    ticker_expr = """CASE WHEN id % 1000 < 333 THEN 'HOT' WHEN id % 1000 < 343 THEN 'HEAVY'
                     WHEN id % 1000 < 347 THEN 'LIGHT' ELSE string(id) END AS ticker"""
    actual = collect_rows(
        find_frequent_tickers(spark.range(400_000).selectExpr(ticker_expr))
    )
    assert {ticker: count for ticker, count, _ in actual} == pytest.approx(
        {"HOT": 133_200, "HEAVY": 4_000}, abs=2_000
    )
    assert {total for _, _, total in actual} == {400_000}


def test_approx_quantiles_are_within_rank_error_tolerance(spark, large_dir):
    exact = (
        run_sql(large_dir, sql.build_statement("trailing_total_return"))
        .to_pandas()
        .dropna(subset="return_pct")
    )
    returns_by_month = {
        month: np.sort(group.return_pct)
        for month, group in exact.groupby("report_month")
    }
    actual = collect_rows(market.approx_return_quantiles(spark, large_dir))
    assert sorted(row[0] for row in actual) == sorted(returns_by_month)
    for month, count, *quantiles in actual:
        assert count == len(returns_by_month[month]) and quantiles == sorted(quantiles)
        for probability, value in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            ranks = np.flatnonzero(returns_by_month[month] == value) + 1
            assert np.abs(ranks - probability * count).min() <= 0.01 * count + 1


def spread(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each feature vector to each cluster centroid."""
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return np.linalg.norm(features[:, None] - centroids, axis=2)


def test_clusters_converge_with_cost_close_to_best_random_restart(spark, medium_dir):
    month_ends = run_sql(medium_dir, sql.build_statement("month_ends")).to_pandas()
    month_ends = month_ends.pivot(index="ticker", columns="month", values="close")
    log_returns = (
        np.log(month_ends.where(month_ends > 0).iloc[:, -14:-1])
        .diff(axis=1)
        .iloc[:, 1:]
        .dropna()
    )
    log_returns = log_returns[log_returns.nunique(axis=1) > 1]
    centred = log_returns.sub(log_returns.mean(axis=1), axis=0).to_numpy()
    features = centred / np.linalg.norm(centred, axis=1, keepdims=True)

    actual = (
        market.fund_clusters(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .sort_values("ticker")
    )
    distances = spread(features, actual.cluster.to_numpy())
    assert list(actual.ticker) == list(log_returns.index) and set(actual.cluster) == {
        0,
        1,
        2,
        3,
    }
    assert actual.distance.to_numpy() == pytest.approx(distances.min(axis=1))

    rng, costs = np.random.default_rng(0), []
    for _ in range(100):
        labels = rng.integers(4, size=len(features))
        for _ in range(20):
            labels = spread(features, labels).argmin(axis=1)
        costs.append((spread(features, labels).min(axis=1) ** 2).sum())
    assert (actual.distance**2).sum() <= 1.05 * min(costs)


def test_identical_returns_share_a_cluster_and_constant_price_fund_is_excluded():
    months = [f"{2023 + month // 12}-{month % 12 + 1:02}-15" for month in range(14)]
    patterns = {
        "A": [1.0, 2.0],
        "TWIN": [2.0, 4.0],
        "B": [1.0, 2.0, 3.0],
        "FLAT": [1.0],
    }
    prices_df = prices(
        *(
            (ticker, *bar)
            for ticker, pattern in patterns.items()
            for bar in zip(months, cycle(pattern))
        )
    )
    clusters = dict(collect_rows(cluster_funds(prices_df).select("ticker", "cluster")))
    assert (
        clusters.keys() == {"A", "TWIN", "B"}
        and clusters["A"] == clusters["TWIN"] != clusters["B"]
    )


def test_published_return_model_outperforms_price_return_baseline(spark, medium_dir):
    predictions = study.published_return_model(spark, medium_dir).toArrow().to_pandas()
    examples = run_sql(
        medium_dir, sql.build_statement("reinvested_return_gap")
    ).to_pandas()
    held_out = examples[examples.month >= sorted(set(examples.month))[-3]]
    key_columns = ["ticker", "month", "published_pct"]
    assert_same_rows(
        predictions[key_columns].to_numpy(), held_out[key_columns].to_numpy()
    )
    assert np.isfinite(predictions.predicted_pct).all()
    median_error = (
        (predictions.predicted_pct - predictions.published_pct).abs().median()
    )
    assert (
        median_error
        < 0.1 * (predictions.baseline_pct - predictions.published_pct).abs().median()
    )
    assert (
        median_error
        < 0.5 * (held_out.subtracted_pct - held_out.published_pct).abs().median()
    )


def test_published_return_model_has_no_leakage_from_held_out_labels_or_future_prices(
    spark, small_dir
):
    prices_df, dividends_df, published_df = read_tables(
        spark, small_dir, "prices", "dividends", "published_returns"
    )
    original_df = predict_published(prices_df, dividends_df, published_df)
    month = original_df.agg(F.min("month")).first()[0]
    perturbed_df = predict_published(
        prices_df.withColumn(
            "close", expr(f"IF(snap_date > last_day('{month}'), close * 7, close)")
        ),
        dividends_df,
        published_df.withColumn(
            "published_pct",
            expr(f"IF(month >= '{month}', published_pct + 50, published_pct)"),
        ),
    )
    first_month_dfs = [
        df.where(col("month") == month).select("ticker", "predicted_pct")
        for df in (original_df, perturbed_df)
    ]
    assert_same_rows(*first_month_dfs)


def test_retention_model_outperforms_historical_base_rate(spark, large_dir):
    pairs_sql = f"""WITH leaders AS ({sql.build_statement("basket_leader")})
                SELECT a.basket_id, a.report_month, a.leader, a.leader = b.leader AS retained
                FROM leaders a JOIN leaders b
                  ON a.basket_id = b.basket_id AND b.report_month = a.report_month + INTERVAL 1 MONTH"""
    examples = run_sql(large_dir, pairs_sql).to_pandas()
    is_held_out = examples.report_month >= sorted(set(examples.report_month))[-3]
    predictions = leaders.leader_retention_model(spark, large_dir).toArrow().to_pandas()
    assert_same_rows(
        predictions[examples.columns].to_numpy(), examples[is_held_out].to_numpy()
    )
    assert predictions.probability.between(0, 1).all()
    base_rate = examples[~is_held_out].retained.mean()
    assert ((predictions.probability - predictions.retained) ** 2).mean() < 0.8 * (
        (base_rate - predictions.retained) ** 2
    ).mean()


def test_retention_model_has_no_leakage_from_same_month_prices(spark, medium_dir):
    baskets_df, prices_df, dividends_df = read_tables(
        spark, medium_dir, "baskets", "prices", "dividends"
    )
    original_df = predict_retention(baskets_df, prices_df, dividends_df)
    month = original_df.agg(F.min("report_month")).first()[0]
    factor = expr(f"IF(snap_date >= '{month}', 1 + pmod(hash(ticker), 5), 1)")
    perturbed_prices_df = prices_df.withColumn("close", col("close") * factor)
    probabilities = [
        dict(
            collect_rows(
                df.where(col("report_month") == month).select(
                    "basket_id", "probability"
                )
            )
        )
        for df in (
            original_df,
            predict_retention(baskets_df, perturbed_prices_df, dividends_df),
        )
    ]
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-6)
