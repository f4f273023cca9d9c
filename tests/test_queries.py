"""Check every query that can be expressed in plain SQL against its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from pacesetter.queries import sql
from pacesetter.queries.catalog import all_queries
from pacesetter.queries.quotes import page_leader_job
from tests.comparing import assert_matches_sql, collect_rows
from tests.samples import treated_as_large

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]

# These queries inspect their input before building a result, so their driver code must handle empty tables.
EAGER_QUERIES = [
    "daily_refresh_job",
    "fund_clusters",
    "leader_retention_model",
    "momentum_rank_correlation",
    "published_return_model",
    "refresh_groups",
    "repair_split_history",
    "retire_tickers_job",
    "snapshot_job",
    "upsert_restated_prices",
]


@pytest.fixture(scope="class", params=["sample tables", "awkward tables, as if large"])
def comparisons(request, spark, small_dir, awkward_dir) -> dict[str, Future]:
    """Return a future per selected comparison. They run concurrently because Spark is mostly idle on small inputs."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    }
    is_sample = request.param == "sample tables"
    data_dir = small_dir if is_sample else awkward_dir

    def check_query(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    with nullcontext() if is_sample else treated_as_large(spark), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            name: pool.submit(check_query, name)
            for name in reversed(QUERIES_WITH_SQL)
            if name in selected_names
        }


class TestAgainstSql:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, comparisons, name):
        comparisons[name].result()


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_page_reports_match_sql_excluding_body(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        page_leader_job(spark, data_dir).drop("body"), "page_leaders", data_dir
    )


@pytest.mark.parametrize("name", EAGER_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert collect_rows(QUERIES[name](spark, empty_dir)) == []
