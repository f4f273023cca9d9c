import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pacesetter.llm import queries, sql
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.mark.usefixtures("as_if_large")
def test_near_duplicate_groups_match_reference_sql(spark, medium_dir):
    actual = queries.near_duplicate_groups(spark, medium_dir)
    expected = run_sql(medium_dir, sql.NEAR_DUPLICATE_GROUPS)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, collect_rows(expected))
    assert expected["doc_id"] != expected["component_id"]


def test_archived_pages_match_reference_sql(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::2]
    pages = pa.table(
        {
            "page_id": range(len(texts)),
            "url": ["https://a.example/"] * len(texts),
            "html": texts,
        }
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    actual = queries.archived_pages(spark, str(tmp_path))
    expected = run_sql(str(tmp_path), sql.ARCHIVED_PAGES)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, collect_rows(expected))
