"""Test that every query with reference SQL matches DuckDB's results on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pipmill.queries.catalog import get_all_queries, has_sql
from tests.support.compare import assert_matches_sql

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, huge_table_settings, sample_archive, odd_archive):
    """Run the selected comparisons four at a time, since one small query leaves most cores idle."""
    huge_table_session = spark.newSession()
    for name, value in huge_table_settings.items():
        huge_table_session.conf.set(name, value)
    setups = {
        "sample": (spark, sample_archive),
        "odd": (huge_table_session, odd_archive),
    }

    def compare(archive: str, name: str) -> None:
        session, data_dir = setups[archive]
        assert_matches_sql(QUERIES[name](session, data_dir), data_dir, name)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        test: pool.submit(compare, **test.callspec.params) for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["sample", "odd"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(request, comparisons, name, archive):
    comparisons[request.node].result()
