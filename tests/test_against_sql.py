"""Compare each query with its reference SQL, if any, on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from repotide.catalog import QUERIES
from tests.helpers import assert_results_equal, run_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future of (actual, expected) results for each selected test case.

    Small queries spend most of their time waiting, so several run concurrently.
    """
    cases = [
        (item.callspec.params["name"], item.callspec.params["store"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]

    def run_query_and_reference(name: str, store_dir: str) -> tuple[pa.Table, pa.Table]:
        return QUERIES[name](spark, store_dir).toArrow(), run_sql(
            store_dir, get_reference_sql(name)
        )

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, store): pool.submit(
            run_query_and_reference, name, request.getfixturevalue(store)
        )
        for name, store in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("store", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name, store):
    actual, expected = results[name, store].result()
    assert_results_equal(actual, expected)
    assert actual.num_rows > 0 or store != "sample"


@pytest.mark.parametrize(
    "other",
    [
        {"n": [1, 2], "x": [0.5, 0.25001]},
        {"n": [1, 2], "x": [0.5, None]},
        {"n": [1, 2, 2], "x": [0.5, 0.25, 0.25]},
        {"n": [1.0, 2.0], "x": [0.5, 0.25]},
        {"m": [1, 2], "x": [0.5, 0.25]},
    ],
)
def test_assert_results_equal_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_results_equal(pa.table({"n": [1, 2], "x": [0.5, 0.25]}), pa.table(other))
