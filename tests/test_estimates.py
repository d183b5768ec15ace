"""Approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from repotide.catalog import QUERIES
from repotide.plans.committers.sql import EXACT_COMMITTER_ROLLUP
from repotide.plans.repositories.sql import EXACT_AUDIENCE_GROWTH
from repotide.plans.work.sql import SORTED_LATENCIES
from tests.helpers import rows_of, run_sql


@pytest.fixture(params=["large_sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("name", "exact_sql"),
    [
        ("approx_committer_rollup", EXACT_COMMITTER_ROLLUP),
        ("approx_audience_growth", EXACT_AUDIENCE_GROWTH),
    ],
    ids=["committers", "audience"],
)
def test_approx_distinct_counts_have_exact_keys_and_bounded_error(
    spark, folder, name, exact_sql
):
    approx_rows = rows_of(QUERIES[name](spark, folder))
    exact_rows = rows_of(run_sql(folder, exact_sql))
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(approx_rows, exact_rows):
        assert abs(estimate - exact_count) <= max(1, 0.05 * exact_count)


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact_rows = rows_of(run_sql(folder, SORTED_LATENCIES))
    latencies_by_key = {(kind, month): hours for kind, month, hours in exact_rows}
    approx_rows = rows_of(QUERIES["approx_latency_quantiles"](spark, folder))
    assert [row[:3] for row in approx_rows] == [
        (*key, p) for key in latencies_by_key for p in (50, 90, 99)
    ]
    for kind, month, percentile, count, hours in approx_rows:
        sorted_hours = latencies_by_key[kind, month]
        min_rank = bisect_left(sorted_hours, hours) + 1
        max_rank = bisect_right(sorted_hours, hours)
        tolerance = 0.001 * count + 1
        assert count == len(sorted_hours) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
