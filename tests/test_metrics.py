"""Test the metrics table against hand-computed values for a month spanning a year boundary."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from repotide.defaults import AS_OF, START
from repotide.operators.calendar import DAILY, Calendar, monthly_calendar, weeks
from repotide.plans.metrics import report, table
from repotide.plans.metrics.contributions import MetricScope
from repotide.plans.stages import queries as stages
from repotide.sources.store import Store
from tests.helpers import assert_results_equal, at, make_records, rows_of, write_store

FIRST = date(2024, 12, 18)
LAST = date(2025, 1, 15)

EXPECTED_WEEKLY_METRICS = [
    ("2024-W51", 2, 1, 1, 0, 1, 1, 1, 2, 2, 1, 2, 1, 1, 54.0, 1, 1, 15),
    ("2024-W52", 2, 2, 1, 1, 1, 0, 2, 2, 0, 1, None, 1, 2, None, 1, 2, None),
    ("2024-W53", 1, 1, 0, 1, 0, 1, 2, 3, 0, 0, None, 1, 2, None, None, None, None),
    ("2025-W00", 2, 2, 0, 1, 0, 1, 1, 4, 1, 0, None, 2, 2, None, 1, 3, 23),
    ("2025-W01", 2, 1, 2, 0, 2, 0, 3, 4, 0, 2, 1, 1, 4, 1.5, 1, 4, 25),
    ("2025-W02", 2, 2, 1, 1, 0, 0, 3, 4, 0, 0, None, 1, 4, None, None, None, None),
]
EXPECTED_MONTHLY_METRICS = [
    ("2024-Dec", 5, 2, 2, 0, 2, 2, 2, 3, 2, 2, 2, 1, 2, 54.0, 3, 3, 15),
    ("2025-Jan", 6, 4, 3, 2, 2, 1, 3, 4, 1, 2, 1, 1, 4, 1.5, 2, 5, 28),
]

TABLES = {
    "repos": make_records("id", (1,)),
    "commits": make_records(
        "sha raw_author author_date",
        (
            "c0",
            "d",
            "2024-12-17",
        ),  # In the first week, but before the report start date
        ("c1", "a", "2024-12-18"),
        ("c2", "a", "2024-12-19"),
        ("c3", "a", "2024-12-24"),
        ("c4", "b", "2024-12-26"),
        ("c5", "b", "2024-12-31"),
        ("c6", "b", "2025-01-02"),  # Recurrent within one Monday-to-Sunday week
        ("c7", "a", "2025-01-03"),  # Not recurrent: no commits in the two days of W53
        ("c8", None, "2025-01-07"),
        ("c9", "d", "2025-01-08"),
        ("c10", "d", "2025-01-14"),
        ("c11", "e", "2025-01-14"),  # New committer in a week with no stars
        repo_id=1,
    ),
    "issues": make_records(
        "id type created_at closed_at",
        (1, "issue", "2024-11-01"),
        (2, "issue", "2024-11-05", "2024-11-20"),
        (3, "issue", "2024-12-16", "2024-12-20"),
        (4, "issue", "2024-12-24", "2025-01-02"),
        (5, "pull", "2024-12-24"),
        (6, "issue", "2025-01-07", "2024-12-31"),  # Closed before it was created
        (7, "issue", "2025-01-08"),
        (
            7,
            "issue",
            "2025-01-08",
        ),  # Duplicate: counted once as new, twice in the open total
        repo_id=1,
    ),
    "pull_requests": make_records(
        "id draft created_at closed_at merged_at",
        (1, False, "2024-12-18", "2024-12-18T12:00", "2024-12-18T12:00"),
        (
            2,
            False,
            "2024-12-20",
            "2024-12-24",
            "2024-12-24",
        ),  # Merged in W52, counted in W51
        (3, True, "2024-12-27"),
        (4, False, "2025-01-02", "2025-01-07"),
        (5, None, "2025-01-06", "2025-01-06T01:30", "2025-01-06T01:30"),
        repo_id=1,
    ),
    "users": make_records(
        "id type", *[(n, "User") for n in range(1, 6)], (9, "Organization")
    ),
    "stars": make_records(
        "user_id starred_at",
        (1, "2024-12-01"),  # In the first month, but not in the first week
        (2, "2024-12-17"),
        (3, "2024-12-25"),
        (9, "2024-12-31"),
        (4, "2025-01-01"),
        (5, "2025-01-10"),
        (77, "2025-01-14"),
        repo_id=1,
    ),
    "assets": make_records(
        "release_name asset_name download_count fetched_at",
        ("v1", "app.zip", 10, "2024-12-19"),
        ("v1", "app.zip", 15, "2024-12-21"),
        ("v1", "app_SHA256SUMS", 99, "2024-12-21"),
        ("v1", "app.zip", 20, "2025-01-02"),
        ("v2", "app.zip", 4, "2025-01-02"),
        ("v2", "app.deb", 3, "2025-01-02"),
        ("v2", "app_sha256sums.sig", 50, "2025-01-02"),
        ("v1", "app.zip", 25, "2025-01-09"),
        repo_id=1,
    ),
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Store(spark, write_store(tmp_path_factory.mktemp("new_year"), **TABLES))


def test_weekly_metrics_include_all_weeks_before_star_filter(store):
    metrics = table.metrics_by_repository(store, MetricScope(weeks(FIRST, LAST)))
    assert rows_of(metrics.drop("repo_id")) == EXPECTED_WEEKLY_METRICS


def test_weekly_metrics_drop_weeks_without_stars_and_fill_nulls(store):
    expected = [
        tuple(value or 0 for value in week)
        for week in EXPECTED_WEEKLY_METRICS
        if week[15]
    ]
    assert rows_of(table.weekly_metrics(store, FIRST, LAST).drop("repo_id")) == expected


def test_monthly_metrics_are_aggregated_from_raw_rows(store):
    assert (
        rows_of(table.monthly_metrics(store, FIRST, LAST).drop("repo_id"))
        == EXPECTED_MONTHLY_METRICS
    )


def test_summary_uses_only_reported_weeks(store):
    weekly_df = table.reported_metrics(store, MetricScope(weeks(FIRST, LAST)))
    assert rows_of(report.summary(weekly_df)) == [(1, "2025-W01", 4, 25, 1, 3, 4, 0)]


def test_history_affects_new_but_not_recurrent_committer_counts(store):
    metrics = table.weekly_metrics_with_history(
        store, start=date(2024, 12, 23), as_of=date(2025, 1, 13), since=date(2015, 1, 1)
    )
    assert rows_of(metrics, "date", "committers_new", "committers_recurrent") == [
        ("2024-W52", 1, 0),
        ("2024-W53", 0, 1),
        ("2025-W00", 0, 1),
        ("2025-W01", 1, 0),
    ]


def test_report_document_has_ordered_arrays_and_no_nulls(spark, store):
    documents = stages.report_document(
        spark, store.folder, FIRST, at("2025-01-15T06:30:00.7")
    )
    document = json.loads(documents.first().document)
    assert list(document) == ["repo_id", "summary", "timeseries", "updated_at"]
    assert document["updated_at"] == "2025-01-15T06:30:00Z"
    assert list(document["summary"].values()) == [4, 25, 1, 3, 4, 0]
    assert (
        list(zip(*document["timeseries"]["monthly"].values()))
        == EXPECTED_MONTHLY_METRICS
    )
    assert document["timeseries"]["weekly"]["pr_merged"] == [2, 0, 0, 1]


def test_star_outside_monthly_range_yields_empty_monthly_arrays(spark, tmp_path):
    stars = make_records("repo_id user_id starred_at", (1, 1, "2025-04-02"))
    folder = write_store(tmp_path, users=TABLES["users"], stars=stars)
    series = json.loads(stages.report_document(spark, folder).first().document)[
        "timeseries"
    ]
    assert series["weekly"]["date"] == ["2025-W13"]
    assert series["monthly"] == {name: [] for name in report.SERIES_SCHEMA.names}


def test_backlog_is_null_without_issues_and_zero_when_none_are_in_range(
    spark, tmp_path
):
    issues = make_records(
        "repo_id id created_at", (2, 1, None), (3, 2, "2030-01-01"), type="issue"
    )
    folder = write_store(
        tmp_path, repos=make_records("id", (1,), (2,), (3,)), issues=issues
    )
    metrics = table.metrics_by_repository(
        Store(spark, folder),
        MetricScope(monthly_calendar(FIRST, FIRST)),
        ["issues_open_total"],
    )
    assert rows_of(metrics, "repo_id", "issues_open_total") == [
        (1, None),
        (2, 0),
        (3, 0),
    ]


def test_selected_metrics_require_only_their_source_tables(store):
    scope = MetricScope(Calendar(DAILY, date(2025, 1, 8), LAST), keys=())
    daily_df = table.metric_table({"commits": store["commits"]}, scope, ["commits"])
    assert rows_of(table.with_period_labels(daily_df, scope)) == [
        ("2025-01-08", 1),
        ("2025-01-14", 2),
    ]
    with pytest.raises(ValueError, match="forks"):
        table.metric_table(store, scope, ["forks"])


@pytest.mark.parametrize("repo_id", [2, 99])
def test_multi_repository_run_matches_single_repository_run(spark, awkward, repo_id):
    store = Store(spark, awkward)
    repo_filter = col("repo_id") == repo_id
    single_repo_tables = {
        name: (
            store[name]
            if name == "users"
            else store[name].filter(repo_filter).repartition(5)
        )
        for name in table.INPUT_TABLES
    }
    assert_results_equal(
        table.weekly_metrics(store, START, AS_OF).filter(repo_filter).drop("repo_id"),
        table.weekly_metrics(single_repo_tables, START, AS_OF, keys=()),
    )


def test_day_spine_is_bounded_by_repository_creation_and_run_date(spark, tmp_path):
    repos = make_records(
        "id created_at", (1, "2020-01-01"), (2, "2024-01-02T23:00"), (3, "2024-01-03")
    )
    start, end = date(2024, 1, 1), date(2024, 1, 2)
    days = stages.day_spine(spark, write_store(tmp_path, repos=repos), start, end)
    assert rows_of(days) == [(1, start), (1, end), (2, end)]
