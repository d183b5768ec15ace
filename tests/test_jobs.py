"""Test that batch jobs account for all input rows, are idempotent, and resume after a failure."""

import json
import re
from datetime import date

import pytest
from pyspark.sql.functions import count

from repotide.defaults import COMPACT_BEFORE, REFRESH_TIME, REPORT_TIME, START
from repotide.jobs import (
    download_log,
    incremental,
    ingest,
    load,
    publish,
    queries,
    refresh,
    sql,
)
from repotide.operators.calendar import weeks
from repotide.plans.downloads.breakdowns import asset_peak_downloads
from repotide.plans.metrics import report, table
from repotide.plans.stages import queries as stages
from repotide.sources import exports
from repotide.sources.schemas import KINDS, SCHEMAS
from repotide.sources.store import MissingTableError, Store
from tests.helpers import (
    Stopped,
    assert_results_equal,
    at,
    lines,
    make_records,
    make_release_body,
    rows_of,
    run_sql,
    stopping_at,
    write_store,
)


@pytest.fixture
def store(spark, tmp_path, awkward):
    return Store(spark, tmp_path / "store", dumps=awkward)


def test_json_lines_round_trip(spark, store, tmp_path):
    exports_df = store["activity_exports"]
    exports.write_json_lines(exports_df, str(tmp_path / "landing"))
    reloaded_df = exports.read_json_lines(spark, str(tmp_path / "landing"))
    assert_results_equal(reloaded_df.select(exports_df.columns), exports_df)


def test_ingest_accepts_or_quarantines_every_line_and_is_idempotent(spark, tmp_path):
    with_offset = "2025-03-01T01:00:00+02:00"
    # The truncated payload is synthetic test data.
    export_lines = lines(
        (1, "stars", "2025-04-01T00:00:00Z", {"user_id": 5, "starred_at": with_offset}),
        (1, "stars", "2025-04-01T00:00:00Z", {"user_id": 5, "starred_at": "unknown"}),
        (1, "stars", "2025-04-01T00:00:00Z", {"user_id": "5"}),
        (1, "stars", "2025-04-01T00:00:00Z", '{"user_id": 5'),
        (1, "Stars", "2025-04-01T00:00:00Z", {"user_id": 5}),
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "crawl.jsonl").write_text(
        "\n".join(map(json.dumps, export_lines))
    )
    store = Store(spark, tmp_path / "store")
    for _ in range(2):
        ingest.ingest_activity_json(store, str(tmp_path / "landing"))
        stars = ingest.ingested(store, KINDS["stars"]).read()
        assert rows_of(stars, "line_id", "starred_at") == [
            (1, at("2025-02-28T23:00")),
            (2, None),
        ]
        assert rows_of(
            ingest.quarantine_table(store).read(), "line_id", "outcome", "payload"
        ) == [
            (3, "no_key", '{"user_id": "5"}'),
            (4, "malformed", '{"user_id": 5'),
            (5, "unknown_kind", '{"user_id": 5}'),
        ]


def test_upsert_ignores_stale_updates_and_reopens_issues(spark, tmp_path):
    def make_issue(issue_id, updated, closed=None):
        return {
            "id": issue_id,
            "updated_at": f"{updated}T00:00:00Z",
            "closed_at": closed,
        }

    existing = make_records(
        "id", (1,), (2,), (3,), updated_at="2025-03-10", closed_at="2025-03-10"
    )
    export_lines = lines(
        (7, "issues", "2025-04-09", make_issue(1, "2025-03-01")),
        (7, "issues", "2025-04-01", make_issue(2, "2025-03-20")),
        (
            7,
            "issues",
            "2025-04-09",
            make_issue(2, "2025-03-10", "2025-03-10T00:00:00Z"),
        ),
        (
            7,
            "issues",
            "2025-04-01",
            make_issue(3, "2025-03-10", "2025-03-10T00:00:00Z"),
        ),
        (7, "issues", "2025-04-01", make_issue(4, "2025-03-10")),
    )
    folder = write_store(tmp_path, issues=existing * 2, activity_exports=export_lines)
    assert rows_of(queries.load_issues(spark, folder), "id", "closed_at", "origin") == [
        (1, at("2025-03-10"), "kept"),
        (2, None, "replaced"),
        (3, at("2025-03-10"), "replaced"),
        (4, None, "inserted"),
    ]


@pytest.mark.parametrize(
    ("name", "expected_sql"),
    [("commits", sql.LOAD_COMMITS), ("pull_requests", sql.LOAD_PULL_REQUESTS)],
    ids=["commits", "pull_requests"],
)
def test_load_is_idempotent_and_independent_of_batching(
    store, awkward, name, expected_sql
):
    exports_df = store["activity_exports"]
    target = store.loaded(name)
    for batch_filter in ("line_id > 300", "line_id <= 350", "true"):
        load.load_records(store, KINDS[name], exports_df.filter(batch_filter))
    assert target.last_written().isEmpty()
    assert_results_equal(
        target.read().drop("fetched_at", "line_id"), run_sql(awkward, expected_sql)
    )
    rejected_sql = f"SELECT sum(line_count) FROM ({sql.ACTIVITY_INGEST}) WHERE outcome <> 'accepted'"
    [(expected,)] = rows_of(run_sql(awkward, f"{rejected_sql} AND kind = '{name}'"))
    assert store.line_quarantine(name).read().count() == expected


def test_response_parsing_returns_data_or_first_error(spark, tmp_path):
    # The error pages and messages are synthetic test data.
    valid_body = make_release_body(v1={"a.zip": 2**40, "b.zip": 0}, v2={})
    cases = [
        (200, valid_body),
        (502, valid_body),
        (200, "<html>Back soon</html>"),
        (
            200,
            valid_body[:-1]
            + ', "errors": [{"message": "first"}, {"message": "second"}]}',
        ),
        (200, '{"data": null, "errors": []}'),
        (200, valid_body.replace("0}", '"many"}')),
    ]
    responses = make_records(
        "response_id status body", *[(n, *row) for n, row in enumerate(cases)]
    )
    folder = write_store(tmp_path, api_responses=responses)
    actual = rows_of(stages.unwrap_api_responses(spark, folder))
    parsed_data = [data and json.loads(data) for _, data, _ in actual]
    assert parsed_data == [json.loads(valid_body)["data"], *[None] * 5]
    expected_errors = [
        None,
        "bad_status",
        "undecodable",
        "api_error: first",
        "no_data",
        "bad_data",
    ]
    assert [error for _, _, error in actual] == expected_errors


def test_unknown_json_fields_are_ignored(spark, tmp_path):
    # The oversized fields are synthetic test data.
    unknown_fields = [
        '"x": 1, "x": 2',
        '"labels": {"a": 1, "a": 1}',
        f'"x": "{"a" * 21_000_000}"',
        f'"x": {"[" * 20_000}{"]" * 20_000}',
        f'"x": {"1" * 1_100}',
        f'"{"k" * 60_000}": 1',
    ]
    known_fields = (
        '"number": "5", "title": "\'a\\": \\u00e9", "user_id": 5.0, "draft": false'
    )
    payloads = [
        f'{{{extra}, "id": {n}, {known_fields}}}'
        for n, extra in enumerate(unknown_fields)
    ]
    valid_body = make_release_body(v1={"a.zip": 2**40, "b.zip": 7})
    bodies = [
        valid_body.replace('"name": "a.zip"', f'{extra}, "name": "a.zip"')
        for extra in unknown_fields
    ]
    bodies += [
        bodies[0].replace("7}", '"7"}'),
        '{"x": 1, "x": 2, "data": {"repository": []}}',
    ]
    bodies += [
        '{"errors": [{"x": 1, "x": 2, "message": "slow down"}]}',
        '{"x": 1, "x": 2}',
    ]
    bodies += ['{"x": 1, "x": 2, "errors": [1]}']
    folder = write_store(
        tmp_path,
        activity_exports=lines(
            *[(1, "pull_requests", "2025-04-01", text) for text in payloads]
        ),
        api_responses=make_records("response_id body", *enumerate(bodies), status=200),
    )
    loaded_df = queries.load_pull_requests(spark, folder)
    assert rows_of(loaded_df, "id", "number", "title", "user_id", "draft") == [
        (n, None, "'a\": é", None, False) for n in range(6)
    ]
    actual = rows_of(stages.unwrap_api_responses(spark, folder))
    assert [error or json.loads(data) for _, data, error in actual] == [
        *[json.loads(valid_body)["data"]] * 6,
        *["bad_data", "bad_data", "api_error: slow down", "no_data", "undecodable"],
    ]


def test_each_response_is_appended_once_with_new_ids(store, awkward):
    for batch_filter in ("response_id < 70", "response_id > 40", "true"):
        download_log.append_snapshot(store, store["api_responses"].filter(batch_filter))
    log_df = store.loaded("assets").read()
    expected = run_sql(
        awkward, f"SELECT * EXCLUDE (appended) FROM ({sql.EXTRACT_DOWNLOADS})"
    )
    assert_results_equal(log_df.dropna().drop("id", "response_id"), expected)
    assert rows_of(log_df, "id") == [(row_id,) for row_id in range(expected.num_rows)]
    failed_df = stages.unwrap_api_responses(store.spark, awkward).filter(
        "error IS NOT NULL"
    )
    quarantined_df = store.response_quarantine().read()
    assert rows_of(quarantined_df, "response_id") == rows_of(failed_df, "response_id")


def test_compaction_preserves_peak_downloads_and_is_idempotent(store):
    original_df = store["assets"]
    download_log.compact_log(store, COMPACT_BEFORE)
    compacted_df = store["assets"]
    download_log.compact_log(store, COMPACT_BEFORE)
    assert compacted_df.count() < original_df.count()
    assert_results_equal(store["assets"], compacted_df)
    assert_results_equal(
        *[
            asset_peak_downloads(df).drop("release_name")
            for df in (compacted_df, original_df)
        ]
    )


def test_responses_are_not_reappended_after_compaction(spark, tmp_path):
    rows = [
        (n, f"2024-05-0{n}", make_release_body(v1={"a.zip": 10 - n})) for n in (1, 2, 3)
    ]
    responses = make_records(
        "response_id fetched_at body", *rows, repo_id=1, status=200
    )
    store = Store(spark, write_store(tmp_path, api_responses=responses))
    download_log.append_snapshot(
        store, store["api_responses"].filter("response_id < 3")
    )
    download_log.compact_log(store, COMPACT_BEFORE)
    download_log.append_snapshot(store, store["api_responses"])
    assert rows_of(store["assets"], "id", "download_count") == [(1, 9), (3, 7)]


def test_single_repository_refresh_leaves_others_unchanged(spark, tmp_path):
    new_star = {"user_id": 2, "starred_at": "2025-04-02T00:00:00Z"}
    body = make_release_body(v1={"a.zip": 40})
    folder = write_store(
        tmp_path / "dumps",
        repos=make_records("id full_name", (1, "a/one"), (2, "a/two")),
        users=make_records("id type", (1, "User")),
        stars=make_records("repo_id", (1,), (2,), user_id=1, starred_at="2024-05-01"),
        issues=make_records(
            "id repo_id", (1, 1), (2, 2), type="issue", created_at="2024-01-01"
        )
        * 2,
        activity_exports=lines(
            *[(repo_id, "stars", "2025-04-03", new_star) for repo_id in (1, 2)],
            (2, "users", "2025-04-03", {"id": 2, "type": "User"}),
        ),
        api_responses=make_records(
            "response_id repo_id",
            (1, 1),
            (2, 2),
            fetched_at="2025-04-03",
            status=200,
            body=body,
        ),
    )
    landing = Store(spark, folder)
    store = Store(spark, tmp_path / "store", dumps=folder)
    refresh_args = (landing, store, str(tmp_path / "output"), START, REFRESH_TIME)

    def collect_metrics(reports) -> list[tuple]:
        overview = report.report_overview(reports.read())
        return rows_of(overview, "repo_id", "stars", "downloads", "issues_open")

    assert collect_metrics(refresh.refresh_repository("no/such", *refresh_args)) == []
    assert [path.name for path in tmp_path.iterdir()] == ["dumps"]
    for _ in range(2):
        assert collect_metrics(refresh.refresh_repository("a/one", *refresh_args)) == [
            (1, 2, 40, 1)
        ]
    for name in ("issues", "stars", "assets"):
        assert_results_equal(
            store[name].filter("repo_id = 2"), landing[name].filter("repo_id = 2")
        )
    assert collect_metrics(refresh.full_refresh(*refresh_args)) == [
        (1, 2, 40, 1),
        (2, 2, 40, 1),
    ]


def test_report_fails_before_writing_when_table_is_missing(spark, tmp_path):
    with pytest.raises(MissingTableError, match="commits"):
        publish.write_report_json(
            Store(spark, tmp_path), str(tmp_path / "out"), START, REPORT_TIME
        )
    assert list(tmp_path.iterdir()) == []


def test_refresh_resumed_at_each_stage_matches_uninterrupted_run(
    spark, store, awkward, tmp_path
):
    landing = Store(spark, awkward)
    output = str(tmp_path / "output")
    previous_reports = publish.write_report_json(landing, output, START, REPORT_TIME)
    previous_rows = rows_of(report.report_overview(previous_reports.read()))
    for stage in ("store/assets", "output/reports", "output/chart_feed"):
        for documents in (
            previous_reports.read(),
            publish.read_current_reports(spark, output),
        ):
            assert rows_of(report.report_overview(documents)) == previous_rows
        with stopping_at(stage), pytest.raises(Stopped):
            refresh.full_refresh(landing, store, output, START, REFRESH_TIME)
    reports = refresh.full_refresh(landing, store, output, START, REFRESH_TIME)
    assert_results_equal(
        report.report_overview(reports.read()), run_sql(awkward, sql.FULL_REFRESH)
    )
    feed = publish.chart_feed_table(spark, output).read()
    assert feed.count() == 9 * report.explode_report_documents(reports.read()).count()

    baseline_store = Store(spark, tmp_path / "unbroken", dumps=awkward)
    refresh.load_crawls(
        baseline_store, landing["activity_exports"], landing["api_responses"]
    )
    for name in (*KINDS, "assets"):
        assert_results_equal(
            store.loaded(name).read(), baseline_store.loaded(name).read()
        )
        assert len(store.loaded(name).current_folders()) <= 2


def test_incremental_refresh_recomputes_indirectly_affected_metrics(spark, tmp_path):
    def make_issue(updated):
        created = "2024-05-01T00:00:00Z"
        return {"id": 1, "type": "issue", "created_at": created, "updated_at": updated}

    old_stars = [(repo_id, 1, "2024-05-01") for repo_id in (1, 2, 3, 7)]
    folder = write_store(
        tmp_path / "dumps",
        users=make_records("id type", (1, "User"), (2, "User")),
        stars=make_records(
            "repo_id user_id starred_at",
            *old_stars,
            (4, 2, "2024-05-01"),  # The repo's only stargazer is reclassified as a bot
            (
                5,
                3,
                "2024-05-01",
            ),  # The repo's only stargazer has a late-arriving user record
            (6, 1, "2025-04-29"),  # In range only after the calendar is extended
            (7, 1, "2025-04-21"),  # This week receives a download snapshot
        ),
        issues=[{**make_issue("2024-05-01"), "repo_id": 2}],
        activity_exports=lines(
            (
                3,
                "issues",
                "2025-04-23",
                make_issue("2025-04-22T00:00:00Z"),
            ),  # Moved from repo 2 to 3
            (9, "users", "2025-04-23", {"id": 2, "type": "Bot"}),
            (9, "users", "2025-04-23", {"id": 3, "type": "User"}),
        ),
        api_responses=make_records(
            " ".join(SCHEMAS["api_responses"].names),
            (1, 7, "2025-04-23", 200, make_release_body(v1={"a.zip": 40})),
        ),
    )
    store = Store(spark, tmp_path / "store", dumps=folder)
    input_dfs = store["activity_exports"], store["api_responses"]
    empty_dfs = [df.limit(0) for df in input_dfs]
    extended_calendar = weeks(START, date(2025, 4, 28))
    incremental.refresh_weekly_metrics(
        store, *empty_dfs, weeks(START, date(2025, 4, 21))
    )
    with stopping_at("store/weekly_metrics"), pytest.raises(Stopped):
        incremental.refresh_weekly_metrics(store, *input_dfs, extended_calendar)
    incremental.refresh_weekly_metrics(store, *input_dfs, extended_calendar)

    revisions = incremental.metric_revisions_table(store).read()
    assert rows_of(revisions.dropna()) == [
        (2, "2024-W18", "issues_new", 1, 0),
        (2, "2024-W18", "issues_open_total", 1, 0),
        (3, "2024-W18", "issues_new", 0, 1),
        (3, "2024-W18", "issues_open_total", 0, 1),
        (7, "2025-W16", "downloads_total", 0, 40),
    ]
    inserts_and_deletes = revisions.filter("old_value + new_value IS NULL").groupBy(
        "repo_id"
    )
    assert rows_of(inserts_and_deletes.agg(count("old_value"), count("new_value"))) == [
        (4, 17, 0),
        (5, 0, 17),
        (6, 0, 17),
    ]
    target = incremental.weekly_metrics_table(store)
    assert_results_equal(
        target.read().drop("period"),
        table.weekly_metrics(store, START, extended_calendar.end),
    )

    incremental.refresh_weekly_metrics(store, *input_dfs, extended_calendar)
    assert target.last_written().isEmpty()
    assert incremental.metric_revisions_table(store).read().isEmpty()


def test_refresh_skips_deduplication_of_loaded_commits(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_reported_metrics(tables, scope):
        metrics = table.reported_metrics(tables, scope)
        metrics.explain()
        return metrics

    folder = write_store(
        tmp_path / "dumps",
        users=make_records("id type", (1, "User")),
        stars=make_records("repo_id user_id starred_at", (1, 1, "2024-05-01")),
        commits=make_records(
            "sha", ("a",), ("a",), ("b",), repo_id=1, author_date="2024-05-01"
        ),
    )
    store = Store(spark, tmp_path / "store", dumps=folder)
    monkeypatch.setattr(incremental, "reported_metrics", explain_reported_metrics)
    incremental.refresh_weekly_metrics(
        store,
        store["activity_exports"],
        store["api_responses"],
        weeks(START, date(2024, 6, 1)),
    )
    assert rows_of(incremental.weekly_metrics_table(store).read(), "commits") == [(2,)]
    grouping_keys = re.findall(r"HashAggregate\(keys=\[.*?\]", capsys.readouterr().out)
    assert grouping_keys and not any("sha#" in keys for keys in grouping_keys)


def test_id_assignment_does_not_broadcast_responses(store, capsys):
    valid_responses = download_log.append_snapshot(store, store["api_responses"])
    download_log.build_new_readings(
        download_log.appended_responses(store), valid_responses
    ).explain()
    assert re.findall(r"(\w+Join) \[_block", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]
