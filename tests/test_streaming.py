"""Tests that streams produce correct results after mid-batch failures and new data arrivals."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from repotide.catalog import STREAMS
from repotide.defaults import AS_OF, WEEKS
from repotide.operators.calendar import WEEKLY
from repotide.sources import table as table_module
from repotide.sources.store import Store
from repotide.streaming.feeds import read_feed
from repotide.streaming.views import create_live_table
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_results_equal,
    at,
    lines,
    make_records,
    rows_of,
    run_sql,
    get_reference_sql,
    stopping_at,
    write_table,
)

# The reference SQL assumes the default calendar, whereas the streams' own calendar is unbounded.
CALENDARS = {
    "committer_metrics": {"calendar": WEEKS},
    "commit_sessions": {"as_of": AS_OF},
    "star_totals": {"calendar": WEEKS},
}


def get_result_table_name(stream: str) -> str:
    name_overrides = {
        "download_snapshots": "weekly_downloads",
        "live_metrics": "weekly_metrics",
    }
    return name_overrides.get(stream, stream)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write one new file per feed, restart a stream, and read its table once it has caught up."""
    file_ids = iter(range(100))

    def run_stream(
        stream: str, dumps_dir: str | None = None, **rows_by_feed: list[dict]
    ):
        job, feed_names = STREAMS[stream]
        for name, rows in rows_by_feed.items():
            write_table(tmp_path / name / f"{next(file_ids)}.parquet", name, rows)
        feeds = [read_feed(spark, name, str(tmp_path / name)) for name in feed_names]
        calendar_kwargs = CALENDARS.get(stream, {}) if dumps_dir else {}
        result_df = job(
            *feeds, Store(spark, tmp_path / "store", dumps_dir), **calendar_kwargs
        ).catch_up()
        if "date" in result_df.columns:
            return result_df.drop("period")
        return (
            WEEKLY.relabel(result_df, "week")
            if "period" in result_df.columns
            else result_df
        )

    return run_stream


@pytest.mark.parametrize("stream", STREAMS)
def test_restarted_stream_processes_rows_exactly_once(deliver, awkward, stream):
    tables = generate_edge_case_tables()
    feeds = {
        name: random.Random(9).sample(tables[name], len(tables[name]))
        for name in STREAMS[stream][1]
    }
    deliver(stream, awkward, **{name: rows[::2] for name, rows in feeds.items()})
    with stopping_at(get_result_table_name(stream)), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        deliver(stream, awkward, **{name: rows[1::2] for name, rows in feeds.items()})
    assert_results_equal(
        deliver(stream, awkward),
        run_sql(awkward, get_reference_sql(f"stream_{stream}")),
    )


@pytest.mark.parametrize("stream", ["star_totals", "download_snapshots"])
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    deliver, awkward, tmp_path, stream
):
    [feed] = STREAMS[stream][1]
    deliver(stream, awkward, **{feed: []})
    injected_failure = stopping_at(get_result_table_name(stream), after_writing=True)
    with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
        deliver(stream, awkward, **{feed: generate_edge_case_tables()[feed]})
    assert_results_equal(
        deliver(stream, awkward),
        run_sql(awkward, get_reference_sql(f"stream_{stream}")),
    )


def test_deduplicates_before_shuffle_and_uses_rocksdb_state_store(
    spark, tmp_path, capsys
):
    commit = make_records(
        "repo_id sha raw_author author_date", (1, "a", "a", "2024-05-01")
    )
    write_table(tmp_path / "commits" / "1.parquet", "commits", commit * 30_000)
    job, _ = STREAMS["commit_sessions"]
    live_table = job(
        read_feed(spark, "commits", str(tmp_path / "commits")),
        Store(spark, tmp_path / "s"),
    )
    live_table.writer.trigger(availableNow=True)
    query = live_table.start(state_partitions=2)
    query.awaitTermination()
    query.explain()
    assert "partial_min" in capsys.readouterr().out.partition("Exchange")[2]
    assert rows_of(live_table.table.read(), "commits") == [(1,)]
    assert (
        "rocksdbSstFileSize" in query.recentProgress[0].stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_live_streams_have_no_end_date(deliver, tmp_path):
    write_table(
        tmp_path / "store" / "users.parquet",
        "users",
        make_records("id type", (1, "User")),
    )
    stars = make_records("repo_id user_id starred_at", (1, 1, "2026-02-03"))
    commits = make_records(
        "repo_id sha raw_author author_date", (1, "a", "a", "2031-01-01")
    )
    assert rows_of(deliver("star_totals", stars=stars)) == [(1, "2026-W05", 1, 1)]
    assert rows_of(deliver("committer_metrics", commits=commits)) == [
        (1, "2031-W00", 1, 1, 1, 0)
    ]
    assert deliver("commit_sessions").count() == 1


@pytest.mark.parametrize("stream", ["committer_metrics", "download_snapshots"])
def test_compaction_into_buckets_preserves_results(
    deliver, awkward, monkeypatch, stream
):
    monkeypatch.setattr(table_module, "MAX_WRITES_PER_SNAPSHOT", 0)
    monkeypatch.setattr(table_module, "BYTES_PER_BUCKET", 1_000)
    [feed] = STREAMS[stream][1]
    for batch_index in range(3):
        result_df = deliver(
            stream, awkward, **{feed: generate_edge_case_tables()[feed][batch_index::3]}
        )
    assert_results_equal(
        result_df, run_sql(awkward, get_reference_sql(f"stream_{stream}"))
    )


def test_late_commit_merges_two_sessions(deliver):
    def make_commits(*timestamps):
        return make_records(
            "sha author_date", *zip(timestamps, timestamps), repo_id=1, raw_author="a"
        )

    first = "2024-05-01T09:00"
    middle = "2024-05-01T11:00"
    last = "2024-05-01T13:00"
    assert deliver("commit_sessions", commits=make_commits(first, last)).count() == 2
    merged_df = deliver("commit_sessions", commits=make_commits(middle, last))
    assert rows_of(merged_df) == [(1, "a", at(first), at(last), 3)]


def test_late_commit_updates_authors_first_week(deliver):
    def make_commit(timestamp):
        return make_records(
            "sha author_date", (timestamp, timestamp), repo_id=1, raw_author="a"
        )

    initial_df = deliver("committer_metrics", commits=make_commit("2025-01-02"))
    assert rows_of(initial_df) == [(1, "2025-W00", 1, 1, 1, 0)]
    updated_df = deliver("committer_metrics", commits=make_commit("2024-12-31"))
    assert rows_of(updated_df) == [
        (1, "2024-W53", 1, 1, 1, 0),
        (1, "2025-W00", 1, 1, 0, 1),
    ]


def test_backlog_row_is_deleted_when_only_issue_is_transferred(deliver):
    def make_issue_export(repo_id):
        issue = {"id": 1, "type": "issue"}
        return lines(
            (repo_id, "issues", f"2025-04-0{repo_id}", issue), first_id=repo_id
        )

    assert rows_of(deliver("issue_backlog", activity_exports=make_issue_export(1))) == [
        (1, 1, 0, None)
    ]
    assert rows_of(deliver("issue_backlog", activity_exports=make_issue_export(2))) == [
        (2, 1, 0, None)
    ]


def test_batch_tags_are_unique_across_streams(spark, tmp_path):
    write_table(tmp_path / "users" / "1.parquet", "users", make_records("id", (1,)))
    feed_df = read_feed(spark, "users", str(tmp_path / "users"))
    tags = []
    for name in ("old", "new"):
        table = Store(spark, tmp_path).table(name, feed_df.schema)
        create_live_table(
            feed_df, table, lambda batch_df, tag: tags.append(tag)
        ).catch_up(state_partitions=2)
    assert len(set(tags)) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
