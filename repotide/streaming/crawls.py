"""Streaming jobs over crawled changes to issues and pull requests.

Each micro-batch goes through the batch loader, so a stale record never overwrites newer state. If a
record moves between groups, both groups are recomputed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from repotide.functions.time import SECONDS_PER_HOUR
from repotide.jobs.load import load_records, initialize_table, get_affected_rows
from repotide.operators.calendar import WEEKLY
from repotide.plans.selections import true_issues
from repotide.plans.work.pull_requests import compute_merge_durations
from repotide.scratch import keep
from repotide.sources.schemas import (
    DATE,
    DOUBLE,
    KINDS,
    LONG,
    TIMESTAMP,
    RecordKind,
    build_struct,
)
from repotide.sources.store import Store
from repotide.streaming.views import LiveTable, MaterializedView, create_live_table


def issue_backlog(lines: DataFrame, store: Store) -> LiveTable:
    """Maintain each repository's open and closed issue counts and oldest open issue timestamp."""

    def compute_backlog(issues: DataFrame) -> DataFrame:
        return issues.groupBy("repo_id").agg(
            expr("count_if(closed_at IS NULL) AS issues_open"),
            expr("count(closed_at) AS issues_closed"),
            expr("min(created_at) FILTER (WHERE closed_at IS NULL) AS oldest_open"),
        )

    schema = build_struct(
        repo_id=LONG, issues_open=LONG, issues_closed=LONG, oldest_open=TIMESTAMP
    )
    key = ["repo_id"]
    view = MaterializedView(
        store.table("live/issue_backlog", schema, key, key), compute_backlog
    )
    return _maintain_view_from_records(lines, store, KINDS["issues"], true_issues, view)


def merge_times(lines: DataFrame, store: Store) -> LiveTable:
    """Maintain merged pull request counts and mean hours to merge, by creation week."""

    def prepare_merges(pull_requests: DataFrame) -> DataFrame:
        return compute_merge_durations(pull_requests).withColumn(
            "period", WEEKLY.period_of("created_at")
        )

    def compute_merge_stats(merges: DataFrame) -> DataFrame:
        return merges.groupBy("repo_id", "period").agg(
            expr("count(*) AS pr_merged"),
            expr(f"avg(seconds) / {SECONDS_PER_HOUR} AS mean_hours"),
        )

    schema = build_struct(repo_id=LONG, period=DATE, pr_merged=LONG, mean_hours=DOUBLE)
    key = ["repo_id", "period"]
    view = MaterializedView(
        store.table("live/merge_times", schema, key, key), compute_merge_stats
    )
    return _maintain_view_from_records(
        lines, store, KINDS["pull_requests"], prepare_merges, view
    )


def _maintain_view_from_records(
    lines: DataFrame,
    store: Store,
    kind: RecordKind,
    prepare_facts: Callable[[DataFrame], DataFrame],
    view: MaterializedView,
) -> LiveTable:
    initialize_table(store, kind)
    source_table = store.loaded(kind.name)
    view.start(prepare_facts(source_table.read()))

    def process_batch(batch: DataFrame, tag: str) -> None:
        records = load_records(store, kind, batch, tag)
        view.refresh(
            source_table,
            keep(prepare_facts(get_affected_rows(store, kind, records))),
            prepare_facts,
        )

    return create_live_table(
        lines.filter(col("kind") == kind.name), view.table, process_batch
    )
