"""Incrementally update the weekly metrics table without recomputing every repository.

New rows can change any past week (a late merge, a reopened issue, an account reclassified as a
bot), but only for the repositories they affect. Those repositories are recomputed and compared
with the stored metrics, and only the changed rows are written.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from repotide.functions.time import timestamp_literal
from repotide.jobs.download_log import append_snapshot
from repotide.jobs.load import INSERTED, load_records, get_affected_rows
from repotide.operators.calendar import Calendar
from repotide.operators.changes import diff_rows
from repotide.operators.joins import lookup
from repotide.operators.series import union
from repotide.plans.metrics.contributions import MetricScope
from repotide.plans.metrics.table import (
    INPUT_TABLES,
    MEAN_HOURS,
    METRICS,
    period_label,
    reported_metrics,
)
from repotide.plans.selections import HUMAN
from repotide.scratch import keep, keep_as_table
from repotide.session import run_concurrently
from repotide.sources.schemas import (
    DATE,
    DOUBLE,
    KINDS,
    LONG,
    STRING,
    RecordKind,
    build_struct,
)
from repotide.sources.store import Store
from repotide.sources.table import Table

# Absolute tolerance for treating two mean-hours values as equal.
HOURS_TOLERANCE = 1e-6

_ACTIVITY_KINDS = [
    KINDS[name] for name in ("commits", "issues", "pull_requests", "stars")
]


def weekly_metrics_table(store: Store) -> Table:
    """Return the table of reported weekly metrics per repository, as of the last refresh."""
    metric_types = {name: DOUBLE if name == MEAN_HOURS else LONG for name in METRICS}
    schema = build_struct(repo_id=LONG, period=DATE, date=STRING, **metric_types)
    return store.table("weekly_metrics", schema, ["repo_id", "period"], ["repo_id"])


def metric_revisions_table(store: Store) -> Table:
    """Return the table of metric values changed by the last refresh."""
    schema = build_struct(
        repo_id=LONG, date=STRING, metric=STRING, old_value=DOUBLE, new_value=DOUBLE
    )
    return store.table("weekly_metric_revisions", schema)


def refresh_weekly_metrics(
    store: Store,
    export_lines: DataFrame,
    responses: DataFrame,
    calendar: Calendar,
    tag: str | None = None,
) -> None:
    """Load a batch of landed rows and merge the changes into :func:`weekly_metrics_table`.

    The first call computes the full table. After that, the calendar's start must stay fixed, its
    end may only move forward, and all loads into the store must go through this function. An
    interrupted call must be retried with the same batch and ``tag`` before the next batch.
    """
    *activity_records, accounts, valid_responses = run_concurrently(
        store.spark,
        *[
            partial(load_records, store, kind, export_lines, tag)
            for kind in _ACTIVITY_KINDS
        ],
        partial(load_records, store, KINDS["users"], export_lines, tag),
        partial(append_snapshot, store, responses, tag),
    )
    metrics_table = weekly_metrics_table(store)
    if metrics_table.has(tag):
        return
    tables = {name: store[name] for name in INPUT_TABLES}
    label = period_label(calendar.grain)
    # Loading deduplicates commits, but a single-repository store only does so for that repository.
    scope = MetricScope(calendar, distinct_commits=store.repo_ids is None)
    if not metrics_table.exists():
        metrics_table.replace(
            reported_metrics(tables, scope).withColumn("date", label), tag
        )
        return

    change_sources = [
        *[
            _get_affected_repositories(store, kind, df)
            for kind, df in zip(_ACTIVITY_KINDS, activity_records)
        ],
        valid_responses,
        lookup(
            tables["stars"],
            _get_reclassified_accounts(store, accounts),
            "user_id",
            "left_semi",
        ),
        _get_stars_in_added_weeks(tables["stars"], metrics_table.read(), calendar),
    ]
    affected_repos = keep_as_table(
        union(df.select("repo_id") for df in change_sources).distinct()
    )
    for name in tables.keys() - {"users"}:
        tables[name] = store.loaded(name).read(affected_repos)
    new_metrics = reported_metrics(tables, scope).withColumn("date", label)
    changes = keep(
        diff_rows(metrics_table.read(affected_repos), new_metrics, metrics_table.key)
    )
    # Write the revisions first: a restarted run could not recompute them after the upsert.
    metric_revisions_table(store).replace(diff_metrics(changes), tag)
    metrics_table.apply(changes, tag)


def diff_metrics(changes: DataFrame) -> DataFrame:
    """Return one row per changed metric value; added or deleted weeks include every metric."""
    stack_args = ", ".join(
        f"'{name}', double(old.{name}), double(new.{name})" for name in METRICS
    )
    unpivot_sql = (
        f"stack({len(METRICS)}, {stack_args}) AS (metric, old_value, new_value)"
    )
    return changes.selectExpr(
        "repo_id", "coalesce(old.date, new.date) AS date", unpivot_sql
    ).filter(f"coalesce(abs(new_value - old_value) > {HOURS_TOLERANCE}, true)")


def _get_affected_repositories(
    store: Store, kind: RecordKind, records: DataFrame
) -> DataFrame:
    """Return rows identifying the current and previous repositories of the loaded records."""
    return records if "repo_id" in kind.key else get_affected_rows(store, kind, records)


def _get_reclassified_accounts(store: Store, accounts: DataFrame) -> DataFrame:
    """Return the loaded accounts that are newly, or no longer, classified as human."""
    is_human = col("type").eqNullSafe(HUMAN)
    is_reclassified = bool_or(is_human) & bool_or(
        ~is_human | (col("origin") == INSERTED)
    )
    return (
        get_affected_rows(store, KINDS["users"], accounts)
        .groupBy(col("id").alias("user_id"))
        .agg(is_reclassified.alias("changed"))
        .filter("changed")
    )


def _get_stars_in_added_weeks(
    stars: DataFrame, existing_metrics: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return stars that fall within the calendar but after the last stored metrics period."""
    last_period = existing_metrics.agg(F.max("period")).first()[0] or calendar.opening
    recent_stars = stars.filter(
        calendar.covers("starred_at")
        & (stars.starred_at >= timestamp_literal(last_period))
    )
    return recent_stars.filter(calendar.grain.period_of("starred_at") > last_period)
