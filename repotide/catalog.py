"""Registry of the batch queries and streaming jobs that run against a store, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from repotide.jobs import queries as jobs
from repotide.models import queries as models
from repotide.plans.committers import queries as committers
from repotide.plans.downloads import queries as downloads
from repotide.plans.identities import queries as identities
from repotide.plans.metrics import queries as metrics
from repotide.plans.repositories import queries as repositories
from repotide.plans.stages import queries as stages
from repotide.plans.stars import queries as stars
from repotide.plans.work import queries as work
from repotide.streaming import queries as streaming
from repotide.streaming.commits import (
    commit_sessions,
    committer_metrics,
    merge_commit_match,
)
from repotide.streaming.crawls import issue_backlog, merge_times
from repotide.streaming.metrics import live_metrics
from repotide.streaming.responses import download_snapshots, fetch_failures
from repotide.streaming.stars import star_totals

_QUERY_MODULES = (
    metrics,
    jobs,
    committers,
    work,
    stars,
    downloads,
    identities,
    repositories,
    streaming,
    models,
    stages,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each stream name to its job function and input feeds.
STREAMS = {
    "commit_sessions": (commit_sessions, ["commits"]),
    "committer_metrics": (committer_metrics, ["commits"]),
    "download_snapshots": (download_snapshots, ["api_responses"]),
    "fetch_failures": (fetch_failures, ["api_responses"]),
    "issue_backlog": (issue_backlog, ["activity_exports"]),
    "live_metrics": (live_metrics, ["activity_exports", "api_responses"]),
    "merge_commit_match": (merge_commit_match, ["pull_requests", "commits"]),
    "merge_times": (merge_times, ["activity_exports"]),
    "star_totals": (star_totals, ["stars"]),
}
