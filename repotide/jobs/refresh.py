"""Scheduled refresh job that loads landed crawls and publishes the reports."""

import hashlib
import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from repotide.functions.time import as_utc
from repotide.jobs.download_log import append_snapshot
from repotide.jobs.load import load_records
from repotide.jobs.publish import (
    reports_table,
    repository_output_path,
    write_chart_feed,
    write_report_json,
)
from repotide.session import run_concurrently
from repotide.sources import exports
from repotide.sources.schemas import KINDS
from repotide.sources.store import Store
from repotide.sources.table import Table

LANDED_TABLES = ("activity_exports", "api_responses")

logger = logging.getLogger(__name__)


def load_crawls(
    store: Store, lines_df: DataFrame, responses_df: DataFrame, tag: str | None = None
) -> None:
    """Load all record kinds and the download counts into their tables concurrently."""
    unknown_kind_quarantine = store.line_quarantine(exports.UNKNOWN_KIND)
    run_concurrently(
        store.spark,
        *[partial(load_records, store, kind, lines_df, tag) for kind in KINDS.values()],
        partial(append_snapshot, store, responses_df, tag),
        partial(
            unknown_kind_quarantine.upsert,
            exports.get_unknown_kind_lines(lines_df),
            tag,
        ),
    )


def full_refresh(
    landing: Store, store: Store, output: str, start: date, run_time: datetime
) -> Table:
    """Load the landed data, recompute the full history, and replace the reports and chart feed.

    A failed stage aborts the run and leaves the previous reports in place. Rerunning with the same
    arguments resumes the run, skipping any writes that already completed.
    """
    landing.require(*LANDED_TABLES)
    tag = compute_run_tag(landing, start, run_time)
    logger.info("%s: loading %s into %s", tag, landing.folder, store.folder)
    load_crawls(store, landing["activity_exports"], landing["api_responses"], tag)
    logger.info("%s: publishing to %s", tag, output)
    reports = write_report_json(store, output, start, run_time, tag)
    write_chart_feed(store.spark, output, tag)
    return reports


def refresh_repository(
    full_name: str,
    landing: Store,
    store: Store,
    output: str,
    start: date,
    run_time: datetime,
) -> Table:
    """Run :func:`full_refresh` for one repository, publishing to its own folder under ``output``.

    Users and author identities are shared across repositories, so all of their lines are loaded.
    Other repositories' stored rows and reports are unchanged, and their landed rows are left for a
    later run. Nothing is written if the repository name is unknown.
    """
    store = store.only(full_name)
    output = repository_output_path(output, full_name)
    if not store.repo_ids:
        return reports_table(store.spark, output)
    landing = Store(landing.spark, landing)
    landing.repo_ids = store.repo_ids
    return full_refresh(landing, store, output, start, run_time)


def compute_run_tag(landing: Store, start: date, run_time: datetime) -> str:
    """Return the tag used as a run's idempotency key.

    The tag changes with the landed files, so a restart picks up late-arriving data.
    """
    digest = hashlib.sha256(f"{start} {as_utc(run_time)} {landing.repo_ids}".encode())
    for name in LANDED_TABLES:
        files_df = (
            landing.dump(name)
            .select("_metadata.file_path", "_metadata.file_size")
            .distinct()
        )
        [fingerprint] = files_df.agg(
            bit_xor(xxhash64("file_path", "file_size"))
        ).first()
        digest.update(f" {fingerprint}".encode())
    return f"run-{as_utc(run_time):%Y%m%dT%H%M%S}-{digest.hexdigest()[:12]}"
