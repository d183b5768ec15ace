"""Data quality checks for duplicates, invalid timestamps and orphaned keys that distort metrics."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, count, expr

from repotide.functions.time import ONE_DAY, timestamp_literal
from repotide.operators.joins import lookup
from repotide.operators.series import union_and_sum
from repotide.sources.store import Tables


class _AuditSpec(NamedTuple):
    """Per-table audit settings. Rows matching on ``repo_id`` and ``identity`` are duplicates."""

    identity: tuple[str, ...]
    time: str
    later_times: tuple[str, ...]
    actor: str
    actor_table: str


_AUDIT_SPECS = {
    "commits": _AuditSpec(
        ("sha",), "author_date", ("committer_date",), "raw_author", "raw_authors"
    ),
    "issues": _AuditSpec(("id",), "created_at", ("closed_at",), "user_id", "users"),
    "pull_requests": _AuditSpec(
        ("id",), "created_at", ("closed_at", "merged_at"), "user_id", "users"
    ),
    "stars": _AuditSpec(
        ("user_id", "starred_at"), "starred_at", (), "user_id", "users"
    ),
}


def quality_audit(tables: Tables, as_of: date) -> DataFrame:
    """Count the rows that fail each data quality check, per table and repository."""
    defect_counts = union_and_sum(
        [
            _count_defects(tables, name, spec, as_of)
            for name, spec in _AUDIT_SPECS.items()
        ],
        ["table_name", "repo_id"],
    )
    known_repos = tables["repos"].selectExpr("id AS repo_id", "true AS known")
    return defect_counts.join(known_repos, "repo_id", "left").selectExpr(
        *defect_counts.columns, "known IS NOT NULL AS known_repo"
    )


def _count_defects(
    tables: Tables, table_name: str, spec: _AuditSpec, as_of: date
) -> DataFrame:
    """Count a table's defects per repository and actor, without reading titles or messages."""
    event_time = col(spec.time)
    checks = {
        "undated": event_time.isNull(),
        "postdated": event_time >= timestamp_literal(as_of + ONE_DAY),
        "inverted": array_min(array(event_time, *spec.later_times)) < event_time,
    }
    by_actor = (
        tables[table_name]
        .withColumns({**checks, "actor": col(spec.actor)})
        .groupBy("repo_id", "actor", *spec.identity, *checks)
        .agg(count("*").alias("copies"))
        .groupBy("repo_id", "actor")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(copies - 1) AS repeats"),
            *[expr(f"sum(if({check}, copies, 0)) AS {check}") for check in checks],
        )
    )
    actors = tables[spec.actor_table].selectExpr("id AS actor", "true AS known")
    return lookup(by_actor, actors, "actor", "left").selectExpr(
        f"'{table_name}' AS table_name",
        "repo_id",
        "row_count",
        "repeats",
        *checks,
        "if(actor IS NULL, row_count, 0) AS no_actor",
        "if(actor IS NOT NULL AND known IS NULL, row_count, 0) AS unknown_actor",
    )
