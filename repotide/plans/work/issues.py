"""Issue lifecycle analyses: survival, state history and fix commits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    product,
    regexp_extract_all,
)

from repotide.functions.time import (
    ONE_DAY,
    elapsed_days,
    elapsed_hours,
    timestamp_literal,
)
from repotide.operators.ranking import first_per_key
from repotide.operators.runs import build_state_intervals
from repotide.operators.series import union
from repotide.plans.selections import deduplicate_items, true_issues

# A closing keyword, spaces and an issue number, as in "Fixes #12".
_FIX_REFERENCE_PATTERN = (
    r"(?i)(?<![a-z0-9_])(?:close[sd]?|fix(?:e[sd])?|resolve[sd]?) +#([0-9]+)"
)


def survival(
    issues: DataFrame, as_of: date, horizons: Sequence[int] = (1, 7, 30, 90, 365)
) -> DataFrame:
    """Estimate the Kaplan-Meier probability that an issue is still open at each horizon, in days.

    Issues still open at the end of ``as_of`` are right-censored: they are at risk while observed.
    Durations are capped at the largest horizon, which bounds each repository's window partition.
    """
    cutoff = timestamp_literal(as_of + ONE_DAY)
    observed = (
        true_issues(issues)
        .filter(
            (col("created_at") < cutoff) & expr("(closed_at < created_at) IS NOT TRUE")
        )
        .withColumns(
            {
                "is_closed": col("closed_at") < cutoff,
                "days": least(
                    elapsed_days("created_at", least("closed_at", cutoff)),
                    lit(max(horizons)),
                ),
            }
        )
    )
    at_risk_window = Window.partitionBy("repo_id").orderBy(desc("days"))
    life_table = (
        deduplicate_items(observed, "is_closed", "days")
        .groupBy("repo_id", "days")
        .agg(count("*").alias("leaving"), count_if("is_closed").alias("closures"))
        .withColumn("exposed", F.sum("leaving").over(at_risk_window))
    )
    survival_factor = expr("if(days < horizon_days, 1 - closures / exposed, 1)")
    return (
        life_table.withColumn("horizon_days", explode(lit(list(horizons))))
        .groupBy("repo_id", "horizon_days")
        .agg(
            expr("sum(leaving) AS issues"),
            expr("sum(if(days < horizon_days, closures, 0)) AS closed"),
            expr("sum(if(days < horizon_days, 0, leaving)) AS at_risk"),
            product(survival_factor).alias("survival"),
        )
    )


def build_state_history(stored: DataFrame, crawled: DataFrame) -> DataFrame:
    """Build each issue's open and closed intervals from its stored row and all crawled records.

    The stored table keeps one close time per issue, so reopenings are visible only in this history.
    """
    snapshots = true_issues(union([stored, crawled])).filter("updated_at IS NOT NULL")
    states = snapshots.selectExpr(
        "id",
        "repo_id",
        "if(closed_at IS NULL, 'open', 'closed') AS state",
        "updated_at AS valid_from",
        "fetched_at",
        "line_id",
    )
    latest = first_per_key(
        states, ["id", "valid_from"], [desc("fetched_at"), desc("line_id")]
    )
    return build_state_intervals(latest, "id", "valid_from", "state").selectExpr(
        "id",
        "spell",
        "repo_id",
        "state",
        "valid_from",
        "valid_to",
        "state = 'open' AND spell > 1 AS reopened",
    )


def find_fix_commits(commits: DataFrame, issues: DataFrame) -> DataFrame:
    """Find issues that commits reference with a closing keyword, and the hours to the first fix.

    Messages are parsed during the scan and never shuffled. Issue numbers are joined as strings, so
    ``#007`` does not match issue 7 and a very long number cannot overflow.
    """
    issue_refs = array_distinct(
        regexp_extract_all("message", lit(_FIX_REFERENCE_PATTERN), 1)
    )
    earliest_commit = (
        "min(struct(committer_date IS NULL, committer_date, sha)) AS earliest"
    )
    fixes = (
        commits.filter(col("message").contains(" #"))
        .select("repo_id", explode(issue_refs).alias("digits"), "sha", "committer_date")
        .distinct()
        .groupBy("repo_id", "digits")
        .agg(count("*").alias("commits"), expr(earliest_commit))
    )
    unique_issues = deduplicate_items(true_issues(issues), "number", "created_at")
    return fixes.join(
        unique_issues.withColumn("digits", col("number").cast("string")),
        ["repo_id", "digits"],
    ).select(
        col("id").alias("issue_id"),
        "repo_id",
        "number",
        "commits",
        col("earliest.sha").alias("first_sha"),
        elapsed_hours("created_at", "earliest.committer_date").alias("hours_to_fix"),
    )
