"""Activity metrics aggregated by repository owner."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
)

from repotide.functions.time import is_on_or_before
from repotide.operators.calendar import MONTHLY, monthly_calendar
from repotide.operators.joins import lookup
from repotide.operators.series import fill_missing_periods, cumulative_window, union
from repotide.plans.committers.sketches import SKETCH_PRECISION
from repotide.plans.selections import (
    filter_human_activity,
    calendar_commits,
    human_stars,
    ready_pull_requests,
    true_issues,
)
from repotide.sources.store import Tables


def activity_rollup(tables: Tables, start: date, as_of: date) -> DataFrame:
    """Compute monthly distinct counts per repository, per owner and overall.

    A commit or user that appears in several of an owner's repositories counts once for that owner.
    The five metrics are unioned into one long-format DataFrame so that they share shuffles.
    """
    calendar = monthly_calendar(start, as_of)

    def select_distinct(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
        valid_df = df.filter(calendar.covers(time_col) & isnotnull(value_col))
        return valid_df.select(
            "repo_id", MONTHLY.period_of(time_col).alias("period"), value_col
        ).distinct()

    commits = calendar_commits(tables["commits"], calendar)
    stars = select_distinct(tables["stars"], "starred_at", "user_id")
    metric_dfs = {
        "commits": select_distinct(commits, "author_date", "sha"),
        "committers": select_distinct(commits, "author_date", "raw_author"),
        "issues_new": select_distinct(
            true_issues(tables["issues"]), "created_at", "id"
        ),
        "pr_new": select_distinct(
            ready_pull_requests(tables["pull_requests"]), "created_at", "id"
        ),
        "stargazers": human_stars(stars, tables["users"]),
    }
    long_df = union(
        df.toDF("repo_id", "period", "thing").selectExpr(
            "repo_id", "period", f"{metric_index} AS metric", "string(thing) AS thing"
        )
        for metric_index, df in enumerate(metric_dfs.values())
    )
    counts = [
        expr(f"count_if(metric = {i}) AS {name}") for i, name in enumerate(metric_dfs)
    ]
    owners = _repository_owners(tables)
    by_repository = lookup(
        long_df.groupBy("repo_id", "period").agg(*counts), owners, "repo_id"
    )
    by_owner_and_overall = (
        lookup(long_df, owners, "repo_id")
        .selectExpr(
            "explode(array(owner_id, NULL)) AS owner_id", "period", "metric", "thing"
        )
        .distinct()
        .groupBy("owner_id", "period")
        .agg(*counts)
    )
    scope_expr = "nvl2(repo_id, 'repository', nvl2(owner_id, 'owner', 'all')) AS scope"
    return (
        union([by_repository, by_owner_and_overall])
        .selectExpr(scope_expr, "owner_id", "repo_id", "period", *metric_dfs)
        .transform(MONTHLY.relabel, "month")
    )


def audience_growth(tables: Tables, start: date, as_of: date) -> DataFrame:
    """Estimate the cumulative distinct human users active in each owner's repositories, by month.

    Builds one HyperLogLog sketch per owner and month, then estimates from their cumulative union.
    """
    calendar = monthly_calendar(start, as_of)
    time_cols = {
        "stars": "starred_at",
        "issues": "created_at",
        "pull_requests": "created_at",
        "commits": "author_date",
    }
    events = union(
        tables[name].selectExpr("repo_id", "user_id", f"{time_col} AS acted_at")
        for name, time_col in time_cols.items()
    ).filter(isnotnull("user_id") & is_on_or_before("acted_at", calendar.last_day))
    first_seen = events.groupBy("repo_id", "user_id").agg(
        calendar.fold_history(MONTHLY.period_of(F.min("acted_at"))).alias("period")
    )
    monthly_sketches = (
        lookup(
            filter_human_activity(first_seen, tables["users"]),
            _repository_owners(tables),
            "repo_id",
        )
        .groupBy("owner_id", "period")
        .agg(hll_sketch_agg("user_id", SKETCH_PRECISION).alias("people"))
    )
    audience = hll_sketch_estimate(
        hll_union_agg("people").over(cumulative_window(["owner_id"]))
    )
    return (
        fill_missing_periods(monthly_sketches, ["owner_id"], calendar)
        .select("owner_id", "period", audience.alias("audience"))
        .filter(calendar.holds("period") & (col("audience") > 0))
        .transform(MONTHLY.relabel, "month")
    )


def _repository_owners(tables: Tables) -> DataFrame:
    return tables["repos"].selectExpr("id AS repo_id", "owner_id")
