"""Conversion of stargazers into contributors to the repositories they starred."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, least

from repotide.functions.time import elapsed_days
from repotide.operators.calendar import MONTHLY
from repotide.operators.series import union
from repotide.plans.selections import filter_human_activity, true_issues
from repotide.sources.store import Tables

# A contribution counts as a conversion if it follows the star within this many days.
CONVERSION_DAYS = 90


def stargazer_conversion(tables: Tables) -> DataFrame:
    """Count the stargazers in each monthly cohort who open an issue or pull request, or commit.

    Only a user's first contribution of each type matters: either it precedes the star, so the user
    was already active, or it is also their first one after the star. Stars and contributions can
    therefore be unioned and aggregated once instead of joined.
    """
    sources = {
        "starred_at": (tables["stars"], "starred_at"),
        "opened_issue": (true_issues(tables["issues"]), "created_at"),
        "opened_pr": (tables["pull_requests"], "created_at"),
        "committed": (tables["commits"], "author_date"),
    }
    events = union(
        df.filter(f"user_id IS NOT NULL AND {time_col} IS NOT NULL").selectExpr(
            "repo_id", "user_id", f"{time_col} AS {name}"
        )
        for name, (df, time_col) in sources.items()
    )
    min_timestamps = [F.min(name).alias(name) for name in sources]
    first_events = events.groupBy("repo_id", "user_id").agg(*min_timestamps)

    contribution_cols = [name for name in sources if name != "starred_at"]
    stargazers = filter_human_activity(
        first_events.filter("starred_at IS NOT NULL"), tables["users"]
    )
    was_active = expr("converted < starred_at")
    conversion_counts = [
        count_if(
            ~was_active & (elapsed_days("starred_at", name) < CONVERSION_DAYS)
        ).alias(name)
        for name in (*contribution_cols, "converted")
    ]
    return (
        stargazers.withColumn("converted", least(*contribution_cols))
        .groupBy("repo_id", MONTHLY.period_of("starred_at").alias("period"))
        .agg(
            count("*").alias("stargazers"),
            count_if(was_active).alias("already_active"),
            *conversion_counts,
        )
        .transform(MONTHLY.relabel, "month")
    )
