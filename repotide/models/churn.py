"""Next-quarter churn prediction for a repository's active committers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, array, col, explode, expr, lit

from repotide.functions.time import utc_day
from repotide.models.linear import fit_logistic
from repotide.plans.selections import commits_by_author
from repotide.scratch import keep

TRAINING_QUARTERS = 4

_HISTORY_PREDICATE = "day < origin"
_LAST_QUARTER_PREDICATE = "day < origin AND day >= add_months(origin, -3)"
_FEATURES = {
    "log_recent_commits": f"ln(sum(commits) FILTER (WHERE {_LAST_QUARTER_PREDICATE}))",
    "log_recent_days": f"log1p(count_if({_LAST_QUARTER_PREDICATE}))",
    "log_last_month_days": f"log1p(count_if({_HISTORY_PREDICATE} AND day >= add_months(origin, -1)))",
    "log_earlier_quarter_days": (
        "log1p(count_if(day < add_months(origin, -3) AND day >= add_months(origin, -6)))"
    ),
    "log_all_days": f"log1p(count_if({_HISTORY_PREDICATE}))",
    "idle_days": f"datediff(origin, max(day) FILTER (WHERE {_HISTORY_PREDICATE}))",
    "log_tenure": f"ln(datediff(origin, min(day) FILTER (WHERE {_HISTORY_PREDICATE})))",
}


def churn_probability(commits: DataFrame, cutoff: date) -> DataFrame:
    """Predict the churn probability of each author active in the quarter before ``cutoff``.

    Churn means no commits in the next quarter. The model trains on snapshots as of the start of each
    preceding quarter, whose labels were all known by the cutoff. ``churned`` is the actual outcome.
    """
    valid_commits = commits.filter("raw_author IS NOT NULL AND author_date IS NOT NULL")
    origins = array(
        *[add_months(lit(cutoff), -3 * n) for n in range(TRAINING_QUARTERS + 1)]
    )
    examples = keep(
        commits_by_author(
            valid_commits.withColumn("day", utc_day("author_date")), "day"
        )
        .withColumn("origin", explode(origins))
        .filter("day < add_months(origin, 3)")
        .groupBy("repo_id", "raw_author", "origin")
        .agg(
            expr(
                f"sum(commits) FILTER (WHERE {_LAST_QUARTER_PREDICATE}) AS recent_commits"
            ),
            expr(f"bool_and({_HISTORY_PREDICATE}) AS churned"),
            *[expr(f"{feature} AS {name}") for name, feature in _FEATURES.items()],
        )
        .filter("recent_commits > 0")
    )
    model = fit_logistic(
        examples.filter(col("origin") < cutoff), "churned", list(_FEATURES)
    )
    return examples.filter(col("origin") == cutoff).select(
        "repo_id",
        "raw_author",
        "recent_commits",
        "churned",
        model.probability().alias("probability"),
    )
