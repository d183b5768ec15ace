"""Star growth, burst detection and trending repositories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, expr, unix_date, zeroifnull

from repotide.functions.time import utc_day
from repotide.operators.calendar import Calendar
from repotide.operators.ranking import top_n_per_key
from repotide.operators.series import (
    assemble_metrics,
    fill_missing_periods,
    running_total,
)
from repotide.plans.metrics.contributions import MetricScope, star_counts
from repotide.scratch import keep
from repotide.sources.store import Tables

# A burst has at least this many stars, and this many times the trailing daily mean.
BURST_MIN_STARS = 5
BURST_MIN_LIFT = 5
_BASELINE_DAYS = 28

TRENDING_TOP_N = 10


def star_growth(stargazers: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute new and cumulative stargazers for every week, with week-over-week growth."""
    period = calendar.fold_history(calendar.grain.period_of("starred_at"))
    weekly = stargazers.groupBy("repo_id", period.alias("period")).agg(
        count("*").alias("stars")
    )
    return (
        fill_missing_periods(weekly, ["repo_id"], calendar)
        .select(
            "repo_id",
            "period",
            zeroifnull("stars").alias("stars_new"),
            running_total("stars", ["repo_id"]).alias("stars_total"),
        )
        .filter(calendar.holds("period"))
        .withColumn("growth", expr("try_divide(stars_new, stars_total - stars_new)"))
        .transform(calendar.grain.relabel, "week")
    )


def star_bursts(stargazers: DataFrame) -> DataFrame:
    """Find days when a repository gained several times its trailing daily mean of stargazers."""
    baseline_window = (
        Window.partitionBy("repo_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-_BASELINE_DAYS, -1)
    )
    return (
        stargazers.groupBy("repo_id", utc_day("starred_at").alias("day"))
        .agg(count("*").alias("stars"))
        .withColumn("previous_28", zeroifnull(F.sum("stars").over(baseline_window)))
        .filter(f"stars >= {BURST_MIN_STARS}")
        .filter(f"{_BASELINE_DAYS} * stars >= {BURST_MIN_LIFT} * previous_28")
        .withColumn("lift", expr(f"try_divide({_BASELINE_DAYS} * stars, previous_28)"))
    )


def rank_trending_repositories(tables: Tables, calendar: Calendar) -> DataFrame:
    """Return each week's top ten repositories by new stars, with their previous week's rank.

    To avoid ranking a full week, the previous rank is computed as a distributed count of the
    repositories that ranked at or above each top repository. Only tables of top repositories are
    broadcast, and they have at most ten rows per calendar week.
    """
    weekly = keep(
        assemble_metrics([star_counts(tables, MetricScope(calendar))], ["repo_id"])
    )
    top_repos = top_n_per_key(
        weekly, ["period"], [desc("stars_new"), "repo_id"], TRENDING_TOP_N
    )
    top_repos = keep(
        top_repos.withColumn("previous", calendar.grain.previous("period"))
    )

    prior_counts = weekly.selectExpr(
        "repo_id", "period AS previous", "stars_new AS previous_stars"
    )
    top_prior_counts = prior_counts.join(
        broadcast(top_repos), ["repo_id", "previous"], "left_semi"
    )
    prior_ranks = (
        weekly.selectExpr(
            "repo_id AS rival", "period AS previous", "stars_new AS rival_stars"
        )
        .join(broadcast(top_prior_counts), "previous")
        .filter(
            "if(rival_stars = previous_stars, rival <= repo_id, rival_stars > previous_stars)"
        )
        .groupBy("repo_id", "previous", "previous_stars")
        .agg(count("*").alias("previous_place"))
    )
    repo_names = (
        tables["repos"]
        .selectExpr("id AS repo_id", "full_name")
        .join(broadcast(top_repos), "repo_id", "left_semi")
    )
    return (
        top_repos.join(broadcast(prior_ranks), ["repo_id", "previous"], "left")
        .join(broadcast(repo_names), "repo_id", "left")
        .select(
            calendar.grain.label("period").alias("week"),
            "place",
            "repo_id",
            "full_name",
            "stars_new",
            zeroifnull("previous_stars").alias("previous_stars"),
            "previous_place",
        )
    )
