"""Weekly and daily committer activity.

Commits are pre-aggregated to one row per author and period, so high-volume authors, such as a bot
that makes a third of all commits, do not skew downstream windows.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_sub, expr, greatest, lead, least, lit

from repotide.operators.calendar import DAILY, Calendar, day_spine
from repotide.operators.joins import lookup
from repotide.operators.presence import actor_presence, with_activity_status
from repotide.operators.series import assemble_metrics, cumulative_window
from repotide.plans.selections import (
    BOT,
    HUMAN,
    authored_commits,
    calendar_commits,
    commits_by_author,
    deduplicate_commits,
)

_REPO_KEYS = ["repo_id"]
_AUTHOR_KEYS = ["repo_id", "raw_author"]


def week_status(commits: DataFrame, calendar: Calendar) -> DataFrame:
    """Label each author's active weeks as ``new``, ``recurrent``, or ``returning`` after a gap."""
    weekly_counts = commits_by_author(
        calendar_commits(commits, calendar).filter("raw_author IS NOT NULL")
    )
    status = "CASE WHEN is_new THEN 'new' WHEN is_recurrent THEN 'recurrent' ELSE 'returning' END"
    return with_activity_status(
        weekly_counts, _REPO_KEYS, "raw_author", calendar.grain
    ).select(
        *_AUTHOR_KEYS,
        calendar.grain.label("period").alias("week"),
        calendar.frame("period").alias("frame"),
        "commits",
        calendar.grain.label("first_period").alias("first_week"),
        expr(status).alias("status"),
    )


def count_committers_by_account(
    commits: DataFrame, users: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count weekly committers by human account, reporting bot and unlinked commits separately."""
    account_counts = (
        deduplicate_commits(calendar_commits(commits, calendar), "user_id", "period")
        .groupBy("repo_id", "user_id", "period")
        .agg(count("*").alias("commits"))
    )
    enriched = lookup(
        account_counts, users.selectExpr("id AS user_id", "type"), "user_id", "left"
    )
    return (
        with_activity_status(enriched, _REPO_KEYS, "user_id", calendar.grain)
        .selectExpr("*", f"type <=> '{HUMAN}' AS human", f"type <=> '{BOT}' AS bot")
        .groupBy("repo_id", "period")
        .agg(
            expr("sum(if(human, commits, 0)) AS human_commits"),
            expr("sum(if(bot, commits, 0)) AS bot_commits"),
            expr("sum(if(human OR bot, 0, commits)) AS other_commits"),
            expr("count_if(human) AS accounts"),
            expr("count_if(human AND is_new) AS accounts_new"),
            expr("count_if(human AND is_recurrent) AS accounts_recurrent"),
        )
        .transform(calendar.grain.relabel, "week")
    )


def streaks(commits: DataFrame, calendar: Calendar) -> DataFrame:
    """Summarize each author's streaks of consecutive active weeks: count, longest and current."""
    authored = calendar_commits(commits, calendar).filter("raw_author IS NOT NULL")
    presence = actor_presence(authored, _REPO_KEYS, "raw_author")
    run_start = expr("max(if(is_recurrent, NULL, period))").over(
        cumulative_window(_AUTHOR_KEYS)
    )
    runs = (
        with_activity_status(presence, _REPO_KEYS, "raw_author", calendar.grain)
        .withColumn("run_start", run_start)
        .groupBy(*_AUTHOR_KEYS, "run_start")
        .agg(count("*").alias("weeks"), F.max("period").alias("run_end"))
    )
    longest_start = expr("min_by(run_start, struct(-weeks, run_start))")
    return runs.groupBy(*_AUTHOR_KEYS).agg(
        F.sum("weeks").alias("active_weeks"),
        count("*").alias("streaks"),
        F.max("weeks").alias("longest"),
        calendar.grain.label(longest_start).alias("longest_start"),
        expr(f"max(if(run_end = DATE '{calendar.last}', weeks, 0)) AS current_streak"),
    )


def count_rolling_active_authors(
    commits: DataFrame,
    start: date,
    as_of: date,
    window_days: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Return exact daily counts of active authors for each trailing window in ``window_days``.

    Each active day counts its author until the window expires or their next active day, whichever
    comes first. This emits one +1 and one -1 delta per window, regardless of its length.
    """
    max_days = max(window_days)
    recent_commits = authored_commits(
        commits, start - timedelta(days=max_days - 1), as_of, DAILY
    )
    next_day = lead("period").over(Window.partitionBy(*_AUTHOR_KEYS).orderBy("period"))
    active_days = actor_presence(recent_commits, _REPO_KEYS, "raw_author").withColumn(
        "next_day", next_day
    )

    metric_cols = [f"active_{days}" for days in window_days]
    entry_event = ["period", *["1" for _ in window_days]]
    exit_events = [
        [
            f"least(next_day, date_add(period, {days}))",
            *[str(-(other == days)) for other in window_days],
        ]
        for days in window_days
    ]
    stack_args = ", ".join(
        value for event in (entry_event, *exit_events) for value in event
    )
    deltas = active_days.selectExpr(
        "repo_id",
        f"stack({len(window_days) + 1}, {stack_args}) AS (period, {', '.join(metric_cols)})",
    )

    next_change = lead("period").over(Window.partitionBy("repo_id").orderBy("period"))
    intervals = assemble_metrics([deltas], _REPO_KEYS).select(
        "repo_id",
        greatest("period", lit(start)).alias("first_day"),
        least(date_sub(next_change, 1), lit(as_of)).alias("last_day"),
        *[
            F.sum(name).over(cumulative_window(_REPO_KEYS)).alias(name)
            for name in metric_cols
        ],
    )
    active_intervals = intervals.filter(
        f"active_{max_days} > 0 AND first_day <= last_day"
    )
    return day_spine(active_intervals, "first_day", "last_day").select(
        "repo_id", "day", *metric_cols
    )
