"""Streaming star metrics."""

from pyspark.sql import DataFrame

from repotide.defaults import OPEN_ENDED_WEEKS
from repotide.operators.calendar import Calendar
from repotide.operators.series import assemble_metrics, running_total
from repotide.plans.selections import human_stars
from repotide.sources.schemas import DATE, LONG, build_struct
from repotide.sources.store import Store
from repotide.streaming.copies import deduplicate_stream
from repotide.streaming.views import LiveTable, maintain_incremental_table


def star_totals(
    stars: DataFrame, store: Store, calendar: Calendar = OPEN_ENDED_WEEKS
) -> LiveTable:
    """Maintain weekly new and total stars from human users; a late star updates all later totals.

    The user lookup runs per micro-batch because adaptive query execution is disabled in the
    streaming plan, so it could not handle skew from a user who stars many repositories.
    """
    users, repo_key = store["users"], ["repo_id"]
    period_stars = stars.filter(calendar.covers("starred_at")).select(
        "repo_id", "user_id", calendar.period_of("starred_at").alias("period")
    )
    schema = build_struct(repo_id=LONG, period=DATE, stars_new=LONG, stars_total=LONG)
    totals_table = store.table(
        "live/star_totals", schema, ["repo_id", "period"], repo_key
    )

    def merge_batch(existing: DataFrame, batch: DataFrame) -> DataFrame:
        increments = human_stars(batch, users).selectExpr(
            "repo_id", "period", "1 AS stars_new"
        )
        counts = assemble_metrics([existing.drop("stars_total"), increments], repo_key)
        return counts.withColumn("stars_total", running_total("stars_new", repo_key))

    return maintain_incremental_table(
        deduplicate_stream(period_stars), totals_table, merge_batch
    )
