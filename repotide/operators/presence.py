"""Actor activity by period: first-seen periods and period-to-period recurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, isnotnull, isnull, lag

from repotide.operators.calendar import AnyCalendar, Grain


def actor_presence(events: DataFrame, keys: Sequence[str], actor_col: str) -> DataFrame:
    """Deduplicate events to one row per key, actor and period."""
    return events.select(*keys, actor_col, "period").distinct()


def first_seen_period(
    events: DataFrame, keys: Sequence[str], actor_col: str
) -> DataFrame:
    """Return each actor's earliest period per key. Null actors count as one additional actor."""
    return events.groupBy(*keys, actor_col).agg(F.min("period").alias("period"))


def with_activity_status(
    presence: DataFrame, keys: Sequence[str], actor_col: str, grain: Grain
) -> DataFrame:
    """Add ``first_period``, ``is_new`` and ``is_recurrent`` to one row per key, actor and period.

    An actor is recurrent if they were also active in the previous period. The null actor is new
    once but never recurrent, since its events may come from different people. An actor's window
    holds at most one row per period, regardless of event volume.
    """
    actor_window = Window.partitionBy(*keys, actor_col).orderBy("period")
    last_seen = lag("period").over(actor_window)
    active_in_previous_period = (last_seen == grain.previous("period")).eqNullSafe(True)
    return presence.withColumns(
        {
            "first_period": first("period").over(actor_window),
            "is_new": isnull(last_seen),
            "is_recurrent": isnotnull(actor_col) & active_in_previous_period,
        }
    )


def calendar_activity_status(
    events: DataFrame, keys: Sequence[str], actor_col: str, calendar: AnyCalendar
) -> DataFrame:
    """Compute ``is_new`` and ``is_recurrent`` per actor and active calendar period from raw events.

    Each actor's periods are packed into a bitmap, which needs a single shuffle of one row per actor
    and no sort. Bit 0 represents all events before the calendar: they prevent an actor from being
    new but do not count towards recurrence.
    """
    bitmap_words = [
        f"bit_or(if(frame div 64 = {word_index}, shiftleft(1L, frame % 64), 0))"
        for word_index in range(calendar.length // 64 + 1)
    ]

    def is_active(frame: str) -> str:
        return f"bit_get(active[int(({frame}) div 64)], ({frame}) % 64) = 1"

    is_recurrent = f"{actor_col} IS NOT NULL AND frame > 1 AND {is_active('frame - 1')}"
    return (
        events.filter(calendar.has_reached("period"))
        .withColumn("frame", calendar.frame("period"))
        .groupBy(*keys, actor_col)
        .agg(
            expr(f"array({', '.join(bitmap_words)}) AS active"),
            F.min("frame").alias("first_frame"),
            F.max("frame").alias("last_frame"),
        )
        .selectExpr("*", "explode(sequence(first_frame, last_frame)) AS frame")
        .filter(f"frame > 0 AND {is_active('frame')}")
        .select(
            *keys,
            actor_col,
            calendar.period_at("frame").alias("period"),
            expr("frame = first_frame AS is_new"),
            expr(is_recurrent).alias("is_recurrent"),
        )
    )


def recurrent_actors(
    presence: DataFrame, keys: Sequence[str], actor_col: str, grain: Grain
) -> DataFrame:
    """Return the presence rows whose actor was also active in the previous period."""
    activity_status = with_activity_status(presence, keys, actor_col, grain)
    return activity_status.filter("is_recurrent").select(presence.columns)
