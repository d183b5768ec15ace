"""Flow and stock metrics for items that open and close, in time linear in the number of items.

To avoid a range join between items and periods, each item becomes an open event and a close event;
the stock is the running total of those events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from repotide.operators.calendar import AnyCalendar, Calendar, PeriodSpec
from repotide.operators.series import (
    assemble_metrics,
    fill_missing_periods,
    running_total,
)

# An item is open at the end of a period only if it stays open past its creation period. One that
# closed before it was created, or has no creation time, is never open but still counts as closed.
_EVER_OPEN = (
    "bigint(coalesce(period_closed > period_created, period_created IS NOT NULL))"
)


def with_lifecycle(
    items: DataFrame,
    period_spec: PeriodSpec,
    start_col: str = "created_at",
    end_col: str = "closed_at",
) -> DataFrame:
    """Add the periods in which each item opened and closed."""
    return items.withColumns(
        {
            "period_created": period_spec.period_of(start_col),
            "period_closed": period_spec.period_of(end_col),
        }
    )


def completed_items(items: DataFrame, end_col: str) -> DataFrame:
    """Return items with a non-null ``end_col``, such as closed issues or merged pull requests."""
    return items.filter(isnotnull(end_col))


def interval_events(
    lifecycles: DataFrame, calendar: AnyCalendar | None = None
) -> DataFrame:
    """Explode :func:`with_lifecycle` rows into open and close events.

    Each event has a ``period``, an ``opens`` flag, and the stock deltas ``open_change`` and
    ``closed_change``. With a calendar, events before its start go into the opening balance. Undated
    events and those after its end go there too, with zero deltas, which distinguishes a key whose
    items are all outside the calendar from one that has no items.
    """
    events = lifecycles.selectExpr(
        "*",
        f"""inline(array(
            named_struct('period', period_created, 'opens', true,
                         'open_change', {_EVER_OPEN}, 'closed_change', 0L),
            named_struct('period', period_closed, 'opens', false,
                         'open_change', -{_EVER_OPEN}, 'closed_change', 1L)))""",
    )
    if calendar is None:
        return events.filter("period IS NOT NULL")
    has_occurred = calendar.has_reached("period")
    return events.withColumns(
        {
            "period": calendar.fold_history(when(has_occurred, col("period"))),
            "open_change": when(has_occurred, col("open_change")).otherwise(0),
            "closed_change": when(has_occurred, col("closed_change")).otherwise(0),
        }
    )


def interval_flow(
    lifecycles: DataFrame,
    keys: Sequence[str],
    calendar: AnyCalendar | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate events into additive metrics, with one row per key, period and item ``id``.

    ``opened`` and ``closed`` are 0 or 1, so their sums count distinct ids; ``open_change`` and
    ``closed_change`` count rows, including duplicates. ``extra_aggs`` also aggregate the events.
    """
    events = interval_events(lifecycles, calendar)
    if calendar is not None:
        # The opening balance needs no ids; nulling them lets history aggregate before the shuffle.
        events = events.withColumn("id", when(calendar.holds("period"), col("id")))
    return events.groupBy(*keys, "period", "id").agg(
        expr("max(int(opens)) AS opened"),
        expr("max(int(NOT opens)) AS closed"),
        expr("sum(open_change) AS open_change"),
        expr("sum(closed_change) AS closed_change"),
        *extra_aggs,
    )


def interval_stock(
    lifecycles: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return ``open_total`` and ``closed_total`` per key at the end of every calendar period."""
    deltas = interval_events(lifecycles, calendar).select(
        *keys, "period", "open_change", "closed_change"
    )
    return (
        fill_missing_periods(assemble_metrics([deltas], keys), keys, calendar)
        .select(
            *keys,
            "period",
            running_total("open_change", keys).alias("open_total"),
            running_total("closed_change", keys).alias("closed_total"),
        )
        .filter(calendar.holds("period"))
    )
