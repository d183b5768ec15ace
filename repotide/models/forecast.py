"""Download counter forecasting.

Each counter is extrapolated at its recent daily rate. Rates decay, fastest just after a release, so
the forecast is backtested from earlier origins. The median ratio of actual to predicted growth, by
counter age and forecast horizon, is applied as a correction factor shared by all counters.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, date_add, explode, expr, lit

from repotide.operators.calendar import day_spine
from repotide.plans.downloads import COUNTER_KEYS
from repotide.plans.downloads.counters import daily_counter_values
from repotide.scratch import keep

HORIZON_DAYS = 28
NUM_BACKTESTS = 3

_SEGMENT_COLUMNS = ["age_band", "weeks_ahead"]


def download_forecast(assets: DataFrame, start: date) -> DataFrame:
    """Forecast four weeks of daily values from ``start`` for counters observed in the prior month.

    Observations from ``start`` onward are returned as ``actual`` and do not affect the forecast.
    """
    daily_values = keep(daily_counter_values(assets))
    origins = [
        start - timedelta(days=HORIZON_DAYS * n) for n in range(NUM_BACKTESTS + 1)
    ]
    spine = day_spine(
        _compute_daily_rates(daily_values, origins),
        "origin",
        date_add("origin", HORIZON_DAYS - 1),
    )
    baseline = spine.withColumns(
        {
            "growth": expr("pace * datediff(day, last_day)"),
            "weeks_ahead": expr("datediff(day, last_day) div 7"),
        }
    )
    actuals = daily_values.selectExpr(*COUNTER_KEYS, "day", "value AS actual")
    is_past = col("day") < start

    # Safe to broadcast: at most ten age bands by nine weeks, regardless of data volume.
    corrections = (
        baseline.filter((col("origin") < start) & (col("growth") > 0))
        .join(
            actuals.filter(is_past & (col("day") >= min(origins))),
            [*COUNTER_KEYS, "day"],
        )
        .groupBy(_SEGMENT_COLUMNS)
        .agg(
            expr(
                "percentile_approx(greatest(0, actual - last_known) / growth, 0.5) AS factor"
            )
        )
    )
    return (
        baseline.filter(col("origin") == start)
        .join(actuals.filter(~is_past), [*COUNTER_KEYS, "day"], "left")
        .join(broadcast(corrections), _SEGMENT_COLUMNS, "left")
        .selectExpr(
            *COUNTER_KEYS,
            "day",
            "last_known",
            "actual",
            "greatest(0D, last_known + growth * coalesce(factor, sign(age_band))) AS forecast",
        )
    )


def _compute_daily_rates(daily_values: DataFrame, origins: list[date]) -> DataFrame:
    """Compute the last value, daily rate and age of counters seen in the month before each origin.

    A counter with a single observation has no rate yet, so its value is used instead. Such counters
    have their own age band, whose correction factor rescales the value.
    """
    recent_filter = "FILTER (WHERE day >= add_months(origin, -1))"
    daily_rate = f"sum(increment) {recent_filter} / sum(datediff(day, previous_day)) {recent_filter}"
    return (
        daily_values.withColumn("origin", explode(lit(origins)))
        .filter("day < origin")
        .groupBy(*COUNTER_KEYS, "origin")
        .agg(
            expr("max(day) AS last_day"),
            expr("max_by(value, day) AS last_known"),
            expr(f"coalesce({daily_rate}, max(value)) AS pace"),
            expr("least(9, floor(log2(1 + datediff(max(day), min(day))))) AS age_band"),
        )
        .filter("last_day >= add_months(origin, -1)")
    )
