"""Build one nested report document per repository and the dashboard tables derived from it."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
)
from pyspark.sql.types import ArrayType, MapType

from repotide.functions.time import as_utc, timestamp_literal, format_rfc3339
from repotide.operators.calendar import MONTHLY, WEEKLY, Calendars
from repotide.operators.series import pack_series
from repotide.plans.metrics.contributions import MetricScope
from repotide.plans.metrics.table import (
    INPUT_TABLES,
    MEAN_HOURS,
    METRICS,
    period_label,
    reported_metrics,
)
from repotide.sources.schemas import DOUBLE, INT, LONG, STRING, build_struct
from repotide.sources.store import Tables

# Maps each summary field to its source metric and its aggregation over the reported weeks.
_LATEST, _SUM = "max_by({}, period)", "sum({})"
_SUMMARY_FIELDS = {
    "stars": ("stars_total", _LATEST),
    "downloads": ("downloads_total", _LATEST),
    "pr_open": ("pr_open_total", _LATEST),
    "issues_open": ("issues_open_total", _LATEST),
    "committers": ("committers_new", _SUM),
    "committers_recurrent": ("committers_recurrent", _LATEST),
}
SUMMARY_METRICS = tuple(metric for metric, _ in _SUMMARY_FIELDS.values())

# Dashboard series definitions as (chart, series, source metric).
CHART_SERIES = (
    ("issues", "new", "issues_new"),
    ("issues", "closed", "issues_closed"),
    ("pr", "new", "pr_new"),
    ("pr", "merged", "pr_merged"),
    ("pr_time_to_merge", "hours", MEAN_HOURS),
    ("committers", "total", "committers"),
    ("committers", "recurrent", "committers_recurrent"),
    ("committers", "new", "committers_new"),
    ("commits", "total", "commits"),
)
CHART_METRICS = tuple(metric for _, _, metric in CHART_SERIES)

SERIES_SCHEMA = build_struct(
    date=ArrayType(STRING),
    **{name: ArrayType(DOUBLE if name == MEAN_HOURS else LONG) for name in METRICS},
)
REPORT_SCHEMA = build_struct(
    repo_id=LONG,
    summary=build_struct(**dict.fromkeys(_SUMMARY_FIELDS, LONG)),
    timeseries=MapType(STRING, SERIES_SCHEMA),
    updated_at=STRING,
)
FEED_SCHEMA = build_struct(
    repo_id=LONG,
    grain=STRING,
    chart=STRING,
    series=STRING,
    date=STRING,
    ordinal=INT,
    value=DOUBLE,
)


def summary(weekly_df: DataFrame, keys: tuple[str, ...] = ("repo_id",)) -> DataFrame:
    """Return ``last_week`` and the six summary metrics for each group with a reported week.

    Only reported weeks are aggregated, so the committer total excludes authors whose first commit
    falls in a week with no new stars.
    """
    last_week = WEEKLY.label(F.max("period")).alias("last_week")
    return (
        weekly_df.groupBy(*keys)
        .agg(last_week, *_summary_columns())
        .filter("last_week IS NOT NULL")
    )


def build_packed_series(tables: Tables, calendars: Calendars) -> DataFrame:
    """Build one row per repository and ``grain`` with reported ``series`` arrays and a ``summary``.

    The grain is an additional grouping key, so all grains share the same scans and shuffles.
    """
    tables_with_grain = {
        name: calendars.spread(tables[name]) for name in INPUT_TABLES if name != "users"
    }
    scope = MetricScope(calendars, ("repo_id", "grain"))
    return (
        reported_metrics({**tables_with_grain, "users": tables["users"]}, scope)
        .withColumn(
            "date", calendars.each(lambda calendar: period_label(calendar.grain))
        )
        .groupBy(*scope.keys)
        .agg(
            pack_series(SERIES_SCHEMA.names).alias("series"),
            struct(*_summary_columns()).alias("summary"),
        )
        .withColumn("grain", calendars.grain_name())
    )


def report_document(tables: Tables, start: date, run_time: datetime) -> DataFrame:
    """Build one :data:`REPORT_SCHEMA` row per repository with a reported week up to the run date.

    No field is null. A star in the first or last week can fall outside the monthly calendar; a
    repository with only such stars gets empty monthly arrays.
    """
    calendars = Calendars((WEEKLY, MONTHLY), start, as_utc(run_time).date())
    empty_series = struct(*[array()] * len(SERIES_SCHEMA)).cast(SERIES_SCHEMA)
    grain_names = [grain.name for grain in calendars.grains]
    series = [coalesce(f"by_grain.{name}.series", empty_series) for name in grain_names]
    by_grain = map_from_entries(
        collect_list(struct("grain", struct("series", "summary")))
    )
    return (
        build_packed_series(tables, calendars)
        .groupBy("repo_id")
        .agg(by_grain.alias("by_grain"))
        .select(
            "repo_id",
            f"by_grain.{WEEKLY.name}.summary",
            map_from_arrays(lit(grain_names), array(*series)).alias("timeseries"),
            format_rfc3339(timestamp_literal(run_time)).alias("updated_at"),
        )
        .filter("summary IS NOT NULL")
    )


def explode_report_documents(documents: DataFrame) -> DataFrame:
    """Explode report documents into one row per repository, grain and array position."""
    array_cols = ", ".join(f"series.{name}" for name in SERIES_SCHEMA.names)
    return (
        documents.selectExpr(
            "* EXCEPT (timeseries)", "explode(timeseries) AS (grain, series)"
        )
        .selectExpr(
            "* EXCEPT (series)",
            f"posexplode(arrays_zip({array_cols})) AS (position, point)",
        )
        .selectExpr(
            "repo_id",
            "grain",
            "position + 1 AS ordinal",
            "point.*",
            *[f"summary.{name} AS summary_{name}" for name in _SUMMARY_FIELDS],
            "updated_at",
        )
    )


def report_overview(documents: DataFrame) -> DataFrame:
    """Flatten each document into one row with its summary metrics, series lengths and last week."""
    return documents.selectExpr(
        "repo_id",
        "summary.*",
        "bigint(array_size(timeseries.weekly.date)) AS weeks",
        "bigint(array_size(timeseries.monthly.date)) AS months",
        "try_element_at(timeseries.weekly.date, -1) AS last_week",
        "updated_at",
    )


def chart_series(report_df: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`explode_report_documents` into one row per chart point."""
    stack_args = ", ".join(
        f"'{chart}', '{series}', double({metric})"
        for chart, series, metric in CHART_SERIES
    )
    unpivoted = report_df.selectExpr(
        "*", f"stack({len(CHART_SERIES)}, {stack_args}) AS (chart, series, value)"
    )
    return unpivoted.select(FEED_SCHEMA.names)


def _summary_columns() -> list[Column]:
    return [
        expr(agg_template.format(metric)).alias(name)
        for name, (metric, agg_template) in _SUMMARY_FIELDS.items()
    ]
