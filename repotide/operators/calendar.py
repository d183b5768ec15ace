"""Time grains, calendars, and date spines for filling periods with no activity."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    element_at,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    month,
    row_number,
    sequence,
    unix_date,
    when,
    year,
)

from repotide.functions import ColumnOrName, as_column
from repotide.functions.time import (
    ONE_DAY,
    month_label,
    month_start,
    is_in_date_range,
    utc_day,
    week_label,
    week_start,
)


@dataclass(frozen=True)
class Grain:
    """A time granularity whose periods consist of whole UTC days.

    Within a year, the ``serial`` of a period's first day increases by one from each period to
    the next.
    """

    name: str
    start: Callable[[ColumnOrName], Column]
    label: Callable[[ColumnOrName], Column]
    begins_on: Callable[[date], bool]
    serial: Callable[[ColumnOrName], Column]

    def period_of(self, timestamp: ColumnOrName) -> Column:
        """Return the period containing a timestamp."""
        return self.start(utc_day(timestamp))

    def previous(self, period: ColumnOrName) -> Column:
        """Return the previous period. Weeks at a year boundary can be shorter than seven days."""
        return self.start(date_sub(period, 1))

    def relabel(self, df: DataFrame, name: str) -> DataFrame:
        """Replace the ``period`` column with its label and rename it to ``name``."""
        return df.withColumn("period", self.label("period")).withColumnRenamed(
            "period", name
        )


DAILY = Grain(
    "daily",
    as_column,
    lambda day: as_column(day).cast("string"),
    lambda day: True,
    unix_date,
)
WEEKLY = Grain(
    "weekly",
    week_start,
    week_label,
    lambda day: day.weekday() == 0 or (day.month, day.day) == (1, 1),
    lambda day: floor((unix_date(day) + date(1970, 1, 1).weekday()) / 7),
)
MONTHLY = Grain("monthly", month_start, month_label, lambda day: day.day == 1, month)

GRAINS = {grain.name: grain for grain in (DAILY, WEEKLY, MONTHLY)}


@dataclass(frozen=True)
class Calendar:
    """All periods overlapping ``start`` to ``end``, including both boundary periods in full.

    A calendar always includes its start day, even if ``end`` is earlier. Its size depends only on
    the two dates, so it is inlined in query plans as a literal instead of being joined.
    """

    grain: Grain
    start: date
    end: date

    @cached_property
    def first(self) -> date:
        """The first period."""
        day = self.start
        while not self.grain.begins_on(day):
            day -= ONE_DAY
        return day

    @cached_property
    def last_day(self) -> date:
        """The last day of the last period."""
        day = max(self.start, self.end)
        while not self.grain.begins_on(day + ONE_DAY):
            day += ONE_DAY
        return day

    @cached_property
    def periods(self) -> tuple[date, ...]:
        """All periods in chronological order."""
        days = map(
            date.fromordinal,
            range(self.first.toordinal(), self.last_day.toordinal() + 1),
        )
        return tuple(filter(self.grain.begins_on, days))

    @property
    def length(self) -> int:
        """The number of periods."""
        return len(self.periods)

    @property
    def last(self) -> date:
        """The last period."""
        return self.periods[-1]

    @property
    def opening(self) -> date:
        """A sentinel period for all history before the calendar, used for opening balances."""
        return self.first - ONE_DAY

    def period_of(self, timestamp: ColumnOrName) -> Column:
        """Return the period containing a timestamp, even if it is outside the calendar."""
        return self.grain.period_of(timestamp)

    def covers(self, timestamp: ColumnOrName) -> Column:
        """Check whether a timestamp is within the calendar."""
        return is_in_date_range(timestamp, self.first, self.last_day)

    def holds(self, period: ColumnOrName) -> Column:
        """Check whether a period is within the calendar."""
        return as_column(period).between(self.first, self.last)

    def has_reached(self, period: ColumnOrName) -> Column:
        """Check whether a period is within or before the calendar."""
        return as_column(period) <= self.last

    def fold_history(self, period: ColumnOrName) -> Column:
        """Map null and pre-calendar periods to :attr:`opening`, leaving others unchanged."""
        return greatest(period, lit(self.opening))

    def period_array(self) -> Column:
        """Return all periods as an array literal."""
        dates = ", ".join(f"DATE '{period}'" for period in self.periods)
        return expr(f"array({dates})")

    def frame(self, period: ColumnOrName) -> Column:
        """Return a period's 1-based ordinal, or 0 if it is outside the calendar."""
        last_of_year = {
            day.year: (ordinal, day) for ordinal, day in enumerate(self.periods, 1)
        }
        offsets = [
            ordinal - self.grain.serial(lit(day))
            for ordinal, day in last_of_year.values()
        ]
        offset = get(array(*offsets), year(period) - self.first.year)
        ordinal = when(self.holds(period), self.grain.serial(period) + offset)
        return ordinal.otherwise(0).cast("int")

    def period_at(self, ordinal: ColumnOrName) -> Column:
        """Return the period at a 1-based ordinal."""
        return element_at(self.period_array(), as_column(ordinal))


@dataclass(frozen=True)
class Calendars:
    """One date range at several grains, so that a single scan can serve them all.

    :meth:`spread` repeats rows once per grain. The other methods mirror :class:`Calendar`,
    dispatching on each row's ``grain`` column.
    """

    grains: tuple[Grain, ...]
    start: date
    end: date

    @cached_property
    def members(self) -> list[Calendar]:
        """One calendar per grain."""
        return [Calendar(grain, self.start, self.end) for grain in self.grains]

    @property
    def last_day(self) -> date:
        """The latest day across all calendars."""
        return max(calendar.last_day for calendar in self.members)

    @property
    def length(self) -> int:
        """The number of periods in the longest calendar."""
        return max(calendar.length for calendar in self.members)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repeat each row for every grain, with the grain's index as ``grain``."""
        return df.withColumn("grain", explode(lit(list(range(len(self.grains))))))

    def grain_name(self) -> Column:
        """Return the name of each row's grain."""
        return self.each(lambda calendar: lit(calendar.grain.name))

    def each(self, build_expr: Callable[[Calendar], Column]) -> Column:
        """Build a CASE expression that applies ``build_expr`` to the calendar of each row's grain."""
        cases = when(col("grain") == 0, build_expr(self.members[0]))
        for index, calendar in enumerate(self.members[1:], 1):
            cases = cases.when(col("grain") == index, build_expr(calendar))
        return cases

    def period_of(self, timestamp: ColumnOrName) -> Column:
        return self.each(lambda calendar: calendar.period_of(timestamp))

    def covers(self, timestamp: ColumnOrName) -> Column:
        # The overall range does not depend on the grain, so it can be pushed down to the scan.
        in_overall_range = is_in_date_range(
            timestamp, min(member.first for member in self.members), self.last_day
        )
        return in_overall_range & self.each(lambda calendar: calendar.covers(timestamp))

    def holds(self, period: ColumnOrName) -> Column:
        return self.each(lambda calendar: calendar.holds(period))

    def has_reached(self, period: ColumnOrName) -> Column:
        return self.each(lambda calendar: calendar.has_reached(period))

    def fold_history(self, period: ColumnOrName) -> Column:
        return greatest(period, self.each(lambda calendar: lit(calendar.opening)))

    def frame(self, period: ColumnOrName) -> Column:
        return self.each(lambda calendar: calendar.frame(period))

    def period_at(self, ordinal: ColumnOrName) -> Column:
        return self.each(lambda calendar: calendar.period_at(ordinal))


AnyCalendar = Calendar | Calendars

# Any type that maps a timestamp to a period through ``period_of``.
PeriodSpec = Grain | AnyCalendar


def weeks(start: date, end: date) -> Calendar:
    """Return a calendar of the weeks overlapping ``start`` to ``end``."""
    return Calendar(WEEKLY, start, end)


def monthly_calendar(start: date, end: date) -> Calendar:
    """Return a calendar of the months overlapping ``start`` to ``end``."""
    return Calendar(MONTHLY, start, end)


def day_spine(df: DataFrame, start: ColumnOrName, end: ColumnOrName) -> DataFrame:
    """Repeat each row for every ``day`` from ``start`` to ``end``, always including ``start``."""
    return df.withColumn("day", explode(sequence(start, greatest(start, end))))


def period_spine(
    df: DataFrame, calendar: Calendar, since: ColumnOrName | None = None
) -> DataFrame:
    """Repeat each row per calendar ``period``, optionally from the one containing ``since`` onward."""
    spine = df.withColumn("period", explode(calendar.period_array()))
    return (
        spine
        if since is None
        else spine.filter(col("period") >= calendar.grain.start(since))
    )


def with_period_ordinal(
    periods: DataFrame, keys: Sequence[str], name: str = "frame"
) -> DataFrame:
    """Number each key's periods from 1 in chronological order."""
    return periods.withColumn(
        name, row_number().over(Window.partitionBy(*keys).orderBy("period"))
    )
