"""UTC days, period buckets, labels, durations and RFC 3339 text.

Nothing here reads the session time zone, so results are the same on any cluster.
"""

import math
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    dayofyear,
    expr,
    floor,
    greatest,
    length,
    lit,
    lpad,
    month,
    pmod,
    regexp_replace,
    regexp_substr,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    upper,
    weekday,
    when,
)

from repotide.functions import ColumnOrName, as_column

ONE_DAY = timedelta(days=1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

_RFC3339 = r"^\d{4}-\d\d-\d\d[Tt ]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)\z"
_MONTH_LABEL = r"^\d{4}-(0[1-9]|1[0-2])\z"


def as_utc(moment: date | datetime) -> datetime:
    """An aware UTC time: a date means its midnight and a naive time is taken as UTC."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time.min, UTC)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: date | datetime) -> Column:
    """A timestamp literal for :func:`as_utc` of ``moment``."""
    return expr(f"TIMESTAMP '{as_utc(moment).isoformat()}'")


def is_on_or_before(timestamp: ColumnOrName, last: date) -> Column:
    """Whether a time lies on or before the UTC day ``last``, in a form that reaches scans."""
    return as_column(timestamp) < timestamp_literal(last + ONE_DAY)


def is_in_date_range(timestamp: ColumnOrName, first: date, last: date) -> Column:
    """Whether a time lies on the UTC days ``first`` to ``last``."""
    return (as_column(timestamp) >= timestamp_literal(first)) & is_on_or_before(
        timestamp, last
    )


def time_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """The number of the slot of that many seconds, counted from the epoch, that holds a time."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    """The UTC date of a time."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY))


def cyclical_time_angle(
    timestamp: ColumnOrName, cycle_seconds: int = SECONDS_PER_DAY
) -> Column:
    """A time's position in a repeating cycle, as an angle, so that 23:59 lies next to 00:01."""
    return pmod(unix_seconds(timestamp), cycle_seconds) * (math.tau / cycle_seconds)


def week_start(day: ColumnOrName) -> Column:
    """First day of a day's week. Weeks start on Monday and on January 1, unlike ISO weeks."""
    return greatest(trunc(day, "week"), trunc(day, "year"))


def week_label(day: ColumnOrName) -> Column:
    """``YYYY-Wnn``, counting the year's Mondays so far: days before the first are in week 00."""
    mondays = floor((dayofyear(day) + 6 - weekday(day)) / 7)
    return _format_year_period(day, "-W", mondays)


def month_start(day: ColumnOrName) -> Column:
    """First day of a day's month."""
    return trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """``YYYY-MM``."""
    return _format_year_period(day, "-", month(day))


def calendar_months_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Calendar months from one date's month to another's."""
    return (F.year(later) - F.year(earlier)) * 12 + month(later) - month(earlier)


def format_period_label(label: ColumnOrName) -> Column:
    """Spell a month label out (``2023-08`` becomes ``2023-Aug``) and leave any other as it is.

    Display labels do not sort in time order, so apply this last.
    """
    label = as_column(label)
    spelled = date_format(label.try_cast("date"), "yyyy-MMM")
    return when(label.rlike(_MONTH_LABEL), spelled).otherwise(label)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Difference of two times in whole epoch seconds; negative if ``end`` is the earlier."""
    return unix_seconds(end) - unix_seconds(start)


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """:func:`elapsed_seconds` in unrounded hours."""
    return elapsed_seconds(start, end) / SECONDS_PER_HOUR


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole 24-hour days between two times, rounded down."""
    micros = unix_micros(end) - unix_micros(start)
    return call_function(
        "div", micros - pmod(micros, MICROS_PER_DAY), lit(MICROS_PER_DAY)
    )


def start_of_day(day: ColumnOrName) -> Column:
    """The instant at which a UTC date begins."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def truncate_to_seconds(timestamp: ColumnOrName) -> Column:
    """A time without its fraction of a second."""
    return timestamp_seconds(unix_seconds(timestamp))


def format_rfc3339(timestamp: ColumnOrName) -> Column:
    """UTC text at second precision, like ``2025-03-31T23:59:59Z``."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    wall_clock = timestamp_add("SECOND", unix_seconds(timestamp), epoch)
    return date_format(wall_clock, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def parse_rfc3339(text: ColumnOrName) -> Column:
    """The instant that RFC 3339 text names; null for other text, such as a time with no offset.

    Timestamps have no leap seconds, so one is read as the second before it.
    """
    valid = upper(regexp_substr(text, lit(_RFC3339)))
    return regexp_replace(valid, r"^(.{17})60", "$159").try_cast("timestamp")


def _format_year_period(day: ColumnOrName, separator: str, number: Column) -> Column:
    # Several times faster than format_string or date_format.
    year = F.year(day).cast("string")
    padded_year = lpad(year, greatest(length(year), lit(4)), "0")
    return concat(padded_year, lit(separator), lpad(number.cast("string"), 2, "0"))
