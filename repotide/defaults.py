"""Default settings.

Jobs take dates as arguments instead of reading the system clock, so runs are reproducible.
"""

from datetime import UTC, date, datetime

from repotide.operators.calendar import monthly_calendar, weeks

# First and last day of the reporting calendar.
START = date(2023, 8, 16)
AS_OF = date(2025, 3, 31)
WEEKS = weeks(START, AS_OF)
MONTHS = monthly_calendar(START, AS_OF)

# Sentinel end date for the open-ended calendars used by long-running streams.
MAX_END_DATE = date(9999, 1, 1)
OPEN_ENDED_WEEKS = weeks(START, MAX_END_DATE)

# Start of the commit history used to identify new committers.
HISTORY_SINCE = date(2015, 1, 1)

# Report timestamps: for the stored tables, and for a refresh that loads the landed crawls.
REPORT_TIME = datetime(2025, 3, 31, 23, 59, 59, tzinfo=UTC)
REFRESH_TIME = datetime(2025, 4, 28, 23, 59, 59, tzinfo=UTC)

# First report time in a trial publish to the fixed path, and the single-repository refresh target.
EARLIER_REPORT_TIME = datetime(2024, 12, 31, 23, 59, 59, tzinfo=UTC)
REPOSITORY = "quorvane/tessolith"

# Compaction downsamples download readings older than this date.
COMPACT_BEFORE = date(2025, 1, 1)

# Models train on data before these dates and score data from these dates onward.
TRAINING_CUTOFF = date(2025, 1, 1)
FORECAST_START = date(2025, 3, 1)

# LIKE patterns for the email addresses of the company whose contribution share is tracked.
COMPANY_EMAILS = ("%anvil.example", "%acme%")
