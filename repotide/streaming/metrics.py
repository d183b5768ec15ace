"""End-to-end streaming pipeline: ingest crawls as they arrive and refresh the weekly metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from repotide.defaults import AS_OF, START
from repotide.functions.time import utc_day
from repotide.jobs.incremental import refresh_weekly_metrics, weekly_metrics_table
from repotide.operators.calendar import weeks
from repotide.operators.series import union
from repotide.scratch import keep_as_table
from repotide.sources.schemas import DATE, build_struct
from repotide.sources.store import Store
from repotide.streaming.views import LiveTable, create_live_table


def live_metrics(
    lines: DataFrame, responses: DataFrame, store: Store, start: date = START
) -> LiveTable:
    """Maintain all seventeen weekly metrics on a calendar that ends on the latest fetch date.

    The calendar never ends before the dump date (``AS_OF``). Records dated after its end are stored
    and counted once it covers them. Only the repositories affected by a batch are recomputed.
    """
    as_of_table = store.table("live/today", build_struct(day=DATE))

    def process_batch(batch: DataFrame, tag: str) -> None:
        batch = keep_as_table(batch)
        days = union(
            [as_of_table.read(), batch.select(utc_day("fetched_at").alias("day"))]
        )
        as_of_table.replace(
            days.agg(greatest(F.max("day"), lit(AS_OF)).alias("day")), tag
        )
        refresh_weekly_metrics(
            store,
            batch.filter("is_line").select(lines.columns),
            batch.filter("is_line IS NULL").select(responses.columns),
            weeks(start, as_of_table.read().first().day),
            tag,
        )

    combined_stream = union([lines.withColumn("is_line", lit(True)), responses])
    return create_live_table(
        combined_stream, weekly_metrics_table(store), process_batch
    )
