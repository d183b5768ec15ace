"""Streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    Streaming ``dropDuplicates`` has no map-side combine, so all duplicates of a hot row would be
    shuffled to one task. An aggregation avoids that skew. The batch timestamp is only used as a
    batch ID: Spark logs it before the batch runs, so it is stable across retries.
    """
    with_batch_id = stream.withColumn("_batch", current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    return (
        with_batch_id.groupBy(stream.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )
