"""Test that a task loads only a few megabytes of its partition into Python at a time."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from repotide.llm.batches import compute_batched_column, map_batches

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
NUM_ROWS = 2_000


@pytest.fixture
def texts(spark):
    """Yield a single-partition, 20 MB DataFrame with the session's Arrow batch limit unset."""
    spark.conf.unset(LIMIT)
    yield spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    spark.conf.unset(LIMIT)


@pytest.mark.parametrize("as_column", [False, True])
def test_batches_do_not_retain_whole_partition_in_memory(spark, texts, as_column):
    def get_buffer_sizes(batch: pa.RecordBatch) -> pa.Array:
        return pa.array([batch.get_total_buffer_size()] * len(batch))

    if as_column:
        sizes_df = texts.select(
            compute_batched_column(
                spark, get_buffer_sizes, "long", text=col("text")
            ).alias("held")
        )
    else:
        sizes_df = map_batches(
            texts, lambda batch: {"held": get_buffer_sizes(batch)}, "held long"
        )
    row_count, max_buffer_bytes = sizes_df.agg(count("held"), F.max("held")).first()
    assert row_count == NUM_ROWS
    assert max_buffer_bytes < 4 << 20


def test_preserves_configured_batch_size_limit(spark, texts):
    spark.conf.set(LIMIT, "1m")
    map_batches(texts, lambda batch: {"text": batch["text"]}, "text string")
    assert spark.conf.get(LIMIT) == "1m"
