"""Streaming sources backed by directories of Parquet files."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from repotide.scratch import new_scratch_path
from repotide.session import SHUFFLE_PARTITIONS_KEY
from repotide.sources import files
from repotide.sources.schemas import SCHEMAS
from repotide.sources.store import Store

# Caps the size of a micro-batch, regardless of the file backlog.
FILES_PER_BATCH = 1_000

_REPLAY_FILE_BYTES = 128 * 2**20
_DUMP_BYTES_PER_STATE_PARTITION = 2 * 2**20
_MIN_STATE_PARTITIONS = 4


def read_feed(
    spark: SparkSession,
    table_name: str,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_as_stream(store: Store, table_name: str, num_batches: int = 3) -> DataFrame:
    """Replay a table dump as a stream of several micro-batches, for backfills and test runs.

    A dump with enough files is streamed in place. Otherwise it is first repartitioned into more
    files, which also causes its rows to arrive out of order.
    """
    dump = store.dump(table_name)
    path = store.dump_path(table_name)
    file_count = len(dump.inputFiles())
    if file_count < num_batches:
        size_bytes = files.get_size_in_bytes(store.spark, path)
        file_count = max(num_batches, ceil(size_bytes / _REPLAY_FILE_BYTES))
        path = new_scratch_path(store.spark, table_name)
        dump.repartition(file_count).write.parquet(path)
    return read_feed(
        store.spark,
        table_name,
        path,
        min(ceil(file_count / num_batches), FILES_PER_BATCH),
    )


def estimate_state_partitions(store: Store, *table_names: str) -> int:
    """Estimate the state partition count from dump size, capped at the shuffle partition count."""
    size_bytes = sum(
        files.get_size_in_bytes(store.spark, store.dump_path(name))
        for name in table_names
    )
    num_partitions = max(
        _MIN_STATE_PARTITIONS, ceil(size_bytes / _DUMP_BYTES_PER_STATE_PARTITION)
    )
    return min(num_partitions, int(store.spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
