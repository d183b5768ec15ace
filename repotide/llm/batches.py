"""Helpers for running numpy code on size-limited Arrow batches inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repotide.functions import ColumnOrName
from repotide.scratch import new_scratch_path
from repotide.sources import files

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Intermediate arrays are tens of times larger than the input text.
_BATCH_BYTES = 2 << 20
# Spark exceeds its batch limit by one row, so leave headroom for a single split to be enough.
_MAX_ARROW_BATCH_BYTES = 3 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LIBRARY_ARCHIVE = "repotide-library.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Pass each partition to ``work`` as non-empty batches of a few megabytes, or of one row."""
    _distribute_library(rows.sparkSession)
    _limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(
            chunk for batch in batches for chunk in _split_oversized_batch(batch)
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a stateless function to each batch using :func:`map_partitions`."""
    return map_partitions(rows, lambda batches: map(work, batches), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    work: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Shuffle by integer ``keys`` and pass ``work`` batches of complete groups and their offsets.

    Unlike ``applyInArrow`` this has no per-group call overhead, so groups may be tiny. The caller
    must ensure that each group fits in memory.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = find_run_offsets(*(column(batch, key) for key in keys))
            if len(offsets) > 2:
                yield from work(batch.slice(0, offsets[-2]), offsets[:-1])
            pending = [batch.slice(offsets[-2])]
        for batch in pending:
            yield from work(batch, np.array([0, len(batch)]))

    return map_partitions(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def compute_batched_column(
    spark: SparkSession,
    work: Callable[[pa.RecordBatch], pa.Array],
    kind: str,
    **inputs: Column,
) -> Column:
    """Apply ``work`` to batches of ``inputs`` as an Arrow UDF; other columns stay in the JVM."""
    _distribute_library(spark)
    _limit_arrow_batch_size(spark)

    def process_batch(rows: pa.Array) -> pa.Array:
        chunks = _split_oversized_batch(pa.RecordBatch.from_struct_array(rows))
        return pa.concat_arrays([work(chunk) for chunk in chunks])

    # Mark the UDF nondeterministic, or Catalyst copies the call into every filter on its result.
    batch_udf = arrow_udf(process_batch, kind).asNondeterministic()
    return batch_udf(struct(*(value.alias(name) for name, value in inputs.items())))


def column(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Return one column of a batch as a numpy array."""
    return batch.column(name).to_numpy(zero_copy_only=False)


def flatten_binary_array(
    strings: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a string or binary array, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from values and offsets; the inverse of :func:`flatten_binary_array`."""
    offsets_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int64))
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values).ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rows_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Encode each row of a matrix as one binary value."""
    return to_binary_array(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def _split_oversized_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > _BATCH_BYTES:
        yield from _split_oversized_batch(batch.slice(0, len(batch) // 2))
        yield from _split_oversized_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session sets a limit.

    By default Spark sends up to 64 MB, and every task holds several copies off-heap.
    The setting is not restored, because Spark reads it only at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _MAX_ARROW_BATCH_BYTES)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to executors once per application, so they need not install it."""
    with _DISTRIBUTION_LOCK:
        if not any(
            path.endswith(_LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            path = f"{new_scratch_path(spark, 'library')}/{_LIBRARY_ARCHIVE}"
            files.write_bytes(
                spark, path, _zip_package(Path(__file__).resolve().parents[1])
            )
            spark.sparkContext.addPyFile(path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
