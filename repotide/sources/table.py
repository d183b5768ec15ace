"""Output tables with atomic overwrite, append and upsert.

Overwriting a directory deletes it before the new files exist, and Spark cannot overwrite a path it
is reading. Each write therefore goes to a new versioned subdirectory and is committed by Spark's
``_SUCCESS`` marker. Uncommitted writes are invisible, and no data is ever deleted or moved::

    issues/00000001.snapshot            full snapshot
    issues/00000002.changes.run-7f3a    upserts and deletes by key
    issues/_recent                      log of recent writes, which avoids a directory listing

A table supports a single writer at a time and any number of readers.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from repotide.operators.joins import (
    should_prefilter,
    key_hashes,
    lookup,
    split_by_key_hash,
)
from repotide.operators.ranking import first_per_key
from repotide.sources import files
from repotide.sources.schemas import BOOLEAN, INT, extend_schema

REMOVED = "_removed"

# After this many incremental writes, the table is compacted into a new snapshot.
MAX_WRITES_PER_SNAPSHOT = 32

BYTES_PER_BUCKET = 32 * 2**20

_MAX_BUCKETS = 16_384
_BUCKET = "_bucket"
_RECENT_WRITES = 128
_FOLDER_NAME = re.compile(
    r"(\d{8})\.(snapshot|append|changes)(?:-(\d+))?(?:\.([\w-]+))?"
)


class _Write(NamedTuple):
    name: str
    number: int
    mode: str
    buckets: int
    tag: str | None


@dataclass(frozen=True)
class Table:
    """A directory of versioned writes. Use upsert if the table has a ``key``, otherwise append.

    A write may have an idempotency ``tag``, such as a run or batch ID. It is skipped if a recent
    write has the same tag, which makes retries and restarts exactly-once. Snapshots of a large
    table are bucketed by the hash of its ``group`` columns. Until the first snapshot, the rows
    returned by ``base``, if any, serve as the table's initial state.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    group: Sequence[str] = ()
    file_format: str = "parquet"
    base: Callable[[], DataFrame | None] = lambda: None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live())

    def has_snapshot(self) -> bool:
        """Return whether the table has a snapshot and so no longer depends on ``base``."""
        return any(write.mode == "snapshot" for write in self._live())

    def has(self, tag: str | None) -> bool:
        """Return whether a recent write with this tag has been committed."""
        return bool(tag) and any(
            write.tag == tag for write in _read_write_log(self.spark, self.path)[0]
        )

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((write.number for write in self._live()), default=0)

    def read(self, groups: DataFrame | None = None) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame.

        If ``groups`` is given, return only those groups' rows, pruning the other buckets.
        """
        if groups is None:
            return self.read_around(None)
        groups = groups.select(*self.group).distinct()
        rows = lookup(self.read_around(groups), groups, self.group, "left_semi")
        return rows.select(self.schema.names)

    def read_around(
        self, groups: DataFrame | None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a superset of the current rows of ``groups``, pruned by bucket but not filtered.

        If ``keys`` is given, rows with other keys may be omitted.
        """
        active_writes = self._live()
        rows = self._near(self._stored(active_writes, groups), active_writes, keys)
        if change_writes := [
            write for write in active_writes if write.mode == "changes"
        ]:
            changes_df = self._scan(change_writes, self._change_schema)
            if not self._is_large(active_writes):
                unchanged_df = self._without(rows, changes_df)
            elif keys is not None:
                unchanged_df = self._without(rows, changes_df.hint("merge"))
            else:
                candidates_df, unmatched_df = split_by_key_hash(
                    rows, self.key, key_hashes(changes_df, self.key)
                )
                unchanged_df = unmatched_df.unionByName(
                    self._without(candidates_df, changes_df.hint("merge"))
                )
            if len(change_writes) > 1:
                # File paths sort by write version, so the greatest path holds the latest change.
                changes_df = changes_df.withColumn("_file", col("_metadata.file_path"))
                changes_df = first_per_key(changes_df, self.key, [desc("_file")]).drop(
                    "_file"
                )
            rows = unchanged_df.unionByName(
                changes_df.filter(f"NOT {REMOVED}").drop(REMOVED)
            )
        return rows

    def versions(self, keys: DataFrame | None = None) -> DataFrame:
        """Read current and superseded rows, including at least those replaced by the last upsert.

        If ``keys`` is given, rows with other keys may be omitted.
        """
        active_writes = self._live()
        change_writes = [write for write in active_writes if write.mode == "changes"]
        changes_df = self._scan(change_writes, self._change_schema)
        stored_df = self._near(self._stored(active_writes), active_writes, keys)
        return stored_df.unionByName(changes_df.filter(f"NOT {REMOVED}").drop(REMOVED))

    def last_written(self) -> DataFrame:
        """Read the rows of the most recent write."""
        return self._scan(self._live()[-1:], self.schema).drop(_BUCKET)

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current content."""
        if self.has(tag):
            return
        paths = self.current_folders() if self.group else []
        size_bytes = sum(files.get_size_in_bytes(self.spark, path) for path in paths)
        buckets = min(size_bytes // BYTES_PER_BUCKET, _MAX_BUCKETS)
        self._write(rows.to(self.schema), "snapshot", tag, buckets)

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append rows without modifying existing ones."""
        if self.key:
            raise ValueError(f"{self.path} has a key: upsert into it")
        if not self.has(tag):
            self._add(rows.to(self.schema), "append", tag)

    def upsert(self, rows: DataFrame, tag: str | None = None) -> None:
        """Upsert one row per key; a row with ``REMOVED`` set to true deletes that key."""
        if not self.key:
            raise ValueError(f"{self.path} has no key: append to it")
        if self.has(tag):
            return
        if REMOVED not in rows.columns:
            rows = rows.withColumn(REMOVED, lit(False))
        if self.exists() or self.base() is not None:
            self._add(rows.to(self._change_schema), "changes", tag)
        else:
            self.replace(rows.filter(f"NOT {REMOVED}"), tag)

    def apply(self, changes_df: DataFrame, tag: str | None = None) -> None:
        """Upsert the result of :func:`repotide.operators.changes.diff_rows`."""
        self.upsert(
            changes_df.selectExpr(*self.key, "new.*", f"new IS NULL AS {REMOVED}"), tag
        )

    def current_folders(self) -> list[str]:
        """Return the subdirectories that make up the current table version."""
        return [f"{self.path}/{write.name}" for write in self._live()]

    @property
    def _change_schema(self) -> StructType:
        return extend_schema(self.schema, **{REMOVED: BOOLEAN})

    def _live(self) -> list[_Write]:
        return _get_writes_since_snapshot(_read_write_log(self.spark, self.path)[0])

    def _bucket(self, buckets: int) -> Column:
        group_columns = [
            col(name).cast(self.schema[name].dataType) for name in self.group
        ]
        return pmod(xxhash64(*group_columns), lit(buckets)).cast("int")

    def _stored(
        self, active_writes: list[_Write], groups: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows before changes are applied, pruning buckets by ``groups`` if given."""
        if not active_writes or active_writes[0].mode != "snapshot":
            base_df = self.base()
            snapshot_df = (
                self._scan([], self.schema)
                if base_df is None
                else base_df.to(self.schema)
            )
        elif active_writes[0].buckets and groups is not None:
            bucket_ids = groups.agg(
                collect_set(self._bucket(active_writes[0].buckets))
            ).first()[0]
            snapshot_df = self._scan(
                active_writes[:1], extend_schema(self.schema, **{_BUCKET: INT})
            )
            snapshot_df = snapshot_df.filter(
                f"{_BUCKET} IN ({', '.join(map(str, [-1, *bucket_ids]))})"
            )
        else:
            snapshot_df = self._scan(active_writes[:1], self.schema)
        snapshot_df = snapshot_df.drop(_BUCKET)
        append_writes = [write for write in active_writes if write.mode == "append"]
        return (
            snapshot_df.unionByName(self._scan(append_writes, self.schema))
            if append_writes
            else snapshot_df
        )

    def _is_large(self, active_writes: list[_Write]) -> bool:
        snapshot_paths = [
            f"{self.path}/{write.name}"
            for write in active_writes
            if write.mode == "snapshot"
        ]
        return should_prefilter(
            sum(files.get_size_in_bytes(self.spark, path) for path in snapshot_paths)
        )

    def _near(
        self, rows: DataFrame, active_writes: list[_Write], keys: DataFrame | None
    ) -> DataFrame:
        """Prefilter a large table's rows by the hashes of ``keys``; false positives may remain."""
        if keys is None or not self._is_large(active_writes):
            return rows
        typed_keys_df = keys.to(StructType([self.schema[name] for name in self.key]))
        return split_by_key_hash(rows, self.key, key_hashes(typed_keys_df, self.key))[0]

    def _without(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        join_condition = [
            expr(f"stored.`{name}` <=> edit.`{name}`") for name in self.key
        ]
        return rows.alias("stored").join(
            changes_df.alias("edit"), join_condition, "left_anti"
        )

    def _add(self, rows: DataFrame, mode: str, tag: str | None) -> None:
        if len(self._live()) > MAX_WRITES_PER_SNAPSHOT:
            self.replace(self.read())
        self._write(rows, mode, tag)

    def _write(
        self, rows: DataFrame, mode: str, tag: str | None, buckets: int = 0
    ) -> None:
        committed_writes, last_version = _read_write_log(self.spark, self.path)
        layout = f"{mode}-{buckets}" if buckets else mode
        name = f"{last_version + 1:08d}.{layout}" + (f".{tag}" if tag else "")
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        recent_writes = max(
            committed_writes[-_RECENT_WRITES:],
            _get_writes_since_snapshot(committed_writes),
            key=len,
        )
        log_text = "\n".join([*(write.name for write in recent_writes), name])
        files.write_text_atomically(self.spark, f"{self.path}/_recent", log_text)
        if buckets:
            rows = rows.withColumn(_BUCKET, self._bucket(buckets)).hint(
                "rebalance", _BUCKET
            )
        writer = rows.write.partitionBy(_BUCKET) if buckets else rows.write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.format(self.file_format).save(f"{self.path}/{name}")

    def _scan(self, writes: Sequence[_Write], schema: StructType) -> DataFrame:
        if not writes:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .option("mode", "FAILFAST")
        )
        return reader.load([f"{self.path}/{write.name}" for write in writes])


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the table subdirectories that new readers no longer need, for retention cleanup."""
    active_writes = _get_writes_since_snapshot(_read_write_log(spark, path)[0])
    min_active_version = min((write.number for write in active_writes), default=0)
    started_writes = _parse_write_folders(files.matching(spark, f"{path}/*"))
    return [
        f"{path}/{write.name}"
        for write in started_writes
        if write.number < min_active_version
    ]


def _read_write_log(spark: SparkSession, path: str) -> tuple[list[_Write], int]:
    """Return the recent committed writes and the version of the last write started.

    Each write is logged before it starts, so only the last entry can be uncommitted. Falls back to
    a directory listing only if the log is missing.
    """
    log_text = files.read_text(spark, f"{path}/_recent")
    if log_text is None:
        started_writes = unverified_writes = _parse_write_folders(
            files.matching(spark, f"{path}/*")
        )
    else:
        started_writes = _parse_write_folders(log_text.split())
        unverified_writes = started_writes[-1:]
    uncommitted_writes = {
        w
        for w in unverified_writes
        if not files.exists(spark, f"{path}/{w.name}/_SUCCESS")
    }
    committed_writes = [
        write for write in started_writes if write not in uncommitted_writes
    ]
    return committed_writes, started_writes[-1].number if started_writes else 0


def _get_writes_since_snapshot(committed_writes: list[_Write]) -> list[_Write]:
    snapshot_indices = [
        index
        for index, write in enumerate(committed_writes)
        if write.mode == "snapshot"
    ]
    return committed_writes[max(snapshot_indices, default=0) :]


def _parse_write_folders(paths: Sequence[str]) -> list[_Write]:
    matches = [_FOLDER_NAME.fullmatch(path.rpartition("/")[2]) for path in paths]
    return [_Write(m[0], int(m[1]), m[2], int(m[3] or 0), m[4]) for m in matches if m]
