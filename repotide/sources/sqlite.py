"""Read SQLite crawl databases to migrate single-machine history into the store.

Tables are read in parallel, in slices of consecutive row IDs, so each file must be on a mount
shared by all executors. Files are opened read-only.
"""

import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField

from repotide.functions.time import parse_rfc3339
from repotide.session import SHUFFLE_PARTITIONS_KEY
from repotide.sources.schemas import LONG, SCHEMAS, STRING, TIMESTAMP, build_struct

# Column aliases that SQLite-based crawlers use for account and repository foreign keys.
OTHER_NAMES = {
    "repo_id": ("repo",),
    "user_id": ("user", "author"),
    "owner_id": ("owner",),
}

ROWS_PER_SLICE = 200_000

_ROWS_PER_BATCH = 10_000
_SOURCE = build_struct(uri=STRING, query=STRING, step=STRING)
_SLICE = build_struct(uri=STRING, query=STRING, first_row=LONG)


def read_sqlite(spark: SparkSession, databases: Sequence[str], name: str) -> DataFrame:
    """Read one activity table from all the databases, using its declared schema.

    Missing columns and unparseable values become null. If a table has no repository column, its
    rows are assigned to the only repository in that database.
    """
    schema = SCHEMAS[name]
    columns = schema.names
    sources = [
        source
        for database in databases
        if (source := _build_source_queries(database, name))
    ]

    def find_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the first row ID of each slice, paginating because row IDs can be sparse."""
        for source in (source for batch in batches for source in batch.to_pylist()):
            slice_spec = {"uri": [source["uri"]], "query": [source["query"]]}
            with closing(sqlite3.connect(source["uri"], uri=True)) as connection:
                start = connection.execute(
                    f"SELECT rowid FROM {name} ORDER BY rowid"
                ).fetchone()
                while start:
                    yield pa.record_batch(slice_spec | {"first_row": list(start)})
                    start = connection.execute(source["step"], start).fetchone()

    def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_spec in (
            slice_spec for batch in batches for slice_spec in batch.to_pylist()
        ):
            with closing(sqlite3.connect(slice_spec["uri"], uri=True)) as connection:
                cursor = connection.execute(
                    slice_spec["query"], [slice_spec["first_row"]]
                )
                while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                    yield pa.record_batch(
                        [pa.array(v, pa.string()) for v in zip(*rows)], columns
                    )

    raw_df = (
        spark.createDataFrame(sources, _SOURCE)
        .repartition(max(len(sources), 1))
        .mapInArrow(find_slices, _SLICE)
        .repartition(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
        .mapInArrow(read_slices, build_struct(**dict.fromkeys(columns, STRING)))
    )
    return raw_df.withColumns({field.name: _cast_field(field) for field in schema})


def _cast_field(field: StructField) -> Column:
    if field.dataType == TIMESTAMP:
        return parse_rfc3339(field.name)
    return col(field.name).try_cast(field.dataType)


def _build_source_queries(database: str, name: str) -> tuple[str, str, str] | None:
    """Return the URI, slice query and next-slice start query, or None if the table is missing."""
    uri = f"{Path(database).resolve().as_uri()}?mode=ro"
    with closing(sqlite3.connect(uri, uri=True)) as connection:
        source_columns = {
            row[1] for row in connection.execute(f"PRAGMA table_info({name})")
        }
        if not source_columns:
            return None

        def resolve_column(column: str) -> str:
            for candidate in (column, *OTHER_NAMES.get(column, ())):
                if candidate in source_columns:
                    return f"[{candidate}]"
            return (
                _get_single_repo_id(connection, database)
                if column == "repo_id"
                else "NULL"
            )

        select_list = ", ".join(
            f"CAST({resolve_column(column)} AS TEXT)" for column in SCHEMAS[name].names
        )
        range_scan_sql = f"FROM {name} WHERE rowid >= ? ORDER BY rowid"
        next_start_query = (
            f"SELECT rowid {range_scan_sql} LIMIT 1 OFFSET {ROWS_PER_SLICE}"
        )
        return (
            uri,
            f"SELECT {select_list} {range_scan_sql} LIMIT {ROWS_PER_SLICE}",
            next_start_query,
        )


def _get_single_repo_id(connection: sqlite3.Connection, database: str) -> str:
    ids = connection.execute("SELECT id FROM repos LIMIT 2").fetchall()
    if len(ids) != 1:
        raise ValueError(f"{database} must hold exactly one repository")
    return str(int(ids[0][0]))
