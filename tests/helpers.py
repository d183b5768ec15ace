"""Helpers for building small test stores and comparing query results."""

import importlib.util
import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from repotide.catalog import QUERIES
from repotide.sources.schemas import SCHEMAS, TIMESTAMP

DUMPED_TABLES = [name for name in SCHEMAS if name != "contributors"]


def at(text: str | None) -> datetime | None:
    """Parse an ISO 8601 string as a UTC datetime."""
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_records(columns: str, *rows: tuple, **defaults) -> list[dict]:
    """Build records for :func:`write_store`; a short tuple leaves its trailing columns null."""
    return [{**defaults, **dict(zip(columns.split(), row))} for row in rows]


def lines(*crawl_records: tuple, first_id: int = 1) -> list[dict]:
    """Build export lines from (repo_id, kind, fetched_at, dict or raw text payload) tuples."""
    return [
        {
            "line_id": line_id,
            "repo_id": repo_id,
            "kind": kind,
            "fetched_at": fetched_at,
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for line_id, (repo_id, kind, fetched_at, payload) in enumerate(
            crawl_records, first_id
        )
    ]


def make_release_body(**releases: dict[str, int]) -> str:
    """Build a successful release query response from download counts by release and asset."""
    nodes = [
        {
            "name": release,
            "releaseAssets": {
                "nodes": [
                    {"name": name, "downloadCount": count}
                    for name, count in assets.items()
                ]
            },
        }
        for release, assets in releases.items()
    ]
    return json.dumps({"data": {"repository": {"releases": {"nodes": nodes}}}})


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file with the table's schema; timestamps may be ISO strings."""
    ts_cols = [field.name for field in SCHEMAS[name] if field.dataType == TIMESTAMP]
    parsed_rows = [
        {
            **row,
            **{col: at(row[col]) for col in ts_cols if isinstance(row.get(col), str)},
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(parsed_rows, to_arrow_schema(SCHEMAS[name])), path
    )


def write_store(folder: Path, **tables: list[dict]) -> str:
    """Write a directory of Parquet table dumps; omitted tables are written empty."""
    for name in DUMPED_TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against a directory of Parquet table dumps."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DUMPED_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference SQL from its sibling ``sql`` module, or None if it has none."""
    package = QUERIES[name].__module__.removesuffix(".queries")
    if importlib.util.find_spec(f"{package}.sql") is None:
        return None
    return getattr(importlib.import_module(f"{package}.sql"), name.upper(), None)


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with nulls first and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table.column(name).to_pylist() for name in columns or table.column_names]
    return sort_rows(zip(*values))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, rounding float keys to tolerate floating-point error."""

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, float(f"{v:.8g}") if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, within floating-point tolerance."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(path_end: str, after_writing: bool = False) -> Iterator[None]:
    """Simulate a job failure during a table's write (leaving a corrupt file) or just after it."""
    original_save = DataFrameWriter.save

    def save_or_fail(writer: DataFrameWriter, folder: str) -> None:
        if not str(Path(folder).parent).endswith(path_end):
            return original_save(writer, folder)
        if after_writing:
            original_save(writer, folder)
        else:
            Path(folder).mkdir(parents=True)
            Path(folder, "part-00000").write_text("cut off on purpose")
        raise Stopped(folder)

    with patch.object(DataFrameWriter, "save", save_or_fail):
        yield


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        is_list = pa.types.is_list(dtype)
        return (
            f"list of {format_type(dtype.value_type)}"
            if is_list
            else str(dtype).partition("[")[0]
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _is_close(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
