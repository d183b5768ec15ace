"""Round-trip tests for tables stored in SQLite files."""

import sqlite3
from contextlib import closing
from datetime import datetime

import pytest

from repotide import cli
from repotide.sources import sqlite
from repotide.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.helpers import assert_results_equal, at, make_records, rows_of


def write_database(path, **tables: list[dict]) -> str:
    def to_sqlite_value(value):
        return value.isoformat() if isinstance(value, datetime) else value

    with closing(sqlite3.connect(path)) as connection, connection:
        for name, rows in tables.items():
            columns = list(rows[0])
            connection.execute(
                f"CREATE TABLE {name} ({', '.join(f'[{c}]' for c in columns)})"
            )
            connection.executemany(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(columns))})",
                [list(map(to_sqlite_value, row.values())) for row in rows],
            )
            connection.execute(f"UPDATE {name} SET rowid = -rowid * rowid * 1000003")
    return str(path)


def test_partitioned_import_preserves_all_rows(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(sqlite, "ROWS_PER_SLICE", 100)
    db_path = write_database(tmp_path / "crawl ?.db", **generate_edge_case_tables())
    cli.main(["import", "--store", str(tmp_path / "store"), db_path])
    imported = Store(spark, tmp_path / "store")
    original = Store(spark, awkward)
    assert imported["contributors"].isEmpty()
    for name in set(original) - {"activity_exports", "api_responses"}:
        assert_results_equal(imported[name], original[name])


def test_row_ids_are_not_scanned_on_driver(spark, tmp_path, monkeypatch):
    db_path = write_database(
        tmp_path / "users.db", users=make_records("id", (1,), (2,), (3,))
    )
    statements, original_connect = [], sqlite3.connect

    def connect_with_tracing(*args, **kwargs):
        connection = original_connect(*args, **kwargs)
        connection.set_trace_callback(statements.append)
        return connection

    monkeypatch.setattr(sqlite3, "connect", connect_with_tracing)
    monkeypatch.setattr(sqlite, "ROWS_PER_SLICE", 2)
    assert rows_of(sqlite.read_sqlite(spark, [db_path], "users"), "id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert not any("rowid" in statement for statement in statements)


def test_per_repository_databases_are_read_as_one_table(spark, tmp_path):
    db_paths = [
        write_database(
            tmp_path / f"{repo_id}.db",
            repos=make_records("id", (repo_id,)),
            stars=make_records("user repo starred_at", (5, repo_id, "unknown")),
            assets=make_records(
                "asset_name fetched_at", ("a.zip", "2024-01-01T10:00:00Z")
            ),
        )
        for repo_id in (1, 2)
    ]
    assert rows_of(sqlite.read_sqlite(spark, db_paths, "stars")) == [
        (1, 5, None),
        (2, 5, None),
    ]
    assert rows_of(
        sqlite.read_sqlite(spark, db_paths, "assets"), "repo_id", "fetched_at"
    ) == [(repo_id, at("2024-01-01T10:00")) for repo_id in (1, 2)]


def test_rejects_assets_without_repo_id_in_multi_repository_database(spark, tmp_path):
    tables = {
        "repos": make_records("id", (1,), (2,)),
        "assets": make_records("id", (1,)),
    }
    with pytest.raises(ValueError, match="exactly one repository"):
        sqlite.read_sqlite(
            spark, [write_database(tmp_path / "two.db", **tables)], "assets"
        )
