"""Tests for output tables, the store, and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from repotide.scratch import new_scratch_path, get_shared_checkpoint_dir
from repotide.sources import files
from repotide.sources import table as table_module
from repotide.sources.schemas import LONG, STRING, build_struct
from repotide.sources.store import MissingTableError, Store
from repotide.sources.table import REMOVED, Table, list_superseded_folders
from tests.helpers import make_records, rows_of, write_table

SCHEMA = build_struct(k=LONG, v=STRING)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


@pytest.fixture
def log(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA, ["k"])


def test_unwritten_table_reads_as_empty(log):
    assert not log.exists()
    assert log.read().schema == SCHEMA
    assert log.read().isEmpty()


def test_tagged_write_is_idempotent(log, frame):
    for tag in ("first", "first", "second", None):
        log.append(frame((1, "a")), tag)
    assert rows_of(log.read()) == [(1, "a")] * 3


def test_upsert_keeps_latest_row_per_key_including_null_keys(keyed, frame):
    keyed.upsert(frame((1, "a"), (2, "a"), (3, "a"), (None, "a")))
    initial_df = keyed.read()
    keyed.upsert(
        frame((2, "b"), (3, "b"), (None, "b")).selectExpr("*", f"k <=> 3 AS {REMOVED}")
    )
    keyed.upsert(frame((2, None), (4, "c")))
    assert rows_of(keyed.read()) == [(None, "b"), (1, "a"), (2, None), (4, "c")]
    assert rows_of(keyed.last_written()) == [(2, None), (4, "c")]
    assert rows_of(keyed.versions().filter("k = 2"), "v") == [(None,), ("a",), ("b",)]
    assert rows_of(initial_df, "v") == [("a",)] * 4


def test_upserts_are_compacted_into_snapshot(spark, keyed, frame, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_WRITES_PER_SNAPSHOT", 2)
    for i in range(4):
        keyed.upsert(frame((0, f"v{i}"), (i + 1, "new")))
    assert rows_of(keyed.read()) == [(0, "v3"), *[(k, "new") for k in range(1, 5)]]
    assert rows_of(keyed.versions().filter("k = 0"), "v") == [("v2",), ("v3",)]
    assert len(keyed.current_folders()) == 2
    assert len(list_superseded_folders(spark, keyed.path)) == 3


def test_appends_are_compacted_into_snapshot(log, frame, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_WRITES_PER_SNAPSHOT", 2)
    for batch_id in (0, 1, 2, 3, 0):
        log.append(frame((batch_id, "a")), f"batch-{batch_id}")
    assert rows_of(log.read(), "k") == [(0,), (1,), (2,), (3,)]
    assert len(log.current_folders()) == 2


@pytest.mark.parametrize("versions", [50, 5_000])
def test_write_cost_is_independent_of_version_count(keyed, frame, tmp_path, versions):
    for version in range(1, versions + 1):
        (tmp_path / f"{version:08d}.snapshot").mkdir()
        (tmp_path / f"{version:08d}.snapshot" / "_SUCCESS").touch()
    keyed.replace(frame((1, "a")))
    with (
        patch.object(
            files, "matching", side_effect=AssertionError("listed the folder")
        ),
        patch.object(files, "exists", wraps=files.exists) as exists_spy,
    ):
        keyed.upsert(frame((1, "b")), "batch")
        assert rows_of(keyed.read()) == [(1, "b")]
    assert exists_spy.call_count == 5
    assert keyed.version() == versions + 2
    assert (tmp_path / "_recent").stat().st_size < 3_000


def test_reading_groups_prunes_other_buckets(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "BYTES_PER_BUCKET", 100)
    table = Table(spark, str(tmp_path), SCHEMA, key=["k"], group=["k"])
    table.replace(frame(*[(k, "a") for k in range(100)]))
    table.replace(table.read())
    table.upsert(frame((7, "b"), (9, "b")))
    matching_df = spark.read.parquet(table.current_folders()[0]).filter("k IN (7, 8)")
    required_buckets = {
        f"_bucket={bucket}" for (bucket,) in rows_of(matching_df, "_bucket")
    }
    pruned_files = [
        path
        for path in tmp_path.glob("*/*/part-*")
        if path.parent.name not in required_buckets
    ]
    for path in pruned_files:
        path.write_text("corrupted on purpose, so that reading it would fail")
    assert len(pruned_files) > 5
    assert rows_of(table.read(frame((7, None), (8, None)))) == [(7, "b"), (8, "a")]


def test_failed_write_is_not_visible_and_no_files_are_deleted(log, frame, tmp_path):
    log.replace(frame((1, "old")))
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(PySparkException):
        log.replace(log.read().selectExpr("k", "string(raise_error('stopped')) AS v"))
    assert rows_of(log.read()) == [(1, "old")]
    log.replace(log.read().selectExpr("k + 1 AS k", "v"))
    assert rows_of(log.read()) == [(2, "old")]
    assert files_before < set(tmp_path.rglob("*"))


def test_rejects_unsupported_write_modes_and_invalid_tags(log, keyed, frame):
    with pytest.raises(ValueError, match="no key"):
        log.upsert(frame((1, "a")))
    with pytest.raises(ValueError, match="has a key"):
        keyed.append(frame((1, "a")))
    with pytest.raises(ValueError, match="tag"):
        log.append(frame((1, "a")), "../elsewhere")


def test_loaded_table_takes_precedence_over_dump(spark, tmp_path):
    write_table(
        tmp_path / "users.parquet", "users", make_records("id login", (1, "dumped"))
    )
    store = Store(spark, tmp_path)
    assert list(store) == ["users"]
    assert rows_of(store["users"]) == [(1, "dumped", None)]
    store.loaded("users").replace(store["users"].replace("dumped", "loaded"))
    assert rows_of(store["users"]) == [(1, "loaded", None)]
    with pytest.raises(MissingTableError, match="stars, issues"):
        store.require("users", "stars", "issues")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path
    assert Path(first_path).parent == Path(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
