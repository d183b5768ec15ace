"""Tests that key-hash prefiltering of large tables shuffles only potentially affected rows."""

from itertools import product

import pytest

from repotide.jobs import load, sql
from repotide.operators import joins
from repotide.operators.joins import key_hashes, split_by_key_hash
from repotide.sources.schemas import KINDS, LONG, STRING, build_struct
from repotide.sources.store import Store
from repotide.sources.table import REMOVED, Table
from tests.helpers import assert_results_equal, sort_rows, rows_of, run_sql, settings


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(joins, "MIN_SIEVED_BYTES", 0)


@pytest.mark.parametrize(("words", "most_passed"), [(2**18, 1_010), (1, 10_000)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS k")
    keys_df = df.filter("zeroifnull(k) % 10 = 0")
    candidate_rows, excluded_rows = map(
        rows_of, split_by_key_hash(df, ["k"], key_hashes(keys_df, ["k"]))
    )
    assert (
        set(rows_of(keys_df)) <= set(candidate_rows)
        and len(candidate_rows) <= most_passed
    )
    assert sort_rows(candidate_rows + excluded_rows) == rows_of(df)


def test_unchanged_rows_are_read_without_a_shuffle(spark, tmp_path, capsys):
    table = Table(spark, str(tmp_path), build_struct(k=LONG, v=STRING), ["k"])
    table.replace(
        spark.createDataFrame(list(product([None, 1, 2, 3], "a")), table.schema)
    )
    updates_df = spark.createDataFrame(
        list(product([None, 2, 3, 4], "b")), table.schema
    )
    table.upsert(updates_df.selectExpr("*", f"k <=> 3 AS {REMOVED}"))
    assert rows_of(table.read()) == [(None, "b"), (1, "a"), (2, "b"), (4, "b")]

    keys_df = spark.createDataFrame([(1,), (2,)], "k int")
    assert rows_of(table.read_around(None, keys_df).filter("k < 4")) == [
        (1, "a"),
        (2, "b"),
    ]
    assert rows_of(table.versions(keys_df).filter("v = 'a'"), "k") == [(1,), (2,)]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.read().explain()
    assert "Exchange" not in capsys.readouterr().out.partition("FileScan")[0]


@pytest.mark.parametrize(
    ("name", "expected_sql"),
    [("commits", sql.LOAD_COMMITS), ("pull_requests", sql.LOAD_PULL_REQUESTS)],
    ids=["commits", "pull_requests"],
)
def test_prefiltered_loads_match_reference_sql(
    spark, tmp_path, awkward, name, expected_sql
):
    store = Store(spark, tmp_path, dumps=awkward)
    for batch_filter in ("line_id > 300", "line_id <= 350"):
        load.load_records(
            store, KINDS[name], store["activity_exports"].filter(batch_filter)
        )
    loaded_df = store.loaded(name).read().drop("fetched_at", "line_id")
    assert_results_equal(loaded_df, run_sql(awkward, expected_sql))
