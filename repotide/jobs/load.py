"""Upsert crawled records into the stored tables.

Each stored row tracks its source crawl and line, and is only replaced by a record with strictly
higher precedence. Loads are therefore idempotent, and the result does not depend on how the lines
are batched or ordered.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, struct, when

from repotide.operators.joins import (
    should_prefilter,
    duplicate_key_hashes,
    split_by_key_hash,
)
from repotide.operators.ranking import first_per_key
from repotide.scratch import keep
from repotide.session import run_concurrently
from repotide.sources import exports, files
from repotide.sources.schemas import RecordKind
from repotide.sources.store import Store
from repotide.sources.table import MAX_WRITES_PER_SNAPSHOT

# Values of the origin column: a crawled row either replaces a dump row or has a new key.
REPLACED = "replaced"
INSERTED = "inserted"


def initialize_table(store: Store, kind: RecordKind) -> None:
    """Deduplicate a table by key if it is still backed by its dump rather than a snapshot.

    A store scoped to one repository deduplicates only that repository's rows, until enough writes
    have accumulated that the table needs a full snapshot anyway.
    """
    table = store.loaded(kind.name)
    if table.has_snapshot() or not store.has_dump(kind.name):
        return
    order_by = [desc(name) for name in kind.precedence]
    if (
        store.repo_ids is None
        or len(table.current_folders()) + 2 > MAX_WRITES_PER_SNAPSHOT
    ):
        df = table.read()
        if should_prefilter(
            files.get_size_in_bytes(store.spark, store.dump_path(kind.name))
        ):
            candidates_df, unique_df = split_by_key_hash(
                df, kind.key, duplicate_key_hashes(df, kind.key)
            )
            table.replace(
                unique_df.unionByName(first_per_key(candidates_df, kind.key, order_by))
            )
        else:
            table.replace(first_per_key(df, kind.key, order_by))
    else:
        table.upsert(first_per_key(store.own(table.read()), kind.key, order_by))


def load_records(
    store: Store, kind: RecordKind, lines: DataFrame, tag: str | None = None
) -> DataFrame:
    """Upsert the lines of one record kind into its table and quarantine invalid lines.

    Returns all accepted records, whether or not they were upserted, so callers can refresh metrics.
    """
    table = store.loaded(kind.name)
    quarantine = store.line_quarantine(kind.name)
    decoded_df = exports.decode_lines(lines, kind)
    if table.has(tag) and quarantine.has(tag):
        return exports.get_accepted_records(decoded_df, kind)
    materialized_df, _ = run_concurrently(
        store.spark, lambda: keep(decoded_df), lambda: initialize_table(store, kind)
    )
    records_df = exports.get_accepted_records(materialized_df, kind)
    if "repo_id" in kind.key:
        stored_df = store.own(table.read_around(records_df, keys=records_df))
    else:
        # A record keyed only by id may already be stored under another repository.
        stored_df = table.read_around(None, keys=records_df)
    run_concurrently(
        store.spark,
        lambda: table.upsert(
            select_records_to_upsert(stored_df, records_df, kind), tag
        ),
        lambda: quarantine.upsert(exports.get_rejected_lines(materialized_df), tag),
    )
    return records_df


def select_records_to_upsert(
    stored_df: DataFrame, records_df: DataFrame, kind: RecordKind
) -> DataFrame:
    """Return the highest-precedence record per key if it is new or outranks the stored row.

    Adds the ``origin`` column. Only the key, precedence and origin columns of the stored table are
    read, and the result is no larger than the batch.
    """
    join_keys = list(kind.key)
    rank = struct(*kind.precedence)
    deduped_df = first_per_key(
        records_df, join_keys, [desc(name) for name in kind.precedence]
    )
    existing_df = stored_df.select(
        *join_keys, rank.alias("stored_rank"), col("origin").alias("stored_origin")
    )
    existing_df = existing_df.join(
        records_df.select(join_keys).distinct(), join_keys, "left_semi"
    )
    origin = when(col("stored_origin") != INSERTED, REPLACED).otherwise(INSERTED)
    return (
        deduped_df.join(existing_df, join_keys, "left")
        .filter(isnull("stored_rank") | (rank > col("stored_rank")))
        .select(*records_df.columns, origin.alias("origin"))
    )


def get_affected_rows(
    store: Store, kind: RecordKind, records_df: DataFrame
) -> DataFrame:
    """Return the current and previous row versions for the keys of newly loaded records."""
    join_keys = list(kind.key)
    versions_df = store.loaded(kind.name).versions(records_df)
    return versions_df.join(
        records_df.select(join_keys).distinct(), join_keys, "left_semi"
    )
