"""Result tables and materialized views, updated incrementally per group from a stream."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from repotide.operators.changes import diff_rows
from repotide.operators.joins import lookup
from repotide.scratch import keep_as_table
from repotide.session import SHUFFLE_PARTITIONS_KEY, ROCKSDB_STATE_STORE_SETTINGS
from repotide.sources.table import Table

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A result table and the stream writer that maintains it."""

    table: Table
    writer: DataStreamWriter

    def start(self, state_partitions: int | None = None) -> StreamingQuery:
        """Start the query, using the RocksDB state store unless the session configures another.

        The state partition count is fixed on first start, and adaptive query execution never
        coalesces or splits state partitions. It defaults to the session's shuffle partition count.
        """
        conf = self.table.spark.conf
        with _QUERY_START_LOCK:
            original_conf = {
                name: conf.get(name, None)
                for name in (SHUFFLE_PARTITIONS_KEY, *ROCKSDB_STATE_STORE_SETTINGS)
            }
            conf.set(
                SHUFFLE_PARTITIONS_KEY,
                state_partitions or conf.get(SHUFFLE_PARTITIONS_KEY),
            )
            for name, value in ROCKSDB_STATE_STORE_SETTINGS.items():
                conf.set(name, original_conf[name] or value)
            try:
                return self.writer.start()
            finally:
                for name, value in original_conf.items():
                    if value is None:
                        conf.unset(name)
                    else:
                        conf.set(name, value)

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all input received since the last run, stop the query, and read the table."""
        self.writer.trigger(availableNow=True)
        query = self.start(state_partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()


def create_live_table(
    stream: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> LiveTable:
    """Create a live table that calls ``process_batch`` with each batch and a retry-stable tag."""

    def process_with_tag(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also changes the query ID, so tags stay unique.
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        process_batch(batch, f"batch-{batch_id}-{query_id}")

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{table.path}/_progress")
        .foreachBatch(process_with_tag)
    )
    return LiveTable(table, writer)


@dataclass(frozen=True)
class MaterializedView:
    """A table derived from facts by ``compute``, where each group depends only on its own facts.

    A refresh recomputes whole groups and writes only the changed rows, so it is idempotent and
    safe to retry after a failure.
    """

    table: Table
    compute: Callable[[DataFrame], DataFrame]

    def start(self, facts: DataFrame) -> None:
        """Compute the full table if it does not exist yet."""
        if not self.table.exists():
            self.table.replace(self.compute(facts))

    def refresh(
        self,
        fact_table: Table,
        changed_rows: DataFrame,
        prepare_facts: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Recompute the groups in ``changed_rows`` from the output of ``prepare_facts``."""
        if not self.table.exists():
            self.start(prepare_facts(fact_table.read()))
            return
        groups = changed_rows.select(*self.table.group).distinct()
        affected_facts = lookup(
            prepare_facts(fact_table.read_around(changed_rows)),
            groups,
            groups.columns,
            "left_semi",
        )
        existing = self.table.read(changed_rows)
        recomputed = self.compute(affected_facts)
        self.table.apply(diff_rows(existing, recomputed, self.table.key))


def maintain_aggregate_view(
    updates: DataFrame, fact_table: Table, view: MaterializedView
) -> LiveTable:
    """Upsert a streaming aggregate into ``fact_table`` and maintain a view over it.

    Update mode allows only one aggregation and no window functions. The state store therefore
    pre-aggregates the input, and cross-row calculations run on the much smaller fact table.
    """

    def process_batch(batch: DataFrame, tag: str) -> None:
        # Upserting totals is idempotent. A retry must rerun the write, or no state is committed.
        fact_table.upsert(batch)
        view.refresh(fact_table, fact_table.last_written())

    return create_live_table(updates, view.table, process_batch, "update")


def maintain_incremental_table(
    stream: DataFrame,
    table: Table,
    merge_batch: Callable[[DataFrame, DataFrame], DataFrame],
    view: MaterializedView | None = None,
) -> LiveTable:
    """Maintain a table from its existing rows and each new batch, and refresh an optional view.

    ``merge_batch`` takes the affected groups' existing rows and a batch, and returns their updated
    rows. It is not idempotent, so the batch tag prevents double counting on retry.
    """

    def process_batch(batch: DataFrame, tag: str) -> None:
        incoming = keep_as_table(batch)
        existing = table.read(incoming)
        table.apply(
            diff_rows(existing, merge_batch(existing, incoming), table.key), tag
        )
        if view:
            view.refresh(table, incoming)

    return create_live_table(
        stream, view.table if view else table, process_batch, "update"
    )
