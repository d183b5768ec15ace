"""Helpers for transformations whose output is far larger than their input.

Spark sizes tasks by their input, so it would run these transformations with too little parallelism.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from repotide.session import SHUFFLE_PARTITIONS_KEY

_COPIES_PER_CHUNK = 4_096


def spread_out(
    rows: DataFrame, keys: Sequence[str] = (), at_least: int = 1
) -> DataFrame:
    """Repartition rows across all shuffle partitions, which adaptive execution will not coalesce.

    Rows are hash-partitioned by ``keys``, or by all columns by default. ``at_least`` sets the
    minimum partition count, even if the session is configured with fewer.
    """
    num_partitions = max(
        int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)), at_least
    )
    return rows.repartition(num_partitions, *(keys or rows.columns))


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its positive ``count_col`` value, adding a zero-based ``copy`` index.

    Rows are exploded in chunks, so a large count causes neither a huge array nor a straggler task.
    """
    chunks = f"explode(sequence(0, {count_col} - 1, {_COPIES_PER_CHUNK})) AS _from"
    copies = f"explode(sequence(_from, least({count_col}, _from + {_COPIES_PER_CHUNK}) - 1)) AS copy"
    return spread_out(rows.selectExpr("*", chunks)).selectExpr(
        "* EXCEPT (_from)", copies
    )
