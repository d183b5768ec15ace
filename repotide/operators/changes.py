"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return changed keys, with the non-key columns of ``old`` as before and after structs.

    The struct ``old`` is null for an inserted row and ``new`` is null for a deleted one.
    """
    value_struct = struct(*[name for name in old.columns if name not in keys])
    key_struct = struct(*keys).alias("key")
    # Wrapping the key columns in a struct makes the join null-safe.
    before, after = (df.select(key_struct, value_struct) for df in (old, new))
    joined = before.toDF("key", "old").join(after.toDF("key", "new"), "key", "full")
    return joined.filter("old IS DISTINCT FROM new").select("key.*", "old", "new")
