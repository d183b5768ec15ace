"""Exact similarity join for texts at edit distance 1 or 2, using deletion variants as join keys.

Two such texts become equal after deleting from each at most the characters at their first and last
mismatch. A text therefore needs keys only for the positions where it diverges from another text,
scanning forward or backward. These positions are few regardless of text length or overlap, and
each key hashes nearly the whole text, so only similar texts become candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_xor, col, expr, levenshtein, nvl, xxhash64

from repotide.operators.expand import spread_out
from repotide.operators.joins import lookup
from repotide.scratch import keep_as_table

MAX_EDIT_DISTANCE = 2


def find_similar_text_pairs(texts: DataFrame) -> DataFrame:
    """Return all pairs ``text_a`` < ``text_b`` of ``text`` values with edit ``distance`` 1 or 2.

    An edit inserts, deletes or replaces one code point. Candidates are verified on the full text.
    """

    def delete_char_sql(text: str, position: str) -> str:
        return f"if({position} = 0, {text}, overlay({text} PLACING '' FROM {position} FOR 1))"

    texts = spread_out(texts.select("text").distinct()).withColumn(
        "id", xxhash64("text")
    )
    # Position 0 means no deletion; first + 1 covers two adjacent inserted characters.
    later_positions = (
        "filter(array_union(lasts, array(first + 1)), place -> place > first)"
    )
    deletion_keys = keep_as_table(
        texts.join(_find_mismatch_positions(texts), "id", "left")
        .selectExpr(
            "text", "nvl(firsts, array()) AS firsts", "nvl(lasts, array()) AS lasts"
        )
        .selectExpr("text", "lasts", "explode(array_append(firsts, 0)) AS first")
        .selectExpr(
            "text", "first", f"explode(array_append({later_positions}, 0)) AS last"
        )
        .selectExpr(
            f"xxhash64({delete_char_sql(delete_char_sql('text', 'last'), 'first')}) AS key",
            "text",
        )
    )
    # Force a sort-merge join: the keys compress so well that Spark could wrongly broadcast them.
    return (
        deletion_keys.toDF("key", "text_a")
        .join(deletion_keys.toDF("key", "text_b").hint("merge"), "key")
        .filter("text_a < text_b")
        .select(
            "text_a",
            "text_b",
            levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter("distance > 0")
        .distinct()
    )


def _find_mismatch_positions(texts: DataFrame) -> DataFrame:
    """Return the positions of each text's first and last mismatches with other texts."""
    chars = (
        texts.selectExpr(
            "id", "stack(2, true, text, false, reverse(text)) AS (forward, text)"
        )
        .selectExpr(
            "id",
            "forward",
            "length(text) AS size",
            "posexplode(regexp_extract_all(text, '(?s).?', 0)) AS (read, letter)",
        )
        .withColumn("step", xxhash64("forward", "read", "letter"))
    )
    prefix_window = Window.partitionBy("id", "forward").orderBy("read")
    prefix_hash = bit_xor("step").over(
        prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes = keep_as_table(
        chars.select(
            "id",
            "forward",
            expr("if(read = size, NULL, if(forward, read + 1, size - read)) AS place"),
            nvl(prefix_hash, col("forward").cast("long")).alias("route"),
            expr("if(read = size, -1, ascii(letter)) AS letter"),
        )
    )
    branch_points = (
        prefixes.groupBy("route")
        .agg(expr("min(letter) < max(letter) AS forks"))
        .filter("forks")
    )
    return (
        lookup(prefixes, branch_points, "route", "left_semi")
        .groupBy("id")
        .agg(
            expr("collect_list(place) FILTER (WHERE forward) AS firsts"),
            expr("collect_list(place) FILTER (WHERE NOT forward) AS lasts"),
        )
    )
