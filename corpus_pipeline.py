"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
but the last preserve their input columns, regardless of column names. Long texts are not truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from repotide.llm import recipe
from repotide.llm.minhash import drop_near_duplicates
from repotide.llm.substrings import remove_repeated_passages
from repotide.scratch import keep_as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    The classifier is trained on the labelled documents in ``sf_dir``. Scores depend only on the
    text, so duplicate rows are kept or dropped together. The threshold is inclusive.
    """
    scored_docs = recipe.add_quality_scores(_wrap_documents(docs), sf_dir)
    return scored_docs.filter(col("score") >= recipe.MIN_QUALITY).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id in each cluster.

    Null and empty texts are never treated as duplicates, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents left empty as a result.

    ``n_chars`` is updated when the text changes. Null and empty texts and rows with a null id pass
    through unchanged. Rows with the same id are not deduplicated against each other.
    """
    metadata = struct("*").withField("text", lit(""))
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", metadata.alias("document"))
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(
        col("document.n_chars")
    )
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    remaining_docs = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    return remaining_docs.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; copies keep their original id.

    Null is treated as a separate source. Null and empty texts have zero weight and are resampled
    with the rest of their source. Duplicate rows all count and are sampled equally often.
    """
    return recipe.build_training_mix(_wrap_documents(docs)).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids as chunks, with their positions in the packed sequences.

    Duplicate rows and rows with a null id are packed normally. A null or empty text produces only
    the end token id. Chunks of equal length are ordered by hash.
    """
    return recipe.pack_training_sequences(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("minhash_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = recipe.table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = keep_as_table(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest the full row in ``document`` to avoid name collisions."""
    return docs.select("doc_id", "text", "source", struct("*").alias("document"))
