"""Queries that run the training-data operators and return results verifiable row by row.

The input folder contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nvl,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from repotide.llm import recipe
from repotide.llm.curve_search import nearest_neighbours
from repotide.llm.language_model import score_documents
from repotide.llm.licenses import scan_licenses
from repotide.llm.minhash import find_near_duplicates
from repotide.llm.neighbour_descent import find_embedding_duplicates
from repotide.llm.substrings import remove_repeated_passages
from repotide.llm.token_files import read_token_files, write_token_files
from repotide.scratch import new_scratch_path


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the documents."""
    return score_documents(
        recipe.table(spark, folder, "documents"), recipe.fold(10) == 0
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(recipe.table(spark, folder, "documents"), output_path, end_id=2)
    return read_token_files(spark, output_path).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats.

    Duplicate input rows are reported separately, each with its own contribution.
    """
    documents = recipe.table(spark, folder, "documents").select(
        "doc_id", "source", "text", monotonically_increasing_id().alias("row")
    )
    return (
        recipe.build_training_mix(documents, keep_omitted=True)
        .groupBy("row", "doc_id", "size", "source_size", "target", "source")
        .agg(count("copy").alias("copies"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score from a model trained on 75% of the labels."""
    return recipe.add_quality_scores(
        recipe.table(spark, folder, "documents"), folder
    ).select(
        "doc_id",
        recipe.is_label_held_out().alias("held_out"),
        "score",
        (col("score") >= recipe.MIN_QUALITY).cast("int").alias("predicted"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's strictest licence, all detected licences and matching sentence ids."""
    return scan_licenses(recipe.table(spark, folder, "documents")).select(
        "doc_id",
        "license",
        "license_category",
        array_join(sort_array(array_distinct("license_matches.license")), " ").alias(
            "all_licenses"
        ),
        size("license_matches").cast("long").alias("n_matches"),
        array_join("license_sentences.id", " ").alias("sentence_ids"),
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.9."""
    return find_embedding_duplicates(
        recipe.table(spark, folder, "embeddings"), threshold=0.9
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return recipe.pack_training_sequences(
        recipe.table(spark, folder, "documents")
    ).drop("ids")


def neighbour_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = recipe.table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), count=20
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text hash."""
    documents = recipe.table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents, window=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(_normalise_whitespace("text"), 256).alias("kept_sha256"),
    )


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by 5-word shingles at Jaccard similarity >= 0.75."""
    return find_near_duplicates(
        recipe.table(spark, folder, "documents"), percent=75, shingle_words=5
    )


def _normalise_whitespace(col_name: str) -> Column:
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return trim(regexp_replace(nvl(col_name, lit("")), whitespace_pattern, " "))
