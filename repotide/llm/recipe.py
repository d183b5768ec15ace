"""Training corpus settings and helpers, shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from repotide.llm.mixing import round_robin_weights, mix_sources
from repotide.llm.packing import pack_documents
from repotide.llm.quality import fit_quality_model, score_quality

MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_REPETITION = 2
SEQUENCE_LENGTH = 1_024
MAX_PADDING = 0.01
END_ID = 0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(n_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id, so other tools can reproduce it."""
    return crc32(col("doc_id").cast("string")) % n_folds


def is_label_held_out() -> Column:
    """Return whether a document's label is held out for evaluating the classifier."""
    return fold(4) == 2


def add_quality_scores(documents: DataFrame, folder: str) -> DataFrame:
    """Add a quality ``score`` using a model trained on the labelled documents in ``folder``."""
    examples, labels = (
        table(documents.sparkSession, folder, t) for t in ("documents", "labels")
    )
    return score_quality(
        documents, fit_quality_model(examples, labels.filter(~is_label_held_out()))
    )


def build_training_mix(documents: DataFrame, keep_omitted: bool = False) -> DataFrame:
    """Resample documents by source weight, returning one row per copy in the training mix."""
    weights = round_robin_weights(SOURCE_WEIGHTS)
    return mix_sources(
        documents, weights, MIX_VOLUME, MAX_REPETITION, keep_omitted=keep_omitted
    )


def pack_training_sequences(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents into training sequences, adding a checksum to each chunk."""
    return pack_documents(
        documents, SEQUENCE_LENGTH, END_ID, max_padding=MAX_PADDING
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
