"""Test that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from repotide.scratch import keep_as_table
from tests.helpers import rows_of
from tests.llm.corpus import (
    documents,
    encode_text,
    generate_words,
    with_conflicting_columns,
)


def write_corpus(spark, folder, docs_df, labels) -> str:
    docs_df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_words(n, 200), ("a", "b", None)[n % 3]) for n in range(30)]
    # Synthetic low-quality documents.
    low_quality = [
        (n, [f"{word.upper()}$$$" for word in generate_words(n, 90)])
        for n in range(30, 45)
    ]
    duplicates = [clean[0], (50, generate_words(1, 200)), (51, generate_words(2, 195))]
    overlapping = [
        (60, generate_words(60, 150) + generate_words(3, 60), "a"),
        (61, generate_words(4, 70) + generate_words(5, 70), "a"),
    ]
    edge_cases = [
        (70, None),
        (71, ""),
        (72, generate_words(72, 9_000), "a"),
        (None, generate_words(73, 80), "a"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean + low_quality + duplicates + overlapping + edge_cases)
    )
    folder = write_corpus(
        spark, tmp_path, docs_df, [(n, int(n < 30)) for n in range(42)]
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == with_conflicting_columns(documents(spark, [])).dtypes
        docs_df = results[name] = keep_as_table(stage(spark, docs_df, folder))

    def count_doc_ids(stage_name: str) -> Counter:
        return Counter(doc_id for (doc_id,) in rows_of(results[stage_name], "doc_id"))

    assert count_doc_ids("quality_filter") == Counter(
        [*range(30), 0, 50, 51, 60, 61, 72, None]
    )
    assert count_doc_ids("minhash_dedup") == Counter([*range(30), 60, 61, 72, None])
    assert count_doc_ids("substring_dedup") == Counter([*range(30), 60, 72, None])
    trimmed = results["substring_dedup"].filter("doc_id = 60").first()
    assert (trimmed.text.split(), trimmed.n_chars, trimmed.n_words) == (
        generate_words(60, 150),
        len(trimmed.text),
        "mine",
    )
    assert max(count_doc_ids("source_mix").values()) == 2

    mixed_token_counts = Counter()
    packed_token_counts = Counter()
    for doc_id, text in rows_of(results["source_mix"], "doc_id", "text"):
        mixed_token_counts[doc_id] += len(encode_text(text, 0))
    for doc_id, length in rows_of(results["sequence_packing"], "doc_id", "length"):
        packed_token_counts[doc_id] += length
    assert packed_token_counts == mixed_token_counts


def test_handles_empty_corpus(spark, tmp_path):
    folder = write_corpus(spark, tmp_path, documents(spark, []), [])
    assert corpus_pipeline.run(spark, folder).isEmpty()
