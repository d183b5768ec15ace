"""Test per-source targets against an iterative reference, and resampling to meet those targets."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from repotide.llm import queries
from repotide.llm.mixing import round_robin_weights, mix_sources, named_weights
from tests.helpers import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def compute_expected_allocations(sizes: dict) -> dict:
    """Allocate 150% of the total size by cyclic weights 3, 1, 2, capping each source at 2x."""
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {
        name: (3, 1, 2)[index % 3] for index, name in enumerate(sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in weights
            if scale * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in weights.items()}
        capped |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


def test_handles_edge_case_rows_and_sources(spark):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + n, " ".join(generate_words(n, 30)), ("Z", "é", None, "")[n % 4])
        for n in range(40)
    ]
    rows += [(200, None, "void"), (None, "no id", "Z")]
    rows += [(300, " ".join(generate_words(0, 900)), "big")] * 2
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_allocations(sizes)

    def run_mix(df):
        return mix_sources(
            df, round_robin_weights([3, 1, 2]), 1.5, 2, keep_omitted=True
        )

    result_df = run_mix(with_conflicting_columns(documents(spark, rows)))
    output_rows = result_df.collect()
    assert {row.source: row.target for row in output_rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in output_rows} == sizes
    assert {(row.rate, row.key, row["a.b"]) for row in output_rows} == {("mine",) * 3}
    copy_counts = Counter(row.doc_id for row in output_rows if row["copy"] is not None)
    for (doc_id, _, source), input_count in Counter(rows).items():
        rate = targets[source] / max(sizes[source], 1)
        assert abs(copy_counts[doc_id] / input_count - rate) < 1
    rerun_df = run_mix(documents(spark, rows[::-1], partitions=1))
    assert rows_of(rerun_df, "doc_id", "copy") == rows_of(result_df, "doc_id", "copy")


def test_extra_copy_probability_matches_fractional_sampling_rate(spark):
    docs_df = spark.range(30_000).selectExpr("id AS doc_id", "string(id % 3) AS source")
    weights = named_weights({"0": 2.7, "1": 0.3})
    counts_df = (
        mix_sources(docs_df, weights, size=lit(1), seeds=[5])
        .groupBy("source", "copy")
        .count()
    )
    counts = {(source, copy): count for source, copy, count in counts_df.collect()}
    expected = {("0", 0): 10_000, ("0", 1): 10_000, ("0", 2): 7_000, ("1", 0): 3_000}
    assert counts == pytest.approx(expected, abs=150)


def test_duplicate_rows_are_reported_separately(spark, tmp_path):
    rows = (
        [(1, "ka lo mi", "a")] * 3
        + [(None, "ne ru", "a")] * 2
        + [(2, generate_words(0, 26), "b")]
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.source_mix(spark, str(tmp_path)).filter("source = 'a'")
    assert Counter(rows_of(report_df, "doc_id", "size", "taken")) == {
        (1, 3, 6): 3,
        (None, 2, 4): 2,
    }


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), round_robin_weights([1])).isEmpty()


def test_sample_meets_targets_without_python_udfs(spark, sample):
    result_df = queries.source_mix(spark, sample)
    sizes, sampled_sizes = Counter(), Counter()
    for row in result_df.collect():
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(compute_expected_allocations(sizes), rel=0.05)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
