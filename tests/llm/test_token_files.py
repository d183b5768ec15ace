"""Token IDs round-trip through token files and match the tokenizer's output."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from repotide.llm import queries
from repotide.llm.token_files import (
    TokenFile,
    pack_bits,
    read_token_files,
    unpack_bits,
    write_token_files,
)
from tests.helpers import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    checksum,
    documents,
    encode_text,
    generate_words,
    unpack_token_ids,
    with_conflicting_columns,
)


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 31, 32])
def test_bit_packing_round_trips_at_exact_width(width):
    for count in (0, 1, 63, 64, 200):
        ids = (
            np.random.default_rng(count)
            .integers(1 << width, size=count)
            .astype(np.uint32)
        )
        packed = pack_bits(ids, width)
        expected = sum(int(value) << width * index for index, value in enumerate(ids))
        assert packed == expected.to_bytes(-(-count * width // 8), "little")
        assert unpack_bits(packed, width, count).tolist() == ids.tolist()


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    long_text = " ".join(generate_words(0, 30_000))
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
        (2**62, long_text),
    ]
    output_dir = str(tmp_path / "with space")
    reversed_df = with_conflicting_columns(documents(spark, rows[::-1]))
    manifest_df = write_token_files(
        reversed_df, output_dir, end_id=2, ids_per_block=1_000
    )

    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, encode_text(text, 2)) for doc_id, text in rows]
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual] == expected
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([len(ids) for _, ids in expected])[:-1],
    ]

    with TokenFile(
        f"{output_dir}/{max(rows_of(manifest_df, 'file'))[0]}"
    ) as token_file:
        assert token_file.width == 16
        assert token_file.document(2**62).tolist() == expected[-1][1]
        end = token_file.n_tokens
        assert (
            token_file.ids(end - 2_500, end - 7).tolist() == expected[-1][1][-2_500:-7]
        )
        with pytest.raises(KeyError):
            token_file.document(99)
    with pytest.raises(FileExistsError):
        write_token_files(reversed_df, output_dir, end_id=2)


def test_task_rolls_over_to_new_file_at_token_limit(spark, tmp_path):
    text = " ".join(generate_words(1, 50) * 300)
    documents_df = documents(spark, [(doc_id, text) for doc_id in range(60)])
    manifest_df = write_token_files(
        documents_df, str(tmp_path), end_id=70_000, ids_per_file=1_000
    )
    files = [name for (name,) in rows_of(manifest_df, "file")]
    assert any(name.endswith("-000001.tokens") for name in files)
    ids = encode_text(text, 70_000)
    result_df = read_token_files(spark, str(tmp_path)).selectExpr(
        "doc_id", "start", "crc32(ids)"
    )
    assert rows_of(result_df) == [
        (doc_id, doc_id * len(ids), checksum(ids)) for doc_id in range(60)
    ]
    total_bytes = sum((tmp_path / name).stat().st_size for name in files)
    assert total_bytes == pytest.approx(60 * len(ids) * 17 / 8, rel=0.001)


def test_rejects_truncated_file(tmp_path):
    (tmp_path / "broken").write_bytes(b"made up")
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFile(str(tmp_path / "broken"))


def test_empty_table_round_trips(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path), end_id=2).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_token_files_query_matches_tokenizer_on_sample(spark, sample):
    expected, offset = [], 0
    for doc_id, text in rows_of(
        pq.read_table(f"{sample}/documents.parquet"), "doc_id", "text"
    ):
        ids = encode_text(text, 2)
        expected.append((doc_id, offset, len(ids), checksum(ids)))
        offset += len(ids)
    assert rows_of(queries.token_files(spark, sample)) == expected
