"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
import zlib
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from repotide.llm.subwords import load_tokenizer_definition

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  Words\n",
    "Ärger ÄRGER ärger İ ß",
    "no break  here　\nand\x85 \x1f there\x00too",
    "日本語 😀😀 <|endoftext|> it's   they'll\n\n\n'd",
    "x" * 300 + " " + "x" * 299 + "y",
]

# Column names the operators use themselves, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "row key id size copy score rate seed target source_size checksum runs spans rewritten n_words"
    " n_removed removed count start length piece ids group root load document label kept license"
).split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words; different seeds rarely share a run of consecutive words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru ta vi so pe du".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text or word list, optional source) tuples."""
    records = []
    for doc_id, text, *source in rows:
        text = " ".join(text) if isinstance(text, list) else text
        n_chars = None if text is None else len(text)
        records.append((doc_id, text, None, *(source or ["web"]), n_chars))
    schema = pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )
    return spark.createDataFrame(table).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]})


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    schema = pa.schema({"vec_id": "int64", "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(
        spark.createDataFrame(table).coalesce(3)
    ).withColumn("vector", lit(1))


def run_reference_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        return pa.table(connection.sql(sql))


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(load_tokenizer_definition())


def encode_text(text: str | None, end_id: int) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def checksum(token_ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components, edges = {node: node for node in nodes}, list(edges)
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    return components
