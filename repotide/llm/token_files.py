"""Binary files of token ids, bit-packed to the smallest width that fits the vocabulary.

Files are little-endian and contain these sections, in order:

================ ===========================================================================
blocks           token ids, least significant bit first; equally sized except for the last
block offsets    int64: the byte offset of each block, then the end of the last one
document ids     int64, ascending
document offsets int64: the token offset of each document, then the end of the last one
footer           int64: token count, tokens per block, bit width, document count, count of
                 documents with a null id (stored first); then the magic bytes ``TOKBITS1``
================ ===========================================================================

The files are listed in ``manifest``, a Parquet table in the same folder. It is written last, so its
presence marks the folder as complete. Any file system supported by ``pyarrow.fs`` can be used.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64, zeroifnull

from repotide.llm.batches import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    map_partitions,
    find_run_offsets,
)
from repotide.llm.subwords import shared_encoder, load_tokenizer_definition
from repotide.operators.expand import spread_out
from repotide.scratch import keep_as_table
from repotide.sources import files

_MAGIC = b"TOKBITS1"
_FOOTER = struct.Struct("<5q8s")
_IDS_PER_READ = 1 << 20
_MANIFEST_SCHEMA = (
    "file string, n_documents long, n_tokens long, first_doc_id long, last_doc_id long"
)

# Document ids, their concatenated token ids, and the token offsets of the documents.
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    ids_per_block: int = 1 << 16,
    ids_per_file: int = 1 << 27,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Returns the manifest, where ``start`` is each file's global token offset. Each task streams one
    range partition to storage and renames a file into place only once it is complete, so task
    retries are safe. Raises ``FileExistsError`` if the folder is not empty.

    A null or empty text is encoded as just ``end_id``. A long text can span blocks, but not files.
    Duplicate rows are all written; texts that share an id are ordered by hash, and null ids sort
    first. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    if files.matching(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    folder = files.qualify_path(spark, folder)
    definition = spark.sparkContext.broadcast(load_tokenizer_definition(tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = shared_encoder(definition.value)
        bit_width = max(encoder.vocabulary_size - 1, end_id, 1).bit_length()
        encoded = (
            (batch["doc_id"], *encoder.encode(batch["text"], end_id))
            for batch in batches
        )
        for file_idx, first_batch in enumerate(encoded):
            name = f"{TaskContext.get().partitionId():08d}-{file_idx:06d}.tokens"
            file_batches = chain([first_batch], encoded)
            yield _write_file(
                folder, name, file_batches, bit_width, ids_per_block, ids_per_file
            )

    sorted_docs = (
        documents.select(col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", xxhash64("text"))
    )
    written_files = keep_as_table(
        map_partitions(sorted_docs, write_partition, _MANIFEST_SCHEMA)
    )
    preceding = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    manifest = written_files.withColumn(
        "start", zeroifnull(F.sum("n_tokens").over(preceding))
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start`` and ``ids`` (uint32 bytes)."""
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{folder}/{entry['file']}") as file:
                for start, stop in pairwise(
                    find_run_offsets(file.bounds[:-1] // _IDS_PER_READ)
                ):
                    offsets = file.bounds[start : stop + 1]
                    yield {
                        "doc_id": file.doc_ids[start:stop],
                        "start": entry["start"] + offsets[:-1],
                        "ids": to_binary_array(
                            file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }

    manifest = spark.read.schema("file string, start long").parquet(
        f"{folder}/manifest"
    )
    return map_partitions(
        spread_out(manifest), read_partition, "doc_id long, start long, ids binary"
    )


class TokenFile:
    """Random-access reader for a token file that loads only the blocks it needs."""

    def __init__(self, path: str):
        fs, fs_path = _resolve_filesystem(path)
        self._file = fs.open_input_file(fs_path)
        footer_offset = max(self._file.size() - _FOOTER.size, 0)
        footer = self._file.read_at(_FOOTER.size, footer_offset)
        if not footer.endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{path} is not a whole token file")
        self.n_tokens, self._block, self.width, n_docs, n_null_ids, _ = _FOOTER.unpack(
            footer
        )
        n_offsets = -(-self.n_tokens // self._block) + 1
        index_size = 8 * (n_offsets + 2 * n_docs + 1)
        index = np.frombuffer(
            self._file.read_at(index_size, footer_offset - index_size), "<i8"
        )
        self._offsets, doc_ids, self.bounds = np.split(
            index, [n_offsets, n_offsets + n_docs]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids from position ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start < stop <= self.n_tokens:
            raise IndexError(f"ids {start} to {stop} are not among {self.n_tokens}")
        first_block = start // self._block
        offsets = self._offsets[first_block : (stop - 1) // self._block + 2]
        content = memoryview(self._file.read_at(offsets[-1] - offsets[0], offsets[0]))
        blocks = [content[a:b] for a, b in pairwise(offsets - offsets[0])]
        ids = np.concatenate(
            [unpack_bits(block, self.width, self._block) for block in blocks]
        )
        return ids[start - first_block * self._block : stop - first_block * self._block]

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with the given ``doc_id``."""
        n_null_ids = self.doc_ids.null_count
        doc_idx = n_null_ids + np.searchsorted(
            self.doc_ids[n_null_ids:].to_numpy(), doc_id
        )
        if self.doc_ids[doc_idx : doc_idx + 1].to_pylist() != [doc_id]:
            raise KeyError(doc_id)
        return self.ids(self.bounds[doc_idx], self.bounds[doc_idx + 1])


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids into ``bit_width`` bits each; 64 ids fill exactly ``bit_width`` 64-bit words."""
    lanes = np.pad(ids, (0, -len(ids) % 64)).reshape(-1, 64).T.astype("<u8", order="C")
    words = np.zeros((bit_width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bit_width, 64)
        words[word] |= values << shift
        if shift + bit_width > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()[: -(-len(ids) * bit_width // 8)]


def unpack_bits(content: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids written by :func:`pack_bits`, zero-padding past the end."""
    words = np.zeros((-(-count // 64), bit_width), "<u8")
    words.ravel().view(np.uint8)[: len(content)] = np.frombuffer(content, np.uint8)
    lanes = np.empty((64, len(words)), "<u8")
    for lane in range(64):
        word, shift = divmod(lane * bit_width, 64)
        lanes[lane] = words[:, word] >> shift
        if shift + bit_width > 64:
            lanes[lane] |= words[:, word + 1] << (64 - shift)
    return (lanes & (1 << bit_width) - 1).T.astype("<u4", order="C").ravel()[:count]


def _write_file(
    folder: str,
    name: str,
    batches: Iterator[_EncodedBatch],
    bit_width: int,
    block: int,
    limit: int,
) -> Columns:
    """Write batches until the file reaches ``limit`` tokens, and return its manifest row."""
    fs, fs_path = _resolve_filesystem(folder)
    fs.create_dir(fs_path)
    temp_path = f"{fs_path}/.{uuid.uuid4().hex}"
    doc_id_chunks = []
    lengths = []
    block_offsets = [0]
    pending = np.zeros(0, np.uint32)
    with fs.open_output_stream(temp_path) as stream:

        def write_blocks(ids: np.ndarray) -> None:
            for start in range(0, len(ids), block):
                size = stream.write(pack_bits(ids[start : start + block], bit_width))
                block_offsets.append(block_offsets[-1] + size)

        n_tokens = 0
        for doc_ids, ids, doc_offsets in batches:
            # Copy the document ids, since a slice would keep the batch's texts in memory.
            doc_id_chunks.append(pa.concat_arrays([doc_ids]))
            lengths.append(np.diff(doc_offsets))
            pending = np.concatenate([pending, ids])
            full_blocks, pending = np.split(pending, [len(pending) // block * block])
            write_blocks(full_blocks)
            n_tokens += len(ids)
            if n_tokens >= limit:
                break
        write_blocks(pending)
        doc_ids = pa.concat_arrays(doc_id_chunks)
        index = [
            block_offsets,
            doc_ids.fill_null(0).to_numpy(),
            lengths_to_offsets(np.concatenate(lengths)),
        ]
        stream.write(np.concatenate(index).astype("<i8").tobytes())
        stream.write(
            _FOOTER.pack(
                n_tokens, block, bit_width, len(doc_ids), doc_ids.null_count, _MAGIC
            )
        )
    fs.move(temp_path, f"{fs_path}/{name}")
    return {
        "file": [name],
        "n_documents": [len(doc_ids)],
        "n_tokens": [n_tokens],
        "first_doc_id": doc_ids[:1],
        "last_doc_id": doc_ids[-1:],
    }


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system for ``path`` and the path within it.

    Hadoop formats local paths as ``file:`` plus the unescaped path, which is not a valid URI, so
    the prefix is stripped.
    """
    return pyarrow.fs.FileSystem.from_uri(path.removeprefix("file:"))
