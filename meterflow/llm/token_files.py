"""Read and write a tokenised corpus as binary files of patched frame-of-reference (PFOR) blocks.

A corpus directory contains ``tokens/*.pfor`` and a Parquet ``manifest`` that lists the files in
order. Each task attempt writes its own files, and only successful attempts commit them to the
manifest, so readers never open partial output from a lost executor. File layout (little-endian):

    blocks | start of each block and end of the last, i64 | doc_id i64, has_id u8, n_tokens i64 per
    document | block count i64 | document count i64 | "PFORTOK1"
"""

import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, shiftright, xxhash64

from meterflow.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    slice_by_size,
    slice_texts_by_size,
)
from meterflow.llm.pfor import BLOCK_SIZE, decode, encode
from meterflow.llm.shipping import broadcast_with_code
from meterflow.llm.tokenizing import TOKEN_DTYPE, Encoder
from meterflow.operators.offsets import with_offset

TARGET_FILE_BYTES = 256 * 2**20

_MAGIC = b"PFORTOK1"
_TRAILER_FORMAT = "<qq8s"
_TRAILER_SIZE = struct.calcsize(_TRAILER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_MANIFEST_DDL = (
    "task bigint, number bigint, file string, n_docs bigint, n_tokens bigint"
)
_TEXT_BYTES_PER_BATCH = 2**21
_TOKENS_PER_BATCH = 2**18


class TokenFile:
    """Random-access reader for an open token file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - _TRAILER_SIZE
        n_blocks, n_docs, magic = struct.unpack(
            _TRAILER_FORMAT, source.read_at(_TRAILER_SIZE, trailer_offset)
        )
        if magic != _MAGIC:
            raise ValueError("This is not a complete token file.")
        index_size = 8 * (n_blocks + 1)
        table_size = n_docs * _DOCUMENT_DTYPE.itemsize
        footer = source.read_at(
            index_size + table_size, trailer_offset - index_size - table_size
        )
        self.block_starts = np.frombuffer(footer, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(footer, _DOCUMENT_DTYPE, n_docs, index_size)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        block_offsets = self.block_starts[
            start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1
        ]
        data = self._source.read_at(
            block_offsets[-1] - block_offsets[0], block_offsets[0]
        )
        return decode(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK_SIZE :
        ][: stop - start]


def _write_file(
    sink: pa.NativeFile, encoded: Iterator[tuple[pa.Array, Ragged]], file_bytes: int
) -> np.ndarray:
    """Write documents from ``encoded`` until the file is full, and return its document table."""
    block_sizes = []
    doc_tables = []
    remainder = np.empty(0, TOKEN_DTYPE)
    n_docs = 0

    def write_blocks(ids: np.ndarray) -> None:
        blocks = encode(ids)
        sink.write(blocks.values)
        block_sizes.append(blocks.lengths())

    for doc_ids, tokens in encoded:
        columns = [
            np.array(doc_ids.fill_null(0)),
            np.array(doc_ids.is_valid()),
            tokens.lengths(),
        ]
        doc_tables.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        buffered = np.concatenate([remainder, tokens.values])
        full_blocks, remainder = np.split(
            buffered, [len(buffered) // BLOCK_SIZE * BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        n_docs += len(doc_ids)
        if sink.tell() + n_docs * _DOCUMENT_DTYPE.itemsize >= file_bytes:
            break
    write_blocks(remainder)
    index = lengths_to_offsets(np.concatenate(block_sizes))
    documents = np.concatenate(doc_tables, dtype=_DOCUMENT_DTYPE)
    sink.write(index.astype("<i8").tobytes() + documents.tobytes())
    sink.write(struct.pack(_TRAILER_FORMAT, len(index) - 1, n_docs, _MAGIC))
    return documents


def _tokens_uri(spark: SparkSession, corpus_dir: str) -> str:
    """Return the token directory's URI as resolved by Spark, with a PyArrow-compatible scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(corpus_dir, "tokens")
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    return re.sub("^s3a:", "s3:", qualified.toUri().toASCIIString())


def write_tokens(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_file: str,
    end_id: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Tokenise each text in full, append ``end_id``, and write the ids in ``doc_id`` order.

    ``corpus_dir`` must not already contain a corpus, and must be on a file system accessible to
    both Spark and PyArrow. A null or empty text produces only the end id. Duplicate rows are all
    written, rows that share an id are ordered by text hash, and null ids sort last. Other columns
    are ignored, and empty input produces an empty manifest. A document never spans two files.
    """
    encoder = broadcast_with_code(docs.sparkSession, Encoder(tokenizer_file))
    uri = _tokens_uri(docs.sparkSession, corpus_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, path), partition_id = (
            FileSystem.from_uri(uri),
            TaskContext.get().partitionId(),
        )
        encoded = (
            (
                batch["doc_id"][row_slice],
                encoder.value.encode(batch["text"][row_slice], end_id),
            )
            for batch in batches
            for row_slice in slice_texts_by_size(
                batch["text"], min(_TEXT_BYTES_PER_BATCH, file_bytes)
            )
        )
        for file_index, first_chunk in enumerate(encoded):
            file_name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.pfor"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{file_name}") as sink:
                token_counts = _write_file(
                    sink, chain([first_chunk], encoded), file_bytes
                )["n_tokens"]
            entry = {
                "task": partition_id,
                "number": file_index,
                "file": file_name,
                "n_docs": len(token_counts),
            }
            yield pa.RecordBatch.from_pylist([entry | {"n_tokens": token_counts.sum()}])

    # Identical rows can go in any order, so use the source partition to spread them across writers.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), col("origin")]
    texts = docs.selectExpr(
        "bigint(doc_id) doc_id", "text text", "spark_partition_id() origin"
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write_partition, _MANIFEST_DDL).write.parquet(
        f"{corpus_dir}/manifest"
    )


def read_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its corpus offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is binary, with four little-endian bytes per id.
    """
    manifest = spark.read.schema(_MANIFEST_DDL).parquet(f"{corpus_dir}/manifest")
    uri = _tokens_uri(spark, corpus_dir)

    def read_documents(
        token_file: TokenFile, base_offset: int
    ) -> Iterator[pa.RecordBatch]:
        doc_offsets = lengths_to_offsets(token_file.documents["n_tokens"])
        for row_slice in slice_by_size(np.diff(doc_offsets), _TOKENS_PER_BATCH):
            batch_docs = token_file.documents[row_slice]
            offsets = doc_offsets[row_slice.start : row_slice.stop + 1]
            ids = Ragged(
                token_file.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            doc_ids = pa.array(batch_docs["doc_id"].copy(), mask=~batch_docs["has_id"])
            columns = [
                doc_ids,
                base_offset + offsets[:-1],
                ids.lengths(),
                ids.to_binary(),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                yield from read_documents(TokenFile(source), entry["offset"])

    task_bucket = shiftright("task", 8)
    file_offsets = with_offset(
        manifest, [], task_bucket, ["task", "number"], col("n_tokens")
    )
    read_tasks = file_offsets.select("file", "offset").repartitionByRange(
        max(manifest.count(), 1), "offset"
    )
    return read_tasks.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
