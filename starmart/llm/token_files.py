"""Searchable storage for token ids, with one compressed wavelet matrix per shard (see ``wavelet``).

A dataset directory holds the files under ``shards`` and a Parquet ``manifest``, which is written last.
File layout (little-endian): ``MAGIC``; shard number, document count and token count (i64 each);
document ids and their token end offsets (i64 each); a non-null flag per document id (u8); the matrix;
and a line feed. Shard numbers increase with document id but are not contiguous.

Spark's text writer stores the files byte for byte, hence the ``.txt`` extension. This works on any file
system Spark supports, and executor failures leave no partial or duplicate files.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    substring,
    substring_index,
    xxhash64,
)

from starmart.llm.arrays import lengths_to_offsets, iter_chunk_slices, to_binary_array
from starmart.llm.copies import with_copy_numbers
from starmart.llm.tokenizing import Encoder
from starmart.llm.wavelet import BufferReader, WaveletMatrix, encode_matrix
from starmart.llm.workers import broadcast_by_value, scale_to_worker_memory
from starmart.operators.numbering import add_row_number

MAGIC = b"WMTOKS01"

# Sized for a small worker, which needs about 20 bytes of memory per token in a file.
_TOKENS_PER_FILE = 1 << 22

_HEADER_FORMAT = "<8sqqq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


class TokenShard:
    """Reader for one shard file. It needs no Spark, so training code can use it on a memory-mapped file."""

    def __init__(self, data: bytes | memoryview):
        magic, self.number, n_documents, _ = struct.unpack_from(_HEADER_FORMAT, data)
        if magic != MAGIC:
            raise ValueError("this is not a token shard")
        reader = BufferReader(memoryview(data)[_HEADER_BYTES:])
        doc_ids = reader.take("<i8", n_documents)
        end_offsets = reader.take("<i8", n_documents)
        self.doc_ids = pa.array(doc_ids, mask=reader.take("u1", n_documents) == 0)
        self.borders = np.append(0, end_offsets)
        self.tokens = WaveletMatrix(reader.rest)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` without decoding the whole shard."""
        return self.tokens.access(
            np.arange(self.borders[index], self.borders[index + 1])
        )


class TokenFiles:
    """Reader for a directory written by ``write_token_files``. Every method reads the files in parallel."""

    def __init__(self, spark: SparkSession, directory: str):
        self._spark, self._folder = spark, directory

    def manifest(self) -> DataFrame:
        """Return ``(shard, file, n_documents, n_tokens, start)``; ``start`` is the shard's global token offset."""
        return self._spark.read.parquet(f"{self._folder}/manifest")

    def documents(self) -> DataFrame:
        """Return ``(shard, offset, doc_id, ids)``, with token ids as little-endian unsigned 32-bit integers."""

        def decode_documents(shard: TokenShard) -> Iterator[dict]:
            ids = to_binary_array(shard.tokens.decode(), 4 * shard.borders)
            for chunk in iter_chunk_slices(ids):
                yield {
                    "offset": shard.borders[chunk],
                    "doc_id": shard.doc_ids[chunk],
                    "ids": ids[chunk],
                }

        return self._read(decode_documents, "offset long, doc_id long, ids binary")

    def occurrences(self, token: int) -> DataFrame:
        """Return ``(shard, offset, doc_id, position)`` per occurrence of ``token``; ``position`` is document-relative."""

        def find_occurrences(shard: TokenShard) -> Iterator[dict]:
            offsets = shard.tokens.find(token)
            doc_indices = np.searchsorted(shard.borders, offsets, side="right") - 1
            yield {
                "offset": offsets,
                "doc_id": shard.doc_ids.take(doc_indices),
                "position": offsets - shard.borders[doc_indices],
            }

        return self._read(find_occurrences, "offset long, doc_id long, position long")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``(token, count)`` across all files, using only rank queries."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: TokenShard) -> Iterator[dict]:
            yield {
                "token": unique_tokens,
                "count": np.array(
                    [shard.tokens.count(token) for token in unique_tokens], np.int64
                ),
            }

        return (
            self._read(count_tokens, "token long, count long")
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )

    def with_starts(self, df: DataFrame) -> DataFrame:
        """Replace ``shard`` and ``offset`` with ``start``, the global token offset in the corpus."""
        joined = df.join(self.manifest().select("shard", "start"), "shard")
        return joined.withColumn("start", col("start") + col("offset")).drop(
            "shard", "offset"
        )

    def _read(
        self, query_fn: Callable[[TokenShard], Iterable[dict]], schema: str
    ) -> DataFrame:
        def read_shards(batches):
            for batch in batches:
                for content in batch["content"]:
                    shard = TokenShard(content.as_py())
                    for result in map(pa.record_batch, query_fn(shard)):
                        yield result.add_column(
                            0, "shard", pa.repeat(shard.number, len(result))
                        )

        files = _read_shard_files(self._spark, self._folder).select("content")
        return files.mapInArrow(read_shards, f"shard long, {schema}")


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str | Path,
    end_id: int,
    tokens_per_file: int | None = None,
) -> TokenFiles:
    """Tokenize ``documents (doc_id, text)`` in id order into a new directory, appending ``end_id`` to each.

    ``tokenizer_file`` is a local ``tokenizers`` JSON file and is broadcast to the executors. A file rolls
    over after the document that brings it to ``tokens_per_file``, so documents never span files. The
    default threshold scales with worker memory.

    Null text is treated as empty and encodes to just ``end_id``. Every row is written, including
    duplicates; ties on id are broken by text hash, and null ids sort first. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    tokens_per_file = tokens_per_file or scale_to_worker_memory(spark, _TOKENS_PER_FILE)
    encoder = broadcast_by_value(
        spark, Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    )

    def encode_shards(batches):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded = _encode_documents(batches, encoder.value)
        for shard_id, shard_docs in enumerate(
            _batch_into_files(encoded, tokens_per_file),
            TaskContext.get().partitionId() << 32,
        ):
            yield pa.record_batch({"content": [_encode_shard(shard_id, shard_docs)]})

    rows = with_copy_numbers(documents)
    sort_keys = ["doc_id", xxhash64("text"), "copy"]
    shards = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_shards, "content binary")
    )
    writer = shards.select(col("content").cast("string")).write.options(
        maxRecordsPerFile=1, compression="none"
    )
    writer.text(f"{output_dir}/shards")
    _build_manifest(_read_shard_files(spark, output_dir)).write.parquet(
        f"{output_dir}/manifest"
    )
    return TokenFiles(spark, output_dir)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            token_ids, lengths = encoder.encode(
                [_sanitize_utf8(text) for text in batch["text"][chunk].to_pylist()]
            )
            yield from zip(
                batch["doc_id"][chunk].to_pylist(),
                np.split(token_ids, np.cumsum(lengths)),
            )


def _sanitize_utf8(text: bytes) -> bytes:
    return text.decode(errors="replace").encode()


def _batch_into_files(
    documents: Iterable[tuple[int | None, np.ndarray]], tokens_per_file: int
) -> Iterator[list]:
    buffer, n_tokens = [], 0
    for doc_id, token_ids in documents:
        buffer.append((doc_id, token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= tokens_per_file:
            yield buffer
            buffer, n_tokens = [], 0
    if buffer:
        yield buffer


def _encode_shard(
    shard_id: int, documents: list[tuple[int | None, np.ndarray]]
) -> bytes:
    doc_ids, token_ids = zip(*documents)
    end_offsets = lengths_to_offsets([len(doc_tokens) for doc_tokens in token_ids])[1:]
    return b"".join(
        [
            struct.pack(
                _HEADER_FORMAT, MAGIC, shard_id, len(documents), end_offsets[-1]
            ),
            np.array([doc_id or 0 for doc_id in doc_ids], "<i8"),
            end_offsets.astype("<i8"),
            bytes(doc_id is not None for doc_id in doc_ids),
            encode_matrix(np.concatenate(token_ids)),
        ]
    )


def _read_shard_files(spark: SparkSession, directory: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").load(f"{directory}/shards").filter("length > 0")
    )


def _build_manifest(files: DataFrame) -> DataFrame:
    def parse_field(index: int):
        last_byte = len(MAGIC) + 8 * (index + 1)
        big_endian = concat(
            *[substring("header", last_byte - byte, 1) for byte in range(8)]
        )
        return conv(F.hex(big_endian), 16, 10).cast("long")

    headers = files.select(
        "path", substring("content", 1, _HEADER_BYTES).alias("header")
    )
    manifest = headers.select(
        parse_field(0), substring_index("path", "/", -1), parse_field(1), parse_field(2)
    )
    manifest = add_row_number(
        manifest.toDF("shard", "file", "n_documents", "n_tokens"),
        ["shard"],
        "start",
        "n_tokens",
    )
    return manifest.withColumn("start", col("start") - 1)
