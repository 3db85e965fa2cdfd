"""Read and write token ids as flat binary shards with Elias-Fano encoded document boundaries.

``<shard>.bin`` contains only little-endian token ids and can be memory-mapped. ``<shard>.idx`` contains a header and
two Elias-Fano sequences: the documents' token offsets, and their sorted ``doc_id`` values relative to the smallest.
This takes about two bytes per document instead of sixteen. If the documents are not sorted by id, the rank of each
document's id is appended. The ``manifest`` Parquet table lists the shards and their global token offsets. Each task
attempt writes to unique file names and Spark commits the manifest last, so files left by failed attempts are never
read.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from newsloom import files
from newsloom.llm.arrays import (
    list_array,
    sizes_to_offsets,
    chunk_ranges,
    slice_batches,
)
from newsloom.llm.documents import text_or_empty
from newsloom.llm.elias_fano import EliasFano
from newsloom.llm.tokenizing import read_tokenizer_definition, shared_encoder
from newsloom.operators.ordering import with_running_totals
from newsloom.session import checkpoint, get_parallelism, ship_package

TOKENS_PER_SHARD = 1 << 28

_MAGIC = b"NLTOKEF1"
# Magic bytes, bytes per token id, and the smallest doc_id.
_HEADER = struct.Struct("<8sIq")
_TOKEN_DTYPE = np.dtype("<u4")
_MAX_DOCUMENTS_PER_SHARD = 1 << 20
_ENCODE_BATCH_BYTES = 2 << 20
_READ_BATCH_DOCUMENTS = 1 << 14
_READ_BATCH_TOKENS = 1 << 21


class TokenizedBatch(NamedTuple):
    """A batch of consecutive documents: their ids, token counts and concatenated tokens."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray


class ShardReader:
    """Random-access reader for one shard, usable in Spark tasks and data loaders. ``path`` omits the extension."""

    def __init__(self, path: str):
        self._system, self._path = files.resolve_arrow_path(path)
        with self._system.open_input_stream(f"{self._path}.idx") as index_file:
            magic, token_width, self._first_id = _HEADER.unpack(
                index_file.read(_HEADER.size)
            )
            if magic != _MAGIC:
                raise ValueError(f"{path}.idx is not a token index.")
            self.boundaries = EliasFano.read(index_file)
            self._doc_ids = EliasFano.read(index_file)
            self._id_ranks = np.frombuffer(index_file.read(), _TOKEN_DTYPE)
        self._id_type = np.dtype(f"<u{token_width}")

    def __len__(self) -> int:
        return self._doc_ids.size

    def read(self, start: int, stop: int) -> TokenizedBatch:
        """Read the documents at positions ``start`` to ``stop`` (exclusive), fetching only their byte range."""
        offsets = self.boundaries.take(np.arange(start, stop + 1)).astype(np.int64)
        start_byte, end_byte = (
            int(offset) * self._id_type.itemsize for offset in offsets[[0, -1]]
        )
        with self._system.open_input_file(f"{self._path}.bin") as token_file:
            content = token_file.read_at(end_byte - start_byte, start_byte)
        if len(content) != end_byte - start_byte:
            raise ValueError(f"{self._path}.bin is shorter than its index says.")
        ranks = (
            self._id_ranks[start:stop].astype(np.int64)
            if len(self._id_ranks)
            else np.arange(start, stop)
        )
        doc_ids = self._doc_ids.take(ranks).astype(np.int64) + self._first_id
        return TokenizedBatch(
            doc_ids, np.diff(offsets), np.frombuffer(content, self._id_type)
        )

    def scan(self) -> Iterator[tuple[np.ndarray, TokenizedBatch]]:
        """Yield all documents in batches of bounded size, each with its documents' token offsets in the shard."""
        for base in range(0, len(self), _READ_BATCH_DOCUMENTS):
            positions = np.arange(
                base, min(base + _READ_BATCH_DOCUMENTS, len(self)) + 1
            )
            offsets = self.boundaries.take(positions).astype(np.int64)
            for start, stop in chunk_ranges(np.diff(offsets), _READ_BATCH_TOKENS):
                yield offsets[start:stop], self.read(base + start, base + stop)


def _write_shard(
    path: str, batches: Iterable[TokenizedBatch], shard_tokens: int
) -> tuple[int, int]:
    """Write from ``batches`` until the shard is full, and return its document and token counts."""
    filesystem, path = files.resolve_arrow_path(path)
    doc_ids, sizes, n_docs, n_tokens = [], [], 0, 0
    with filesystem.open_output_stream(f"{path}.bin") as token_file:
        for batch in batches:
            token_file.write(batch.tokens.tobytes())
            doc_ids.append(batch.doc_ids)
            sizes.append(batch.sizes)
            n_docs, n_tokens = n_docs + len(batch.sizes), n_tokens + len(batch.tokens)
            if n_tokens >= shard_tokens or n_docs >= _MAX_DOCUMENTS_PER_SHARD:
                break
    doc_ids = np.concatenate(doc_ids)
    sorted_ids = np.sort(doc_ids)
    with filesystem.open_output_stream(f"{path}.idx") as index_file:
        index_file.write(_HEADER.pack(_MAGIC, batch.tokens.itemsize, sorted_ids[0]))
        index_file.write(
            EliasFano.encode(sizes_to_offsets(np.concatenate(sizes))).to_bytes()
        )
        index_file.write(EliasFano.encode(sorted_ids - sorted_ids[0]).to_bytes())
        if (sorted_ids != doc_ids).any():
            index_file.write(
                np.searchsorted(sorted_ids, doc_ids).astype(_TOKEN_DTYPE).tobytes()
            )
    return n_docs, n_tokens


def _encode_batches(
    batches: Iterator[pa.RecordBatch], definition: str, eos_id: int, batch_bytes: int
) -> Iterator[TokenizedBatch]:
    for batch in slice_batches(batches, "text", batch_bytes):
        tokens, offsets = shared_encoder(definition).encode(batch["text"])
        yield TokenizedBatch(
            np.array(batch["doc_id"]),
            np.diff(offsets) + 1,
            np.insert(tokens, offsets[1:], eos_id),
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    shard_tokens: int = TOKENS_PER_SHARD,
    order: Sequence[Column] = (),
) -> None:
    """Tokenize each full text, append ``eos_id``, and write shards sorted by ``order`` and ``doc_id``.

    Executors must be able to access ``output_dir`` through Arrow (a shared mount, HDFS, S3 or GCS). A copy of the
    tokenizer is saved there, and writing to a previously used directory raises an error. Each shard holds up to
    roughly ``shard_tokens`` tokens.

    A null or empty text produces only ``eos_id``. Rows with duplicate ``doc_id`` values are all written, ordered by
    text hash, because a mix repeats documents intentionally. Rows with a null id are dropped. Empty input produces
    an empty manifest. Other columns are ignored, regardless of name.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = read_tokenizer_definition(tokenizer_path)
    files.create(spark, f"{output_dir}/tokenizer.json", definition.encode())
    output_dir = files.glob(spark, files.escape_glob(output_dir))[0]
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded = _encode_batches(
            batches,
            broadcast_definition.value,
            eos_id,
            min(_ENCODE_BATCH_BYTES, shard_tokens),
        )
        for shard_idx, first_batch in enumerate(encoded):
            shard_name = (
                f"shard-{partition_id:06d}-{shard_idx:04d}-{uuid.uuid4().hex[:12]}"
            )
            n_docs, n_tokens = _write_shard(
                f"{output_dir}/{shard_name}",
                chain([first_batch], encoded),
                shard_tokens,
            )
            row = {
                "part": partition_id,
                "number": shard_idx,
                "shard": shard_name,
                "n_docs": n_docs,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([row])

    sort_columns = {f"place_{i}": column for i, column in enumerate(order)}
    rows = docs.select(
        col("doc_id").cast("bigint"),
        text_or_empty(),
        *[column.alias(name) for name, column in sort_columns.items()],
    )
    # Identical rows are interchangeable, so salt with the input partition id to let a hot key span several ranges.
    rows = rows.dropna(subset="doc_id").withColumn("origin", spark_partition_id())
    sort_keys = [*sort_columns, "doc_id", xxhash64("text")]
    sorted_docs = (
        rows.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards = sorted_docs.mapInArrow(
        write_partition,
        "part bigint, number bigint, shard string, n_docs bigint, n_tokens bigint",
    )
    with_offsets = with_running_totals(
        checkpoint(shards), [], "part", ["number"], {"end": col("n_tokens")}
    )
    start = (col("end") - col("n_tokens")).alias("start")
    with_offsets.select("shard", start, "n_docs", "n_tokens").write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per document: ``doc_id``, global offset ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum is computed over the token ids as little-endian 32-bit integers, regardless of their stored width.
    """
    ship_package(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for offsets, (doc_ids, sizes, tokens) in ShardReader(
                f"{input_dir}/{entry['shard']}"
            ).scan():
                tokens_int32 = tokens.astype("<i4")
                crcs = [
                    crc32(ids)
                    for ids in np.split(tokens_int32, offsets[1:] - offsets[0])
                ]
                columns = {
                    "doc_id": doc_ids,
                    "start": entry["start"] + offsets,
                    "n_tokens": sizes,
                    "ids_crc32": crcs,
                }
                yield pa.record_batch(
                    columns
                    | ({"ids": list_array(tokens_int32, sizes)} if with_ids else {})
                )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (
        ", ids array<int>" if with_ids else ""
    )
    manifest = spark.read.schema("shard string, start bigint").parquet(
        f"{files.escape_glob(input_dir)}/manifest"
    )
    return manifest.repartition(get_parallelism(spark)).mapInArrow(
        read_partition, schema
    )
