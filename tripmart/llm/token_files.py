"""Store a corpus as compressed binary files of token IDs, sorted by ascending ``doc_id``.

Each task writes one range partition to files of bounded size. File layout (little-endian)::

    concatenated token IDs of all documents, encoded as ``pfor`` blocks
    (blocks + 1) x i64       block offsets, in bytes
    (documents + 1) x i64    document offsets, in tokens
    documents x i64          doc_id values
    documents x u8           doc_id null mask (1 = null)
    footer: block count (i64), document count (i64), ``MAGIC`` (8 bytes)

The two offset indexes let a reader fetch any token range without decoding the whole file. A Parquet
``manifest`` is stored alongside the files, and Spark commits it once all of them are complete.
Readers only open files in the manifest, so orphans from failed or speculative tasks are ignored.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from tripmart.llm import pfor
from tripmart.llm.arrays import binary_array, bounded_slices, lengths_to_offsets
from tripmart.llm.text import null_to_empty
from tripmart.llm.tokenizing import ID_TYPE, Vocabulary
from tripmart.llm.workers import batch_slices, ship_library
from tripmart.operators.running import running_sums
from tripmart.runtime import file_system, hadoop_path

MAGIC = b"TOKPFOR1"
FILE_BYTES = 128 * 2**20

_FOOTER = struct.Struct("<qq8s")
_MANIFEST_SCHEMA = "part long, name string, documents long, tokens long, bytes long"
_IDS_PER_BATCH = 2**20
_FILES_PER_TASK = 2**20


def write_token_files(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    percentile: float = pfor.PERCENTILE,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each document, append the end-of-text ID, and write the tokens to ``folder``.

    The folder must be accessible to all executors and must not already contain a corpus. A task
    rolls over to a new file once its tokens and indexes reach ``file_bytes``, which bounds writer
    and reader memory. Null ``doc_id`` values sort first, and ties are broken by text hash. An empty
    text produces only the end-of-text ID.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("A percentile lies between 0 and 100")
    folder = _qualify_path(docs_df.sparkSession, folder)
    text_col = make_valid_utf8(null_to_empty("text")).alias("text")
    sort_keys = ["doc_id", xxhash64("text")]
    texts_df = docs_df.select(col("doc_id").cast("long"), text_col)
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_fn = partial(_write_parts, vocabulary, folder, percentile, file_bytes)
    sorted_df.mapInArrow(write_fn, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest", mode="errorifexists"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset) and ``ids``."""
    ship_library(spark)
    folder = _qualify_path(spark, folder)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    corpus_df = manifest_df.selectExpr("*", "0 AS corpus", "1L AS files")
    bucket_expr = f"part DIV {1024 * _FILES_PER_TASK}"
    offsets_df = running_sums(
        corpus_df, ["corpus"], "part", bucket_expr, ["tokens", "files"]
    )
    return (
        offsets_df.selectExpr(
            "INT(running_files) AS file", "name", "running_tokens - tokens AS start"
        )
        .repartitionById(max(manifest_df.count(), 1), "file")
        .mapInArrow(partial(_read_parts, folder), "doc_id long, start long, ids binary")
    )


class TokenWriter:
    """Streaming writer for one token file. Buffers only the indexes and a partial block of IDs."""

    def __init__(
        self, stream: pa.NativeFile, percentile: float = pfor.PERCENTILE
    ) -> None:
        self._stream = stream
        self._percentile = percentile
        self._pending = np.empty(0, ID_TYPE)
        self._block_sizes = []
        self._lengths = []
        self._doc_ids = []
        self._index_bytes = 0

    @property
    def size(self) -> int:
        """Estimated size of the file in bytes if it were finished now."""
        return self._stream.tell() + self._index_bytes

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._index_bytes += 17 * len(doc_ids) + 8 * len(token_ids) // pfor.BLOCK_SIZE
        self._doc_ids.append(pa.array(doc_ids.to_pylist(), pa.int64()))
        self._lengths.append(np.diff(offsets))
        token_ids = np.concatenate([self._pending, token_ids])
        aligned_end = len(token_ids) - len(token_ids) % pfor.BLOCK_SIZE
        self._write_blocks(token_ids[:aligned_end])
        self._pending = token_ids[aligned_end:]

    def finish(self) -> dict[str, int]:
        """Write the buffered IDs, indexes and footer. Return document, token and byte counts."""
        self._write_blocks(self._pending)
        block_starts = lengths_to_offsets(np.concatenate(self._block_sizes))
        doc_starts = lengths_to_offsets(np.concatenate(self._lengths))
        doc_ids = pa.chunked_array(self._doc_ids, pa.int64())
        for index in (block_starts, doc_starts, doc_ids.fill_null(0).to_numpy()):
            self._stream.write(index.astype("<i8").tobytes())
        self._stream.write(doc_ids.is_null().to_numpy().tobytes())
        self._stream.write(_FOOTER.pack(len(block_starts) - 1, len(doc_ids), MAGIC))
        file_size = self._stream.tell()
        return {
            "documents": len(doc_ids),
            "tokens": int(doc_starts[-1]),
            "bytes": file_size,
        }

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        encoded, block_sizes = pfor.encode_blocks(token_ids, self._percentile)
        self._stream.write(encoded)
        self._block_sizes.append(block_sizes)


class TokenReader:
    """Random-access reader for one token file, for Spark tasks and training data loaders."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        index_end = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(index_end, 0))
        if index_end < 0 or not footer.endswith(MAGIC):
            raise ValueError("This is not a complete token file")
        n_blocks, n_docs, _ = _FOOTER.unpack(footer)
        n_longs = n_blocks + 2 * n_docs + 2
        index = file.read_at(8 * n_longs + n_docs, index_end - 8 * n_longs - n_docs)
        self._block_starts, self.doc_starts, doc_ids = np.split(
            np.frombuffer(index, "<i8", n_longs), [n_blocks + 1, n_blocks + n_docs + 2]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * n_longs)
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.doc_starts[-1]:
            raise IndexError(f"The file has no ids from {start} to {end}")
        first_block, offset = divmod(start, pfor.BLOCK_SIZE)
        bounds = self._block_starts[first_block : -(-end // pfor.BLOCK_SIZE) + 1]
        encoded = self._file.read_at(bounds[-1] - bounds[0], bounds[0])
        return pfor.decode_blocks(encoded, np.diff(bounds))[
            offset : offset + end - start
        ]


def _qualify_path(spark: SparkSession, folder: str) -> str:
    return (
        file_system(spark, folder).makeQualified(hadoop_path(spark, folder)).toString()
    )


def _arrow_location(folder: str) -> tuple[FileSystem, str]:
    """Convert a fully qualified Hadoop path to an Arrow filesystem and path."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", folder))


def _write_parts(
    vocabulary: Vocabulary,
    folder: str,
    percentile: float,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = (docs for batch in batches for docs in batch_slices(batch))
    fs, path = _arrow_location(folder)
    for part, first_slice in enumerate(
        slices, TaskContext.get().partitionId() * _FILES_PER_TASK
    ):
        file_name = f"tokens-{part:013d}-{uuid.uuid4().hex}.pfor"
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            writer = TokenWriter(stream, percentile)
            for docs in chain([first_slice], slices):
                writer.add(docs["doc_id"], *vocabulary.encode(docs["text"]))
                if writer.size >= file_bytes:
                    break
            file_stats = writer.finish()
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "name": file_name, **file_stats}]
        )


def _read_parts(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _arrow_location(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{entry['name']}") as file:
            reader = TokenReader(file)
            for row_slice in bounded_slices(np.diff(reader.doc_starts), _IDS_PER_BATCH):
                offsets = reader.doc_starts[row_slice.start : row_slice.stop + 1]
                token_ids = reader.ids(offsets[0], offsets[-1]).astype(
                    ID_TYPE, copy=False
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[row_slice],
                        "start": entry["start"] + offsets[:-1],
                        "ids": binary_array(token_ids, offsets - offsets[0]),
                    }
                )
