"""Read and write the token ids of a corpus as binary files, in document order.

Each file holds whole documents. The file covering corpus offsets ``[a, b)`` is stored in the partition directory
``start=<a>/stop=<b>``. Its sections are contiguous and little-endian:

    header      "DLTOKEN1", a (8 bytes), then 4 bytes each: document count, non-null ``doc_id`` count, block count,
                CRC-32 of the next four sections
    ids         each non-null ``doc_id``, 8 bytes each; documents with a null ``doc_id`` come last
    documents   token offset of each document within the file, plus the end offset, 8 bytes each
    index       byte offset of each block within the blocks section, plus the end offset, 4 bytes each
    blocks      the tokens, encoded as described in ``pfor``
    end         a line feed

Executors write the files through Spark's text sink, which passes bytes through unchanged and adds the line feed and the
``.txt`` extension. This works on any file system Spark supports, and task retries leave no duplicate files.

``_manifest.json`` is written last and records the total token count and the end-of-document token id. Readers use it to
reject incomplete output and to detect missing or duplicate files.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draughtline.llm import pfor
from draughtline.llm.arrays import to_binary_array, flatten_bytes
from draughtline.llm.columns import sanitize_utf8
from draughtline.llm.tasks import eager_shuffle_cleanup, prepare_workers, iter_slices
from draughtline.llm.tokenizing import TextEncoder
from draughtline.sources.files import HadoopFolder
from draughtline.sources.scratch import materialize

TOKENS_PER_FILE = 1 << 23

_MANIFEST_FILENAME = "_manifest.json"
_MAGIC = b"DLTOKEN1"
_HEADER = struct.Struct("<8sQIIII")
_TEXT_BYTES_PER_BATCH = 4 << 20
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Manifest:
    """Total token count and end-of-document token id for a folder of token files."""

    n_tokens: int
    end_id: int

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load the manifest from ``folder``. Raises ``ValueError`` if no write has completed there."""
        hadoop_folder = HadoopFolder(spark, folder)
        if not hadoop_folder.names(f"{_MANIFEST_FILENAME}*"):
            raise ValueError(f"no token files were written to the end at {folder}")
        return cls(**json.loads(hadoop_folder.read_text(_MANIFEST_FILENAME)))


class TokenFile:
    """A parsed token file. Raises ``ValueError`` if the content is truncated or corrupt."""

    def __init__(self, content: bytes | pa.Buffer) -> None:
        content = memoryview(content)
        if len(content) <= _HEADER.size or bytes(content[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("this is no token file")
        _, self.start, n_docs, n_doc_ids, n_blocks, checksum = _HEADER.unpack_from(
            content
        )
        body = np.frombuffer(content[_HEADER.size : -1], np.uint8)
        if zlib.crc32(body) != checksum:
            raise ValueError(f"the token file that starts at {self.start} is damaged")
        section_sizes = [8 * n_doc_ids, 8 * (n_docs + 1), 4 * (n_blocks + 1)]
        doc_ids, offsets, index, self._blocks = np.split(body, np.cumsum(section_sizes))
        self.doc_ids = pa.concat_arrays(
            [pa.array(doc_ids.view("<i8")), pa.nulls(n_docs - n_doc_ids, pa.int64())]
        )
        self.offsets = offsets.view("<i8")
        self._index = index.view("<u4")

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at file-relative offsets ``[start, stop)``, decoding only the blocks needed."""
        return pfor.decode(self._blocks, self._index, start, stop)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    percentile: float = 90,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new folder in ascending integer ``doc_id`` order.

    Each block is bit-packed at the width that fits ``percentile`` percent of its ids. A file ends with the document
    that crosses a multiple of ``file_tokens`` in the corpus, or with the last row of its task.

    A null or empty text produces only ``end_id``. Null ``doc_id`` values sort last, ties are broken by text hash, and
    duplicate rows are each written. Other columns are ignored. An empty DataFrame produces only a manifest.
    """
    if not 0 <= percentile <= 100 or not 0 <= end_id < 2**32:
        raise ValueError(
            "percentile must be between 0 and 100, and end_id an unsigned 32-bit number"
        )
    spark = docs.sparkSession
    dtype = np.min_scalar_type(max(encoder.highest_id(), end_id))
    prepare_workers(spark)
    texts_df = docs.select(sanitize_utf8().alias("text"), F.col("doc_id").cast("long"))
    # Salt the sort key with the source partition id so heavily duplicated rows don't skew the range partitioning.
    texts_df = texts_df.withColumn("source", F.spark_partition_id())
    sorted_df = texts_df.orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text"), "source"
    ).drop("source")
    tokenize = partial(
        _tokenize_batches, spark.sparkContext.broadcast(encoder), end_id, dtype
    )
    tokenized_df = sorted_df.mapInArrow(
        tokenize, "doc_id long, start long, stop long, ids binary"
    )
    with eager_shuffle_cleanup(spark):
        materialized_df = materialize(
            tokenized_df.withColumn("range", F.spark_partition_id()), "tokens"
        )

    # Offsets start at 0 in each range partition. A prefix sum of the partition totals converts them to corpus offsets.
    token_counts = dict(materialized_df.groupBy("range").max("stop").collect())
    base_offsets = list(
        accumulate(
            (token_counts.get(i, 0) for i in range(max(token_counts, default=0) + 1)),
            initial=0,
        )
    )
    base_offset = F.get(
        F.from_json(F.lit(json.dumps(base_offsets)), "array<bigint>"), "range"
    )
    rebased_df = materialized_df.select(
        "doc_id",
        *((base_offset + F.col(name)).alias(name) for name in ("start", "stop")),
        "ids",
    )
    files_df = rebased_df.mapInArrow(
        partial(_files, dtype, percentile, file_tokens),
        "start long, stop long, content binary",
    )
    writer = files_df.withColumn(
        "content", F.col("content").cast("string")
    ).write.partitionBy("start", "stop")
    writer.text(folder, compression="none", lineSep="\n")
    HadoopFolder(spark, folder).create_file(
        _MANIFEST_FILENAME,
        json.dumps(asdict(Manifest(base_offsets[-1], end_id))).encode(),
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values. A corrupt, missing or duplicate file raises an error. Token ids are
    never shuffled.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _opened(batches):
            batch_starts = np.unique(
                file.offsets[:-1] // _TOKENS_PER_BATCH, return_index=True
            )[1]
            for first, end in pairwise([*batch_starts, len(file.doc_ids)]):
                offsets = file.offsets[first : end + 1]
                ids = to_binary_array(
                    file.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                span_columns = {
                    "start": file.start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {"doc_id": file.doc_ids[first:end], **span_columns, "ids": ids}
                )

    contents_df = _read_file_contents(spark, folder, 0, 2**63 - 1)
    return contents_df.mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the ``ids`` at corpus offsets ``[start, stop)`` as one row per file, each with its own ``start`` offset.

    Only the overlapping files are read or need to exist, and only the overlapping blocks are decoded. Offsets outside
    the corpus are ignored.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _opened(batches):
            local_start = max(start - file.start, 0)
            local_stop = min(stop - file.start, file.offsets[-1])
            yield pa.record_batch(
                {
                    "start": [file.start + local_start],
                    "ids": [file.tokens(local_start, local_stop).tobytes()],
                }
            )

    return _read_file_contents(spark, folder, start, stop).mapInArrow(
        decode_range, "start long, ids binary"
    )


def read_sequences(spark: SparkSession, folder: str, length: int) -> DataFrame:
    """Read the corpus as training sequences, each with a zero-based ``sequence`` index and ``length`` token ``ids``.

    Only the last sequence may be shorter. ``document_starts`` lists the offsets in a sequence where documents begin,
    for building attention masks. Only sequences that cross file boundaries are shuffled, at most two per file.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one id")
    contents_df = _read_file_contents(spark, folder, 0, 2**63 - 1)
    schema = "start long, ids binary, document_starts array<long>"
    complete_df, fragments_df = (
        contents_df.mapInArrow(partial(_split_into_sequences, length, inner), schema)
        for inner in (True, False)
    )
    sequence_index = F.expr(f"start DIV {length}").alias("sequence")
    grouped_df = fragments_df.groupBy(sequence_index).agg(
        F.sort_array(F.collect_list(F.struct(*fragments_df.columns))).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    merged_df = grouped_df.select("sequence", ids, F.flatten("parts.document_starts"))
    return complete_df.select(sequence_index, "ids", "document_starts").union(merged_df)


def _split_into_sequences(
    length: int, inner: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each file's complete sequences if ``inner`` is true, otherwise its leading and trailing fragments."""
    step = max(_TOKENS_PER_BATCH // length, 1) * length
    for file in _opened(batches):
        n_tokens = int(file.offsets[-1])
        inner_start = min(-file.start % length, n_tokens)
        inner_stop = n_tokens - (n_tokens - inner_start) % length
        if inner:
            offset_batches = (
                np.arange(start, min(start + step, inner_stop) + 1, length)
                for start in range(inner_start, inner_stop, step)
            )
        else:
            offset_batches = (
                np.array([start, stop])
                for start, stop in ((0, inner_start), (inner_stop, n_tokens))
                if start < stop
            )
        for offsets in offset_batches:
            ids = to_binary_array(
                file.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            doc_indices = np.searchsorted(file.offsets[:-1], offsets)
            doc_positions = (
                file.start + file.offsets[doc_indices[0] : doc_indices[-1]]
            ) % length
            doc_starts = pa.ListArray.from_arrays(
                doc_indices - doc_indices[0], doc_positions
            )
            yield pa.record_batch(
                {
                    "start": file.start + offsets[:-1],
                    "ids": ids,
                    "document_starts": doc_starts,
                }
            )


def _tokenize_batches(
    encoder: Broadcast, end_id: int, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_count = 0
    for batch in batches:
        for texts, doc_ids in iter_slices(batch.columns, _TEXT_BYTES_PER_BATCH):
            ids, offsets = encoder.value.encode(texts)
            ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            span_columns = {
                "start": token_count + offsets[:-1],
                "stop": token_count + offsets[1:],
            }
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    **span_columns,
                    "ids": to_binary_array(ids, offsets),
                }
            )
            token_count += len(ids)


def _files(
    dtype: np.dtype,
    percentile: float,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one encoded file per run of contiguous documents that start in the same ``file_tokens`` interval."""
    buffered, last_start, last_stop = [], -1, -1
    for batch in batches:
        starts = np.append(last_start, batch["start"])
        stops = np.append(last_stop, batch["stop"])
        is_file_start = (starts[1:] != stops[:-1]) | (
            np.diff(starts // file_tokens) != 0
        )
        for first, end in pairwise(
            np.union1d(np.flatnonzero(is_file_start), [0, len(batch)])
        ):
            if is_file_start[first] and buffered:
                yield _encode_file(pa.Table.from_batches(buffered), dtype, percentile)
                buffered = []
            buffered.append(batch[first:end])
        last_start, last_stop = starts[-1], stops[-1]
    if buffered:
        yield _encode_file(pa.Table.from_batches(buffered), dtype, percentile)


def _encode_file(
    documents: pa.Table, dtype: np.dtype, percentile: float
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(documents["ids"].combine_chunks())
    blocks, index = pfor.encode(data.view(dtype), percentile)
    start = documents["start"][0].as_py()
    doc_ids = documents["doc_id"].drop_null().to_numpy()
    body = b"".join(
        [
            doc_ids.astype("<i8"),
            (offsets // dtype.itemsize).astype("<i8"),
            index.astype("<u4"),
            blocks,
        ]
    )
    header = _HEADER.pack(
        _MAGIC, start, len(documents), len(doc_ids), len(index) - 1, zlib.crc32(body)
    )
    return pa.record_batch(
        {
            "start": [start],
            "stop": [documents["stop"][-1].as_py()],
            "content": [header + body],
        }
    )


def _read_file_contents(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Return the ``content`` of files overlapping ``[start, stop)``, checking their paths for gaps and duplicates."""
    start = max(start, 0)
    stop = min(stop, Manifest.of(spark, folder).n_tokens)
    overlap_start = F.greatest("start", F.lit(start))
    overlap_stop = F.least("stop", F.lit(stop))
    files_df = _listed(spark, folder).where(overlap_start < overlap_stop)
    # Count +1 at each file start and -1 at each stop. Adjacent files cancel out, so only the range ends should remain.
    boundaries_df = files_df.select(
        F.stack(
            F.lit(2),
            overlap_start.cast("long"),
            F.lit(1),
            overlap_stop.cast("long"),
            F.lit(-1),
        )
    )
    deltas_df = (
        boundaries_df.toDF("place", "step")
        .groupBy("place")
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
    )
    actual = set(map(tuple, deltas_df.orderBy("place").take(3)))
    expected = {(start, 1), (stop, -1)}
    if start < stop and actual != expected:
        raise ValueError(
            f"a token file at {folder} is missing or doubled from place {min(actual ^ expected)[0]} on"
        )
    return files_df.select("content")


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files with their ``start`` and ``stop`` partition columns, which Spark can't infer if there are no files."""
    prepare_workers(spark)
    files_df = spark.read.load(folder, "binaryFile")
    return (
        files_df
        if "start" in files_df.columns
        else files_df.withColumns({"start": F.lit(0), "stop": F.lit(0)})
    )


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenFile]:
    return (
        TokenFile(content.as_buffer())
        for batch in batches
        for content in batch["content"]
    )
