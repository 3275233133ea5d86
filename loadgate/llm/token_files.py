"""Read and write token ids as compact binary files, sorted by document id.

Token ids are replaced by their corpus-wide frequency rank, so that most fit in one byte, and
encoded as in Stream VByte (Lemire, Kurz and Rupp, 2018): one to four data bytes per rank, plus a
separate stream of control bytes that each hold the widths of four ranks.

A corpus is a directory with the following layout. All numbers are little-endian::

    ranks.bin       the token id for each rank, as unsigned 32-bit integers
    part-N.svb      blocks of: a header, a document index, control bytes, data bytes
    manifest        Parquet, written last: each part's name, document and token counts, and start

Every document starts on a new control byte, so it can be decoded independently.
"""

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, lit

from loadgate.llm.documents import (
    compute_range_bounds,
    range_partition_id,
    get_shuffle_partitions,
    select_texts,
)
from loadgate.llm.tasks import (
    lengths_to_offsets,
    create_file,
    open_file,
    pack,
    ship_library,
    split_batches,
    slice_by_bytes,
    unpack,
)
from loadgate.llm.tokens import ENCODE_BYTES, ID_TYPE, DocumentEncoder
from loadgate.sources.filesystem import FileSystem

BLOCK_BYTES = 1 << 17
# Maximum average number of tokens per part file, unless the caller sets the number of parts.
PART_TOKENS = 1 << 29

_MAGIC = b"SVB1"
# Magic bytes, followed by the counts of documents, control bytes and data bytes.
_HEADER = struct.Struct("<4sQQQ")
_INDEX = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])

# Lookup tables: control byte to the byte widths of its four values, and byte width to bit mask.
_WIDTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1).astype(np.uint8)
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], ID_TYPE)


def encode_values(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each run of values as control and data bytes, zero-padded to a multiple of four."""
    padding = -np.diff(offsets) % 4
    values = np.insert(
        values.astype(ID_TYPE, copy=False), np.repeat(offsets[1:], padding), 0
    )
    codes = sum((values > limit).view(np.uint8) for limit in _MASKS[1:4]).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    is_used = (_MASKS[_WIDTHS] & np.uint32(0x01010101)).take(control, axis=0).view(bool)
    data = np.compress(is_used.ravel(), values.view(np.uint8))
    control_offsets = (offsets + lengths_to_offsets(padding)) // 4
    data_offsets = lengths_to_offsets(
        _WIDTHS.sum(axis=1, dtype=np.uint8).take(control)
    )[control_offsets]
    return pack(control, control_offsets), pack(data, data_offsets)


def decode_values(control: bytes, data: bytes, counts: np.ndarray) -> np.ndarray:
    """Decode consecutive runs with the lengths given by ``counts``, dropping their padding."""
    codes = np.frombuffer(control, np.uint8)
    starts = lengths_to_offsets(_WIDTHS.take(codes, axis=0).ravel())[:-1]
    # Read four bytes at each value's offset, then mask off the bytes of the following values.
    windows = np.ndarray(len(data), ID_TYPE, data + bytes(4), strides=(1,))
    values = windows.take(starts) & _MASKS[_WIDTHS].take(codes, axis=0).ravel()
    lengths = np.column_stack([counts, -counts % 4]).ravel()
    return values[np.repeat(np.tile([True, False], len(counts)), lengths)]


def id_counts(docs: DataFrame, encoder: DocumentEncoder) -> np.ndarray:
    """Count the occurrences of each token id in the vocabulary across all documents."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(encoder.id_count, np.int64)
        for batch in split_batches(batches, ENCODE_BYTES):
            counts += np.bincount(
                encoder.encode(batch["text"])[0], minlength=len(counts)
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})

    partial_df = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_tokens, "id BIGINT, n BIGINT")
    )
    totals = partial_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(encoder.id_count, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    encoder: DocumentEncoder,
    n_parts: int | None = None,
) -> None:
    """Write all documents, sorted by id, to at most ``n_parts`` files in a new shared directory.

    ``n_parts`` defaults to the number of shuffle partitions, or more if ``PART_TOKENS`` requires
    it. Texts are tokenized twice, once to count and once to write, so that only the compressed
    form is shuffled. Frequency ties are broken by token id. A null text produces only the end id.
    Rows with duplicate document ids are all written, shortest first, and null ids sort last.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark, corpus_dir)
    corpus_dir = filesystem.qualify(corpus_dir)
    if filesystem.names(corpus_dir):
        raise FileExistsError(f"{corpus_dir} is not empty.")
    counts = id_counts(docs, encoder)
    n_parts = n_parts or max(
        get_shuffle_partitions(spark), int(counts.sum()) // PART_TOKENS + 1
    )
    rank_to_id = np.argsort(-counts, kind="stable").astype(ID_TYPE)
    filesystem.write_bytes(f"{corpus_dir}/ranks.bin", rank_to_id.tobytes())
    id_to_rank = np.argsort(rank_to_id).astype(ID_TYPE)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                *encode_values(id_to_rank.take(ids), offsets),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_tokens", "control", "data"]
            )

    schema = "doc_id BIGINT, n_tokens BIGINT, control BINARY, data BINARY"
    range_bounds = compute_range_bounds(docs, n_parts)
    sorted_df = (
        select_texts(docs)
        .mapInArrow(encode_batches, schema)
        .repartitionById(max(len(range_bounds), 1), range_partition_id(range_bounds))
        .sortWithinPartitions(asc_nulls_last("doc_id"), "n_tokens", "control", "data")
    )
    manifest_df = sorted_df.mapInArrow(
        lambda batches: _write_part(corpus_dir, batches),
        "name STRING, n_docs BIGINT, n_tokens BIGINT",
    )
    preceding_parts = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    start = coalesce(F.sum("n_tokens").over(preceding_parts), lit(0))
    manifest_df.withColumn("start", start).write.parquet(f"{corpus_dir}/manifest")


def _write_part(
    corpus_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition idempotently: a task retry writes the same bytes to the same file."""
    if (first_batch := next(batches, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():08d}.svb"
    n_docs = 0
    n_tokens = 0
    with create_file(f"{corpus_dir}/{name}") as stream:
        for batch in chain([first_batch], batches):
            for block in (
                batch[chunk] for chunk in slice_by_bytes(batch["data"], BLOCK_BYTES)
            ):
                index = np.empty(len(block), _INDEX)
                index["doc_id"] = block["doc_id"].fill_null(0)
                index["has_id"] = block["doc_id"].is_valid()
                index["n_tokens"] = block["n_tokens"]
                control, data = unpack(block["control"])[0], unpack(block["data"])[0]
                header = _HEADER.pack(_MAGIC, len(index), len(control), len(data))
                stream.write(b"".join([header, index.tobytes(), control, data]))
                n_docs, n_tokens = n_docs + len(index), n_tokens + int(
                    index["n_tokens"].sum()
                )
    yield pa.record_batch({"name": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]})


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    ship_library(spark)
    corpus_dir = FileSystem(spark, corpus_dir).qualify(corpus_dir)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_file(f"{corpus_dir}/ranks.bin") as stream:
            rank_to_id = np.frombuffer(stream.read(), ID_TYPE)
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_part(f"{corpus_dir}/{part['name']}", part, rank_to_id)

    manifest_df = spark.read.parquet(f"{corpus_dir}/manifest")
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_parts, schema
    )


def _read_part(
    path: str, manifest_row: dict, rank_to_id: np.ndarray
) -> Iterator[pa.RecordBatch]:
    start = manifest_row["start"]
    with open_file(path) as stream:
        while header := stream.read(_HEADER.size):
            magic, n_docs, control_bytes, data_bytes = _HEADER.unpack(header)
            sizes = [n_docs * _INDEX.itemsize, control_bytes, data_bytes]
            if magic != _MAGIC or stream.tell() + sum(sizes) > stream.size():
                raise ValueError(f"{path} is damaged.")
            raw_index, control, data = map(stream.read, sizes)
            index = np.frombuffer(raw_index, _INDEX)
            offsets = lengths_to_offsets(index["n_tokens"])
            ids = rank_to_id.take(decode_values(control, data, index["n_tokens"]))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(index["doc_id"].copy(), mask=~index["has_id"]),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack(ids, offsets),
                }
            )
            start += int(offsets[-1])
    if start != manifest_row["start"] + manifest_row["n_tokens"]:
        raise ValueError(f"{path} is damaged.")
