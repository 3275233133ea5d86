"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Uses bounded-space best-fit bin packing (Csirik and Johnson, "Bounded space on-line bin packing:
best is better than first", 2001), so a task's memory use is independent of its input size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, pmod, xxhash64

from loadgate.llm.documents import get_shuffle_partitions, select_texts
from loadgate.llm.tasks import (
    lengths_to_offsets,
    pack,
    expand_run_lengths,
    ship_library,
    split_batches,
)
from loadgate.llm.tokens import ENCODE_BYTES, DocumentEncoder

# Target minimum number of pieces per task, since each task leaves a few sequences underfilled.
TASK_PIECES = 10_000
# Approximate cap on the pieces sorted per task, even if the session has few shuffle partitions.
MAX_TASK_PIECES = 500_000


class OpenBins:
    """Tracks up to ``limit`` partially filled bins, indexed by free space.

    Bit ``n`` of the bitset is set when some bin has exactly ``n`` tokens of free space.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_free: list[list[int]] = [[] for _ in range(capacity)]
        self._bitset = self._opened = self.open_count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fit bin and return the bin id and the item's offset.

        If no bin fits, open a new one, closing the fullest bin if needed to stay within the limit.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens can't go in {self._capacity}."
            )
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self.open_count == self._limit and length < self._capacity:
                self._take(_lowest_set_bit(self._bitset))
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if remaining := free_space - length:
            self._by_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self.open_count += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.open_count -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def tokenize_and_split(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents and split those over ``capacity`` tokens, with the remainder piece first.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. Empty or null text yields one piece containing the end-of-document token. Duplicate
    rows yield duplicate pieces.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODE_BYTES):
            token_ids, doc_offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(doc_offsets)
            row_idx, piece_idx = expand_run_lengths(-(-doc_lengths // capacity))
            piece_ends = ((doc_lengths - 1) % capacity + 1)[
                row_idx
            ] + piece_idx * capacity
            piece_lengths = np.minimum(piece_ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_ends - piece_lengths,
                    "length": piece_lengths,
                    "ids": pack(token_ids, lengths_to_offsets(piece_lengths)),
                }
            )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return select_texts(docs).mapInArrow(tokenize_partition, schema)


def pack_pieces(
    pieces: DataFrame, estimated_count: int, capacity: int = 2048, open_bins: int = 8192
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; other columns are passed through.
    ``estimated_count`` is the approximate number of pieces. It is only used to size the tasks, so
    the document count is close enough.

    Each task processes its pieces in groups of about ``open_bins``, longest first within a group,
    which approximates best-fit decreasing. Pieces are hash-partitioned on all non-map columns to
    avoid skew from null or frequent ids. Ties are broken by id, so the result is independent of the
    input partitioning and deterministic across task retries.
    """
    spark = pieces.sparkSession
    ship_library(spark)
    min_tasks = estimated_count // MAX_TASK_PIECES + 1
    n_tasks = max(
        min_tasks, min(estimated_count // TASK_PIECES, get_shuffle_partitions(spark))
    )
    n_groups = max(1, math.ceil(estimated_count / n_tasks / open_bins))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        base_id = TaskContext.get().partitionId() << 36
        for batch in batches:
            placements = [bins.place(length) for length in batch["length"].to_pylist()]
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            batch = batch.append_column("sequence_id", pa.array(base_id + bin_ids))
            yield batch.append_column("offset", pa.array(offsets))

    # Not all column names survive Arrow conversion, so alias pass-through columns by position.
    columns = pieces.drop("sequence_id", "offset").columns
    aliases = [
        c if c in ("doc_id", "piece", "length") else f"_{i}"
        for i, c in enumerate(columns)
    ]
    pieces = pieces.drop("sequence_id", "offset").toDF(*aliases)
    row_hash = xxhash64(*(name for name, dtype in pieces.dtypes if "map<" not in dtype))
    partitioned = pieces.withColumn("content", row_hash).repartition(n_tasks, "content")
    partitioned = partitioned.sortWithinPartitions(
        pmod("content", lit(n_groups)), desc("length"), "doc_id", "piece", "content"
    ).drop("content")
    output = pieces.withColumns(
        dict.fromkeys(["sequence_id", "offset"], lit(None).cast("long"))
    )
    return partitioned.mapInArrow(pack_partition, output.schema).toDF(
        *columns, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``ids``, plus ``doc_ids`` and ``offsets`` for an attention mask."""
    parts = expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    concat_ids_expr = (
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        concat_ids_expr,
    )
