"""Tests for sequence packing against a naive best-fit reference and the tokenizer's token IDs."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadgate.llm import jobs, packing
from loadgate.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from loadgate.llm.tokens import ID_TYPE, DocumentEncoder
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

CAPACITY = 64


@given(st.lists(st.integers(1, 12), max_size=80), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_scan(lengths, max_open_bins):
    bins, free_spaces, bin_sizes = OpenBins(12, max_open_bins), [], Counter()
    for length in lengths:
        space = min((space for space in free_spaces if space >= length), default=12)
        if space < 12:
            free_spaces.remove(space)
        elif len(free_spaces) == max_open_bins and length < 12:
            free_spaces.remove(min(free_spaces))
        free_spaces += [space - length] * (space > length)
        bin_id, offset = bins.place(length)
        assert offset == 12 - space == bin_sizes[bin_id]
        assert bins.open_count == len(free_spaces) <= max_open_bins
        bin_sizes[bin_id] += length


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="13 tokens"):
        OpenBins(12, 3).place(13)


def test_pieces_contain_every_token_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_PIECES", 60)
    rng = random.Random(3)
    rows = [
        (n, generate_text(rng, rng.randint(1, 50))) for n in range(200)
    ] + EDGE_CASE_ROWS
    rows += [(300 + n, " a" * n) for n in (CAPACITY - 1, CAPACITY, 2 * CAPACITY - 1)]

    def pack_documents(num_partitions):
        docs = with_conflicting_columns(documents(spark, rows, num_partitions))
        pieces = tokenize_and_split(docs, DocumentEncoder(spark), CAPACITY)
        return pack_pieces(pieces, len(rows), CAPACITY, open_bins=20)

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        boundaries = [0, *sorted(range(len(ids), 0, -CAPACITY))]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected[doc_id, piece, start, stop - start, ids[start:stop].tobytes()] += 1
    actual = collect_sorted_rows(pack_documents(3))
    assert Counter(row[:5] for row in actual) == expected
    assert actual == collect_sorted_rows(pack_documents(5))

    sequences = defaultdict(bytes)
    for *_, ids, sequence_id, offset in sorted(actual, key=lambda row: row[-2:]):
        assert len(sequences[sequence_id]) == offset * ID_TYPE.itemsize
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) == CAPACITY * ID_TYPE.itemsize
    assert (
        dict(
            collect_sorted_rows(
                assemble_sequences(pack_documents(3)), "sequence_id", "ids"
            )
        )
        == sequences
    )


def test_partition_size_stays_bounded_with_skewed_doc_ids(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_TASK_PIECES", 200)
    pieces = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "0 AS piece",
        "id % 50 + 1 AS length",
        "id AS ids",
    )
    partition_sizes = Counter(
        collect_sorted_rows(pack_pieces(pieces, 3000, CAPACITY), "spark_partition_id()")
    )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 250


def test_empty_table(spark):
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), DocumentEncoder(spark)), 0
    ).isEmpty()


def test_job_sequence_count_is_near_optimal(spark, data_dir):
    packed_df = jobs.packed_pieces(spark, f"{data_dir}/sf0.01")
    ((sequence_count, token_count),) = collect_sorted_rows(
        packed_df, "count(DISTINCT sequence_id)", "sum(length)"
    )
    assert sequence_count <= 1.005 * math.ceil(token_count / 2048)
