"""Detect exact and edited copies of benchmark items in training text by seeded local alignment.

Every benchmark n-gram is a seed regardless of its document frequency, so the matches in one
document never depend on other documents. Each item is aligned with the words around its seed hits
(Smith and Waterman, 1981), unless an upper bound on the score rules out a match. The benchmark is
broadcast in blocks of bounded size, so document text is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from loadgate.llm.documents import filter_by_key, row_key, select_texts, sanitized_text
from loadgate.llm.tasks import (
    lengths_to_offsets,
    expand_run_lengths,
    ship_library,
    split_batches,
)
from loadgate.llm.words import HashSet, SplitMode, Words, split_words
from loadgate.operators.joins import union_all
from loadgate.sources.workspace import Workspace

MATCH, MISMATCH, GAP = 2, -1, -1
# Approximate limit on the benchmark text in one broadcast.
BLOCK_BYTES = 8 << 20
# Approximate limit on the (hit, item) pairs held in memory at once.
BATCH_PAIRS = 1 << 18

_LEAK_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "score": pa.int32(),
        "similarity": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds for matching an item. Words are case-insensitive runs of letters and digits.

    An alignment must score at least ``min_similarity`` times the score of an exact copy, but the
    score of ``enough_words`` matches is always sufficient. Items shorter than ``min_words`` words
    never match, because they can't be distinguished from chance overlap.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    min_words: int = 6
    enough_words: int = 13

    def needed_score(self, n_words: int) -> float:
        return MATCH * min(
            max(self.min_similarity * n_words, self.min_words), self.enough_words
        )


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its first and last word index in the passage.

    Only one row of the scoring matrix is kept. Each cell packs its score into the high bits and its
    start position into the low bits, so no traceback is needed. A running maximum resolves all gaps
    within a row.
    """
    score_scale = 1 << 32
    empty_row = np.arange(len(passage) + 1)
    gap_offsets = empty_row * (-GAP * score_scale)
    row, best_cell, end = empty_row, 0, 0
    for word in item:
        candidates = np.maximum(empty_row, row + GAP * score_scale)
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * score_scale, MISMATCH * score_scale
        )
        np.maximum(candidates[1:], diagonal, out=candidates[1:])
        row = np.maximum.accumulate(candidates + gap_offsets) - gap_offsets
        max_idx = int(row.argmax())
        if row[max_idx] >> 32 > best_cell >> 32:
            best_cell, end = int(row[max_idx]), max_idx
    return best_cell >> 32, best_cell % score_scale, end - 1


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the local alignment score by ignoring the item's word order."""
    item_words = set(item.tolist())
    penalty = max(MISMATCH, GAP)
    score = best_score = 0
    for word in passage.tolist():
        if word in item_words:
            score = max(score, 0) + MATCH
            best_score = max(best_score, score)
        else:
            score += penalty
    return min(best_score, MATCH * len(item))


class _BenchmarkIndex:
    """Inverted index from seed n-grams to the items in one block of the benchmark."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        self._search = config
        self._ids = items["item_id"].to_pylist()
        words = split_words(
            items["text"].combine_chunks(), SplitMode.LETTERS_AND_DIGITS
        )
        self._words = words.hashes
        self._bounds = words.bounds
        ngrams, ngram_starts = words.ngrams(config.seed_words)
        self._grams = HashSet(ngrams)
        postings = np.unique(
            np.searchsorted(self._grams.hashes, ngrams) << 32
            | words.text_of(ngram_starts)
        )
        self._uses = lengths_to_offsets(np.bincount(postings >> 32))
        self._item = postings % (1 << 32)

    def _hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word positions and item indices of seed hits, in batches of whole items.

        A phrase shared by many items and texts produces too many pairs to hold in memory at once.
        """
        ngrams, ngram_starts = words.ngrams(self._search.seed_words)
        match_idx, seed_ids = self._grams.find(ngrams)
        positions = ngram_starts[match_idx[np.argsort(seed_ids)]]
        unique_seeds, counts = np.unique(seed_ids, return_counts=True)
        seed_idx, offsets = expand_run_lengths(
            self._uses[unique_seeds + 1] - self._uses[unique_seeds]
        )
        item_idx = self._item[self._uses[unique_seeds[seed_idx]] + offsets]
        order = np.argsort(item_idx)
        item_idx = item_idx[order]
        starts = lengths_to_offsets(counts)[seed_idx[order]]
        counts = counts[seed_idx[order]]
        batch_ids = (
            lengths_to_offsets(counts)[np.searchsorted(item_idx, item_idx)]
            // BATCH_PAIRS
        )
        for batch in np.split(
            np.arange(len(item_idx)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            posting_idx, offsets = expand_run_lengths(counts[batch])
            yield positions[starts[batch[posting_idx]] + offsets], item_idx[
                batch[posting_idx]
            ]

    def _windows(
        self, words: Words, positions: np.ndarray, item_idx: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Return the text index, item index and word range per hit cluster, padded for insertions."""
        order = np.lexsort((positions, item_idx))
        positions, item_idx = positions[order], item_idx[order]
        text_idx = words.text_of(positions)
        padding = 2 * np.diff(self._bounds)[item_idx]
        is_first = np.ones(len(positions), bool)
        is_first[1:] = (
            (np.diff(item_idx) != 0)
            | (np.diff(text_idx) != 0)
            | (np.diff(positions) > padding[1:])
        )
        starts = np.maximum(positions - padding, words.bounds[text_idx])[is_first]
        stops = np.minimum(positions + padding, words.bounds[text_idx + 1])[
            np.roll(is_first, -1)
        ]
        return zip(
            *(
                column.tolist()
                for column in (text_idx[is_first], item_idx[is_first], starts, stops)
            )
        )

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], dict]:
        """Return the best alignment for each (text, item) pair that meets the score threshold."""
        words = split_words(texts, SplitMode.LETTERS_AND_DIGITS)
        best_matches = {}

        @lru_cache(maxsize=256)
        def align_window(item_idx: int, window: bytes) -> tuple[int, int, int]:
            item_words = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ]
            passage = np.frombuffer(window, np.uint64)
            if score_upper_bound(item_words, passage) < self._search.needed_score(
                len(item_words)
            ):
                return 0, 0, 0
            return local_alignment(item_words, passage)

        windows = (
            window
            for hits in self._hits(words)
            for window in self._windows(words, *hits)
        )
        for text_idx, item_idx, start, stop in windows:
            n_words = int(self._bounds[item_idx + 1] - self._bounds[item_idx])
            min_score = self._search.needed_score(n_words)
            score, first, last = align_window(
                item_idx, words.hashes[start:stop].tobytes()
            )
            if (
                score >= min_score
                and score
                > best_matches.get((text_idx, item_idx), {"score": 0})["score"]
            ):
                span = words.span(text_idx, start + first, start + last)
                leak = (self._ids[item_idx], score, score / (MATCH * n_words), *span)
                best_matches[text_idx, item_idx] = dict(zip(_LEAK_SCHEMA.names, leak))
        return best_matches


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    workspace: Workspace,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    The output has the document's row ``key`` and ``doc_id``, the ``item_id``, and the best
    alignment's ``score``, ``similarity`` (1 for an exact copy), and ``start`` and ``end`` in code
    points. Empty or null texts and items never match. Duplicate items are reported once, while
    duplicate documents are each reported.
    """
    spark = docs.sparkSession
    ship_library(spark)
    items = benchmark.select(
        col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    texts = select_texts(docs).withColumn("key", row_key())
    block_leaks = []
    for index in range(n_blocks):
        block = _BenchmarkIndex(items.filter(block_id == index).toArrow(), config)
        block_leaks.append(workspace.save(_align_documents(texts, block), "leaks"))
    return union_all(block_leaks)


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents reported by ``find_leaks``, leaving all other rows unchanged."""
    return filter_by_key(docs, leaks, "anti")


def _align_documents(texts: DataFrame, block: _BenchmarkIndex) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(block)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            if matches := broadcast_index.value.leaks(batch["text"]):
                leaks = pa.RecordBatch.from_pylist(list(matches.values()), _LEAK_SCHEMA)
                yield leaks.add_column(
                    0, "key", batch["key"].take([text_idx for text_idx, _ in matches])
                )

    schema = (
        "key STRUCT<doc_id BIGINT, text_hash BIGINT>, "
        "item_id BIGINT, score INT, similarity DOUBLE, start INT, end INT"
    )
    leaks = texts.select("key", "text").mapInArrow(align_batches, schema)
    return leaks.select("key", "key.doc_id", *_LEAK_SCHEMA.names)
