"""Task-side word shingling: MinHash signatures, exact intersections and connected components."""

import numpy as np
import pyarrow as pa

from loadgate.llm.tasks import lengths_to_offsets, slice_by_bytes
from loadgate.llm.words import SplitMode, mix64, split_words

SKETCH_TOKENS = 128
TOKEN_TYPE = np.dtype("<u2")

_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MATRIX_CELLS = 1 << 21


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct word ``n``-gram hashes as a flat array with offsets.

    Words are split on whitespace and are case-insensitive. A text with fewer than ``n`` words,
    including an empty text, produces a single shingle.
    """
    sets = []
    for chunk in slice_by_bytes(texts):
        words = split_words(texts[chunk], SplitMode.ON_SPACE)
        ngrams, ngram_starts = words.ngrams(n)
        ngram_offsets = np.searchsorted(ngram_starts, words.bounds).tolist()
        for text_idx, (start, stop) in enumerate(zip(ngram_offsets, ngram_offsets[1:])):
            if start == stop:
                hashes = words.hashes[
                    words.bounds[text_idx] : words.bounds[text_idx + 1]
                ]
                sets.append(
                    mix64(hashes + np.arange(len(hashes), dtype=np.uint64)).sum(
                        keepdims=True
                    )
                )
            else:
                ordered = np.sort(ngrams[start:stop])
                sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
    return np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))


def sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one MinHash signature row per set. Two rows' match rate estimates Jaccard similarity."""
    keys = (shingles >> 32).astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(keys * factor, offsets[:-1]) for factor in _MULTIPLIERS
    ]
    return np.column_stack(min_hashes).astype(TOKEN_TYPE)


def intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return exact intersection sizes of ``left`` x ``right`` sets. Not valid for self-pairs."""
    n_sets = len(offsets) - 1
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(n_sets, dtype=np.int32), np.diff(offsets))[order]
    sorted_shingles = shingles[order]
    is_first = np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared], dtype=np.int32) - 1

    # Multiply the incidence matrix (sets x shared shingles) one block of columns at a time.
    counts = np.zeros((len(left), len(right)), np.int32)
    n_columns = columns.max(initial=-1) + 1
    width = max(1, _MATRIX_CELLS // n_sets)
    for first_col in range(0, n_columns, width):
        start, stop = np.searchsorted(
            columns, np.array([first_col, first_col + width], np.int32)
        )
        block = np.zeros((n_sets, min(width, n_columns - first_col)), np.float32)
        block[set_ids[start:stop], columns[start:stop] - first_col] = 1
        counts += (block[left] @ block[right].T).astype(np.int32)
    return counts


def near_consensus(
    shingles: np.ndarray, offsets: np.ndarray, is_voter: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of sets whose pairwise Jaccard similarity is guaranteed to meet ``threshold``.

    The consensus contains the shingles found in a majority of the ``is_voter`` sets. For any two
    sets, the intersection includes every consensus shingle that neither is missing, and the union
    is at most the consensus plus the extra shingles of both. A set is selected if its missing and
    extra shingles use at most half of the slack allowed by the threshold.
    """
    sizes = np.diff(offsets)
    distinct, votes = np.unique(
        shingles[np.repeat(is_voter, sizes)], return_counts=True
    )
    consensus = distinct[2 * votes > is_voter.sum()]
    overlap = np.add.reduceat(
        np.isin(shingles, consensus), offsets[:-1], dtype=np.int64
    )
    missing = len(consensus) - overlap
    extra = sizes - overlap
    return missing + threshold * extra <= (1 - threshold) * len(consensus) / 2


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node id in each node's connected component, given an edge list."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent
