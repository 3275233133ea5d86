"""Chosen Path candidate generation for a set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. Every bucket samples ``1 / threshold`` sketch positions
on average and splits on each, so sets with the same token go to the same child bucket. A pair at
the threshold shares one bucket on average at any depth, while less similar pairs separate quickly.
Splitting stops when a bucket is small enough for brute-force comparison, or when its sets are too
similar to separate. Runs are repeated until the target recall is reached.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from loadgate.llm.shingles import SKETCH_TOKENS, TOKEN_TYPE, find_component_roots
from loadgate.llm.tasks import lengths_to_offsets, unpack
from loadgate.operators.joins import join_aggregates, union_all
from loadgate.sources.workspace import Workspace

# Maximum number of sets in a bucket for brute-force comparison.
BUCKET_SETS = 128
# Number of splits between bucket size checks, since each check requires a shuffle.
SPLITS_PER_STEP = 4
# Depth assumed when planning the first runs, and depth at which any bucket is treated as similar.
USUAL_DEPTH, MAX_DEPTH = 12, 32
# Approximate number of sets sampled to estimate the similarity within a large bucket.
_PROBES = 32


class RecallEstimator:
    """Track the probability that the completed runs found a pair exactly at the threshold."""

    def __init__(self, threshold: float, target_recall: float):
        self._threshold = threshold
        self._target = target_recall
        match_counts = range(SKETCH_TOKENS + 1)
        self._chances = np.array(
            [
                math.comb(SKETCH_TOKENS, k)
                * threshold**k
                * (1 - threshold) ** (SKETCH_TOKENS - k)
                for k in match_counts
            ]
        )
        # Comparing sketches instead of full sets may use up to 1% of the false negative budget.
        self.min_agreeing = int(
            np.searchsorted(np.cumsum(self._chances), (1 - target_recall) / 100)
        )
        self._missed = np.ones(len(match_counts))

    @property
    def reached(self) -> float:
        return self._found(self._missed)

    def add(self, n_runs: int, depth: int) -> None:
        self._missed *= self._parted(depth) ** n_runs

    def runs_needed(self, depth: int) -> int:
        """Return how many more runs reach the target recall, assuming none exceeds ``depth``."""
        separation_probs = self._parted(depth)
        return next(
            n
            for n in count()
            if self._found(self._missed * separation_probs**n) >= self._target
        )

    def _found(self, miss_probs: np.ndarray) -> float:
        return float((self._chances * (1 - miss_probs))[self.min_agreeing :].sum())

    def _parted(self, depth: int) -> np.ndarray:
        """Return the probability that a pair shares no bucket at ``depth``, by token match count."""
        extra_child_prob, n_children = math.modf(1 / self._threshold)
        separation_probs = np.zeros(SKETCH_TOKENS + 1)
        for _ in range(depth):
            collision_probs = np.linspace(0, 1, SKETCH_TOKENS + 1) * (
                1 - separation_probs
            )
            separation_probs = (1 - collision_probs) ** n_children * (
                1 - extra_child_prob * collision_probs
            )
        return separation_probs


def find_candidate_edges(
    sets: DataFrame, threshold: float, target_recall: float, workspace: Workspace
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect similar pairs.

    Each similar pair is connected with probability at least ``target_recall``. ``sets`` must be a
    materialized table with a unique ``node`` and its ``sketch``. Each bucket emits a spanning
    forest of its candidate pairs rather than every pair.
    """
    sets = sets.select("node", "sketch")
    estimator = RecallEstimator(threshold, target_recall)
    leaves, completed_runs, depth = [], 0, USUAL_DEPTH
    while n_runs := estimator.runs_needed(depth):
        root_paths = explode(
            sequence(lit(completed_runs), lit(completed_runs + n_runs - 1))
        )
        pending = sets.withColumn("path", root_paths)
        for depth in count(SPLITS_PER_STEP, SPLITS_PER_STEP):
            bucketed = workspace.save(
                _with_bucket_sizes(_split_buckets(pending, threshold)), "buckets"
            )
            leaves.append(bucketed.filter(col("size") <= BUCKET_SETS))
            large_buckets = bucketed.filter(col("size") > BUCKET_SETS)
            if depth >= MAX_DEPTH or large_buckets.isEmpty():
                leaves.append(large_buckets)
                break
            flagged = workspace.save(
                _with_similarity_flag(large_buckets, sets, estimator.min_agreeing),
                "large-buckets",
            )
            leaves.append(flagged.filter("is_alike").drop("is_alike"))
            pending = flagged.filter("NOT is_alike").select("node", "path")
            if pending.isEmpty():
                break
            pending = pending.join(sets, "node")
        estimator.add(n_runs, depth)
        completed_runs += n_runs

    leaf_buckets = union_all(leaves)
    anchor_edges = leaf_buckets.filter(col("size") > BUCKET_SETS).selectExpr(
        "node", "anchor AS other"
    )
    small_buckets = leaf_buckets.filter(col("size") <= BUCKET_SETS)
    return anchor_edges.union(
        _compare_within_buckets(small_buckets, sets, estimator.min_agreeing)
    )


def _get_sketch_token(sketch: Column, position: Column) -> Column:
    return substring(sketch, position * TOKEN_TYPE.itemsize + 1, TOKEN_TYPE.itemsize)


def _split_buckets(df: DataFrame, threshold: float) -> DataFrame:
    """Split each bucket ``SPLITS_PER_STEP`` times, sampling tokens by a hash of its ``path``."""
    extra_child_prob, n_children = math.modf(1 / threshold)
    has_extra_child = pmod(xxhash64("path"), lit(1 << 20)) < extra_child_prob * (
        1 << 20
    )
    child = explode(sequence(lit(1), int(n_children) + has_extra_child.cast("int")))
    sampled_position = pmod(xxhash64("path", "child"), lit(SKETCH_TOKENS)).cast("int")
    child_path = xxhash64(
        "path", "child", _get_sketch_token(col("sketch"), sampled_position)
    )
    for _ in range(SPLITS_PER_STEP):
        df = df.withColumn("child", child).select(
            "node", "sketch", child_path.alias("path")
        )
    return df.drop("sketch")


def _with_bucket_sizes(df: DataFrame) -> DataFrame:
    """Add each bucket's ``size`` and ``anchor`` (lowest node), dropping singleton buckets."""
    bucket_stats = df.groupBy("path").agg(
        F.count("*").alias("size"), F.min("node").alias("anchor")
    )
    return join_aggregates(df, bucket_stats.filter("size > 1"), ["path"], "inner")


def _with_similarity_flag(
    large_buckets: DataFrame, sets: DataFrame, min_matches: int
) -> DataFrame:
    """Add ``is_alike``: whether a bucket's sampled pairs average at least ``min_matches`` matches."""
    sample_hash = xxhash64("node", "path")
    sample = (
        large_buckets.filter(pmod(sample_hash, "size") < _PROBES)
        .select("node", "path")
        .join(sets, "node")
    )
    bucket_window = Window.partitionBy("path").orderBy(sample_hash)
    pairs = sample.withColumn("mate", lag("sketch").over(bucket_window))
    matching_positions = F.filter(
        sequence(lit(0), lit(SKETCH_TOKENS - 1)),
        lambda position: _get_sketch_token(col("sketch"), position)
        == _get_sketch_token(col("mate"), position),
    )
    bucket_flags = pairs.filter("mate IS NOT NULL").groupBy("path")
    bucket_flags = bucket_flags.agg(
        (avg(size(matching_positions)) >= min_matches).alias("is_alike")
    )
    return join_aggregates(large_buckets, bucket_flags, ["path"]).fillna(
        {"is_alike": False}
    )


def _compare_within_buckets(
    small_buckets: DataFrame, sets: DataFrame, min_matches: int
) -> DataFrame:
    """Compare sketches pairwise within each bucket, after deduplicating identical buckets."""

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            nodes = members.field("node").to_numpy()
            tokens = (
                unpack(members.field("sketch"))[0]
                .view(TOKEN_TYPE)
                .reshape(len(nodes), -1)
            )
            offsets = lengths_to_offsets(batch["members"].value_lengths())
            roots = np.arange(len(nodes))
            for start, stop in zip(offsets, offsets[1:]):
                bucket_tokens = tokens[start:stop]
                is_candidate = (bucket_tokens[:, None] == bucket_tokens).sum(
                    axis=2, dtype=np.uint8
                ) >= min_matches
                roots[start:stop] = start + find_component_roots(
                    len(bucket_tokens), *np.nonzero(np.triu(is_candidate, 1))
                )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes[non_roots], "other": nodes[roots[non_roots]]}
            )

    buckets = small_buckets.groupBy("path").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    members = buckets.select("nodes").distinct()
    members = members.select(
        xxhash64("nodes").alias("bucket"), explode("nodes").alias("node")
    )
    members_agg = collect_list(struct("node", "sketch")).alias("members")
    bucket_sketches = members.join(sets, "node").groupBy("bucket").agg(members_agg)
    return bucket_sketches.select("members").mapInArrow(
        compare_sketches, "node BIGINT, other BIGINT"
    )
