"""Cluster and deduplicate documents by the Jaccard similarity of their word shingle sets.

Identical sets are deduplicated first. Chosen Path then connects candidate sets into groups, and
each group is verified exactly, so no link is based on an estimate. A large group is split into
blocks, and each pair of blocks (a tile) is compared in a separate task. A tile returns one row per
linked set with its link count and component root; pairs are never materialized as rows.

Within a large group, only *outliers* (``is_stray``) are compared with every block. When links are
counted, outliers are the sets far from the group's consensus; the rest are guaranteed to be linked
to each other, so their link counts come from a sum. Clustering alone needs even fewer tiles: one
block is compared with all others, and the outliers are the sets left outside the group's largest
cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, sequence

from loadgate.llm.chosen_path import find_candidate_edges
from loadgate.llm.documents import (
    broadcast_if_small,
    filter_by_key,
    row_key,
    unique_column_name,
    sanitized_text,
)
from loadgate.llm.shingles import (
    SKETCH_TOKENS,
    find_component_roots,
    near_consensus,
    intersection_sizes,
    shingle_sets,
    sketches,
)
from loadgate.llm.tasks import pack, ship_library, split_batches
from loadgate.operators.graphs import connected_components
from loadgate.operators.joins import join_aggregates
from loadgate.sources.workspace import Workspace

# Approximate limits on the sets and shingles per block. A task holds two blocks at a time.
BLOCK_SETS = 1000
SHINGLES_PER_BLOCK = 1_000_000
# Maximum number of sets sampled for a large group's consensus. Affects performance, not results.
CONSENSUS_SAMPLE_SIZE = 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are linked if the Jaccard similarity of their shingles reaches ``threshold``.

    ``recall`` is the minimum probability of finding such a link. The actual probability rises
    quickly with similarity.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(f"{self} is out of range.")


def cluster_similar_documents(
    docs: DataFrame,
    workspace: Workspace,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Assign each row of ``docs`` to a cluster, a connected component of the similarity graph.

    Returns the row's ``key`` and ``doc_id``; ``class_id``, the lowest id in its cluster;
    ``class_size``; ``is_first``, true for the row with that id and for identical rows; and, with
    ``count_links``, ``n_links``, the number of other rows similar to it, including duplicates.
    Null and empty texts are treated as duplicates of each other. Null ids sort last.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(row_key().alias("key"), sanitized_text().alias("text"))
    doc_sketches = workspace.save(_compute_sketches(texts, similarity), "sketches")
    sets = doc_sketches.groupBy("node").agg(
        expr("count(*) AS copies"),
        expr("min(struct(key.doc_id IS NULL AS is_unnamed, key)) AS first"),
        expr("any_value(size) AS size"),
        expr("any_value(sketch) AS sketch"),
    )
    sets = workspace.save(sets, "sets")

    candidates = find_candidate_edges(
        sets, similarity.threshold, similarity.recall, workspace
    )
    groups = connected_components(candidates, workspace).withColumnRenamed(
        "label", "group"
    )
    members = groups.join(sets.select("node", "first.key", "size", "copies"), "node")
    members = workspace.save(_assign_blocks(members, ["group"]), "members")

    def with_text(assignments: DataFrame) -> DataFrame:
        return texts.join(broadcast_if_small(assignments), "key").dropDuplicates(
            ["node"]
        )

    def compare_blocks(assignments: DataFrame) -> DataFrame:
        return workspace.save(
            _compare_tiles(with_text(assignments), similarity), "compared"
        )

    large_groups = members.filter("blocks > 1")
    has_large_groups = not large_groups.isEmpty()
    assignments = members.selectExpr(
        "*", "0 AS faces_from", "if(block = 0, blocks - 1, 0) AS faces_to"
    )
    if has_large_groups and count_links:
        outlier_flags = workspace.save(
            _flag_consensus_outliers(
                with_text(_flag_consensus_sample(large_groups)), similarity
            ),
            "sides",
        )
        flagged_members = large_groups.drop("block", "blocks").join(
            outlier_flags, "node"
        )
        assignments = assignments.filter("blocks = 1").union(
            _assign_outlier_blocks(flagged_members).select(assignments.columns)
        )
        matches = compare_blocks(workspace.save(assignments, "dealt")).union(
            _get_guaranteed_links(flagged_members)
        )
    else:
        matches = compare_blocks(assignments)
    labels = connected_components(
        matches.selectExpr("node", "leader AS other"), workspace
    )
    if has_large_groups and not count_links:
        outlier_assignments = _assign_outlier_blocks(
            _flag_outside_largest_cluster(large_groups, labels)
        )
        outlier_edges = compare_blocks(
            workspace.save(outlier_assignments, "dealt")
        ).selectExpr("node", "leader AS other")
        labels = connected_components(outlier_edges.union(labels), workspace)

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_sets = sets.join(labels, "node", "left").join(link_counts, "node", "left")
    labelled_sets = labelled_sets.selectExpr(
        "node",
        "first",
        "copies",
        "coalesce(label, node) AS label",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    labelled_sets = workspace.save(labelled_sets, "linked")
    clusters = labelled_sets.groupBy("label").agg(
        F.min("first").alias("head"), F.sum("copies").alias("n")
    )
    return join_aggregates(
        doc_sketches, join_aggregates(labelled_sets, clusters, ["label"]), ["node"]
    ).selectExpr(
        "key",
        "key.doc_id",
        "head.key.doc_id AS class_id",
        "n AS class_size",
        "key = head.key AS is_first",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, unchanged: the one with the lowest id."""
    with Workspace(docs.sparkSession) as workspace:
        clusters = cluster_similar_documents(
            docs, workspace, similarity, count_links=False
        )
        key_counts = (
            clusters.filter("class_size > 1").groupBy("key", "is_first").count()
        )
        duplicate_keys = workspace.keep(key_counts.filter("NOT is_first OR count > 1"))
    unique_docs = filter_by_key(docs, duplicate_keys, "anti")
    repeated_first_keys = duplicate_keys.filter("is_first")
    if repeated_first_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "key")
    deduplicated = (
        filter_by_key(docs, repeated_first_keys, "semi")
        .withColumn(key_col, row_key())
        .dropDuplicates([key_col])
    )
    return unique_docs.union(deduplicated.drop(key_col))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the hash (``node``), ``size`` and ``sketch`` of each row's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
            tokens = sketches(shingles, offsets).ravel()
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "node": np.add.reduceat(shingles, offsets[:-1]).view(np.int64),
                    "size": np.diff(offsets),
                    "sketch": pack(tokens, np.arange(len(offsets)) * SKETCH_TOKENS),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches, f"key {key_type}, node BIGINT, size BIGINT, sketch BINARY"
    )


def _assign_blocks(members: DataFrame, group_cols: list[str]) -> DataFrame:
    """Hash-partition each group into as many ``blocks`` as its size requires."""
    n_blocks_sql = (
        f"ceil(greatest(count(*) / {BLOCK_SETS}, sum(size) / {SHINGLES_PER_BLOCK}))"
    )
    block_counts = members.groupBy(*group_cols).agg(
        expr(f"int(least({n_blocks_sql}, count(*))) AS blocks")
    )
    block_id = expr("int(pmod(xxhash64(node), blocks)) AS block")
    return join_aggregates(members, block_counts, group_cols).select("*", block_id)


def _flag_consensus_sample(large_groups: DataFrame) -> DataFrame:
    """Add ``is_voter``, true for the first ``CONSENSUS_SAMPLE_SIZE`` sets in each group's block 0."""
    row_number = F.row_number().over(
        Window.partitionBy("group", "block").orderBy("node")
    )
    return large_groups.withColumn(
        "is_voter", (col("block") == 0) & (row_number <= CONSENSUS_SAMPLE_SIZE)
    )


def _flag_consensus_outliers(
    large_groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` with ``is_stray``, true if it is far from its group's consensus.

    The sampled sets are replicated to every block, so all blocks compute the same consensus.
    """

    def flag_outliers(table: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(
            table["text"].combine_chunks(), similarity.shingle_words
        )
        is_sampled = table["is_voter"].to_numpy()
        is_original = table["is_home"]
        is_inlier = near_consensus(shingles, offsets, is_sampled, similarity.threshold)
        return pa.table({"node": table["node"], "is_stray": ~is_inlier}).filter(
            is_original
        )

    target_block = expr("explode(if(is_voter, sequence(0, blocks - 1), array(block)))")
    replicated = large_groups.withColumn("visited", target_block).selectExpr(
        "group", "visited", "visited = block AS is_home", "is_voter", "node", "text"
    )
    return replicated.groupBy("group", "visited").applyInArrow(
        flag_outliers, "node BIGINT, is_stray BOOLEAN"
    )


def _get_guaranteed_links(flagged_members: DataFrame) -> DataFrame:
    """Return ``links`` and ``leader`` among each group's inliers, which are all mutually linked."""
    inliers = flagged_members.filter("NOT is_stray")
    totals = inliers.groupBy("group").agg(
        F.sum("copies").alias("n"), F.min("node").alias("leader")
    )
    return join_aggregates(inliers, totals, ["group"]).selectExpr(
        "node", "n - copies AS links", "leader"
    )


def _flag_outside_largest_cluster(
    large_groups: DataFrame, labels: DataFrame
) -> DataFrame:
    """Drop block 0 and add ``is_stray``, true for sets outside their group's largest cluster."""
    labelled = (
        large_groups.filter("block > 0")
        .drop("block", "blocks")
        .join(labels, "node", "left")
    )
    labelled = labelled.withColumn("label", coalesce("label", "node"))
    cluster_sizes = labelled.groupBy("group", "label").count()
    largest_clusters = cluster_sizes.groupBy("group").agg(
        expr("max_by(label, struct(count, label)) AS largest")
    )
    return join_aggregates(labelled, largest_clusters, ["group"]).selectExpr(
        "*", "label <> largest AS is_stray"
    )


def _assign_outlier_blocks(flagged_members: DataFrame) -> DataFrame:
    """Reassign blocks so that two sets are compared only if at least one is an outlier.

    Outliers (``is_stray``) get negative block ids, and inliers get ids from 0 up. Groups without
    outliers are dropped.
    """
    assignments = _assign_blocks(flagged_members, ["group", "is_stray"])
    block_ranges = assignments.groupBy("group").agg(
        expr("-max(if(is_stray, blocks, 0)) AS faces_from"),
        expr("max(if(is_stray, 0, blocks)) - 1 AS highest"),
    )
    return join_aggregates(
        assignments, block_ranges.filter("faces_from < 0"), ["group"], "inner"
    ).withColumns(
        {
            "block": expr("if(is_stray, -1 - block, block)"),
            "faces_to": expr("if(is_stray, highest, -1)"),
        }
    )


def _compare_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each linked set's document link count (``links``) and root (``leader``) per tile.

    A member's block is compared with blocks ``faces_from`` through ``faces_to``.
    """

    def compare_tile(tile_key: tuple, table: pa.Table) -> pa.Table:
        nodes, copies, block_ids = (
            table[name].to_numpy() for name in ("node", "copies", "block")
        )
        left, right = (
            np.flatnonzero(block_ids == block_id.as_py()) for block_id in tile_key[1:]
        )
        shingles, offsets = shingle_sets(
            table["text"].combine_chunks(), similarity.shingle_words
        )
        intersection = intersection_sizes(shingles, offsets, left, right)
        sizes = np.diff(offsets)
        union = sizes[left, None] + sizes[right] - intersection
        is_link = intersection >= similarity.threshold * union - 1e-9
        if tile_key[1] == tile_key[2]:
            is_link = np.triu(is_link, 1)
        src, dst = np.nonzero(is_link)
        src, dst = left[src], right[dst]
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        result = {
            "node": nodes,
            "links": link_counts,
            "leader": nodes[find_component_roots(len(nodes), src, dst)],
        }
        return pa.table(result).filter(link_counts > 0)

    paired_block = explode(sequence("faces_from", "faces_to"))
    tile_members = members.withColumn("facing", paired_block).selectExpr(
        "group",
        "least(block, facing) AS low",
        "greatest(block, facing) AS high",
        "block",
        "node",
        "copies",
        "text",
    )
    tiles = tile_members.groupBy("group", "low", "high")
    return tiles.applyInArrow(compare_tile, "node BIGINT, links BIGINT, leader BIGINT")
